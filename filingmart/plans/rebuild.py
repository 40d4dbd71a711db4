"""Resumable full rebuild of the warehouse, from saved pages to the mart."""

import logging
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filingmart.model.feeds import FEEDS
from filingmart.model.tables import DIM_DATE, FACT_TABLES, FETCH_LOG, MART
from filingmart.operators.rules import (
    get_declared_checks,
    count_duplicate_keys,
    count_nulls,
)
from filingmart.plans.calendar import get_calendar_months, populate_calendar
from filingmart.plans.loads import log_fetches, rebuild_fact
from filingmart.plans.mart import mart_figures, rebuild_mart
from filingmart.quality.gate import build_findings, raise_on_findings
from filingmart.runtime.files import HadoopFolder
from filingmart.runtime.parallel import map_concurrently, tune_for_key_count
from filingmart.runtime.scratch import scratch_scope
from filingmart.sources.fetches import read_fetches
from filingmart.sources.stored import read_pages
from filingmart.sources.warehouse import Table, Warehouse

NULL_REPORT = "report_nulls"
DUPLICATE_REPORT = "report_duplicates"

_logger = logging.getLogger(__name__)


class RunLog:
    """Tracks the outcome and row count of each stage in a run. Stages are named after the tables they publish."""

    def __init__(self, warehouse: Warehouse, run_id: str):
        self._spark = warehouse.spark
        self._folder = HadoopFolder(
            warehouse.spark, f"{warehouse.root}/run_log/{run_id}"
        )
        self._folder.create()
        self._finished_earlier = set(self._folder.names())

    def is_pending(self, stage: str) -> bool:
        """Return True if no previous attempt of this run completed the stage."""
        return f"{stage}.json" not in self._finished_earlier

    def run(self, stages: dict[str, Callable[[], Table]]) -> None:
        """Run independent stages concurrently, skipping those completed by a previous attempt."""
        map_concurrently(
            self._spark,
            filter(self.is_pending, stages),
            lambda stage: self._attempt(stage, stages[stage]),
        )

    def entries(self) -> DataFrame:
        """Return the log with one row per stage attempt."""
        schema = "stage string, outcome string, row_count bigint, error string, ended_at timestamp"
        return self._spark.read.schema(schema).json(self._folder.path)

    def _attempt(self, stage: str, publish: Callable[[], Table]) -> None:
        try:
            row_count = publish().version.rows_written
        except Exception as error:
            self._record(
                f"{stage}-{uuid.uuid4().hex}.json",
                stage=stage,
                outcome="failed",
                error=str(error),
            )
            raise
        self._record(
            f"{stage}.json", stage=stage, outcome="finished", row_count=row_count
        )

    def _record(self, file_name: str, **entry) -> None:
        _logger.info("%s", entry)
        self._folder.add_json(
            file_name, {**entry, "ended_at": datetime.now(UTC).isoformat()}
        )


def rebuild_warehouse(
    warehouse: Warehouse, pages_df: DataFrame, run_id: str, strict: bool = False
) -> RunLog:
    """Populate the calendar, load the eleven feeds, write the quality reports and build the mart, in that order.

    Calling this again with the same ``run_id`` resumes an interrupted run without reparsing the feeds that are
    already loaded. Quality findings are only reported by default; with ``strict`` they fail the run before the mart
    is built.
    """
    run_log = RunLog(warehouse, run_id)
    run_log.run({DIM_DATE.name: partial(populate_calendar, warehouse)})

    if pending_feeds := [
        feed
        for feed in FEEDS
        if run_log.is_pending(feed.table.name) or run_log.is_pending(FETCH_LOG.name)
    ]:
        with scratch_scope():
            fetches = read_fetches(
                pages_df, pending_feeds, get_calendar_months(warehouse)
            )
            load_stages = {
                feed.table.name: partial(rebuild_fact, warehouse, fetches, feed)
                for feed in pending_feeds
            }
            run_log.run(
                {
                    **load_stages,
                    FETCH_LOG.name: partial(log_fetches, warehouse, fetches),
                }
            )

    facts = warehouse.read_all(FACT_TABLES)
    checks = get_declared_checks(facts)
    fact_row_count = sum(
        warehouse.table(spec).version.rows_written for spec in FACT_TABLES
    )
    with tune_for_key_count(warehouse.spark, fact_row_count):
        run_log.run(
            {
                NULL_REPORT: lambda: warehouse.table(NULL_REPORT).replace(
                    count_nulls(checks)
                ),
                DUPLICATE_REPORT: lambda: warehouse.table(DUPLICATE_REPORT).replace(
                    count_duplicate_keys(checks)
                ),
            }
        )
    if strict:
        raise_on_findings(
            build_findings(
                list(checks),
                warehouse.read(NULL_REPORT),
                lambda: warehouse.read(DUPLICATE_REPORT),
            )
        )

    run_log.run({MART.name: partial(rebuild_mart, warehouse, facts)})
    return run_log


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from the saved pages only and return its mart."""
    warehouse = Warehouse.fresh(spark)
    rebuild_warehouse(warehouse, read_pages(spark, data_dir), run_id="first")
    return mart_figures(warehouse.table(MART))
