"""Daily loads that retain one month per source: the reporting month overwrites all of the source's existing rows.

To retain earlier months, use :mod:`filingmart.plans.refresh` instead.
"""

import textwrap
from collections.abc import Sequence
from datetime import datetime
from itertools import islice
from queue import SimpleQueue

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from filingmart.functions.dates import validate_month, latest_published_month
from filingmart.model.feeds import AUTO_FEEDS, LIFE_FEEDS, NONLIFE_FEEDS
from filingmart.model.specs import Feed
from filingmart.model.tables import FETCH_LOG
from filingmart.operators.joins import union_all
from filingmart.operators.merge import replace_by_key
from filingmart.plans.calendar import get_calendar_months
from filingmart.plans.counts import compute_change_counts
from filingmart.runtime.parallel import map_concurrently, run_concurrently
from filingmart.sources.fetches import StagedFetches, read_fetches
from filingmart.sources.stored import FactFrames, read_tables, scan_pages
from filingmart.sources.warehouse import Table, Warehouse


class FeedLoadError(RuntimeError):
    """Raised when a feed cannot be read or written. Its table is left unchanged."""


def resolve_load_month(
    month: str | None = None,
    configured_month: str | None = None,
    run_time: datetime | None = None,
) -> str:
    """Return ``month``, falling back to ``configured_month`` and then to the latest month published at ``run_time``.

    ``run_time`` defaults to now. Raises ``ValueError`` if the resolved month is not in YYYYMM format.
    """
    return validate_month(month or configured_month or latest_published_month(run_time))


def load_month(
    warehouse: Warehouse,
    pages_dir: str,
    feeds: Sequence[Feed],
    month: str,
    start_from: FactFrames | None = None,
) -> DataFrame:
    """Overwrite each source's rows with its current fetch for ``month``, read from the pages in ``pages_dir``.

    Each feed is read, validated and published independently, from its own files for that month. If some feeds fail, the
    rest are loaded and logged before :class:`FeedLoadError` is raised. ``start_from``, if given, seeds the tables first.

    Returns one row per table and source. A source without an accepted fetch keeps its rows; its ``outcome`` is ``failed``
    or ``not_fetched`` rather than ``replaced``. A table with no accepted fetches is not written at all.
    """
    spark = warehouse.spark
    months = [validate_month(month)]
    calendar_months = get_calendar_months(warehouse)
    validated_queue: SimpleQueue[StagedFetches | None] = SimpleQueue()
    before, after = {}, {}

    def open_table(feed: Feed) -> Table:
        table = warehouse.table(feed.table)
        if start_from is not None:
            table = table.replace(start_from[feed.table])
        before[feed.table] = after[feed.table] = table.read()
        return table

    def load_single_feed(feed: Feed) -> None:
        try:
            pages = scan_pages(spark, pages_dir, [feed], months)
            table, fetches = run_concurrently(
                spark,
                lambda: open_table(feed),
                lambda: read_fetches(pages, [feed], calendar_months),
            )
            validated_queue.put(fetches)
            if fetches.current_dates:
                after[feed.table] = replace_by_key(
                    table, fetches.rows(feed), ["source_id"], fetches.keys()
                ).read()
        except Exception as error:
            raise FeedLoadError(
                f"{feed.name} was not loaded: {textwrap.shorten(str(error), 400)}"
            ) from error

    def load_all_feeds() -> None:
        try:
            map_concurrently(spark, feeds, load_single_feed)
        finally:
            validated_queue.put(None)

    def write_fetch_log() -> list[StagedFetches]:
        """Log fetch statuses concurrently with the fact writes, once every feed is validated or all loads have ended."""
        validated = list(islice(iter(validated_queue.get, None), len(feeds)))
        if validated:
            replace_by_key(
                warehouse.table(FETCH_LOG),
                union_all(staged.verdicts() for staged in validated),
                months=months,
            )
        return validated

    _, logged_fetches = run_concurrently(spark, load_all_feeds, write_fetch_log)
    attempts = union_all(staged.pages for staged in logged_fetches).withColumn(
        "applied", expr("status = 'current'")
    )
    return compute_change_counts(before, after, attempts, ["source_id"]).selectExpr(
        "table_name",
        "source_id",
        f"'{month}' AS bas_ym",
        "CASE applied WHEN true THEN 'replaced' WHEN false THEN 'failed' ELSE 'not_fetched' END AS outcome",
        "rows_before",
        "rows_after",
        "measure_total",
    )


def load_into_copy(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed], month: str
) -> DataFrame:
    """Run the daily load for ``feeds`` against a copy of their stored facts in a new warehouse."""
    stored_facts = read_tables(spark, data_dir, [feed.table for feed in feeds])
    return load_month(
        Warehouse.fresh(spark), data_dir, feeds, month, start_from=stored_facts
    )


def daily_load_auto(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2024, 3, 31, 17)
) -> DataFrame:
    """Load the three motor feeds as a scheduled run, deriving the month from ``run_time``."""
    return load_into_copy(
        spark, data_dir, AUTO_FEEDS, resolve_load_month(run_time=run_time)
    )


def daily_load_life(
    spark: SparkSession, data_dir: str, configured_month: str = "202403"
) -> DataFrame:
    """Load the four life feeds for the configured month, leaving the explicit month empty."""
    return load_into_copy(
        spark, data_dir, LIFE_FEEDS, resolve_load_month("", configured_month)
    )


def daily_load_nonlife(
    spark: SparkSession,
    data_dir: str,
    month: str = "202312",
    configured_month: str = "202403",
) -> DataFrame:
    """Backfill the four non-life feeds for an explicit month, which overrides the configured one."""
    return load_into_copy(
        spark, data_dir, NONLIFE_FEEDS, resolve_load_month(month, configured_month)
    )
