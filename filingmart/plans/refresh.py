"""Incremental refreshes that preserve history: a fetch overwrites only the snapshot for its source and month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, substring, when

from filingmart.model.feeds import FEEDS
from filingmart.model.specs import ColumnSpec, Feed, TableSpec
from filingmart.model.tables import (
    FACT_TABLES,
    FEED_MONTH_KEY,
    FETCH_COLUMNS,
    FETCH_KEY,
    FETCH_LOG,
    MART,
    SNAPSHOT_KEY,
)
from filingmart.operators.joins import anti_join, lookup_join, union_all
from filingmart.operators.merge import replace_by_key
from filingmart.plans.calendar import get_calendar_months, populate_calendar
from filingmart.plans.counts import (
    compute_change_counts,
    union_facts,
    target_table_name,
)
from filingmart.plans.loads import run_with_fetch_logging
from filingmart.plans.mart import (
    MART_FACTS,
    MART_FEEDS,
    mart_figures,
    monthly_summary,
    rebuild_mart,
)
from filingmart.plans.setup import create_scratch_warehouse
from filingmart.runtime.parallel import map_concurrently, ensure_min_partitions
from filingmart.runtime.scratch import materialize
from filingmart.sources.fetches import StagedFetches, is_loadable_month, read_fetches
from filingmart.sources.stored import scan_pages
from filingmart.sources.warehouse import Warehouse, materialize_with_months

# Change-detection state: each fetch's page count when it was processed, and whether its month was in the calendar.
REFRESHED_FETCHES = TableSpec(
    "refreshed_fetches",
    columns=(
        *FETCH_COLUMNS,
        ColumnSpec("pages_saved", "bigint"),
        ColumnSpec("admitted", "boolean"),
    ),
    month_column="bas_ym",
)


def overwrite_snapshots(warehouse: Warehouse, fetches: StagedFetches) -> set[str]:
    """Overwrite the snapshot of each current fetch and return the affected date keys.

    An empty fetch deletes its snapshot. Only the fetched rows are written, in one step per table. All other rows keep
    their ids and load times.
    """
    date_keys_by_feed = fetches.current_dates

    def overwrite_feed(feed: Feed) -> None:
        months = {date_key[:6] for date_key in date_keys_by_feed[feed.name]}
        replace_by_key(
            warehouse.table(feed.table),
            fetches.rows(feed),
            SNAPSHOT_KEY,
            fetches.keys(feed=feed),
            months,
        )

    map_concurrently(
        warehouse.spark,
        (feed for feed in fetches.feeds if feed.name in date_keys_by_feed),
        overwrite_feed,
    )
    return set().union(*date_keys_by_feed.values())


def refresh_facts(
    warehouse: Warehouse, fetches: StagedFetches, months: Sequence[str] | None = None
) -> DataFrame:
    """Merge new and restated months into the fact tables.

    Returns the ``action`` (``kept``, ``replaced`` or ``added``), row counts and measure total of each snapshot,
    limited to ``months`` if given.
    """
    specs = [feed.table for feed in fetches.feeds]
    facts_before = warehouse.read_all(specs, months)
    run_with_fetch_logging(
        warehouse, fetches, lambda: overwrite_snapshots(warehouse, fetches)
    )
    applied_keys_df = fetches.keys().withColumn("applied", lit(True))
    return compute_change_counts(
        facts_before, warehouse.read_all(specs, months), applied_keys_df, SNAPSHOT_KEY
    ).selectExpr(
        "table_name",
        *SNAPSHOT_KEY,
        "CASE WHEN applied IS NULL THEN 'kept' WHEN rows_before > 0 THEN 'replaced' ELSE 'added' END AS action",
        "rows_before",
        "rows_after",
        "measure_total",
    )


def refresh_changed_months(
    warehouse: Warehouse, pages_dir: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame | None:
    """Run :func:`refresh_facts` for feed months that received a page or were added to the calendar since the last call.

    Change detection reads no payloads, and only payloads of changed feed months are parsed. If nothing changed,
    returns None without writing anything.
    """
    spark = warehouse.spark
    calendar_months = get_calendar_months(warehouse)
    state_table = warehouse.table(REFRESHED_FETCHES)
    page_counts_df = (
        scan_pages(spark, pages_dir, feeds)
        .groupBy(*FETCH_KEY)
        .agg(expr("count(DISTINCT page_no) pages_saved"))
    )
    state_df = page_counts_df.withColumn(
        "admitted", is_loadable_month(col("bas_ym"), calendar_months)
    )
    changed_df, months = materialize_with_months(
        anti_join(state_df, state_table.read(), state_df.columns), "bas_ym"
    )
    if not months:
        return None
    changed_keys_df = materialize(changed_df.select(*FEED_MONTH_KEY).distinct())
    pages_df = lookup_join(
        ensure_min_partitions(scan_pages(spark, pages_dir, feeds, months)),
        changed_keys_df,
        FEED_MONTH_KEY,
        "left_semi",
    )
    report_df = refresh_facts(
        warehouse, read_fetches(pages_df, feeds, calendar_months), months
    )
    state_table.append(changed_df)
    return report_df


def get_feed_month_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each logged feed month's outcome (``loaded`` or why not), run timestamp, row count and measure total."""
    fetch_log_df = warehouse.read(FETCH_LOG).select(
        target_table_name(), "source_id", "bas_ym", "status", "run_at"
    )
    facts_df = union_facts(warehouse.read_all(FACT_TABLES)).withColumn(
        "bas_ym", substring("date_key", 1, 6)
    )
    outcome_sql = r"""CASE
        WHEN bas_ym NOT RLIKE r'^\d{4}(0[1-9]|1[0-2])\z' THEN 'malformed_month'
        WHEN any(status = 'bad_month') THEN 'outside_calendar'
        WHEN any(status = 'current') THEN 'loaded'
        WHEN count(status) > 0 THEN 'rejected'
    END"""
    return (
        union_all([fetch_log_df, facts_df])
        .groupBy("table_name", "source_id", "bas_ym")
        .agg(
            expr(f"{outcome_sql} AS outcome"),
            expr("max(if(status = 'current', run_at, NULL)) AS run_at"),
            expr("if(any(status = 'current'), count(id), NULL) AS row_count"),
            expr("sum(measure) AS measure_total"),
        )
        .filter("outcome IS NOT NULL")
    )


def refresh_mart(warehouse: Warehouse, fetches: StagedFetches) -> set[str]:
    """Apply the fetches to the fact tables, rebuild the affected mart months, and return the affected date keys.

    If a run fails between the fact and mart writes, rerun it to recover.
    """
    date_keys = run_with_fetch_logging(
        warehouse, fetches, lambda: overwrite_snapshots(warehouse, fetches)
    )
    months = {date_key[:6] for date_key in date_keys}
    warehouse.table(MART).replace(
        monthly_summary(warehouse.read_all(MART_FACTS, months)), months
    )
    return date_keys


def refresh_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the saved pages into a copy of the stored facts and report on every snapshot."""
    return refresh_facts(*create_scratch_warehouse(spark, data_dir, FEEDS))


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from the stored facts, refresh it from the saved pages, and flag the refreshed rows."""
    warehouse, fetches = create_scratch_warehouse(spark, data_dir, MART_FEEDS)
    rebuild_mart(warehouse, warehouse.read_all(MART_FACTS))
    date_keys = refresh_mart(warehouse, fetches)
    is_refreshed = coalesce(col("date_key").isin(sorted(date_keys)), lit(False))
    return mart_figures(warehouse.table(MART)).withColumn("refreshed", is_refreshed)


def calendar_extension_load(
    spark: SparkSession,
    data_dir: str,
    last: date = date(2024, 2, 28),
    extended_last: date = date(2031, 12, 31),
) -> DataFrame:
    """Load the saved pages with a calendar that ends too early, then extend it and backfill the rejected months.

    Returns the result of :func:`get_feed_month_outcomes` with the run (1 or 2) in which each month was loaded.
    """
    warehouse = Warehouse.fresh(spark)
    populate_calendar(warehouse, last=last)
    refresh_changed_months(warehouse, data_dir)
    first_eligible_run = when(
        is_loadable_month(col("bas_ym"), get_calendar_months(warehouse)), 1
    ).otherwise(2)
    populate_calendar(warehouse, last=extended_last)
    refresh_changed_months(warehouse, data_dir)
    loaded_in_run = when(expr("outcome = 'loaded'"), first_eligible_run).alias(
        "loaded_in_run"
    )
    outcomes_df = get_feed_month_outcomes(warehouse)
    return outcomes_df.select(
        "table_name",
        "source_id",
        "bas_ym",
        "outcome",
        loaded_in_run,
        "run_at",
        "row_count",
        "measure_total",
    )
