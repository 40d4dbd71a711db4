"""Incrementally refresh the fact tables from incoming pages.

The pages of a fetch may span batches, be duplicated, and arrive late or out of order. They are buffered in
``held_pages`` until the fetch is complete or broken. That outcome is final, so it is recorded permanently in
``fetch_log`` and any later page of the fetch is ignored. A batch writes only its own rows, pages and log entries. A
fetch whose missing page never arrives stays pending until :func:`abandon_stalled_fetches` marks it as abandoned.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from filingmart.functions.dates import month_end_key, utc_timestamp_lit
from filingmart.model.feeds import FEEDS
from filingmart.model.specs import Feed
from filingmart.model.tables import (
    FACT_TABLES,
    FEED_MONTH_KEY,
    FEED_PAGES,
    FETCH_KEY,
    FETCH_LOG,
    PAGE_KEY,
    SNAPSHOT_KEY,
)
from filingmart.operators.joins import semi_join, anti_join, lookup_join, union_all
from filingmart.operators.merge import insert_if_absent, replace_by_key
from filingmart.plans.calendar import get_calendar_months
from filingmart.plans.counts import union_facts, target_table_name
from filingmart.plans.refresh import overwrite_snapshots
from filingmart.plans.upkeep import ARCHIVED_PAGES
from filingmart.runtime.parallel import ensure_min_partitions, run_concurrently
from filingmart.runtime.scratch import materialize
from filingmart.runtime.session import session_defaults
from filingmart.sources.fetches import StagedFetches, FetchFilter, read_fetches
from filingmart.sources.stored import read_tables
from filingmart.sources.warehouse import Table, Warehouse, materialize_with_months
from filingmart.streaming.runner import (
    read_inbox_stream,
    process_available_batches,
    replay_tables,
)

PENDING_PAGES = replace(FEED_PAGES, name="held_pages", folder_column=None)

# A default-sized split takes minutes to parse, so every batch would leave most cores idle waiting for stragglers.
_PAGE_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


def apply_page_batch(
    warehouse: Warehouse, batch_df: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Process one batch of pages, applying each fetch it completes unless a newer one has already been applied.

    The facts are published first, then the log, then the pending pages. This makes retries safe after a failure at any
    point: either the fetches are not logged yet and the same snapshots are overwritten again, or they are logged and
    only their pending pages are removed.
    """
    pending_table = warehouse.table(PENDING_PAGES)
    log_table = warehouse.table(FETCH_LOG)
    # Materialize the keys, because every scan of a micro-batch reads all its columns, including the payloads.
    batch_keys, months = materialize_with_months(
        batch_df.select(*FETCH_KEY).distinct(), "bas_ym"
    )
    pending_df, log_df = pending_table.read(months), log_table.read(months)
    # Several steps need the stored state of these fetches and of others for the same feed month, so look it up once.
    if not pending_table.is_empty:
        pending_df = materialize(
            lookup_join(pending_df, batch_keys, FETCH_KEY, "left_semi")
        )
    if not log_table.is_empty:
        log_df = materialize(semi_join(log_df, batch_keys, FEED_MONTH_KEY))
    pages = ensure_min_partitions(batch_df).unionByName(pending_df)
    fetches = _reconcile_with_log(
        read_fetches(pages, feeds, get_calendar_months(warehouse)), log_df
    )
    log_entries = materialize(_get_changed_log_entries(log_df, fetches))

    def stage_log() -> Table:
        return log_table.draft_append(
            log_entries, log_entries.select(*FETCH_KEY), months
        )

    def stage_pending_pages() -> Table:
        # Materializing gives the planner the true size of the keys, so no payloads are shuffled while they are few.
        incomplete_keys = materialize(
            log_entries.filter("status = 'missing_page'").select(*FETCH_KEY)
        )
        new_pages = anti_join(
            lookup_join(batch_df, incomplete_keys, FETCH_KEY, "left_semi"),
            pending_df,
            PAGE_KEY,
        )
        finalized_keys = lookup_join(
            pending_df.select(*FETCH_KEY).distinct(),
            incomplete_keys,
            FETCH_KEY,
            "left_anti",
        )
        return pending_table.draft_append(
            new_pages.dropDuplicates(list(PAGE_KEY)), finalized_keys, months
        )

    _, *staged_tables = run_concurrently(
        warehouse.spark,
        lambda: overwrite_snapshots(warehouse, fetches),
        stage_log,
        stage_pending_pages,
    )
    for staged_table in staged_tables:
        staged_table.publish()


def refresh_snapshots(warehouse: Warehouse, inbox: str) -> None:
    """Run :func:`apply_page_batch` on all new pages in the inbox."""
    pages = read_inbox_stream(warehouse.spark, inbox, FEED_PAGES)
    with session_defaults(warehouse.spark, _PAGE_SPLIT_SETTINGS):
        process_available_batches(
            warehouse,
            "refresh_snapshots",
            pages,
            lambda batch_df, _: apply_page_batch(warehouse, batch_df),
        )


def abandon_stalled_fetches(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Abandon the pending fetches that have received no page since ``cutoff``, and return their keys.

    Their pages move to ``archived_pages`` and they are logged as ``abandoned``, so their later pages are ignored.
    The pending pages are removed last, so an interrupted run loses no data and can be retried. Like any other writer,
    this must not run concurrently with the stream.
    """
    pending_table = warehouse.table(PENDING_PAGES)
    log_table = warehouse.table(FETCH_LOG)
    last_received = (
        pending_table.read()
        .groupBy(*FETCH_KEY)
        .agg(expr("max(coalesce(received_at, run_at)) AS heard_at"))
    )
    inactive_keys = last_received.filter(
        col("heard_at") < utc_timestamp_lit(cutoff)
    ).select(*FETCH_KEY)
    stalled_keys, months = materialize_with_months(inactive_keys, "bas_ym")
    if months:
        insert_if_absent(
            warehouse.table(ARCHIVED_PAGES),
            semi_join(pending_table.read(months), stalled_keys, FETCH_KEY),
            months,
        )
        incomplete_entries = semi_join(
            log_table.read(months).filter("status = 'missing_page'"),
            stalled_keys,
            FETCH_KEY,
        )
        replace_by_key(
            log_table,
            incomplete_entries.withColumn("status", lit("abandoned")),
            months=months,
        )
        replace_by_key(
            pending_table,
            pending_table.read(months=()),
            FETCH_KEY,
            stalled_keys,
            months,
        )
    return stalled_keys


def summarize_applied_snapshots(warehouse: Warehouse) -> DataFrame:
    """Return the current fetch, stored row count and measure total of every snapshot, including empty ones."""
    current_fetches = warehouse.read(FETCH_LOG).filter(FetchFilter.CURRENT.value)
    applied_snapshots = current_fetches.select(
        target_table_name(),
        "source_id",
        month_end_key(col("bas_ym")).alias("date_key"),
        "run_at",
    )
    return (
        union_all([applied_snapshots, union_facts(warehouse.read_all(FACT_TABLES))])
        .groupBy("table_name", *SNAPSHOT_KEY)
        .agg(
            F.max("run_at").alias("run_at"),
            count("id").alias("row_count"),
            F.sum("measure").alias("measure_total"),
        )
    )


def stream_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the saved pages through :func:`refresh_snapshots` into an empty warehouse and summarize its snapshots."""
    return summarize_applied_snapshots(
        replay_tables(
            refresh_snapshots, read_tables(spark, data_dir, [FEED_PAGES]), "received_at"
        )
    )


def _reconcile_with_log(fetches: StagedFetches, log_df: DataFrame) -> StagedFetches:
    """Drop fetches that are already finalized, and mark those older than the applied fetch as superseded."""
    unfinalized_pages = anti_join(
        fetches.pages, log_df.filter("status != 'missing_page'"), FETCH_KEY
    )
    reconciled_pages = _mark_superseded(
        unfinalized_pages, log_df.filter(FetchFilter.CURRENT.value)
    )
    # Partition by feed so that the write of each fact table reads only its own feed's pages.
    return StagedFetches.of(
        fetches.feeds,
        fetches.staged,
        reconciled_pages.hint("rebalance", "dataset"),
        ["dataset"],
    )


def _get_changed_log_entries(log_df: DataFrame, fetches: StagedFetches) -> DataFrame:
    """Return the log entries for this batch's fetches and for the logged fetches that they supersede."""
    superseded_df = _mark_superseded(
        log_df.filter(FetchFilter.CURRENT.value), fetches.keys()
    ).filter("status = 'superseded'")
    return superseded_df.unionByName(fetches.verdicts())


def _mark_superseded(df: DataFrame, current_fetches: DataFrame) -> DataFrame:
    with_latest_run = lookup_join(
        df,
        current_fetches.groupBy(*FEED_MONTH_KEY).agg(
            F.max("run_at").alias("rival_run")
        ),
        FEED_MONTH_KEY,
    )
    status = expr("if(status = 'current' AND rival_run > run_at, 'superseded', status)")
    return with_latest_run.withColumn("status", status).drop("rival_run")
