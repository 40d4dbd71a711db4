"""Streaming jobs for response pages: exactly-once ingestion and fetch progress tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, octet_length

from filingmart.functions.dates import truncate_to_hour
from filingmart.functions.numbers import total
from filingmart.model.feeds import FEEDS
from filingmart.model.specs import ColumnSpec, TableSpec
from filingmart.model.tables import FEED_PAGES, FETCH_COLUMNS, FETCH_KEY, PAGE_KEY
from filingmart.operators.joins import semi_join
from filingmart.operators.merge import insert_if_absent, replace_by_key
from filingmart.runtime.parallel import ensure_min_partitions
from filingmart.sources.pages import summarize_pages, trace_pagination
from filingmart.sources.stored import read_tables
from filingmart.sources.warehouse import Warehouse, materialize_with_months
from filingmart.streaming.runner import (
    read_inbox_stream,
    process_available_batches,
    replay_tables,
)

PAGE_SUMMARIES = TableSpec("page_outlines", key=PAGE_KEY, month_column="bas_ym")

FETCH_PROGRESS = TableSpec(
    "fetch_progress",
    columns=(
        *FETCH_COLUMNS,
        ColumnSpec("last_page_no", "int"),
        ColumnSpec("state", "string"),
        ColumnSpec("items_so_far", "bigint"),
        ColumnSpec("settled_at", "timestamp_ntz"),
    ),
    key=FETCH_KEY,
    month_column="bas_ym",
)


def land_pages(warehouse: Warehouse, inbox: str) -> None:
    """Append each page to ``feed_pages`` exactly once, no matter how late its duplicates arrive.

    Each batch is deduplicated against the keys already stored for its months, so there is no streaming state to grow
    or expire.
    """

    def insert_batch(batch_df: DataFrame, _: int) -> None:
        insert_if_absent(
            warehouse.table(FEED_PAGES), batch_df.dropDuplicates(list(PAGE_KEY))
        )

    process_available_batches(
        warehouse,
        "land_pages",
        read_inbox_stream(warehouse.spark, inbox, FEED_PAGES),
        insert_batch,
    )


def track_fetches(warehouse: Warehouse, inbox: str) -> None:
    """Update ``fetch_progress`` with the state of each fetch: complete, broken, or waiting for a specific page.

    Each page is parsed once into a narrow summary row in ``page_outlines``. Progress is recomputed only for fetches
    that received a page in the batch.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_df, months = materialize_with_months(
            summarize_pages(ensure_min_partitions(batch_df), FEEDS), "bas_ym"
        )
        summaries_df = insert_if_absent(
            warehouse.table(PAGE_SUMMARIES), new_df, months
        ).read(months)
        affected_keys_df = new_df.select(*FETCH_KEY).distinct()
        progress_df = (
            trace_pagination(
                semi_join(summaries_df, affected_keys_df, FETCH_KEY),
                sized_by=summaries_df,
            )
            .groupBy(*FETCH_KEY, "last_page_no", "state")
            .agg(
                total(expr("if(needed, item_count, NULL)")).alias("items_so_far"),
                expr(
                    "max(if(needed AND state != 'waiting', received_at, NULL)) AS settled_at"
                ),
            )
        )
        replace_by_key(
            warehouse.table(FETCH_PROGRESS),
            progress_df,
            replaced=affected_keys_df,
            months=months,
        )

    process_available_batches(
        warehouse,
        "track_fetches",
        read_inbox_stream(warehouse.spark, inbox, FEED_PAGES),
        process_batch,
    )


def aggregate_hourly_traffic(pages_df: DataFrame) -> DataFrame:
    """Aggregate page count, timeout count and payload bytes per feed and clock hour."""
    return pages_df.groupBy(
        "dataset", truncate_to_hour(col("received_at")).alias("hour_start")
    ).agg(
        count("*").alias("page_count"),
        expr("count_if(payload IS NULL) AS timeout_count"),
        total(octet_length("payload")).alias("payload_bytes"),
    )


def stream_page_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the saved pages through :func:`land_pages` and return hourly traffic from the landing table."""
    warehouse = replay_tables(
        land_pages, read_tables(spark, data_dir, [FEED_PAGES]), "received_at"
    )
    return aggregate_hourly_traffic(warehouse.read(FEED_PAGES))


def stream_fetch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the saved pages through :func:`track_fetches` and return the final state of every fetch."""
    return replay_tables(
        track_fetches, read_tables(spark, data_dir, [FEED_PAGES]), "received_at"
    ).read(FETCH_PROGRESS)
