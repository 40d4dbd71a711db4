"""Landing table maintenance: deduplicate pages, archive old superseded fetches and compact small files."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, dayofyear, lit, struct, when

from filingmart.functions.dates import utc_timestamp_lit
from filingmart.functions.numbers import total
from filingmart.model.feeds import FEEDS
from filingmart.model.specs import Feed
from filingmart.model.tables import FEED_MONTH_KEY, FEED_PAGES, FETCH_KEY, PAGE_KEY
from filingmart.operators.joins import semi_join, anti_join, lookup_join, union_all
from filingmart.operators.merge import insert_if_absent
from filingmart.plans.calendar import get_calendar_months
from filingmart.runtime.parallel import ensure_min_partitions
from filingmart.runtime.scratch import materialize
from filingmart.sources.fetches import FetchFilter, read_fetch_statuses
from filingmart.sources.stored import scan_pages
from filingmart.sources.warehouse import Warehouse, collect_storage_months

ARCHIVED_PAGES = replace(FEED_PAGES, name="archived_pages")

_COUNT_COLUMNS = (
    "rows_before",
    "copies_removed",
    "pages_archived",
    "pages_kept",
    "bytes_archived",
    "bytes_kept",
)


def compact_pages(
    warehouse: Warehouse, cutoff: datetime, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Deduplicate ``feed_pages``, compact its appended files, and move superseded fetches to ``archived_pages``.

    A fetch is archived in full if it ran before ``cutoff`` and its feed month has a later accepted fetch, so current
    fetches are unaffected. The archive is published first, so an interrupted run loses no pages. Months that need no
    changes are not rewritten. Replaced files are deleted if this run wrote them; :meth:`Table.unused_folders` lists
    the others.

    Returns, per feed month, the original row count and the pages and payload bytes that were archived and kept.
    """
    landing_table = warehouse.table(FEED_PAGES)
    archive_table = warehouse.table(ARCHIVED_PAGES)
    if landing_table.version.replacements:
        # Compact first: the joins that filter out rows replaced by key would hide each row's source file metadata.
        landing_table = landing_table.compact()
        landing_table.free_own_folders()
    statuses_df = read_fetch_statuses(
        _get_superseding_pages(landing_table.read(), cutoff),
        feeds,
        get_calendar_months(warehouse),
    )
    current_runs_df = statuses_df.filter(FetchFilter.CURRENT.value).selectExpr(
        *FEED_MONTH_KEY, "run_at AS current_run"
    )
    should_archive = (col("run_at") < col("current_run")) & (
        col("run_at") < utc_timestamp_lit(cutoff)
    )
    # Data files are immutable and uniquely named, so file name and row index distinguish duplicates across scans.
    row_position = (
        lit(0)
        if landing_table.is_empty
        else struct("_metadata.file_name", "_metadata.row_index")
    )
    first_position = when(count("*") > 1, F.min(row_position)).alias("first_place")
    page_counts_df = (
        landing_table.read()
        .groupBy(*PAGE_KEY)
        .agg(count("*").alias("rows_before"), first_position)
    )
    flag_columns = {
        "leaves": coalesce(should_archive, lit(False)),
        "is_copied": col("rows_before") > 1,
    }
    inventory_df = materialize(
        lookup_join(page_counts_df, current_runs_df, FEED_MONTH_KEY).withColumns(
            flag_columns
        ),
        list(flag_columns),
    )
    to_archive_df = inventory_df.filter("leaves")

    affected_months = collect_storage_months(
        inventory_df.filter("leaves OR is_copied"), "bas_ym"
    )
    if months := {*affected_months, *landing_table.scattered_months()}:
        # Materialize the key sets separately for accurate size estimates: while they are small, no payload is shuffled.
        archive_keys_df = materialize(to_archive_df.select(*FETCH_KEY).distinct())
        duplicates_df = materialize(
            inventory_df.filter("is_copied").select(*PAGE_KEY, "first_place")
        )
        pages_df = landing_table.read(months).withColumn("place", row_position)
        archive_table = insert_if_absent(
            archive_table,
            _deduplicate_pages(
                semi_join(pages_df, archive_keys_df, FETCH_KEY), duplicates_df
            ),
            months,
        )
        landing_table = landing_table.replace(
            _deduplicate_pages(
                anti_join(pages_df, archive_keys_df, FETCH_KEY), duplicates_df
            ),
            months,
        )
        landing_table.free_own_folders()

    def select_page_metrics(df: DataFrame, suffix: str) -> DataFrame:
        return df.selectExpr(
            *PAGE_KEY,
            f"1 AS pages_{suffix}",
            f"octet_length(payload) AS bytes_{suffix}",
        )

    # Use an inner join: Spark would push a semi join below the projection and shuffle payloads instead of their lengths.
    metric_dfs = [
        inventory_df.selectExpr(
            *FEED_MONTH_KEY, "rows_before", "rows_before - 1 AS copies_removed"
        ),
        lookup_join(
            select_page_metrics(archive_table.read(affected_months), "archived"),
            to_archive_df.select(*PAGE_KEY),
            PAGE_KEY,
            "inner",
        ),
        select_page_metrics(landing_table.read(), "kept"),
    ]
    return (
        union_all(metric_dfs)
        .groupBy(*FEED_MONTH_KEY)
        .agg(*(total(name).alias(name) for name in _COUNT_COLUMNS))
    )


def compact_landed_pages(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 7, 1),
    num_appends: int = 3,
) -> DataFrame:
    """Append the saved pages to a new warehouse in several batches, split by arrival day, then compact them."""
    warehouse = Warehouse.fresh(spark)
    pages_df = scan_pages(spark, data_dir)
    for batch_index in range(num_appends):
        warehouse.table(FEED_PAGES).append(
            pages_df.filter(dayofyear("received_at") % num_appends == batch_index)
        )
    return compact_pages(warehouse, cutoff)


def _get_superseding_pages(pages_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the pages of fetches that follow a fetch from before ``cutoff``. Only these can trigger archiving."""
    run_bounds_df = pages_df.groupBy(*FEED_MONTH_KEY).agg(
        F.min("run_at").alias("first_run"), F.max("run_at").alias("last_run")
    )
    refetched_df = run_bounds_df.filter(
        (col("first_run") < col("last_run"))
        & (col("first_run") < utc_timestamp_lit(cutoff))
    )
    joined_df = lookup_join(
        ensure_min_partitions(pages_df),
        materialize(refetched_df.drop("last_run")),
        FEED_MONTH_KEY,
        "inner",
    )
    return joined_df.filter("run_at > first_run").drop("first_run")


def _deduplicate_pages(pages_df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Keep one row per page without aggregating payloads. Pages in ``duplicates_df`` keep the row at ``first_place``."""
    joined_df = lookup_join(pages_df, duplicates_df, PAGE_KEY)
    return joined_df.filter("first_place IS NULL OR place = first_place").drop(
        "place", "first_place"
    )
