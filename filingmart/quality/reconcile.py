"""Reconciliation of fetches against the warehouse and against each other, before or after a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from filingmart.model.feeds import FEEDS
from filingmart.model.specs import Feed
from filingmart.model.tables import FEED_MONTH_KEY, FETCH_KEY, SNAPSHOT_KEY
from filingmart.operators.joins import lookup_join, union_all
from filingmart.operators.rules import (
    alias_key_columns,
    has_required_null,
    find_duplicate_candidates,
    find_duplicate_keys,
)
from filingmart.plans.counts import target_table_name
from filingmart.runtime.scratch import materialize
from filingmart.sources.fetches import (
    StagedFetches,
    FetchFilter,
    read_fetches,
    read_fetch_statuses,
)
from filingmart.sources.stored import FactFrames, read_pages, read_tables


def reconcile_snapshots(facts: FactFrames, fetches: StagedFetches) -> DataFrame:
    """Compare each current fetch with its stored snapshot row by row, counting duplicates.

    ``missing_rows`` were fetched but are not stored, and ``surplus_rows`` are stored but were not fetched. The
    ``verdict`` is ``in_step``, ``not_loaded`` or ``differs``.
    """
    join_key = ("table_name", *SNAPSHOT_KEY)
    expected_snapshots = fetches.keys().select(
        target_table_name(), *SNAPSHOT_KEY, "run_at"
    )

    def select_for_comparison(feed: Feed, df: DataFrame, is_fetched: bool) -> DataFrame:
        value_exprs = alias_key_columns(df, [column.name for column in feed.columns])
        label_exprs = (
            f"'{feed.table.name}' AS table_name",
            f"{is_fetched} AS is_fetched",
        )
        return df.selectExpr(*label_exprs, *SNAPSHOT_KEY, *value_exprs)

    stored = union_all(
        select_for_comparison(feed, facts[feed.table], is_fetched=False)
        for feed in fetches.feeds
    )
    fetched = union_all(
        select_for_comparison(feed, fetches.rows(feed), is_fetched=True)
        for feed in fetches.feeds
    )
    counts = (
        union_all(
            [lookup_join(stored, expected_snapshots, join_key, "left_semi"), fetched]
        )
        .groupBy(fetched.drop("is_fetched").columns)
        .agg(
            expr("count_if(is_fetched) AS fetched"),
            expr("count_if(NOT is_fetched) AS stored"),
        )
        .groupBy(*join_key)
        .agg(
            expr("sum(fetched) AS fetched_rows"),
            expr("sum(stored) AS stored_rows"),
            expr("sum(greatest(fetched - stored, 0)) AS missing_rows"),
            expr("sum(greatest(stored - fetched, 0)) AS surplus_rows"),
        )
    )
    status_sql = """CASE
        WHEN missing_rows + surplus_rows = 0 THEN 'in_step' WHEN stored_rows = 0 THEN 'not_loaded' ELSE 'differs'
    END"""
    return (
        lookup_join(expected_snapshots, counts, join_key)
        .fillna(0)
        .withColumn("verdict", expr(status_sql))
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for every snapshot with a current fetch, whether the stored facts exactly match the fetched items."""
    return reconcile_snapshots(
        read_tables(spark, data_dir), read_fetches(read_pages(spark, data_dir), FEEDS)
    )


def predict_quality_failures(fetches: StagedFetches) -> DataFrame:
    """Return the current fetches that would load successfully but fail the quality gate, with violation counts.

    ``duplicate_groups`` counts a fetch's business keys that would be duplicated in its target table. A duplicate
    ``across_pages`` suggests that pagination shifted during the fetch, which refetching fixes. A duplicate
    ``across_sources`` is also filed by another source, and is counted for each of those sources.
    """

    def select_business_keys(feed: Feed) -> DataFrame:
        df = fetches.rows(feed).withColumn(
            "lacking", has_required_null(feed.table.rule)
        )
        return df.selectExpr(
            *FETCH_KEY, "page_no", "lacking", *alias_key_columns(df, feed.key)
        )

    keys_df = union_all(map(select_business_keys, fetches.feeds))
    key_columns = keys_df.drop("source_id", "run_at", "page_no", "lacking").columns
    fetch_key_counts = materialize(
        keys_df.groupBy(*key_columns, "source_id", "run_at").agg(
            expr("count(*) AS items"),
            expr("count_if(lacking) AS lacking"),
            expr("min(page_no) < max(page_no) AS straddles"),
        )
    )
    cross_source_keys = materialize(
        find_duplicate_keys(
            find_duplicate_candidates(fetch_key_counts, key_columns), key_columns
        )
    )
    return (
        lookup_join(
            fetch_key_counts,
            cross_source_keys.withColumnRenamed("row_count", "sources"),
            key_columns,
        )
        .groupBy(*FETCH_KEY)
        .agg(
            expr("sum(items) AS item_count"),
            expr("sum(lacking) AS null_rows"),
            expr("count_if(items > 1 OR sources > 1) AS duplicate_groups"),
            expr("count_if(straddles) AS across_pages"),
            expr("count(sources) AS across_sources"),
        )
        .filter("null_rows + duplicate_groups > 0")
    )


def preload_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`predict_quality_failures` on the saved pages. Empty if and only if a fresh load would pass the gate."""
    return predict_quality_failures(read_fetches(read_pages(spark, data_dir), FEEDS))


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reliability per source and feed: fetch counts by outcome and months without a usable fetch."""
    failure_reasons = ("bad_month", "missing_page", "broken_page", "bad_value")
    return (
        read_fetch_statuses(read_pages(spark, data_dir), FEEDS)
        .groupBy(*FEED_MONTH_KEY)
        .agg(
            expr("count(*) AS fetch_count"),
            *(
                expr(f"count_if(status = '{reason}') AS {reason}")
                for reason in failure_reasons
            ),
            expr(f"max(if({FetchFilter.CURRENT.value}, run_at, NULL)) AS accepted_at"),
        )
        .groupBy("source_id", "dataset")
        .agg(
            *(F.sum(name).alias(name) for name in ("fetch_count", *failure_reasons)),
            expr("count(accepted_at) AS months_loaded"),
            expr("count_if(accepted_at IS NULL AND bad_month = 0) AS months_lacking"),
            expr("max(accepted_at) AS last_accepted_at"),
        )
    )
