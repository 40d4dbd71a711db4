"""Data quality reports on the raw feeds and how they are parsed during loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    from_json,
    to_json,
    transform_values,
    when,
)

from filingmart.functions.dates import (
    is_valid_month,
    month_end_key,
    month_index,
    resolve_month,
)
from filingmart.functions.json_text import json_type
from filingmart.functions.text import decode
from filingmart.model.feeds import FEEDS
from filingmart.model.specs import CleaningRule
from filingmart.model.tables import FEED_PAGES, FETCH_KEY
from filingmart.operators.joins import union_all
from filingmart.runtime.parallel import tune_for_key_count, tune_for_narrow_rows
from filingmart.runtime.scratch import materialize
from filingmart.sources.fetches import (
    FetchFilter,
    read_fetches,
    read_raw_fetches,
    read_fetch_statuses,
)
from filingmart.sources.items import field_name_for_slot, get_used_slots
from filingmart.sources.pages import VARIANT_ITEM_TYPE
from filingmart.sources.stored import read_pages, read_table


def fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of each saved fetch: loadable, rejected (with the reason) or superseded by a later fetch."""
    unknown_feed_fetches = (
        read_table(spark, data_dir, FEED_PAGES)
        .filter(~col("dataset").isin([feed.name for feed in FEEDS]))
        .groupBy(*FETCH_KEY)
        .agg(
            expr("'unknown_feed' AS status"),
            expr("count(DISTINCT page_no) AS pages_saved"),
            expr("count(*) - count(DISTINCT page_no) AS page_copies"),
        )
    )
    return union_all(
        [read_fetch_statuses(read_pages(spark, data_dir), FEEDS), unknown_feed_fetches]
    )


def reporting_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fetch as scheduled, backfill, early or invalid by comparing its month to the one due at run time."""
    requested_month = col("bas_ym")
    months_behind = when(
        is_valid_month(requested_month),
        month_index(col("default_ym")) - month_index(requested_month),
    )
    run_kind = """CASE
        WHEN months_behind = 0 THEN 'scheduled'
        WHEN months_behind > 0 THEN 'backfill'
        WHEN months_behind < 0 THEN 'early'
        ELSE 'invalid'
    END"""
    return (
        read_table(spark, data_dir, FEED_PAGES)
        .select(*FETCH_KEY)
        .distinct()
        .withColumns(
            {
                "default_ym": resolve_month(col("run_at")),
                "date_key": month_end_key(requested_month),
            }
        )
        .withColumn("months_behind", months_behind)
        .withColumn("run_kind", expr(run_kind))
    )


def number_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, invalid and zero counts, range and total per feed, month and numeric field of complete fetches.

    The fact tables store a missing number as 0, so only this report can distinguish missing values from zeros.
    """
    items = read_fetches(read_pages(spark, data_dir), FEEDS).items(FetchFilter.COMPLETE)
    stats_sql = ", ".join(
        f"""struct(
            '{slot}' AS slot,
            count(*) AS item_count,
            count(*) - count({slot}) - count(faults['{slot}']) AS missing_count,
            count(faults['{slot}']) AS bad_count,
            count_if({slot} = 0) AS zero_count,
            CAST(min({slot}) AS decimal(38,4)) AS min_value,
            CAST(max({slot}) AS decimal(38,4)) AS max_value,
            sum(CAST({slot} AS decimal(28,4))) AS total_value
        )"""
        for slot, cleaning_rule in get_used_slots(FEEDS).items()
        if cleaning_rule in (CleaningRule.INTEGER, CleaningRule.DECIMAL)
    )
    slot_stats = items.groupBy("dataset", "bas_ym").agg(
        expr(f"inline(array({stats_sql}))")
    )
    return (
        slot_stats.withColumn("slot", field_name_for_slot(FEEDS, col("slot")))
        .withColumnRenamed("slot", "field")
        .filter("field IS NOT NULL")
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types in each feed's complete fetches to detect added, renamed and removed fields.

    A mapped field missing from an item has the type ``absent``. Items are first counted by schema (``shape``), so only
    the distinct schemas are exploded into fields. There are usually few, but optional fields or varying key order can
    give every item its own schema, so tasks are sized by the item count.
    """

    def add_shape_column(items: DataFrame) -> DataFrame:
        return items.withColumn(
            "shape",
            to_json(transform_values("item", lambda _, value: json_type(value))),
        )

    with tune_for_narrow_rows(spark):
        fetches = read_raw_fetches(
            read_pages(spark, data_dir), FEEDS, add_shape_column, VARIANT_ITEM_TYPE
        )
        with tune_for_key_count(spark, fetches.item_count):
            return materialize(_count_fields(fetches.items(FetchFilter.COMPLETE)))


def _count_fields(items: DataFrame) -> DataFrame:
    mapped_fields = {
        feed.name: sorted({column.field for column in feed.mapped}) for feed in FEEDS
    }
    absent_fields_sql = "transform(array_except(mapped, map_keys(types)), field -> struct(field AS key, 'absent' AS value))"
    return (
        items.groupBy("dataset", "source_id", "shape")
        .agg(
            count("*").alias("items"),
            F.min("run_at").alias("first"),
            F.max("run_at").alias("last"),
        )
        .withColumn("types", from_json("shape", "map<string,string>"))
        .withColumn("mapped", decode(col("dataset"), mapped_fields, "array<string>"))
        .selectExpr(
            "*",
            f"inline(concat(map_entries(types), {absent_fields_sql})) AS (field, json_type)",
        )
        .groupBy(
            "dataset",
            "field",
            "json_type",
            expr("array_contains(mapped, field) AS is_mapped"),
        )
        .agg(
            F.sum("items").alias("item_count"),
            count_distinct("source_id").alias("source_count"),
            F.min("first").alias("first_run_at"),
            F.max("last").alias("last_run_at"),
        )
    )
