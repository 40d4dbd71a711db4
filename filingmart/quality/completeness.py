"""Completeness, timeliness and date key integrity checks for the fact tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    lead,
    when,
    year,
)

from filingmart.functions.dates import (
    REPORTING_LAG_MONTHS,
    filter_to_calendar,
    month_index,
    month_from_index,
    seoul_month_index,
    parse_date_key,
)
from filingmart.model.tables import COMPANY_FACT_TABLES
from filingmart.operators.joins import union_all
from filingmart.operators.rules import flag_dangling_keys
from filingmart.plans.calendar import generate_calendar
from filingmart.plans.counts import union_facts
from filingmart.sources.stored import read_tables


def check_date_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date keys that are missing from the calendar and would violate a foreign key. Nulls are allowed."""
    calendar_df = broadcast(generate_calendar(spark))
    unmatched_df = flag_dangling_keys(
        union_facts(read_tables(spark, data_dir)), calendar_df, "date_key"
    ).filter("dangling")
    reason = when(
        year(parse_date_key(col("date_key"))) >= 1900, "out_of_range"
    ).otherwise("not_a_date")
    return unmatched_df.groupBy("table_name", "date_key").agg(
        reason.alias("reason"),
        count("*").alias("row_count"),
        count_distinct("source_id").alias("source_count"),
        F.min("id").alias("first_id"),
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing months between consecutive filings, per table and insurer."""
    filings_df = union_all(
        df.selectExpr(f"'{spec.name}' AS table_name", "company_name", "date_key")
        for spec, df in read_tables(spark, data_dir, COMPANY_FACT_TABLES).items()
    )
    partition_key = ("table_name", "company_name")
    filed_months_df = (
        filter_to_calendar(filings_df)
        .filter("company_name IS NOT NULL")
        .select(*partition_key, "ym")
        .distinct()
    )
    filed_month = col("filed")
    next_filed_month = col("next_filed")
    return (
        filed_months_df.withColumn("filed", month_index(col("ym")))
        .withColumn(
            "next_filed",
            lead(filed_month).over(
                Window.partitionBy(*partition_key).orderBy(filed_month)
            ),
        )
        .filter(next_filed_month - filed_month > 1)
        .select(
            *partition_key,
            month_from_index(filed_month + 1).alias("first_missing_ym"),
            month_from_index(next_filed_month - 1).alias("last_missing_ym"),
            (next_filed_month - filed_month - 1).alias("missing_months"),
        )
    )


def snapshot_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag late loads and row counts below half of the previous month's, per table, source and month."""
    snapshots_df = (
        filter_to_calendar(union_facts(read_tables(spark, data_dir)))
        .groupBy("table_name", "source_id", "ym")
        .agg(
            count("*").alias("row_count"), F.min("created_at").alias("first_loaded_at")
        )
    )
    snapshot_month = month_index(col("ym"))
    previous_month_window = (
        Window.partitionBy("table_name", "source_id")
        .orderBy(snapshot_month)
        .rangeBetween(-1, -1)
    )
    return snapshots_df.withColumns(
        {
            "previous_rows": F.max("row_count").over(previous_month_window),
            "lag_months": seoul_month_index(col("first_loaded_at")) - snapshot_month,
        }
    ).selectExpr(
        "table_name",
        "source_id",
        "ym",
        "row_count",
        "previous_rows",
        "coalesce(row_count * 2 < previous_rows, false) AS shrunk",
        "first_loaded_at",
        "lag_months",
        f"lag_months > {REPORTING_LAG_MONTHS} AS late",
    )
