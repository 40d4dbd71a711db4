"""Motor insurance reports on premiums, loss ratios and accident victims."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, substring_index, when

from filingmart.functions.dates import filter_to_calendar, month_index
from filingmart.functions.numbers import safe_ratio, total
from filingmart.model.feeds import AUTO_CONTRACT, AUTO_LOSS, AUTO_VICTIM
from filingmart.model.tables import DEATH, INJURY
from filingmart.operators.joins import union_all
from filingmart.sources.stored import FactFrames, read_table, read_tables
from filingmart.sources.warehouse import Table, Warehouse

MOTOR_FACT_TABLES = (AUTO_CONTRACT.table, AUTO_LOSS.table)
MOTOR_MART = "mart_auto_monthly"
SEGMENT_COLUMNS = ("ins_type", "coverage", "car_type")

_EXPOSURE_COLUMNS = ("join_cnt", "elapsed_premium")
_LOSS_MEASURE_COLUMNS = ("loss_amount", "injury_cnt", "death_cnt")


def aggregate_motor_totals(facts: FactFrames, keys: Sequence[str]) -> DataFrame:
    """Union the contract and loss tables, then sum their measures and count each table's rows by month and ``keys``."""
    combined_df = union_all(
        [
            facts[AUTO_CONTRACT.table].selectExpr(
                "date_key", *keys, *_EXPOSURE_COLUMNS, "true AS is_contract"
            ),
            facts[AUTO_LOSS.table].selectExpr(
                "date_key", *keys, *_LOSS_MEASURE_COLUMNS, "false AS is_contract"
            ),
        ]
    )
    sum_aggs = (
        total(name).alias(name) for name in (*_EXPOSURE_COLUMNS, *_LOSS_MEASURE_COLUMNS)
    )
    count_aggs = expr("count_if(is_contract) AS contract_rows"), expr(
        "count_if(NOT is_contract) AS loss_rows"
    )
    return (
        filter_to_calendar(combined_df).groupBy("ym", *keys).agg(*sum_aggs, *count_aggs)
    )


def rebuild_motor_mart(warehouse: Warehouse, facts: FactFrames) -> Table:
    """Overwrite ``mart_auto_monthly``: vehicles, premium, losses and loss ratio by month, vehicle use and coverage."""
    totals_df = aggregate_motor_totals(facts, ["ins_type", "coverage"]).drop(
        "contract_rows", "loss_rows"
    )
    return warehouse.table(MOTOR_MART).replace(
        totals_df.withColumn("loss_ratio", safe_ratio("loss_amount", "elapsed_premium"))
    )


def auto_monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the motor mart from the stored fact tables in a new warehouse and read it back."""
    return rebuild_motor_mart(
        Warehouse.fresh(spark), read_tables(spark, data_dir, MOTOR_FACT_TABLES)
    ).read()


def auto_trailing_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's trailing 12-month loss ratio. Missing months do not extend the window."""
    trailing_window = (
        Window.partitionBy(*SEGMENT_COLUMNS).orderBy("month").rangeBetween(-11, 0)
    )
    return (
        aggregate_motor_totals(
            read_tables(spark, data_dir, MOTOR_FACT_TABLES), SEGMENT_COLUMNS
        )
        .dropna(subset=list(SEGMENT_COLUMNS))
        .withColumn("month", month_index(col("ym")))
        .select(
            *SEGMENT_COLUMNS,
            "ym",
            F.sum("elapsed_premium").over(trailing_window).alias("premium_12m"),
            F.sum("loss_amount").over(trailing_window).alias("loss_12m"),
            count("*").over(trailing_window).cast("int").alias("months_present"),
        )
        .withColumn("loss_ratio_12m", safe_ratio("loss_12m", "premium_12m"))
    )


def auto_premium_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of yearly vehicle counts and premium by vehicle use, sex, age group and origin.

    ``grouping_level`` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1, in that order). Rows are
    pre-aggregated to the finest grain, so the cube's 16x row expansion applies only to those aggregates.
    """
    dimensions = ("ins_type", "sex", "age_group", "origin")
    sum_aggs = [total(name).alias(name) for name in _EXPOSURE_COLUMNS]
    grouping_sets = [
        ("year", *subset)
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    preaggregated_df = (
        filter_to_calendar(read_table(spark, data_dir, AUTO_CONTRACT.table))
        .groupBy("year", *dimensions)
        .agg(*sum_aggs)
    )
    cube_df = preaggregated_df.groupingSets(grouping_sets, "year", *dimensions).agg(
        expr("int(grouping_id()) AS grouping_level"), *sum_aggs
    )
    premium_per_vehicle = safe_ratio("elapsed_premium", "join_cnt").alias(
        "premium_per_vehicle"
    )
    return cube_df.select(
        "year", "grouping_level", *dimensions, *_EXPOSURE_COLUMNS, premium_per_vehicle
    )


def victim_severity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deaths, injuries and disabilities by quarter and injury grade, with each grade's share of the quarter."""
    quarter_key = ["year", "quarter"]
    victims_df = filter_to_calendar(read_table(spark, data_dir, AUTO_VICTIM.table))
    persons = col("person_cnt")
    outcome = col("death_injury_type")
    grade_totals_df = victims_df.groupBy(
        *quarter_key, substring_index("injury_level", "-", 1).alias("grade")
    ).agg(
        total(persons).alias("persons"),
        total(when(outcome == DEATH, persons)).alias("deaths"),
        total(when(outcome == INJURY, persons)).alias("injured"),
        total(when(col("is_disabled") == "Y", persons)).alias("disabled"),
    )
    # Small enough to broadcast: one row per calendar quarter.
    quarterly_totals_df = broadcast(
        victims_df.groupBy(*quarter_key).agg(total(persons).alias("everyone"))
    )
    return (
        grade_totals_df.join(quarterly_totals_df, quarter_key)
        .withColumn("share", safe_ratio("persons", "everyone"))
        .drop("everyone")
    )
