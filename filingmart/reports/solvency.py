"""Solvency ratio reports. Life insurers file ratios as numbers and non-life insurers as text; some file only quarterly."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lead, max_by

from filingmart.functions.dates import month_index
from filingmart.functions.numbers import parse_percentage, safe_ratio
from filingmart.operators.temporal import join_as_of_month
from filingmart.reports.companies import COMPANY_KEY, filter_valid_company_months
from filingmart.sources.stored import read_sectors

AVAILABLE_CAPITAL_CODE = "K1"
REQUIRED_CAPITAL_CODE = "K2"
SOLVENCY_CODE = "K3"
MIN_SOLVENCY_RATIO = 150


def pivot_latest_kpis(kpis_df: DataFrame, **codes: str) -> DataFrame:
    """Pivot the KPI ``codes`` into columns per company and month, using the most recently loaded numeric value."""
    numeric_value = coalesce(
        col("kpi_amount").cast("double"), parse_percentage("kpi_value")
    )
    return (
        filter_valid_company_months(
            kpis_df.filter(col("kpi_code").isin(*codes.values()))
        )
        .withColumn("value", numeric_value)
        .filter("value IS NOT NULL")
        .groupBy(*COMPANY_KEY, "ym")
        .agg(
            *(
                expr(f"max_by(value, if(kpi_code = '{code}', id, NULL)) AS {name}")
                for name, code in codes.items()
            )
        )
    )


def get_solvency_ratios(kpis_df: DataFrame) -> DataFrame:
    """Return ``solvency_ratio`` per company for each month in which one was filed."""
    return pivot_latest_kpis(kpis_df, solvency_ratio=SOLVENCY_CODE)


def solvency_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filed solvency ratios that do not match the ratio computed from the filed capital.

    The tolerance is one percentage point because life insurers file whole numbers.
    """
    kpis_df = pivot_latest_kpis(
        read_sectors(spark, data_dir, "kpi"),
        available_capital=AVAILABLE_CAPITAL_CODE,
        required_capital=REQUIRED_CAPITAL_CODE,
        solvency_ratio=SOLVENCY_CODE,
    )
    expected_ratio = safe_ratio(col("available_capital") * 100, "required_capital")
    return kpis_df.withColumn("expected_ratio", expected_ratio).filter(
        "abs(solvency_ratio - expected_ratio) > 1"
    )


def solvency_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest solvency ratio and its age as of each month in which an insurer filed a balance sheet."""
    filing_months_df = (
        filter_valid_company_months(read_sectors(spark, data_dir, "finance"))
        .select(*COMPANY_KEY, "ym")
        .distinct()
    )
    as_of_df = join_as_of_month(
        filing_months_df,
        get_solvency_ratios(read_sectors(spark, data_dir, "kpi")),
        COMPANY_KEY,
        ["solvency_ratio"],
    )
    return as_of_df.withColumn(
        "age_months", month_index(col("ym")) - month_index(col("reading_ym"))
    )


def solvency_breach_spells(
    spark: SparkSession, data_dir: str, threshold: float = MIN_SOLVENCY_RATIO
) -> DataFrame:
    """Find runs of consecutive ratios below ``threshold`` and their recovery month. Missing months do not end a run."""
    company_window = Window.partitionBy(*COMPANY_KEY).orderBy("ym")
    meets_threshold = col("solvency_ratio") >= threshold
    return (
        get_solvency_ratios(read_sectors(spark, data_dir, "kpi"))
        .withColumns(
            {
                "spell": count_if(meets_threshold).over(company_window),
                "next_ym": lead("ym").over(company_window),
            }
        )
        .filter(~meets_threshold)
        .groupBy(*COMPANY_KEY, "spell")
        .agg(
            F.min("ym").alias("first_ym"),
            F.max("ym").alias("last_ym"),
            count("*").alias("reading_count"),
            F.min("solvency_ratio").alias("lowest_ratio"),
            max_by("next_ym", "ym").alias("recovered_ym"),
        )
        .drop("spell")
    )
