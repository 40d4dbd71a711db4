"""Insurer trend and market comparison reports.

All windows run over data already aggregated to one row per company and month, so the calendar bounds their size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    max_by,
    row_number,
    when,
)

from filingmart.functions.dates import filter_to_calendar, month_index
from filingmart.functions.numbers import safe_ratio, total, widen_integer
from filingmart.model.feeds import LIFE_BUSINESS
from filingmart.model.tables import AGENT, STAFF_SUBTOTAL, TOTAL_ASSETS
from filingmart.operators.joins import union_all
from filingmart.sources.stored import read_sectors, read_table

COMPANY_KEY = ("sector", "company_name")


def filter_valid_company_months(df: DataFrame) -> DataFrame:
    """Keep rows with a valid calendar month and a non-null company name."""
    return filter_to_calendar(df).filter("company_name IS NOT NULL")


def get_monthly_assets(finance_df: DataFrame) -> DataFrame:
    """Return ``total_asset`` per company and filed month, taking the maximum if several values were filed."""
    totals_df = filter_valid_company_months(finance_df).filter(
        (col("account_name") == TOTAL_ASSETS) & col("amount").isNotNull()
    )
    return totals_df.groupBy(*COMPANY_KEY, "ym").agg(
        F.max("amount").alias("total_asset")
    )


def company_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each insurer's month-over-month and year-over-year asset growth and running peak. Gaps are not filled."""
    company_window = Window.partitionBy(*COMPANY_KEY).orderBy("month")

    def growth_rate(lag_months: int) -> Column:
        return (
            safe_ratio(
                "total_asset",
                F.max("total_asset").over(
                    company_window.rangeBetween(-lag_months, -lag_months)
                ),
            )
            - 1
        )

    assets_df = get_monthly_assets(read_sectors(spark, data_dir, "finance"))
    return assets_df.withColumn("month", month_index(col("ym"))).select(
        *assets_df.columns,
        growth_rate(1).alias("month_growth"),
        growth_rate(12).alias("year_growth"),
        F.max("total_asset").over(company_window).alias("peak_asset"),
    )


def company_quarterly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly metrics per insurer and quarter: closing headcount and assets, and total new contracts."""
    filing_key = (*COMPANY_KEY, "date_key")
    metrics_df = union_all(
        [
            read_sectors(spark, data_dir, "general").selectExpr(
                *filing_key, "employee_cnt"
            ),
            read_sectors(spark, data_dir, "finance").selectExpr(
                *filing_key,
                f"if(account_name = '{TOTAL_ASSETS}', amount, NULL) AS assets",
            ),
            read_table(spark, data_dir, LIFE_BUSINESS.table).selectExpr(
                "'life' AS sector", "company_name", "date_key", "quarter_cnt"
            ),
        ]
    )
    monthly_df = (
        filter_valid_company_months(metrics_df)
        .groupBy(*COMPANY_KEY, "year", "quarter", month_index(col("ym")).alias("month"))
        .agg(
            F.sum("employee_cnt").alias("headcount"),
            F.max("assets").alias("assets"),
            F.sum("quarter_cnt").alias("contracts"),
        )
    )
    return monthly_df.groupBy(*COMPANY_KEY, "year", "quarter").agg(
        expr("int(count(*)) AS months_filed"),
        expr("avg(headcount) AS average_headcount"),
        expr(
            "max_by(headcount, if(headcount IS NOT NULL, month, NULL)) AS closing_headcount"
        ),
        expr("max_by(assets, if(assets IS NOT NULL, month, NULL)) AS closing_asset"),
        expr("sum(contracts) AS new_contract_cnt"),
    )


def market_concentration(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the top insurers by total assets per sector and month, with market shares and the Herfindahl index.

    Each task emits only its local top N rows, so no task has to hold an entire market.
    """
    market_key = ["sector", "ym"]
    assets_df = get_monthly_assets(
        read_sectors(spark, data_dir, "finance").filter("amount > 0")
    )
    # Small enough to broadcast: one row per sector and calendar month.
    market_totals_df = assets_df.groupBy(*market_key).agg(
        F.sum(widen_integer("total_asset")).cast("double").alias("market_assets"),
        F.sum(F.pow("total_asset", 2)).alias("squared_assets"),
        count("*").alias("company_count"),
    )
    rank_window = Window.partitionBy(*market_key).orderBy(
        desc("total_asset"), "company_name"
    )
    return (
        assets_df.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .withColumn(
            "leading_assets",
            F.sum(widen_integer("total_asset")).over(rank_window).cast("double"),
        )
        .join(broadcast(market_totals_df), market_key)
        .selectExpr(
            *market_key,
            "position",
            "company_name",
            "total_asset",
            "total_asset / market_assets AS share",
            "leading_assets / market_assets AS cumulative_share",
            "company_count",
            "least(squared_assets / pow(market_assets, 2), 1d) AS hhi",
        )
    )


def workforce_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount and agent count per filing and reconcile the headcount against the filed subtotal.

    Unlike the mart, this report excludes the subtotal row from the headcount.
    """
    filing_key = ("sector", "date_key", "company_name")
    staff_df = (
        read_sectors(spark, data_dir, "general")
        .dropna(subset=[*filing_key, "employee_type"])
        .groupBy(*filing_key, "employee_type")
        .agg(max_by("employee_cnt", "id").alias("persons"))
    )
    employee_type = col("employee_type")
    persons = col("persons")
    headcount_df = staff_df.groupBy(*filing_key).agg(
        total(when(employee_type != STAFF_SUBTOTAL, persons)).alias("headcount"),
        total(when(employee_type.contains(AGENT), persons)).alias("agent_cnt"),
        F.max(when(employee_type == STAFF_SUBTOTAL, persons)).alias("filed_total"),
    )
    return headcount_df.select(
        *filing_key,
        "headcount",
        "agent_cnt",
        safe_ratio("agent_cnt", "headcount").alias("agent_share"),
        "filed_total",
        expr("filed_total - headcount AS difference"),
    )
