"""Anomaly detection that ranks company-months by how unusual their filings are.

Insurers differ in size by orders of magnitude but change slowly. Each metric is therefore compared, on a log scale,
with the company's own median, and scaled by the typical within-company deviation in its sector. A company with too
little history falls back to the sector baseline.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, median, when

from filingmart.functions.numbers import parse_percentage
from filingmart.model.tables import (
    COMPANY_FACT_TABLES,
    STAFF_SUBTOTAL,
    TOTAL_ASSETS,
    get_sector,
)
from filingmart.operators.groups import add_row_numbers
from filingmart.operators.joins import lookup_join, union_all
from filingmart.reports.companies import COMPANY_KEY, filter_valid_company_months
from filingmart.reports.solvency import SOLVENCY_CODE
from filingmart.runtime.scratch import materialize
from filingmart.sources.stored import FactFrames, read_tables
from filingmart.sources.warehouse import Warehouse

FILING_BASELINES_TABLE = "model_usual_filings"

_MIN_MONTHS = 5
# Lower bound on the spread, about 2%, so that small changes in a near-constant metric are not flagged as anomalies.
_MIN_SPREAD = 0.02
# A log transform that also handles zero and negative values.
_SIGNED_LOG_SQL = "signum(value) * log1p(abs(value))"


def extract_filing_metrics(facts: FactFrames) -> DataFrame:
    """Return one ``value`` per company, month and metric (``figure``): staff, assets, business or solvency."""
    metric_dfs = []
    for spec, df in facts.items():
        if "employee_type" in df.columns:
            metric = "staff"
            value = expr(
                f"if(employee_type <=> '{STAFF_SUBTOTAL}', NULL, employee_cnt)"
            )
        elif "account_name" in df.columns:
            metric = "assets"
            value = expr(f"if(account_name = '{TOTAL_ASSETS}', amount, NULL)")
        elif "kpi_code" in df.columns:
            ratio = col(spec.measure) if spec.measure else parse_percentage("kpi_value")
            metric = "solvency"
            value = when(col("kpi_code") == SOLVENCY_CODE, ratio)
        else:
            metric, value = "business", col(spec.measure)
        label_cols = lit(get_sector(spec)).alias("sector"), lit(metric).alias("figure")
        metric_dfs.append(
            df.select(
                *label_cols,
                "company_name",
                "date_key",
                value.cast("double").alias("value"),
            )
        )
    valid_df = filter_valid_company_months(union_all(metric_dfs)).filter(
        "abs(value) < double('inf')"
    )
    return valid_df.groupBy(*COMPANY_KEY, "ym", "figure").agg(
        expr("if(figure IN ('assets', 'solvency'), max(value), sum(value)) AS value")
    )


def fit_filing_baselines(warehouse: Warehouse, metrics_df: DataFrame) -> None:
    """Fit and save each metric's baseline (``usual``) and ``spread`` per company and per sector (null company name)."""
    company_window = Window.partitionBy(*COMPANY_KEY, "figure")
    levels_df = materialize(
        metrics_df.withColumn("level", expr(_SIGNED_LOG_SQL)).withColumn(
            "usual",
            when(
                count("*").over(company_window) >= _MIN_MONTHS,
                median("level").over(company_window),
            ),
        )
    )
    sector_stats_df = materialize(
        levels_df.groupBy("sector", "figure").agg(
            expr("percentile_approx(level, array(0.16, 0.5, 0.84)) AS range"),
            expr(
                f"greatest(percentile_approx(abs(level - usual), 0.68), {_MIN_SPREAD}d) AS spread"
            ),
        )
    )
    company_baselines_df = (
        levels_df.filter("usual IS NOT NULL")
        .select(*COMPANY_KEY, "figure", "usual")
        .distinct()
    )
    sector_baselines_df = sector_stats_df.selectExpr(
        "sector",
        "figure",
        "range[1] AS usual",
        "greatest((range[2] - range[0]) / 2, spread) AS spread",
    )
    warehouse.table(FILING_BASELINES_TABLE).replace(
        union_all(
            [
                lookup_join(
                    company_baselines_df,
                    sector_stats_df.drop("range"),
                    ["sector", "figure"],
                ),
                sector_baselines_df,
            ]
        )
    )


def rank_anomalies(warehouse: Warehouse, metrics_df: DataFrame) -> DataFrame:
    """Score each company-month against the saved baselines and report its top outlier metric. Rank 1 is most anomalous."""
    baselines_df = warehouse.read(FILING_BASELINES_TABLE)
    company_df = baselines_df.filter("company_name IS NOT NULL").selectExpr(
        *COMPANY_KEY, "figure", "struct(usual, spread) AS own"
    )
    sector_df = baselines_df.filter("company_name IS NULL").selectExpr(
        "sector", "figure", "struct(usual, spread) AS common"
    )
    joined_df = lookup_join(
        lookup_join(metrics_df, company_df, [*COMPANY_KEY, "figure"]),
        sector_df,
        ["sector", "figure"],
    )
    scored_df = (
        joined_df.withColumn("norm", coalesce("own", "common"))
        .withColumn(
            "surprise", expr(f"abs({_SIGNED_LOG_SQL} - norm.usual) / norm.spread")
        )
        .groupBy(*COMPANY_KEY, "ym")
        .agg(
            expr("coalesce(sqrt(sum(surprise * surprise)), 0d) AS anomaly_score"),
            expr("max(struct(surprise, figure, value, norm.usual)) AS oddest"),
        )
    )
    return add_row_numbers(
        materialize(scored_df),
        [desc("anomaly_score"), *COMPANY_KEY, "ym"],
        "review_rank",
    ).selectExpr(
        "review_rank",
        *COMPANY_KEY,
        "ym",
        "anomaly_score",
        "oddest.figure AS oddest_figure",
        "oddest.value AS filed_value",
        "signum(oddest.usual) * expm1(abs(oddest.usual)) AS usual_value",
    )


def filing_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit baselines on the eight company fact tables and rank all their company-months by anomaly score."""
    warehouse = Warehouse.fresh(spark)
    metrics_df = materialize(
        extract_filing_metrics(read_tables(spark, data_dir, COMPANY_FACT_TABLES))
    )
    fit_filing_baselines(warehouse, metrics_df)
    return rank_anomalies(warehouse, metrics_df)
