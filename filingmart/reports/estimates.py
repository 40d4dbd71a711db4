"""Distinct counts, quantiles and heavy hitters for tables that are too large to sort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring_index,
    xxhash64,
)

from filingmart.functions.dates import filter_to_calendar
from filingmart.model.feeds import AUTO_LOSS
from filingmart.model.specs import TableSpec
from filingmart.operators.groups import apply_per_group
from filingmart.operators.joins import lookup_join
from filingmart.operators.merge import replace_by_key
from filingmart.runtime.scratch import materialize_with_metrics, collect_as_literal
from filingmart.sources.stored import read_sectors, read_table
from filingmart.sources.warehouse import Table, Warehouse

DISTINCT_SUMMARIES = TableSpec("summary_finance_distinct", key=("sector", "ym"))
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# 2^14 HyperLogLog buckets give a standard error of 0.8 percent in at most 16 KB.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
_MAX_EXACT_DOUBLE_INT = 2**53


def update_distinct_summaries(warehouse: Warehouse, finance_df: DataFrame) -> Table:
    """Upsert a row count and two mergeable HLL sketches per sector and month. Other months are left unchanged."""
    account_lines_df = filter_to_calendar(finance_df).dropna(
        subset=["company_name", "account_code"]
    )
    summaries_df = account_lines_df.groupBy("sector", "ym").agg(
        count("*").alias("row_count"),
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        hll_sketch_agg(xxhash64("company_name"), _HLL_LG_CONFIG_K).alias("companies"),
        hll_sketch_agg(
            xxhash64("company_name", "account_code"), _HLL_LG_CONFIG_K
        ).alias("lines"),
    )
    return replace_by_key(
        warehouse.table(DISTINCT_SUMMARIES), collect_as_literal(summaries_df)
    )


def roll_up_distinct(summaries_df: DataFrame) -> DataFrame:
    """Roll up monthly summaries by period (month, year and ``all``) and sector (each sector and ``all``)."""
    return (
        summaries_df.withColumn("sector", expr("explode(array(sector, 'all'))"))
        .withColumn("period", expr("explode(array(ym, left(ym, 4), 'all'))"))
        .groupBy("sector", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("companies")).alias("company_estimate"),
            hll_sketch_estimate(hll_union_agg("lines")).alias("line_estimate"),
        )
    )


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct insurers and account lines by month, year and overall in a single scan of the fact tables."""
    summary_table = update_distinct_summaries(
        Warehouse.fresh(spark), read_sectors(spark, data_dir, "finance")
    )
    return roll_up_distinct(summary_table.read())


def approx_account_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and the 99th percentile of the amounts per sector, year and second-level account.

    Each estimate is an actual value from its group, never an interpolated one.
    """
    group_key = ("sector", "year", "account_group")
    account_lines_df = filter_to_calendar(
        read_sectors(spark, data_dir, "finance")
    ).dropna(subset=["account_code", "amount"])
    account_lines_df = account_lines_df.withColumn(
        "account_group", substring_index("account_code", ".", 2)
    )
    base_aggs = (
        count("*").alias("value_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    approx_quantiles = percentile_approx(
        "amount", list(QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    # The sketch uses doubles, which lose precision on very large amounts. Affected groups fall back to exact quantiles.
    is_imprecise = expr(
        f"p25 <= -{_MAX_EXACT_DOUBLE_INT} OR p99 >= {_MAX_EXACT_DOUBLE_INT}"
    )
    summary_df, metrics = materialize_with_metrics(
        account_lines_df.groupBy(*group_key).agg(
            *base_aggs,
            *(approx_quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        ),
        any_blurred=bool_or(is_imprecise),
    )
    if not metrics["any_blurred"]:
        return summary_df
    ranked_df = apply_per_group(
        lookup_join(
            account_lines_df,
            summary_df.filter(is_imprecise).select(*group_key, "value_count"),
            group_key,
            "inner",
        ),
        group_key,
        lambda df, groups: groups.running(df, ["amount", "id"], position=lit(1)),
    )
    exact_quantiles = (
        expr(f"min(if(position >= {p} * value_count, amount, NULL)) AS {name}")
        for name, p in QUANTILES.items()
    )
    return summary_df.filter(~is_imprecise).unionByName(
        ranked_df.groupBy(*group_key).agg(*base_aggs, *exact_quantiles)
    )


def approx_top_claim_models(
    spark: SparkSession, data_dir: str, min_percent: int = 1
) -> DataFrame:
    """Return the vehicle models that account for at least ``min_percent`` percent of a month's claims.

    Rows are already counts per model, so partial aggregation reduces them as well as a sketch would, with exact results.
    """
    losses_df = filter_to_calendar(read_table(spark, data_dir, AUTO_LOSS.table)).filter(
        "car_type IS NOT NULL"
    )
    model_claims_df = losses_df.groupBy("ym", "car_type").agg(
        expr("sum(greatest(injury_cnt, 0) + greatest(death_cnt, 0)) AS claims_estimate")
    )
    # Small enough to broadcast: one row per calendar month.
    monthly_totals_df = broadcast(
        model_claims_df.groupBy("ym").agg(
            F.sum("claims_estimate").alias("month_claims")
        )
    )
    return model_claims_df.join(monthly_totals_df, "ym").filter(
        f"month_claims > 0 AND claims_estimate * 100BD >= month_claims * {min_percent}BD"
    )
