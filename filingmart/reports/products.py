"""Product mix per insurer and peer rankings per line of business."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, max_by

from filingmart.functions.numbers import total, widen_integer
from filingmart.model.feeds import LIFE_BUSINESS, NONLIFE_BUSINESS
from filingmart.operators.groups import Groups, apply_per_group, twice_median
from filingmart.operators.joins import lookup_join
from filingmart.reports.companies import filter_valid_company_months
from filingmart.runtime.scratch import materialize_with_metrics
from filingmart.sources.stored import read_table


def life_product_mix(
    spark: SparkSession, data_dir: str, core_percent: int = 80
) -> DataFrame:
    """Rank each life insurer's products by yearly new business and flag those making up the top ``core_percent`` of it."""
    portfolio_key = ("year", "company_name")
    sales_df = filter_valid_company_months(
        read_table(spark, data_dir, LIFE_BUSINESS.table)
    ).filter("contract_type_code IS NOT NULL")
    products_df = (
        sales_df.groupBy(*portfolio_key, "contract_type_code")
        .agg(
            total("quarter_amount").alias("new_amount"),
            total("quarter_cnt").alias("new_contracts"),
        )
        .filter("new_amount > 0")
    )

    def rank_products(df: DataFrame, groups: Groups) -> DataFrame:
        amount = widen_integer("new_amount")
        sort_order = [desc("new_amount"), "contract_type_code"]
        ranked_df = groups.running(df, sort_order, position=lit(1), so_far=amount)
        return groups.overall(ranked_df, whole=F.sum(amount))

    return apply_per_group(
        products_df, portfolio_key, rank_products, sized_by=sales_df
    ).selectExpr(
        *products_df.columns,
        "int(position) AS position",
        "double(so_far) / double(whole) AS cumulative_share",
        f"(so_far - new_amount) * 100 < whole * {core_percent} AS is_core",
    )


def nonlife_peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank non-life insurers by loss ratio within each line of business and month. Ties share a rank.

    Ranks and exact medians are computed from a histogram of the ratios, which is much smaller than the per-insurer data.
    """
    peer_key = ("ym", "ins_type_code")
    loss_ratios_df, metrics = materialize_with_metrics(
        filter_valid_company_months(read_table(spark, data_dir, NONLIFE_BUSINESS.table))
        .dropna(subset=["ins_type_code", "amount"])
        .groupBy(*peer_key, "company_name")
        .agg(max_by("amount", "id").alias("loss_ratio")),
        size=count("*"),
    )
    histogram_df = loss_ratios_df.groupBy(*peer_key, "loss_ratio").agg(
        count("*").alias("tied")
    )

    def add_peer_stats(df: DataFrame, groups: Groups) -> DataFrame:
        df = groups.running(df, ["loss_ratio"], last_rank=col("tied"))
        df = groups.overall(
            df.withColumn("peer_rank", expr("last_rank - tied + 1")),
            peer_count=F.sum("tied"),
        )
        rank_columns = col("peer_rank"), col("last_rank"), col("peer_count")
        return groups.overall(
            df, median_x2=twice_median(widen_integer("loss_ratio"), *rank_columns)
        )

    return lookup_join(
        loss_ratios_df,
        apply_per_group(
            histogram_df, peer_key, add_peer_stats, at_most=metrics["size"]
        ),
        [*peer_key, "loss_ratio"],
    ).selectExpr(
        *loss_ratios_df.columns,
        "peer_count",
        "double(median_x2) / 2 AS peer_median",
        "peer_rank",
        "(peer_rank - 1) / greatest(peer_count - 1, 1) AS peer_percentile",
    )
