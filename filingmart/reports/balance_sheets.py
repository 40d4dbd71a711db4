"""Plausibility checks for the filed balance sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from filingmart.functions.numbers import total, widen_integer
from filingmart.model.tables import TOTAL_ASSETS
from filingmart.operators.groups import Groups, apply_per_group, twice_median
from filingmart.operators.joins import lookup_join
from filingmart.sources.stored import read_sectors

_FILING_KEY = ("sector", "date_key", "company_name")
_LINE_COLUMNS = ("sector", "id", "date_key", "company_name", "account_code", "amount")

# An account's code and all its ancestor codes: A.1.2 gives A, A.1 and A.1.2.
_ACCOUNT_ANCESTORS_EXPR = """transform(
    sequence(1, length(account_code) - length(replace(account_code, '.')) + 1),
    depth -> substring_index(account_code, '.', depth)
)"""


def account_tree_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each filed subtotal with the sum of its leaf accounts, even where intermediate levels are missing.

    Line items are exploded to their ancestor codes and grouped by account, which avoids a self-join.
    """
    line_items = read_sectors(spark, data_dir, "finance").dropna(
        subset=[*_FILING_KEY, "account_code"]
    )
    accounts = (
        line_items.selectExpr("*", f"explode({_ACCOUNT_ANCESTORS_EXPR}) AS code")
        .groupBy(*_FILING_KEY, "code")
        .agg(
            expr("bool_or(code = account_code) AS is_filed"),
            expr("bool_and(code = account_code) AS is_leaf"),
            expr("max_by(amount, if(code = account_code, id, NULL)) AS amount"),
        )
        .filter("is_filed")
        .withColumnRenamed("code", "account_code")
    )
    rollup_codes_sql = f"if(is_leaf, array_remove({_ACCOUNT_ANCESTORS_EXPR}, account_code), array(account_code))"
    return (
        accounts.selectExpr(
            *_FILING_KEY,
            "is_leaf",
            "amount",
            f"explode({rollup_codes_sql}) AS account_code",
        )
        .groupBy(*_FILING_KEY, "account_code")
        .agg(
            expr("max(if(is_leaf, NULL, amount)) AS filed_amount"),
            expr("count_if(is_leaf) AS leaf_count"),
            total(expr("if(is_leaf, amount, NULL)")).alias("leaf_total"),
            expr("bool_or(NOT is_leaf) AS is_filed"),
        )
        .filter("is_filed")
        .selectExpr("* EXCEPT (is_filed)", "filed_amount - leaf_total AS difference")
    )


def asset_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items whose filed ratio differs from their share of total assets by more than 0.5 percentage points.

    The comparison uses exact decimal arithmetic.
    """
    line_items = read_sectors(spark, data_dir, "finance").dropna(
        subset=list(_FILING_KEY)
    )
    total_assets = (
        line_items.filter((col("account_name") == TOTAL_ASSETS) & (col("amount") > 0))
        .groupBy(*_FILING_KEY)
        .agg(F.max("amount").alias("total_asset"))
    )
    return (
        lookup_join(
            line_items.dropna(subset=["amount", "ratio"]),
            total_assets,
            _FILING_KEY,
            "inner",
        )
        .filter("2 * abs(ratio * total_asset - 100BD * amount) > total_asset")
        .selectExpr(
            *_LINE_COLUMNS,
            "total_asset",
            "ratio",
            "100d * amount / total_asset AS expected_ratio",
        )
    )


def figure_outliers(
    spark: SparkSession, data_dir: str, mad_threshold: int = 10, min_rows: int = 6
) -> DataFrame:
    """Return amounts more than ``mad_threshold`` median absolute deviations (MAD) from their company and account median.

    Medians are robust to the outliers being detected, such as amounts filed in the wrong unit.
    """
    series_key = ("sector", "company_name", "account_code")
    line_items = (
        read_sectors(spark, data_dir, "finance")
        .dropna(subset=[*series_key, "amount"])
        .select(*_LINE_COLUMNS)
    )

    def add_median_and_mad(df: DataFrame, groups: Groups) -> DataFrame:
        group_size = col("size")
        amount_rank = col("by_amount")
        distance_rank = col("by_distance")
        df = groups.overall(
            groups.running(df, ["amount", "id"], by_amount=lit(1)), size=count("*")
        )
        df = groups.overall(
            df,
            median_x2=twice_median(
                widen_integer("amount"), amount_rank, amount_rank, group_size
            ),
        )
        df = df.withColumn(
            "distance_x2", F.abs(widen_integer("amount") * 2 - col("median_x2"))
        )
        df = groups.running(df, ["distance_x2", "id"], by_distance=lit(1))
        return groups.overall(
            df,
            deviation_x4=twice_median(
                col("distance_x2"), distance_rank, distance_rank, group_size
            ),
        )

    return (
        apply_per_group(line_items, series_key, add_median_and_mad)
        .filter(
            f"size >= {min_rows} AND deviation_x4 > 0 AND distance_x2 * 2 > deviation_x4 * {mad_threshold}"
        )
        .selectExpr(
            *_LINE_COLUMNS,
            "double(median_x2) / 2 AS median_amount",
            "double(deviation_x4) / 4 AS median_deviation",
        )
    )
