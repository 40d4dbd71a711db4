"""Forecasts of earned premium per motor segment.

A single segment is too noisy to estimate seasonality, so seasonality and growth are pooled across all segments into one
market index. Each segment then needs only its own level and drift relative to that index. All estimates use medians for
robustness, since some months are loaded twice, incomplete or filed in the wrong unit.
"""

from statistics import median

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
)

from filingmart.functions.dates import filter_to_calendar, month_index, month_from_index
from filingmart.functions.text import decode
from filingmart.model.feeds import AUTO_CONTRACT
from filingmart.reports.motor import SEGMENT_COLUMNS
from filingmart.runtime.scratch import materialize
from filingmart.sources.stored import read_table


def monthly_premium(contracts: DataFrame) -> DataFrame:
    """Aggregate ``premium`` by segment and ``month`` index, skipping rows with a null segment column or premium."""
    valid_df = filter_to_calendar(contracts).dropna(
        subset=[*SEGMENT_COLUMNS, "elapsed_premium"]
    )
    return valid_df.groupBy(
        *SEGMENT_COLUMNS, month_index(col("ym")).alias("month")
    ).agg(F.sum("elapsed_premium").alias("premium"))


def forecast_premium(
    premiums: DataFrame,
    first_ym: str,
    horizon: int = 6,
    min_history_months: int = 24,
    level_months: int = 7,
    drift_persistence: float = 0.8,
    max_drift: float = 1.5,
) -> DataFrame:
    """Compute ``forecast_premium`` per segment for ``horizon`` months starting at ``first_ym``.

    Segments with fewer than ``min_history_months`` earlier months are excluded. A segment's level is the median of its
    last ``level_months`` observed months. Its year-over-year drift is clipped to a factor of ``max_drift`` in either
    direction, and damped by ``drift_persistence`` when extrapolated.
    """
    start_month = int(first_ym[:4]) * 12 + int(first_ym[4:]) - 1
    segment_window = Window.partitionBy(*SEGMENT_COLUMNS)
    history_df = (
        premiums.filter(col("month") < start_month)
        .withColumns(
            {
                "known_months": count("*").over(segment_window),
                "usual": F.median("premium").over(segment_window),
                "recency": row_number().over(segment_window.orderBy(desc("month"))),
            }
        )
        .filter(col("known_months") >= min_history_months)
    )
    market_index = _compute_market_index(history_df, start_month + horizon)
    market_factor = coalesce(
        decode(expr("string(month)"), market_index, "double"), lit(1.0)
    )

    is_recent = f"recency <= {level_months}"
    is_prior_year = f"recency - 12 BETWEEN 1 AND {level_months}"
    levels_df = (
        history_df.withColumn("adjusted", col("premium") / market_factor)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            expr(f"greatest(median(if({is_recent}, adjusted, NULL)), 0d) AS level"),
            expr(f"median(if({is_recent}, month, NULL)) AS level_month"),
            expr(f"median(if({is_prior_year}, adjusted, NULL)) AS old_level"),
        )
    )
    raw_drift = expr("if(old_level > 0, level / old_level, 1d)")
    drift = greatest(least(raw_drift, lit(max_drift)), lit(1 / max_drift))
    segment_trend = col("level") * F.pow(
        drift, drift_persistence * expr("(month - level_month) / 12")
    )
    future_df = levels_df.withColumn(
        "month", explode(lit(list(range(start_month, start_month + horizon))))
    )
    return future_df.select(
        *SEGMENT_COLUMNS,
        "month",
        (segment_trend * market_factor).alias("forecast_premium"),
    )


def premium_forecast(
    spark: SparkSession, data_dir: str, first_ym: str = "202307"
) -> DataFrame:
    """Forecast six months of premium for each segment with enough history, and join the actuals for comparison."""
    premiums = materialize(
        monthly_premium(read_table(spark, data_dir, AUTO_CONTRACT.table))
    )
    return (
        forecast_premium(premiums, first_ym)
        .join(premiums, [*SEGMENT_COLUMNS, "month"], "left")
        .select(
            *SEGMENT_COLUMNS,
            month_from_index(col("month")).alias("ym"),
            col("premium").alias("actual_premium"),
            "forecast_premium",
        )
    )


def _compute_market_index(history_df: DataFrame, end_month: int) -> dict[int, float]:
    """Return, for each month before ``end_month``, the median ratio of a segment's premium to its own median premium.

    A missing month is imputed from the same month a year earlier, scaled by the median year-over-year growth of the
    last twelve months. If that month is unavailable, the previous month is forward-filled.
    """
    by_month = history_df.filter("premium > 0 AND usual > 0").groupBy("month")
    index = dict(
        by_month.agg(expr("percentile_approx(premium / usual, 0.5)")).collect()
    )
    yoy_ratios = [
        index[month] / index[month - 12]
        for month in sorted(index)
        if month - 12 in index
    ]
    growth = median(yoy_ratios[-12:]) if yoy_ratios else 1.0
    for month in range(min(index, default=end_month), end_month):
        if month not in index:
            index[month] = (
                index[month - 12] * growth if month - 12 in index else index[month - 1]
            )
    return index
