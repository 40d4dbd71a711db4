"""As-of and range joins, computed over a union of both inputs to avoid a pairwise row explosion."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, count, expr, inline, last, lit, struct

from filingmart.operators.groups import Groups, apply_per_group
from filingmart.operators.joins import union_all
from filingmart.runtime.scratch import materialize_with_metrics


def join_as_of_month(
    left: DataFrame, right: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with the same key at or before its ``ym``.

    Adds ``value_cols`` and the matched month as ``reading_ym``. Both inputs have one row per key and month, so the
    number of calendar months bounds the size of every window partition.
    """
    right_struct = struct(*value_cols, col("ym").alias("reading_ym")).alias("_reading")
    timeline = union_all([left, right.select(*keys, "ym", right_struct)])
    window = Window.partitionBy(*keys).orderBy("ym")
    forward_filled = timeline.withColumn(
        "_latest", last("_reading", ignorenulls=True).over(window)
    )
    return forward_filled.filter("_reading IS NULL").select(*left.columns, "_latest.*")


def sum_within_window(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
    value_cols: Sequence[str],
) -> DataFrame:
    """For each probe row, sum ``value_cols`` over the events with the same key within ``tolerance`` of its ``time_col``.

    Each sum is the running total at the end of the probe's interval minus the running total before its start, or 0 if
    the probe's timestamp is null. Probe rows must be distinct. Events must have a non-null timestamp and should be
    pre-aggregated to a few rows per key and timestamp.
    """
    timestamp = col(time_col)
    offset = lit(tolerance)
    # On timestamp ties, the lower bound sorts before the events and the upper bound after, so both are inclusive.
    bounds = array(
        struct((timestamp - offset).alias("_at"), lit(-1).alias("_edge")),
        struct((timestamp + offset).alias("_at"), lit(1).alias("_edge")),
    )
    event_rows = events.select(
        *keys, *value_cols, timestamp.alias("_at"), lit(0).alias("_edge")
    )
    timeline, metrics = materialize_with_metrics(
        union_all([probes.select("*", inline(bounds)), event_rows]), size=count("*")
    )

    def add_running_totals(df: DataFrame, group: Groups) -> DataFrame:
        order_cols = [
            "_at",
            "_edge",
            *(name for name in probes.columns if name not in keys),
        ]
        return group.running(
            df, order_cols, **{f"_total_{name}": col(name) for name in value_cols}
        )

    boundary_totals = apply_per_group(
        timeline, keys, add_running_totals, at_most=metrics["size"]
    ).filter("_edge != 0")
    sums = (
        expr(
            f"coalesce(sum(if(_edge > 0, _total_{name}, -_total_{name})), 0) AS {name}"
        )
        for name in value_cols
    )
    return boundary_totals.groupBy(probes.columns).agg(*sums)
