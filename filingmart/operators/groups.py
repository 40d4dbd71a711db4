"""Skew-resistant running totals, ranks and medians per group.

A window function shuffles all rows of a group to one task. That is the cheapest option for normal groups, but fails
for a group that holds a third of the table. :func:`apply_per_group` detects hot groups and runs the same calculation
two ways: with plain windows for normal groups and over range-partitioned slices for hot ones. The results are exact
and identical either way.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    floor,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from filingmart.operators.joins import lookup_join
from filingmart.runtime.scratch import materialize, materialize_with_metrics

HOT_GROUP_ROWS_SETTING = "spark.filingmart.hotGroupRows"
# Below roughly this size, the extra shuffle and write for salting cost more than the straggler task they avoid.
DEFAULT_HOT_GROUP_ROWS = 1_000_000

Order = Sequence[Column | str]


@dataclass(frozen=True)
class UnsaltedGroups:
    """Window calculations for groups that each fit in one task. Chained calculations share a single shuffle."""

    keys: Sequence[str]

    def running(self, rows: DataFrame, order_by: Order, **values: Column) -> DataFrame:
        """Add a running total of each value, including the current row. ``order_by`` must be unique within a group."""
        running_window = (
            Window.partitionBy(*self.keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return rows.withColumns(
            {name: F.sum(value).over(running_window) for name, value in values.items()}
        )

    def previous(
        self, rows: DataFrame, order_by: Sequence[str], **values: Column
    ) -> DataFrame:
        """Add the lag of each value, which is null for a group's first row. Input values must not be null."""
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        return rows.withColumns(
            {name: lag(value).over(window) for name, value in values.items()}
        )

    def overall(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )


@dataclass(frozen=True)
class SaltedGroups:
    """Skew-resistant versions of the :class:`UnsaltedGroups` calculations, for groups of any size."""

    keys: Sequence[str]

    def running(self, rows: DataFrame, order_by: Order, **values: Column) -> DataFrame:
        """Compute running totals within each slice, then add the total of the group's preceding slices."""
        partial_df = materialize(
            self._slices.running(self._sliced(rows, order_by), order_by, **values)
        )
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_exprs = {
            name: F.sum(F.sum(value)).over(preceding_window)
            for name, value in values.items()
        }
        total_exprs = {
            name: expr(f"coalesce({name} + _carry.{name}, {name}, _carry.{name})")
            for name in values
        }
        return (
            self._with_carry(partial_df, carry_exprs)
            .withColumns(total_exprs)
            .drop("_carry")
        )

    def previous(
        self, rows: DataFrame, order_by: Sequence[str], **values: Column
    ) -> DataFrame:
        """Compute the lag within each slice, then fill each slice's first row from the previous slice's last row."""
        partial_df = materialize(
            self._slices.previous(self._sliced(rows, order_by), order_by, **values)
        )
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        carry_exprs = {
            name: lag(max_by(value, struct(*order_by))).over(window)
            for name, value in values.items()
        }
        lag_exprs = {name: coalesce(name, f"_carry.{name}") for name in values}
        return (
            self._with_carry(partial_df, carry_exprs)
            .withColumns(lag_exprs)
            .drop("_carry")
        )

    def overall(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Compute group-level aggregates using partial aggregation and join them back to each row."""
        summary_df = rows.groupBy(*self.keys).agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        return lookup_join(rows, materialize(summary_df), self.keys)

    @property
    def _slices(self) -> UnsaltedGroups:
        return UnsaltedGroups([*self.keys, "_slice"])

    def _sliced(self, rows: DataFrame, order_by: Order) -> DataFrame:
        """Range-partition the rows into even slices. Boundaries are sampled, so materialize the result before reuse."""
        return rows.repartitionByRange(*self.keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )

    def _with_carry(
        self, sliced_df: DataFrame, carry_exprs: dict[str, Column]
    ) -> DataFrame:
        """Join each slice's carry-over values to its rows as ``_carry``.

        Groups are contiguous, so the lookup table has at most one row per slice plus one per group.
        """
        keys = self._slices.keys
        per_slice_df = sliced_df.groupBy(*keys).agg(
            *(value.alias(name) for name, value in carry_exprs.items())
        )
        carry_df = materialize(
            per_slice_df.select(*keys, struct(*carry_exprs).alias("_carry"))
        )
        return lookup_join(sliced_df, carry_df, keys).drop("_slice")


Groups = UnsaltedGroups | SaltedGroups


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Groups], DataFrame],
    at_most: int | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to each group of ``rows``, salting only the hot groups.

    Group sizes are counted eagerly, from ``rows`` or from a cheaper ``sized_by`` whose groups are at least as large.
    The count is skipped if ``at_most``, a known upper bound on group size, does not exceed the hot group threshold.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS))
    )
    if at_most is not None and at_most <= threshold:
        return transform(rows, UnsaltedGroups(keys))
    group_sizes = (
        (rows if sized_by is None else sized_by)
        .groupBy(*keys)
        .agg(count("*").alias("_size"))
    )
    hot_keys, metrics = materialize_with_metrics(
        group_sizes.filter(f"_size > {threshold}"), groups=count("*")
    )
    if not metrics["groups"]:
        return transform(rows, UnsaltedGroups(keys))
    unsalted_df = transform(
        lookup_join(rows, hot_keys, keys, "left_anti"), UnsaltedGroups(keys)
    )
    return unsalted_df.unionByName(
        transform(lookup_join(rows, hot_keys, keys, "left_semi"), SaltedGroups(keys))
    )


def add_row_numbers(rows: DataFrame, order_by: Order, column_name: str) -> DataFrame:
    """Add consecutive row numbers starting at 1, without a single-partition sort."""
    return SaltedGroups(keys=()).running(rows, order_by, **{column_name: lit(1)})


def twice_median(
    value: Column, first_rank: Column, last_rank: Column, group_size: Column
) -> Column:
    """Return an aggregate that sums a group's two middle values, which keeps the median of integers exact.

    Each row represents ``value`` at the ascending ranks ``first_rank`` through ``last_rank`` out of ``group_size``.
    """
    lower = floor((group_size + 1) / 2)
    upper = floor(group_size / 2) + 1
    return F.sum(
        value
        * (
            lower.between(first_rank, last_rank).cast("byte")
            + upper.between(first_rank, last_rank).cast("byte")
        )
    )


def keep_last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row by ``order_by``.

    With partial aggregation, each task shuffles one row per key regardless of skew.
    """
    return _deduplicate_by_key(rows, keys, order_by, F.max)


def keep_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order_by``. See :func:`keep_last_per_key`."""
    return _deduplicate_by_key(rows, keys, order_by, F.min)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_columns = [name for name in rows.columns if name not in (*keys, *order_by)]
    return (
        rows.groupBy(*keys)
        .agg(agg_func(struct(*order_by, *other_columns)).alias("_row"))
        .select(*keys, "_row.*")
    )
