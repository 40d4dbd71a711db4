"""Helpers for browsing any table: filters that support predicate pushdown, head and tail."""

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first


def filter_rows(
    rows: DataFrame,
    equal_to: Mapping[str, Any] | None = None,
    one_of: Mapping[str, Collection[Any]] | None = None,
    between: Mapping[str, tuple[Any, Any]] | None = None,
) -> DataFrame:
    """Return the rows that match all conditions. Ranges are inclusive, and nulls never match."""
    conditions = [
        *(col(name) == value for name, value in (equal_to or {}).items()),
        *(col(name).isin(list(values)) for name, values in (one_of or {}).items()),
        *(col(name).between(*bounds) for name, bounds in (between or {}).items()),
    ]
    for condition in conditions:
        rows = rows.filter(condition)
    return rows


def head(rows: DataFrame, order_by: Sequence[str], count: int) -> DataFrame:
    """Return the first ``count`` rows in ascending order, nulls last. Runs as a per-task top-N, not a full sort."""
    return rows.orderBy(*map(asc_nulls_last, order_by)).limit(count)


def tail(rows: DataFrame, order_by: Sequence[str], count: int) -> DataFrame:
    """Return the last ``count`` rows, in the same ascending order as :func:`head`."""
    return (
        rows.orderBy(*map(desc_nulls_first, order_by))
        .limit(count)
        .orderBy(*map(asc_nulls_last, order_by))
    )
