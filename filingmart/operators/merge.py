"""Atomic, idempotent merge operations on warehouse tables.

Keys are compared with exact, null-safe equality. Only the affected rows are written, and if the table's month column
is part of the key, only their months are read. The source DataFrame is evaluated more than once, so it should be
cheap to read.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from filingmart.operators.joins import anti_join, lookup_join, union_all
from filingmart.sources.warehouse import Table, collect_storage_months


def insert_if_absent(
    table: Table, source_df: DataFrame, months: Collection[str] | None = None
) -> Table:
    """Append the rows whose key is not yet in the table, leaving existing rows untouched.

    ``source_df`` must have one row per key.
    """
    if table.is_empty:
        return table.append(source_df)
    key = table.spec.key
    return table.append(
        _filter_new_keys(
            source_df,
            table.read(_get_affected_months(table, source_df, key, months)),
            key,
        )
    )


def replace_by_key(
    table: Table,
    source_df: DataFrame,
    key: Sequence[str] | None = None,
    replaced: DataFrame | None = None,
    months: Collection[str] | None = None,
) -> Table:
    """Delete the existing rows whose ``key`` is in ``replaced`` and insert ``source_df``.

    ``key`` defaults to the table's key and ``replaced`` defaults to ``source_df``. Pass ``replaced`` explicitly, with
    one row per key, when a key should end up with multiple rows or none.
    """
    if table.is_empty:
        return table.append(source_df)
    key = key or table.spec.key
    replaced = source_df if replaced is None else replaced
    return table.draft_append(
        source_df,
        replaced.select(*key),
        _get_affected_months(table, replaced, key, months),
    ).publish()


def upsert(
    table: Table, source_df: DataFrame, update_columns: Sequence[str]
) -> tuple[Table, DataFrame]:
    """Update ``update_columns`` in the existing rows that match a source key, and insert the unmatched source rows.

    ``source_df`` must have one row per key. Existing rows keep their IDs and other columns. Returns the updated table
    and a DataFrame with the ID and a ``changed`` flag for each matched row.
    """
    key = table.spec.key
    months = _get_affected_months(table, source_df, key, None)
    target_df = table.read(months)
    matched_df = lookup_join(
        target_df,
        source_df.select(*key, struct(*update_columns).alias("_new")),
        key,
        "inner",
    )
    updated_df = matched_df.withColumns(
        {name: col("_new")[name] for name in update_columns}
    ).drop("_new")
    inserted_df = table.stamp(_filter_new_keys(source_df, target_df, key))
    change_flags_df = matched_df.select(
        table.spec.id_column, (col("_new") != struct(*update_columns)).alias("changed")
    )
    return (
        table.draft_append(
            union_all([inserted_df, updated_df]), source_df.select(*key), months
        ).publish(),
        change_flags_df,
    )


def _filter_new_keys(
    source_df: DataFrame, target_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target.

    The target is first semi-joined to the source keys, so a small batch never shuffles a large table.
    """
    return anti_join(
        source_df, lookup_join(target_df, source_df.select(*key), key, "left_semi"), key
    )


def _get_affected_months(
    table: Table,
    df: DataFrame,
    key: Sequence[str],
    known_months: Collection[str] | None,
) -> Collection[str] | None:
    """Return the months that may contain the keys in ``df``, or None if all months must be read."""
    if known_months is not None or table.spec.month_column not in key:
        return known_months
    return collect_storage_months(df, table.spec.month_column)
