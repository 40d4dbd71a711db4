"""Union and join helpers that tolerate key skew."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is nothing to stack")
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per key, using null-safe equality.

    Spark broadcasts the lookup table if its runtime size allows. Otherwise, adaptive query execution (AQE) can split
    skewed partitions, but only if both sides come directly from a shuffle, and a table just grouped by the join keys
    would skip its shuffle. Null-safe keys partition differently, so this join is always eligible for skew handling.
    """
    key_aliases = {key: f"_their_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other_df``, using null-safe equality."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key does not exist in ``other_df``, using null-safe equality."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_anti")
