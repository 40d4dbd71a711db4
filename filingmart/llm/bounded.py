"""The two memory-bounded ways to bring rows to the driver: one block at a time, or as a size-limited sample."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_set,
    floor,
    lit,
    pmod,
    xxhash64,
)

from filingmart.runtime.scratch import materialize_with_metrics


def collect_in_blocks(
    df: DataFrame, row_size: Column, max_size: int
) -> Iterator[pa.Table]:
    """Collect the distinct rows of ``df`` in blocks whose total ``row_size`` exceeds ``max_size`` by less than one row.

    Rows are hashed into buckets slightly smaller than a block, and oversized buckets are split using a running total.
    An empty DataFrame yields one empty block.
    """
    distinct_df, size_metrics = materialize_with_metrics(
        df.distinct(), total=coalesce(F.sum(row_size), lit(0))
    )
    if size_metrics["total"] <= max_size:
        yield distinct_df.toArrow()
        return
    n_buckets = size_metrics["total"] * 5 // (4 * max_size) + 1
    row_hash = xxhash64(*df.columns)
    bucket = pmod(row_hash, lit(n_buckets))
    preceding_size = (
        F.sum(row_size).over(
            Window.partitionBy(bucket)
            .orderBy(row_hash)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        - row_size
    )
    assigned_df = distinct_df.withColumn(
        "_block", floor(preceding_size / max_size) * n_buckets + bucket
    )
    partitioned_df, block_metrics = materialize_with_metrics(
        assigned_df, ["_block"], numbers=collect_set("_block")
    )
    for block_id in sorted(block_metrics["numbers"]):
        yield partitioned_df.filter(col("_block") == block_id).drop("_block").toArrow()


def sample_rows(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Return a deterministic uniform sample: up to ``max_rows`` rows with the lowest hash of ``key_cols``.

    Rows are prefiltered with :func:`estimate_hash_threshold`, so the top-k merge does not grow with the task count.
    """
    key_hash = xxhash64(*key_cols)
    threshold = estimate_hash_threshold(
        df.agg(approx_count_distinct(key_hash)).first()[0], max_rows
    )
    return df.filter(key_hash <= threshold).orderBy(key_hash, *key_cols).limit(max_rows)


def estimate_hash_threshold(n_distinct: int, sample_size: int) -> int:
    """Estimate an upper bound on the lowest ``sample_size`` of ``n_distinct`` 64-bit hashes.

    About twice ``sample_size`` hashes fall below the bound, a margin wide enough for ``n_distinct`` to be approximate.
    """
    return min(
        -(2**63) + 2**64 * (2 * sample_size + 100) // max(n_distinct, 1), 2**63 - 1
    )
