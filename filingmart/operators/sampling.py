"""Deterministic fixed-size random sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, lit, row_number, xxhash64

from filingmart.operators.joins import lookup_join
from filingmart.runtime.scratch import materialize_with_metrics


def sample_per_stratum(
    df: DataFrame,
    strata_cols: Sequence[str],
    id_col: str,
    sample_size: int,
    seed: int = 0,
    margin: float = 5,
) -> DataFrame:
    """Sample up to ``sample_size`` rows from each stratum, adding ``draw_no`` and ``stratum_rows``.

    Selects the rows with the lowest hash of ``id_col``, regardless of input order. A hash threshold limits the sort to
    about ``margin`` times the sample size (Meng, "Scalable Simple Random Sampling", ICML 2013). In the rare case that
    this undersamples a stratum, all rows are ranked instead, so the margin never changes the result.
    """
    stratum_counts, expected_metrics = materialize_with_metrics(
        df.groupBy(*strata_cols).agg(count("*").alias("stratum_rows")),
        draws=expr(f"coalesce(sum(least(stratum_rows, {sample_size})), 0)"),
    )
    row_hash = xxhash64(lit(seed), *strata_cols, id_col)
    window = Window.partitionBy(*strata_cols).orderBy(row_hash, id_col)

    def take_sample(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("draw_no", row_number().over(window)).filter(
            col("draw_no") <= sample_size
        )

    population_df = lookup_join(df, stratum_counts, strata_cols, "inner")
    candidates_df = population_df.filter(
        (row_hash / 2.0**64 + 0.5) * col("stratum_rows") <= margin * sample_size
    )
    sample_df, actual_metrics = materialize_with_metrics(
        take_sample(candidates_df), draws=count("*")
    )
    return (
        sample_df if actual_metrics == expected_metrics else take_sample(population_df)
    )
