"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
