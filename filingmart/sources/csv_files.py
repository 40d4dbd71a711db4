"""Lossless UTF-8 CSV I/O that preserves nulls vs. empty strings, surrounding whitespace, quotes and line breaks."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# RFC 4180 quoting. Null is written as an empty field and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    df: DataFrame, path: str, partition_col: str, sort_cols: Sequence[str]
) -> None:
    """Write CSV to a new ``path``, partitioned by ``partition_col`` and with each file sorted by ``sort_cols``."""
    df.sortWithinPartitions(partition_col, *sort_cols).write.options(
        **_CSV_OPTIONS
    ).partitionBy(partition_col).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by :func:`write_csv`. A header or row that does not match ``schema`` fails the job."""
    options = {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "recursiveFileLookup": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        # An empty field is always null. With the default nullValue, a quoted empty string would be null as well.
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**options).csv(path)
