"""Response pages stored as text files in a landing directory, partitioned as ``feed=<dataset>/month=<bas_ym>/``.

One file per page would create billions of small files, so each file holds many pages. A record consists of a JSON
header line identifying the page, the raw payload including line breaks, and an ASCII record separator. The files are
splittable across Spark tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    base64,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    octet_length,
    struct,
    substr,
    substring_index,
    to_json,
    when,
)

from filingmart.model.tables import FEED_PAGES

RECORD_SEPARATOR = "\x1e"

_HEADER_COLUMNS = tuple(
    column for column in FEED_PAGES.columns if column.name != "payload"
)
_HEADER_SCHEMA = (
    ", ".join(f"{column.name} {column.type}" for column in _HEADER_COLUMNS)
    + ", body string"
)
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_page_files(pages: DataFrame, path: str) -> None:
    """Append pages to a landing directory. A payload is Base64-encoded only if it contains the record separator."""
    payload = col("payload")
    has_separator = payload.contains(RECORD_SEPARATOR)
    encoding = (
        when(payload.isNull(), "none").when(has_separator, "base64").otherwise("text")
    )
    header = to_json(
        struct(*(column.name for column in _HEADER_COLUMNS), encoding.alias("body")),
        _TIMESTAMP_OPTIONS,
    )
    body = when(has_separator, base64(payload)).otherwise(coalesce(payload, lit("")))
    records = pages.select(
        col("dataset").alias("feed"),
        col("bas_ym").alias("month"),
        concat(header, lit("\n"), body),
    )
    records.write.mode("append").partitionBy("feed", "month").text(
        path, lineSep=RECORD_SEPARATOR
    )


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all pages under a landing directory, or under one of its feed or month partitions."""
    records = spark.read.schema("value string").text(
        path, lineSep=RECORD_SEPARATOR, recursiveFileLookup=True
    )
    first_line = substring_index("value", "\n", 1)
    parsed_df = records.select(
        from_json(
            first_line, _HEADER_SCHEMA, {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"}
        ).alias("header"),
        substr(col("value").cast("binary"), octet_length(first_line) + 2)
        .cast("string")
        .alias("body"),
    )
    payload = "CASE header.body WHEN 'text' THEN body WHEN 'base64' THEN string(unbase64(body)) END AS payload"
    return parsed_df.selectExpr(
        *(f"header.{column.name}" for column in _HEADER_COLUMNS), payload
    )
