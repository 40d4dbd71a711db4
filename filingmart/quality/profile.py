"""Data profiling for the fact tables: column statistics, head and tail rows, and audit samples."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, expr

from filingmart.functions.dates import filter_to_calendar
from filingmart.functions.text import decode
from filingmart.operators.browse import head, tail
from filingmart.operators.joins import union_all
from filingmart.operators.sampling import sample_per_stratum
from filingmart.plans.counts import union_facts
from filingmart.sources.stored import FactFrames, read_tables

# Maps each SQL type to the column that holds its values in the unpivoted table.
_VALUE_COLUMNS = {"string": "text", "bigint": "whole", "decimal(10,4)": "fraction"}


def profile_columns(spark: SparkSession, facts: FactFrames) -> DataFrame:
    """Compute null counts, exact distinct counts, ranges and text lengths for every reported text and numeric column.

    All columns are unpivoted into one long table and counted by value, so each table is scanned once and a
    low-cardinality column is reduced to a few rows before the shuffle.
    """
    profiled_columns = [
        (spec, column)
        for spec in facts
        for column in spec.content
        if column.type in _VALUE_COLUMNS
    ]
    struct_exprs = {spec: [] for spec in facts}
    for column_no, (spec, column) in enumerate(profiled_columns):
        value_exprs = (
            f"CAST({column.name if column.type == sql_type else 'NULL'} AS {sql_type}) AS {value_column}"
            for sql_type, value_column in _VALUE_COLUMNS.items()
        )
        struct_exprs[spec].append(
            f"struct({column_no} AS column_no, {', '.join(value_exprs)})"
        )
    unpivoted = union_all(
        facts[spec].selectExpr(f"inline(array({', '.join(struct_exprs[spec])}))")
        for spec in facts
    )
    value_counts = unpivoted.groupBy("column_no", *_VALUE_COLUMNS.values()).agg(
        F.count("*").alias("occurrences")
    )
    # Add a zero-count row per column so that the columns of empty tables still appear in the report.
    placeholders = spark.range(len(profiled_columns), numPartitions=1).selectExpr(
        "int(id) AS column_no", "0L AS occurrences"
    )

    has_value = "(text IS NOT NULL OR whole IS NOT NULL OR fraction IS NOT NULL)"
    column_stats = (
        union_all([value_counts, placeholders])
        .groupBy("column_no")
        .agg(
            expr("sum(occurrences) AS row_count"),
            expr(f"sum(if({has_value}, 0, occurrences)) AS null_count"),
            expr(f"count_if({has_value}) AS distinct_count"),
            expr("sum(if(text = '', occurrences, 0)) AS empty_count"),
            expr("max(length(text)) AS max_length"),
            expr(
                "CAST(coalesce(min(whole), min(fraction)) AS decimal(38,4)) AS min_value"
            ),
            expr(
                "CAST(coalesce(max(whole), max(fraction)) AS decimal(38,4)) AS max_value"
            ),
        )
    )
    labels = {
        str(column_no): [spec.name, column.name, column.type]
        for column_no, (spec, column) in enumerate(profiled_columns)
    }
    return (
        column_stats.withColumn(
            "label", decode(expr("string(column_no)"), labels, "array<string>")
        )
        .withColumn("empty_count", expr("if(label[2] = 'string', empty_count, NULL)"))
        .selectExpr(
            "label[0] AS table_name",
            "label[1] AS column_name",
            "* EXCEPT (column_no, label)",
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every reported column of the eleven stored fact tables."""
    return profile_columns(spark, read_tables(spark, data_dir))


def table_head_tail(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each table's first and last ``count`` rows by date key and id, with row numbers and the total row count."""
    facts = read_tables(spark, data_dir)
    sort_columns = ("date_key", "id")
    head_tail_rows = union_all(
        take_rows(df.select(*sort_columns), sort_columns, count).selectExpr(
            "*", f"'{spec.name}' AS table_name", f"'{side}' AS side"
        )
        for spec, df in facts.items()
        for side, take_rows in (("head", head), ("tail", tail))
    )
    row_counts = (
        union_facts(facts).groupBy("table_name").agg(F.count("*").alias("table_rows"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("table_name", "side").orderBy(
            *map(asc_nulls_last, sort_columns)
        )
    )
    offset = expr(f"if(side = 'head', 0, greatest(table_rows - {count}, 0))")
    return head_tail_rows.join(broadcast(row_counts), "table_name").select(
        "table_name",
        "side",
        (offset + row_number).alias("row_no"),
        "id",
        "date_key",
        "table_rows",
    )


def audit_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a stratified random sample of up to ``sample_size`` rows per table and month, with sampling weights."""
    stratum_key = ["table_name", "ym"]
    population = filter_to_calendar(union_facts(read_tables(spark, data_dir))).select(
        *stratum_key, "id"
    )
    return sample_per_stratum(
        population, stratum_key, "id", sample_size, seed
    ).selectExpr(
        *stratum_key,
        "draw_no",
        "id",
        "stratum_rows",
        f"stratum_rows / least(stratum_rows, {sample_size}) AS weight",
    )
