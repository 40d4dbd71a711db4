"""Remediation of quality findings: quarantining rows, deduplicating tables and quarantining failed snapshots."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from filingmart.functions.dates import is_in_calendar
from filingmart.model.specs import QualityRule, TableSpec
from filingmart.model.tables import SNAPSHOT_KEY
from filingmart.operators.joins import lookup_join, union_all
from filingmart.operators.rules import (
    enforce_checks,
    alias_key_columns,
    has_required_null,
    null_column_names_sql,
    find_duplicate_candidates,
    to_quarantine_rows,
    find_duplicate_keys,
)
from filingmart.runtime.parallel import map_concurrently, run_concurrently
from filingmart.runtime.scratch import materialize
from filingmart.sources.stored import FactFrames, read_tables
from filingmart.sources.warehouse import Table, Warehouse

NULL_ROWS_QUARANTINE = "quarantine_null_rows"
DUPLICATE_ROWS_QUARANTINE = "quarantine_repeated_rows"
FAILED_SNAPSHOTS_QUARANTINE = "quarantine_held_snapshots"
SNAPSHOT_RESULTS_TABLE = "snapshot_verdicts"


def quarantine_null_rows(warehouse: Warehouse, facts: FactFrames) -> DataFrame:
    """Copy rows with nulls in required columns to ``quarantine_null_rows`` and return them with those column names."""
    invalid_rows = union_all(
        to_quarantine_rows(
            spec,
            df.filter(has_required_null(spec.rule)),
            f"array_join({null_column_names_sql(spec.rule)}, ',')",
        )
        for spec, df in facts.items()
    )
    quarantine = warehouse.table(NULL_ROWS_QUARANTINE).replace(invalid_rows)
    return quarantine.read().selectExpr(
        "table_name", "id", *SNAPSHOT_KEY, "reason AS null_columns"
    )


def publish_deduplicated(warehouse: Warehouse, facts: FactFrames) -> DataFrame:
    """Deduplicate each table by business key, keeping the last loaded row, then verify uniqueness and publish.

    Dropped rows go to ``quarantine_repeated_rows``. Returns one row per duplicate key, flagged as ``conflicting`` if
    its rows reported different values.
    """
    spark = warehouse.spark
    candidates = map_concurrently(
        spark,
        facts,
        lambda spec: materialize(find_duplicate_candidates(facts[spec], spec.key)),
    )
    duplicates = materialize(
        union_all(_get_duplicate_key_rows(*entry) for entry in candidates.items()),
        ["table_name"],
    )
    dropped = duplicates.filter("id != kept_id")

    def stage_deduplicated(spec: TableSpec) -> Table:
        dropped_ids = dropped.filter(f"table_name = '{spec.name}'").select("id")
        return warehouse.table(spec).draft(
            facts[spec].join(dropped_ids, "id", "left_anti")
        )

    staged_tables, quarantine = run_concurrently(
        spark,
        partial(map_concurrently, spark, facts, stage_deduplicated),
        lambda: warehouse.table(DUPLICATE_ROWS_QUARANTINE).draft(dropped),
    )
    remaining_candidates = map_concurrently(
        spark,
        staged_tables,
        lambda spec: find_duplicate_candidates(staged_tables[spec].read(), spec.key),
    )
    enforce_checks(
        {
            QualityRule(spec.name, key=spec.key): df
            for spec, df in remaining_candidates.items()
        }
    )
    warehouse.publish([quarantine, *staged_tables.values()])
    group_columns = ("table_name", "kept_id", "date_key", "first_id", "row_count")
    value_columns = sorted(
        {
            column.name
            for spec in facts
            for column in spec.content
            if column.name not in spec.key
        }
    )
    return (
        duplicates.select(*group_columns, *value_columns)
        .distinct()
        .groupBy(*group_columns)
        .agg(expr("count(*) > 1 AS conflicting"))
    )


def validate_snapshots(facts: FactFrames) -> DataFrame:
    """Validate each snapshot (one source and date key). ``verdict`` is the first failed check, or else ``published``."""
    keys_df = union_all(
        df.withColumn("lacking", has_required_null(spec.rule)).selectExpr(
            f"'{spec.name}' AS table_name",
            *SNAPSHOT_KEY,
            "lacking",
            *alias_key_columns(df, spec.key),
        )
        for spec, df in facts.items()
    )
    key_counts = keys_df.groupBy(keys_df.drop("lacking").columns).agg(
        expr("count(*) AS row_count"), expr("count_if(lacking) AS null_rows")
    )
    snapshot_counts = key_counts.groupBy("table_name", *SNAPSHOT_KEY).agg(
        expr("sum(row_count) AS row_count"),
        expr("sum(null_rows) AS null_rows"),
        expr("count_if(row_count > 1) AS duplicate_groups"),
    )
    status = (
        when(expr("null_rows > 0"), "nulls")
        .when(expr("duplicate_groups > 0"), "duplicates")
        .when(is_in_calendar(col("date_key")), "published")
        .otherwise("bad_date")
    )
    return snapshot_counts.withColumn("verdict", status)


def publish_valid_snapshots(warehouse: Warehouse, facts: FactFrames) -> DataFrame:
    """Publish the snapshots that pass every check and write all rows of the others to ``quarantine_held_snapshots``.

    All tables are published atomically. Returns the validation results, which are also saved as a table.
    """
    spark = warehouse.spark
    results_table = warehouse.table(SNAPSHOT_RESULTS_TABLE).draft(
        validate_snapshots(facts)
    )
    failed = results_table.read().filter("verdict != 'published'")
    failed_by_table = {
        spec: failed.filter(f"table_name = '{spec.name}'").select(
            *SNAPSHOT_KEY, "verdict"
        )
        for spec in facts
    }

    def stage_valid_snapshots(spec: TableSpec) -> Table:
        return warehouse.table(spec).draft(
            lookup_join(facts[spec], failed_by_table[spec], SNAPSHOT_KEY, "left_anti")
        )

    def stage_failed_snapshots() -> Table:
        quarantine_rows = union_all(
            to_quarantine_rows(
                spec,
                lookup_join(df, failed_by_table[spec], SNAPSHOT_KEY, "inner"),
                "verdict",
            )
            for spec, df in facts.items()
        )
        return warehouse.table(FAILED_SNAPSHOTS_QUARANTINE).draft(
            quarantine_rows.drop("verdict")
        )

    staged_tables, quarantine = run_concurrently(
        spark,
        partial(map_concurrently, spark, facts, stage_valid_snapshots),
        stage_failed_snapshots,
    )
    warehouse.publish([quarantine, *staged_tables.values(), results_table])
    return results_table.read()


def required_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored rows that fail the null check and quarantine them in a new warehouse."""
    return quarantine_null_rows(Warehouse.fresh(spark), read_tables(spark, data_dir))


def duplicate_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored facts to a new warehouse with one row per business key, and report the duplicates."""
    return publish_deduplicated(Warehouse.fresh(spark), read_tables(spark, data_dir))


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid snapshots of the stored facts to a new warehouse, and return every snapshot's validation result."""
    return publish_valid_snapshots(Warehouse.fresh(spark), read_tables(spark, data_dir))


def _get_duplicate_key_rows(spec: TableSpec, df: DataFrame) -> DataFrame:
    duplicate_keys = find_duplicate_keys(
        df, spec.key, expr("min(id) AS first_id"), expr("max(id) AS kept_id")
    )
    return to_quarantine_rows(
        spec, lookup_join(df, duplicate_keys, spec.key, "inner"), "'repeated_key'"
    )
