"""Warehouse setup and migration of existing facts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from filingmart.model.specs import Feed, TableSpec
from filingmart.model.tables import STAR_SCHEMA
from filingmart.operators.joins import union_all
from filingmart.operators.rules import (
    enforce_checks,
    flag_dangling_keys,
    primary_key_rule,
    to_quarantine_rows,
    exceeds_column_width,
)
from filingmart.plans.calendar import populate_calendar
from filingmart.plans.counts import union_facts
from filingmart.runtime.parallel import map_concurrently, run_concurrently
from filingmart.sources.fetches import StagedFetches, read_fetches
from filingmart.sources.stored import FactFrames, read_pages, read_tables
from filingmart.sources.warehouse import Table, Warehouse

REJECTED_ROWS_QUARANTINE = "quarantine_refused_rows"


def create_tables(warehouse: Warehouse) -> None:
    """Create the fifteen star schema tables, skipping any that already exist."""
    for spec in STAR_SCHEMA:
        warehouse.table(spec).create()


def copy_facts(warehouse: Warehouse, facts: FactFrames) -> dict[TableSpec, Table]:
    """Overwrite the fact tables with an exact copy of ``facts``, preserving ids and load times."""
    return map_concurrently(
        warehouse.spark, facts, lambda spec: warehouse.table(spec).replace(facts[spec])
    )


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> tuple[Warehouse, StagedFetches]:
    """Copy the feeds' stored facts into a new warehouse and concurrently stage the fetches from their saved pages."""
    warehouse = Warehouse.fresh(spark)
    pages_df = read_pages(spark, data_dir, feeds)
    _, fetches = run_concurrently(
        spark,
        lambda: copy_facts(
            warehouse, read_tables(spark, data_dir, [feed.table for feed in feeds])
        ),
        lambda: read_fetches(pages_df, feeds),
    )
    return warehouse, fetches


def migrate_facts(warehouse: Warehouse, facts: FactFrames) -> DataFrame:
    """Create the star schema and load ``facts`` into it, enforcing its constraints. The migration is idempotent.

    Null or duplicate ids fail the job before any fact is written. Rows with a date key that is not in the calendar
    (``bad_date``) or text that exceeds its column width (``too_long``) are written to ``quarantine_refused_rows``.
    Returns the number of rows read, loaded and rejected per table and source.
    """
    spark = warehouse.spark
    create_tables(warehouse)
    calendar_df, _ = run_concurrently(
        spark,
        lambda: populate_calendar(warehouse).read(),
        lambda: enforce_checks(
            {primary_key_rule(spec): df for spec, df in facts.items()}
        ),
    )
    flagged_facts = {
        spec: _with_rejection_reason(spec, df, calendar_df)
        for spec, df in facts.items()
    }

    def load_valid_rows(spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec)
        valid_df = flagged_facts[spec].filter("refusal IS NULL")
        return table.append(
            valid_df
            if table.is_empty
            else valid_df.join(table.read(), "id", "left_anti")
        ).read()

    def quarantine_rejected_rows() -> DataFrame:
        quarantine_df = union_all(
            to_quarantine_rows(spec, df.filter("refusal IS NOT NULL"), "refusal")
            for spec, df in flagged_facts.items()
        )
        return (
            warehouse.table(REJECTED_ROWS_QUARANTINE)
            .replace(quarantine_df.drop("dangling", "refusal"))
            .read()
        )

    loaded_facts, rejected_df = run_concurrently(
        spark,
        partial(map_concurrently, spark, facts, load_valid_rows),
        quarantine_rejected_rows,
    )
    outcomes_df = union_all(
        [
            union_facts(facts).selectExpr(
                "table_name", "source_id", "'read' AS outcome"
            ),
            union_facts(loaded_facts).selectExpr(
                "table_name", "source_id", "'loaded' AS outcome"
            ),
            rejected_df.selectExpr("table_name", "source_id", "reason AS outcome"),
        ]
    )
    return outcomes_df.groupBy("table_name", "source_id").agg(
        expr("count_if(outcome = 'read') AS rows_read"),
        expr("count_if(outcome = 'loaded') AS rows_loaded"),
        expr("count_if(outcome = 'bad_date') AS bad_date"),
        expr("count_if(outcome = 'too_long') AS too_long"),
    )


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored facts into a new warehouse and return the loaded and rejected row counts."""
    return migrate_facts(Warehouse.fresh(spark), read_tables(spark, data_dir))


def _with_rejection_reason(
    spec: TableSpec, df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    rejection_reason = when(col("dangling"), "bad_date").when(
        exceeds_column_width(spec), "too_long"
    )
    return flag_dangling_keys(df, calendar_df, "date_key").withColumn(
        "refusal", rejection_reason
    )
