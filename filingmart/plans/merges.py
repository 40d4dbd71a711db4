"""Insert-only and upsert loads by business key, for tables whose rows are never deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from filingmart.model.feeds import AUTO_VICTIM, LIFE_FINANCE
from filingmart.model.specs import Feed
from filingmart.operators.groups import keep_first_per_key, keep_last_per_key
from filingmart.operators.merge import insert_if_absent, upsert
from filingmart.operators.rules import has_required_null, to_quarantine_rows
from filingmart.plans.setup import create_scratch_warehouse
from filingmart.runtime.parallel import run_concurrently
from filingmart.runtime.scratch import materialize
from filingmart.sources.fetches import StagedFetches, FetchFilter
from filingmart.sources.warehouse import Table, Warehouse


def insert_first_reported(
    warehouse: Warehouse, fetches: StagedFetches, feed: Feed
) -> DataFrame:
    """Insert the earliest record across all accepted fetches for each business key not yet in the table.

    Returns the resulting table with a ``stored_id`` column that is null for inserted rows.
    """
    before = warehouse.table(feed.table)
    candidates = fetches.rows(feed, FetchFilter.ACCEPTED)
    first_reported = materialize(
        keep_first_per_key(
            candidates, feed.table.key, ["run_at", "source_id", "item_no"]
        )
    )
    return _with_stored_id(insert_if_absent(before, first_reported), before)


def upsert_restated(
    warehouse: Warehouse, fetches: StagedFetches, feed: Feed
) -> DataFrame:
    """Upsert the latest record for each business key from the current fetches.

    Incoming rows missing a required value are written to ``quarantine_<feed>``. Returns the resulting table with
    ``stored_id`` and each row's ``action``: ``inserted``, ``updated``, ``unchanged`` or ``untouched``.
    """
    spec = feed.table
    before = warehouse.table(spec)
    incoming = fetches.rows(feed)
    is_missing_required = has_required_null(spec.rule)
    rejected = to_quarantine_rows(
        spec, incoming.filter(is_missing_required), "'null_key'"
    )
    latest, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            keep_last_per_key(
                incoming.filter(~is_missing_required),
                spec.key,
                ["run_at", "source_id", "item_no"],
            )
        ),
        lambda: warehouse.table(f"quarantine_{feed.name}").replace(rejected),
    )
    after, matches = upsert(
        before,
        latest,
        [column.name for column in spec.content if column.name not in spec.key],
    )
    action_expr = """CASE
        WHEN stored_id IS NULL THEN 'inserted'
        WHEN changed THEN 'updated'
        WHEN NOT changed THEN 'unchanged'
        ELSE 'untouched'
    END"""
    return (
        _with_stored_id(after, before)
        .join(matches, "id", "left")
        .withColumn("action", expr(action_expr))
    )


def insert_absent_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first reported victim figures for new business keys into a copy of the stored table."""
    result = insert_first_reported(
        *create_scratch_warehouse(spark, data_dir, [AUTO_VICTIM]), AUTO_VICTIM
    )
    return result.select("stored_id", "source_id", *AUTO_VICTIM.table.key, "person_cnt")


def upsert_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert restated balance-sheet lines into a copy of the stored life finance table."""
    result = upsert_restated(
        *create_scratch_warehouse(spark, data_dir, [LIFE_FINANCE]), LIFE_FINANCE
    )
    return result.select(
        "stored_id",
        *LIFE_FINANCE.table.key,
        "account_name",
        "amount",
        "ratio",
        "action",
    )


def _with_stored_id(after: Table, before: Table) -> DataFrame:
    """Add ``stored_id``: the id of a pre-existing row, or null for a new row, whose id exceeds all previous ids."""
    return after.read().withColumn(
        "stored_id", expr(f"if(id <= {before.version.last_id}, id, NULL)")
    )
