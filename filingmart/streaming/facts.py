"""Streaming jobs for fact rows: data quality monitoring, incremental mart updates and loss-to-premium matching."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, lit

from filingmart.functions.numbers import total, widen_integer
from filingmart.model.feeds import AUTO_CONTRACT, AUTO_LOSS
from filingmart.model.specs import ColumnSpec, TableSpec
from filingmart.operators.joins import semi_join, lookup_join, union_all
from filingmart.operators.merge import insert_if_absent, replace_by_key
from filingmart.operators.rules import has_required_null
from filingmart.operators.temporal import sum_within_window
from filingmart.plans.mart import MART_FACTS, SECTOR_MART, mart_figures, sector_summary
from filingmart.reports.motor import MOTOR_FACT_TABLES, SEGMENT_COLUMNS
from filingmart.runtime.parallel import run_concurrently
from filingmart.sources.stored import read_tables
from filingmart.sources.warehouse import Warehouse, materialize_with_months
from filingmart.streaming.runner import (
    read_inbox_stream,
    process_available_batches,
    replay_tables,
)

MATCH_WINDOW = timedelta(hours=168)

QUALITY_REPORT_COLUMNS = (
    ColumnSpec("date_key", "string"),
    *(
        ColumnSpec(name, "bigint")
        for name in ("row_count", "null_rows", "duplicate_groups", "surplus_rows")
    ),
)

_MATCH_KEY = ("date_key", *SEGMENT_COLUMNS)
_MATCH_COLUMNS = (
    *(ColumnSpec(name, "string") for name in _MATCH_KEY),
    ColumnSpec("created_at", "timestamp_ntz"),
)
_LOSS_COLUMNS = ("loss_id", "loss_amount", *_MATCH_KEY, "created_at")
_PREMIUM_SUM_COLUMNS = ("contract_rows", "premium_values", "elapsed_premium")

PREMIUM_ARRIVALS = TableSpec(
    "premium_arrivals",
    columns=(
        *_MATCH_COLUMNS,
        *(ColumnSpec(name, "bigint") for name in _PREMIUM_SUM_COLUMNS),
    ),
    month_column="date_key",
)

LOSS_MATCHES = TableSpec(
    "loss_matches",
    columns=(
        *(
            ColumnSpec(name, "bigint")
            for name in ("loss_id", "loss_amount", "contract_rows", "elapsed_premium")
        ),
        *_MATCH_COLUMNS,
    ),
    month_column="date_key",
)


def quality_report_table(spec: TableSpec) -> TableSpec:
    """Return the spec of the quality report that :func:`monitor_quality` writes for a fact table."""
    return TableSpec(f"quality_{spec.name}", QUALITY_REPORT_COLUMNS, key=("date_key",))


def alert_table(spec: TableSpec) -> TableSpec:
    """Return the spec of the table where :func:`monitor_quality` records duplicate business keys.

    Each key is recorded once, with the batch in which it was first duplicated.
    """
    return TableSpec(f"alerts_{spec.name}", key=spec.key, month_column="date_key")


def monitor_quality(
    warehouse: Warehouse, inbox: str, spec: TableSpec = AUTO_CONTRACT.table
) -> None:
    """Count nulls and duplicate business keys per date key as rows arrive, across batches and restarts.

    A single streaming aggregation counts rows per business key and per date key. Business keys are emitted only if
    they are duplicated.
    """
    duplicates_spec = TableSpec(
        f"repeats_{spec.name}", key=spec.key, month_column="date_key"
    )
    counts_df = (
        read_inbox_stream(warehouse.spark, inbox, spec)
        .withColumn("lacks_required", has_required_null(spec.rule))
        .groupingSets([spec.key, ["date_key"]], *spec.key)
        .agg(
            expr("grouping_id() = 0 AS is_key"),
            count("*").alias("row_count"),
            count_if("lacks_required").alias("null_rows"),
        )
        .filter("row_count > 1 OR NOT is_key")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df, months = materialize_with_months(batch_df, "date_key")
        duplicates_df = updates_df.filter("is_key").select(*spec.key, "row_count")

        def write_alerts() -> None:
            alerts_df = duplicates_df.select(*spec.key, lit(batch_id).alias("batch_no"))
            insert_if_absent(warehouse.table(alert_table(spec)), alerts_df, months)

        def update_report() -> None:
            all_duplicates_df = replace_by_key(
                warehouse.table(duplicates_spec), duplicates_df, months=months
            ).read(months)
            duplicate_counts_df = all_duplicates_df.groupBy("date_key").agg(
                expr("count(*) AS duplicate_groups"),
                expr("sum(row_count - 1) AS surplus_rows"),
            )
            date_counts_df = updates_df.filter("NOT is_key").select(
                "date_key", "row_count", "null_rows"
            )
            report_df = lookup_join(
                date_counts_df, duplicate_counts_df, ["date_key"]
            ).fillna(0)
            replace_by_key(
                warehouse.table(quality_report_table(spec)),
                report_df,
                replaced=date_counts_df,
            )

        run_concurrently(warehouse.spark, write_alerts, update_report)

    process_available_batches(
        warehouse, f"monitor_{spec.name}", counts_df, process_batch
    )


def maintain_mart(warehouse: Warehouse, inbox: str) -> None:
    """Upsert the company-months changed by each batch into ``mart_by_sector``. Rows may arrive in any order."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        updates_df, months = materialize_with_months(batch_df, "date_key")
        replace_by_key(warehouse.table(SECTOR_MART), updates_df, months=months)

    streams = {
        spec: read_inbox_stream(warehouse.spark, inbox, spec) for spec in MART_FACTS
    }
    process_available_batches(
        warehouse, "maintain_mart", sector_summary(streams), upsert_batch
    )


def match_losses(
    warehouse: Warehouse, inbox: str, reach: timedelta = MATCH_WINDOW
) -> None:
    """Update ``loss_matches`` with each loss's contract totals for the same month and segment, loaded within ``reach``.

    A stream-stream join would produce every loss-contract pair in a skewed segment. Instead, contracts are
    pre-aggregated by segment and load time, and matches are recomputed for the segments affected by each batch.
    """
    spark = warehouse.spark
    join_columns = [*_MATCH_KEY, "created_at"]
    contracts_df = (
        read_inbox_stream(spark, inbox, AUTO_CONTRACT.table)
        .dropna(subset=join_columns)
        .select(*join_columns, "elapsed_premium")
    )
    losses_df = (
        read_inbox_stream(spark, inbox, AUTO_LOSS.table)
        .withColumnRenamed("id", "loss_id")
        .select(*_LOSS_COLUMNS)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        premiums_table = warehouse.table(PREMIUM_ARRIVALS)
        matches_table = warehouse.table(LOSS_MATCHES)
        if matches_table.version.mark == batch_id:
            return
        aggregated_df = batch_df.groupBy(*_LOSS_COLUMNS).agg(
            count("*").alias("contract_rows"),
            count("elapsed_premium").alias("premium_values"),
            total("elapsed_premium").alias("elapsed_premium"),
        )
        new_df, months = materialize_with_months(aggregated_df, "date_key")
        if premiums_table.version.mark != batch_id:
            premiums_table = premiums_table.append(
                new_df.filter("loss_id IS NULL"), mark=batch_id
            )
        existing_df = matches_table.read(months)
        affected_losses_df = union_all(
            [
                semi_join(existing_df, new_df, _MATCH_KEY),
                new_df.filter("loss_id IS NOT NULL"),
            ]
        ).select(*_LOSS_COLUMNS)
        premiums_df = premiums_table.read(months).withColumn(
            "elapsed_premium", widen_integer("elapsed_premium")
        )
        candidates_df = semi_join(premiums_df, new_df, _MATCH_KEY)
        matched_df = sum_within_window(
            affected_losses_df,
            candidates_df,
            _MATCH_KEY,
            "created_at",
            reach,
            _PREMIUM_SUM_COLUMNS,
        ).selectExpr(
            *_LOSS_COLUMNS,
            "contract_rows",
            "if(premium_values > 0, bigint(elapsed_premium), NULL) AS elapsed_premium",
        )
        matches_table.draft_append(
            matched_df, new_df.select(*_MATCH_KEY).distinct(), months, mark=batch_id
        ).publish()

    process_available_batches(
        warehouse, "match_losses", union_all([contracts_df, losses_df]), process_batch
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored motor contracts through :func:`monitor_quality` and return the final report."""
    warehouse = replay_tables(
        monitor_quality,
        read_tables(spark, data_dir, [AUTO_CONTRACT.table]),
        "created_at",
    )
    return warehouse.read(quality_report_table(AUTO_CONTRACT.table))


def stream_mart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the mart's six input tables through :func:`maintain_mart` and return the resulting mart."""
    warehouse = replay_tables(
        maintain_mart, read_tables(spark, data_dir, MART_FACTS), "created_at"
    )
    return mart_figures(warehouse.table(SECTOR_MART))


def stream_premium_loss_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored motor facts through :func:`match_losses` and return all losses, including unmatched ones."""
    matches_df = replay_tables(
        match_losses, read_tables(spark, data_dir, MOTOR_FACT_TABLES), "created_at"
    ).read(LOSS_MATCHES)
    return matches_df.select(
        "loss_id", "date_key", "loss_amount", "contract_rows", "elapsed_premium"
    )
