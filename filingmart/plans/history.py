"""Version history and restatements of reported figures across fetches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    lead,
    lit,
    max_by,
    percentile_approx,
)

from filingmart.functions.dates import (
    month_index_from_timestamp,
    month_from_index,
    utc_timestamp_lit,
)
from filingmart.functions.numbers import total
from filingmart.model.feeds import (
    LIFE_FINANCE,
    LIFE_GENERAL,
    LIFE_KPI,
    NONLIFE_FINANCE,
    NONLIFE_GENERAL,
)
from filingmart.model.specs import ColumnSpec, TableSpec
from filingmart.model.tables import FETCH_COLUMNS, SNAPSHOT_KEY, get_sector
from filingmart.operators.groups import Groups, apply_per_group
from filingmart.operators.joins import semi_join, anti_join, lookup_join, union_all
from filingmart.runtime.scratch import materialize, materialize_with_metrics
from filingmart.sources.fetches import StagedFetches, FetchFilter, read_fetches
from filingmart.sources.stored import read_pages, read_sectors
from filingmart.sources.warehouse import Table, Warehouse, materialize_with_months

_SOURCE_MONTH_KEY = ("source_id", "bas_ym")
_RUN_KEY = (*_SOURCE_MONTH_KEY, "run_at")
_KPI_KEY = (*_SOURCE_MONTH_KEY, "company_name", "kpi_code")
_SECTOR_EXPR = "substring_index(dataset, '_', 1) AS sector"

KPI_HISTORY = TableSpec(
    "history_life_kpi",
    columns=(
        ColumnSpec("source_id", "bigint"),
        ColumnSpec("bas_ym", "string"),
        ColumnSpec("company_name", "string"),
        ColumnSpec("kpi_code", "string"),
        ColumnSpec("version_no", "int"),
        ColumnSpec("kpi_amount", "bigint"),
        ColumnSpec("valid_from", "timestamp_ntz"),
        ColumnSpec("valid_to", "timestamp_ntz"),
        ColumnSpec("fetch_count", "bigint"),
    ),
    key=(*_KPI_KEY, "version_no"),
    month_column="bas_ym",
)

# The fetches already merged into the history, and the amount each one reported for each KPI.
KPI_RUNS = TableSpec("history_life_kpi_runs", FETCH_COLUMNS, month_column="bas_ym")
KPI_OBSERVATIONS = TableSpec("history_life_kpi_sightings", month_column="bas_ym")


def merge_kpi_history(warehouse: Warehouse, runs: DataFrame, items: DataFrame) -> Table:
    """Merge accepted life KPI fetches (``runs`` and their ``items``) into the SCD Type 2 history of each KPI.

    A version stays open while consecutive fetches of a source and month report the same amount. It is closed when the
    amount changes or a fetch omits the KPI. Each source and month with a new fetch is recomputed from all of its
    fetches, so the result does not depend on merge order.
    """
    history = warehouse.table(KPI_HISTORY)
    runs_table = warehouse.table(KPI_RUNS)
    new_runs, months = materialize_with_months(
        anti_join(runs, runs_table.read(), _RUN_KEY), "bas_ym"
    )
    if not months:
        return history.create()
    last_amount = max_by("kpi_amount", "item_no").alias("kpi_amount")
    observations = (
        semi_join(items, new_runs, _RUN_KEY)
        .groupBy(*_KPI_KEY, "run_at")
        .agg(last_amount)
    )
    drafts = runs_table.draft_append(new_runs), warehouse.table(
        KPI_OBSERVATIONS
    ).draft_append(observations)
    versions = _build_version_history(
        *(
            semi_join(draft.read(months), new_runs, _SOURCE_MONTH_KEY)
            for draft in drafts
        )
    )
    history = history.draft_append(
        versions, new_runs.select(*_SOURCE_MONTH_KEY).distinct(), months
    )
    warehouse.publish([*drafts, history])
    return history


def find_restated_lines(stored: DataFrame, fetches: StagedFetches) -> DataFrame:
    """Return the balance-sheet lines that the current fetches would add, remove or change in the stored snapshots."""
    snapshot_key = ("sector", *SNAPSHOT_KEY)
    line_key = (*snapshot_key, "company_name", "account_code")
    fetched = _union_sector_rows(
        fetches, (LIFE_FINANCE, NONLIFE_FINANCE), FetchFilter.CURRENT
    )
    common_snapshots = materialize(
        semi_join(
            fetches.keys().selectExpr(_SECTOR_EXPR, *SNAPSHOT_KEY), stored, snapshot_key
        )
    )
    combined = union_all(
        [
            stored.select(*line_key, "amount", "id"),
            fetched.select(*line_key, "amount", "item_no"),
        ]
    )
    return (
        lookup_join(combined, common_snapshots, snapshot_key, "left_semi")
        .groupBy(*line_key)
        .agg(
            expr(
                "CASE 0 WHEN count(id) THEN 'added' WHEN count(item_no) THEN 'removed' ELSE 'changed' END change"
            ),
            max_by("amount", "id").alias("old_amount"),
            max_by("amount", "item_no").alias("new_amount"),
        )
        .filter("change != 'changed' OR old_amount IS DISTINCT FROM new_amount")
        .withColumn("difference", expr("new_amount - old_amount"))
    )


def figure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the life capital KPI history incrementally: load the earlier half of the fetches, then merge in the rest."""
    warehouse = Warehouse.fresh(spark)
    fetches = read_fetches(read_pages(spark, data_dir, [LIFE_KPI]), [LIFE_KPI])
    runs = fetches.keys(FetchFilter.ACCEPTED)
    items = fetches.rows(LIFE_KPI, FetchFilter.ACCEPTED)
    (median_run_at,) = runs.select(percentile_approx("run_at", 0.5)).first()
    merge_kpi_history(
        warehouse, runs.filter(col("run_at") <= utc_timestamp_lit(median_run_at)), items
    )
    return merge_kpi_history(warehouse, runs, items).read()


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a reload by listing the balance-sheet figures that the saved pages would add, remove or change."""
    feeds = (LIFE_FINANCE, NONLIFE_FINANCE)
    fetches = read_fetches(read_pages(spark, data_dir, feeds), feeds)
    return find_restated_lines(read_sectors(spark, data_dir, "finance"), fetches)


def headcount_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time market headcount per sector and month, as of the end of each month in which fetches ran."""
    pages = read_pages(spark, data_dir)
    feeds = (LIFE_GENERAL, NONLIFE_GENERAL)
    run_month = month_index_from_timestamp(col("run_at"))
    cutoffs = lit(pages.select(collect_set(run_month)).first()[0]).cast("array<int>")
    fetches = read_fetches(pages, feeds)

    fetch_key = ("sector", *_SOURCE_MONTH_KEY, "run_at")
    # Only a month's last fetch can be in effect at month end, so each window partition has one row per run month.
    window = Window.partitionBy("sector", *_SOURCE_MONTH_KEY).orderBy("since")
    effective_fetches = (
        fetches.keys(FetchFilter.ACCEPTED)
        .groupBy(expr(_SECTOR_EXPR), *_SOURCE_MONTH_KEY, run_month.alias("since"))
        .agg(F.max("run_at").alias("run_at"))
        .withColumn("until", lead("since").over(window))
    )
    headcounts = lookup_join(
        _union_sector_rows(fetches, feeds, FetchFilter.ACCEPTED),
        effective_fetches,
        fetch_key,
        "inner",
    )
    periods = (
        union_all([headcounts, effective_fetches.withColumn("sources", lit(1))])
        .groupBy("sector", "bas_ym", "company_name", "since", "until")
        .agg(
            count("sources").alias("sources"),
            F.sum("employee_cnt").alias("employee_cnt"),
        )
    )
    period_cutoffs = F.filter(
        cutoffs,
        lambda month: (month >= col("since")) & (month < coalesce("until", month + 1)),
    )
    return (
        periods.withColumn("cutoff", explode(period_cutoffs))
        .groupBy(month_from_index(col("cutoff")).alias("as_of_ym"), "sector", "bas_ym")
        .agg(
            F.sum("sources").alias("source_count"),
            count_distinct("company_name").alias("company_count"),
            total("employee_cnt").alias("total_employee_cnt"),
        )
    )


def _union_sector_rows(
    fetches: StagedFetches, feeds: tuple, fetch_filter: FetchFilter
) -> DataFrame:
    return union_all(
        fetches.rows(feed, fetch_filter).withColumn(
            "sector", lit(get_sector(feed.table))
        )
        for feed in feeds
    )


def _build_version_history(runs: DataFrame, observations: DataFrame) -> DataFrame:
    """Build the version history from the complete ``runs`` and ``observations`` of the affected sources and months."""

    def assign_run_numbers(df: DataFrame, group: Groups) -> DataFrame:
        return group.running(df, ["run_at"], run_no=lit(1))

    runs, metrics = materialize_with_metrics(
        apply_per_group(runs.select(*_RUN_KEY), _SOURCE_MONTH_KEY, assign_run_numbers),
        most=F.max("run_no"),
    )
    versions = (
        apply_per_group(
            lookup_join(observations, runs, _RUN_KEY, "inner"),
            _KPI_KEY,
            _assign_version_numbers,
            at_most=metrics["most"],
        )
        .groupBy(*_KPI_KEY, "version_no", "kpi_amount")
        .agg(
            expr("min(run_at) valid_from"),
            expr("count(*) fetch_count"),
            expr("max(run_no) + 1 AS run_no"),
        )
    )
    return lookup_join(
        versions,
        runs.withColumnRenamed("run_at", "valid_to"),
        [*_SOURCE_MONTH_KEY, "run_no"],
    )


def _assign_version_numbers(observations: DataFrame, figure: Groups) -> DataFrame:
    """Add ``version_no``, starting a new version unless the immediately preceding run reported the same amount."""
    with_previous = figure.previous(
        observations, ["run_no"], before=expr("struct(run_no, kpi_amount)")
    )
    is_same_version = "before.run_no = run_no - 1 AND before.kpi_amount = kpi_amount"
    return figure.running(
        with_previous, ["run_no"], version_no=expr(f"if({is_same_version}, 0, 1)")
    )
