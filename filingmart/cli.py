"""Command-line interface with one subcommand per job, for use by a scheduler. Failed commands exit with status 1."""

import argparse
import os
import sys
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from filingmart.functions.dates import get_calendar_range, validate_month
from filingmart.model.feeds import (
    AUTO_FEEDS,
    FEEDS,
    LIFE_FEEDS,
    LIFE_FINANCE,
    NONLIFE_FEEDS,
    NONLIFE_FINANCE,
)
from filingmart.model.specs import TableSpec
from filingmart.model.tables import (
    COMPANY_FACT_TABLES,
    DIM_DATE,
    FACT_TABLES,
    FEED_PAGES,
    FEED_SOURCES,
    MART,
    STAR_SCHEMA,
)
from filingmart.operators.browse import head, tail
from filingmart.operators.rules import get_declared_checks
from filingmart.plans.calendar import get_calendar_months, populate_calendar
from filingmart.plans.daily import FeedLoadError, load_month, resolve_load_month
from filingmart.plans.dimensions import PRODUCT_SOURCES, merge_companies, merge_products
from filingmart.plans.exports import (
    HEADLINE_ACCOUNTS,
    export_accounts,
    serve_calendar,
    serve_mart,
)
from filingmart.plans.ingest import (
    generate_feed_months,
    fetch_feed_months,
    find_missing_feed_months,
)
from filingmart.plans.mart import MART_FACTS, rebuild_mart
from filingmart.plans.rebuild import rebuild_warehouse
from filingmart.plans.refresh import refresh_changed_months, refresh_facts
from filingmart.plans.setup import create_tables, migrate_facts
from filingmart.plans.upkeep import compact_pages
from filingmart.quality.gate import run_quality_checks, raise_on_findings
from filingmart.runtime.scratch import scratch_scope
from filingmart.runtime.session import build_session
from filingmart.sources.database import Database
from filingmart.sources.fetches import read_fetches
from filingmart.sources.service import ServiceSettings
from filingmart.sources.stored import (
    FactFrames,
    read_pages,
    read_table,
    read_tables,
    union_sectors,
)
from filingmart.sources.warehouse import Table, Warehouse
from filingmart.streaming.facts import maintain_mart, match_losses, monitor_quality
from filingmart.streaming.pages import land_pages, track_fetches
from filingmart.streaming.snapshots import (
    PENDING_PAGES,
    abandon_stalled_fetches,
    refresh_snapshots,
)

# Settings read from environment variables. Passing secrets this way keeps them out of process listings.
MONTH_ENV_VAR = "FILINGMART_MONTH"
ENDPOINT_ENV_VAR = "FILINGMART_ENDPOINT"
SERVICE_KEY_ENV_VAR = "FILINGMART_SERVICE_KEY"
DATABASE_ENV_VARS = {"user": "FILINGMART_DB_USER", "password": "FILINGMART_DB_PASSWORD"}

_FEED_GROUPS = {"auto": AUTO_FEEDS, "life": LIFE_FEEDS, "nonlife": NONLIFE_FEEDS}
_TABLE_SPECS = {spec.name: spec for spec in STAR_SCHEMA}
_STREAMING_JOBS = {
    "land-pages": land_pages,
    "track-fetches": track_fetches,
    "refresh-snapshots": refresh_snapshots,
    "monitor-quality": monitor_quality,
    "maintain-mart": maintain_mart,
    "match-losses": match_losses,
}

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    errors = ()
    try:
        with scratch_scope():
            options.run(
                Warehouse(
                    SparkSession.getActiveSession() or build_session(),
                    options.warehouse,
                ),
                options,
            )
    except* (
        ValueError,
        FileNotFoundError,
        AnalysisException,
        FeedLoadError,
    ) as error_group:
        errors = error_group.exceptions
    for error in errors:
        print(f"error: {error}", file=sys.stderr)
    return 1 if errors else 0


def _create_schema(warehouse: Warehouse, options: Options) -> None:
    """Create the star schema and populate the date dimension; with --data, also migrate existing facts."""
    if options.data:
        counts_df = migrate_facts(warehouse, read_tables(warehouse.spark, options.data))
        _show_totals(
            counts_df,
            ["table_name"],
            "rows_read",
            "rows_loaded",
            "bad_date",
            "too_long",
        )
    else:
        create_tables(warehouse)
        _print_rows_written(populate_calendar(warehouse))


def _fill_calendar(warehouse: Warehouse, options: Options) -> None:
    """Insert missing dates into the date dimension."""
    _print_rows_written(populate_calendar(warehouse, options.first, options.last))


def _fetch(warehouse: Warehouse, options: Options) -> None:
    """Fetch the reporting month from the statistics service; with --since, backfill all missing months up to it."""
    overrides = {
        feed.name: os.environ.get(f"{ENDPOINT_ENV_VAR}_{feed.name.upper()}")
        for feed in FEEDS
    }
    if options.source_list:
        endpoint = "{endpoint}"
        sources_df = read_table(warehouse.spark, options.source_list, FEED_SOURCES)
    else:
        endpoint = options.endpoint
        sources_df = warehouse.spark.createDataFrame(
            pa.table({"source_id": options.sources})
        )
    settings = ServiceSettings(endpoint, os.environ.get(SERVICE_KEY_ENV_VAR), overrides)
    month = _get_reporting_month(options)
    pending_df = generate_feed_months(
        sources_df, FEEDS, lit(validate_month(options.since or month)), lit(month)
    )
    if options.since:
        pending_df = find_missing_feed_months(
            pending_df,
            warehouse.read(FEED_PAGES).filter(col("bas_ym") >= options.since),
            FEEDS,
        )
    requests_df = fetch_feed_months(
        warehouse, pending_df, settings, run_time=options.run_time
    )
    _show_totals(
        requests_df.withColumn("pages", lit(1)),
        ["dataset", "outcome"],
        "pages",
        "item_count",
    )
    if failed_count := requests_df.filter("outcome = 'broken'").count():
        raise ValueError(
            f"{failed_count} fetches ended on a page that did not come or could not be read; see request_log"
        )


def _daily_load(warehouse: Warehouse, options: Options) -> None:
    """Overwrite each source's facts with its fetch of the reporting month. Fails at the end if a fetch was rejected."""
    report_df = load_month(
        warehouse,
        options.data or warehouse.root,
        _FEED_GROUPS[options.group],
        _get_reporting_month(options),
    )
    saved_df = (
        warehouse.table(f"report_daily_{options.group}").replace(report_df).read()
    )
    _show_totals(
        saved_df, ["table_name", "bas_ym", "outcome"], "rows_before", "rows_after"
    )
    if failed_count := saved_df.filter("outcome = 'failed'").count():
        raise ValueError(
            f"{failed_count} loads had only rejected fetches and kept their old rows; see fetch_log"
        )


def _refresh_months(warehouse: Warehouse, options: Options) -> None:
    """Merge months that are new or restated since the last refresh into the fact tables, leaving others unchanged."""
    if options.full:
        report_df = refresh_facts(
            warehouse,
            read_fetches(
                _load_pages(warehouse, options), FEEDS, get_calendar_months(warehouse)
            ),
        )
    else:
        report_df = refresh_changed_months(warehouse, options.data or warehouse.root)
    if report_df is None:
        print("nothing has changed since the last refresh")
    else:
        _show_totals(report_df, ["table_name", "action"], "rows_before", "rows_after")


def _refresh_all(warehouse: Warehouse, options: Options) -> None:
    """Run the calendar, load, quality report and mart steps. Reuse a run id to resume that run."""
    run_log = rebuild_warehouse(
        warehouse, _load_pages(warehouse, options), options.run_id, options.strict
    )
    _show_all_rows(run_log.entries().orderBy("ended_at").drop("error"))


def _compact(warehouse: Warehouse, options: Options) -> None:
    """Compact the star schema tables; optionally archive superseded pages and abandon stalled fetches."""
    if options.abandon_before:
        print(
            f"stalled fetches abandoned: {abandon_stalled_fetches(warehouse, options.abandon_before).count()}"
        )
    if options.archive_before:
        counts_df = compact_pages(warehouse, options.archive_before)
        _show_totals(
            counts_df, ["dataset"], "copies_removed", "pages_archived", "pages_kept"
        )
    compacted_tables = [
        warehouse.table(spec).compact() for spec in (*STAR_SCHEMA, PENDING_PAGES)
    ]
    for table in [*compacted_tables, warehouse.table(FEED_PAGES)]:
        for folder in table.unused_folders():
            print(f"no longer used: {folder}")


def _quality_gate(warehouse: Warehouse, _: Options) -> None:
    """Fail if a required column has nulls or a business key has duplicates."""
    raise_on_findings(
        run_quality_checks(
            get_declared_checks(_read_required_tables(warehouse, FACT_TABLES))
        )
    )
    print("all quality checks passed")


def _build_mart(warehouse: Warehouse, options: Options) -> None:
    """Rebuild the monthly mart from the fact tables."""
    _print_rows_written(
        rebuild_mart(
            warehouse, _read_required_tables(warehouse, MART_FACTS), options.by_sector
        )
    )


def _merge_dimensions(warehouse: Warehouse, _: Options) -> None:
    """Add new insurers and products to their dimensions."""
    _print_rows_written(
        merge_companies(
            warehouse, _read_required_tables(warehouse, COMPANY_FACT_TABLES)
        )
    )
    _print_rows_written(
        merge_products(warehouse, _read_required_tables(warehouse, PRODUCT_SOURCES))
    )


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Run a streaming job over all new files in an inbox directory."""
    _STREAMING_JOBS[options.job](warehouse, options.inbox)


def _inspect(warehouse: Warehouse, options: Options) -> None:
    """Show a table's row count and its first and last rows."""
    df = warehouse.read(_TABLE_SPECS.get(options.table, TableSpec(options.table)))
    sort_cols = options.order_by or df.columns[:1]
    print(f"{options.table}: {df.count()} rows")
    for take_rows in (head, tail):
        take_rows(df, sort_cols, options.rows).show(options.rows, truncate=False)


def _sql(warehouse: Warehouse, options: Options) -> None:
    """Run a Spark SQL query over the warehouse's tables."""
    warehouse.create_views()
    warehouse.spark.sql(options.query).show(options.rows, truncate=False)


def _extract(warehouse: Warehouse, options: Options) -> None:
    """Export balance-sheet accounts as CSV files."""
    finance_df = union_sectors(
        _read_required_tables(warehouse, [LIFE_FINANCE.table, NONLIFE_FINANCE.table])
    )
    start_date, end_date = get_calendar_range()
    exported_df = export_accounts(
        finance_df,
        options.output,
        options.first or start_date,
        options.last or end_date,
        options.accounts,
    )
    print(f"{options.output}: {exported_df.count()} rows written")


def _publish(warehouse: Warehouse, options: Options) -> None:
    """Overwrite a table in a relational database with the warehouse's rows. The date dimension is insert-only."""
    properties = {
        name: os.environ[env_var]
        for name, env_var in DATABASE_ENV_VARS.items()
        if env_var in os.environ
    }
    database = Database(warehouse.spark, options.url, properties)
    spec = _TABLE_SPECS[options.table]
    df = _read_required_tables(warehouse, [spec])[spec]
    if spec in (DIM_DATE, MART):
        print(
            f"{DIM_DATE.name}: {serve_calendar(database, warehouse.read(DIM_DATE))} rows written"
        )
    if spec != DIM_DATE:
        rows_written = (
            serve_mart(database, df)
            if spec == MART
            else database.replace_table(spec, df)
        )
        print(f"{spec.name}: {rows_written} rows written")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="filingmart", description="A warehouse for monthly insurance statistics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.add_argument(
            "--warehouse",
            required=True,
            help="the folder that holds the warehouse's tables",
        )
        subparser.set_defaults(run=handler)
        return subparser

    data_args, month_args, date_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    data_args.add_argument(
        "--data",
        help="a folder with feed_pages.parquet; by default the pages landed in the warehouse",
    )
    month_args.add_argument(
        "--month",
        default="",
        help=f"YYYYMM; by default ${MONTH_ENV_VAR}, else the latest published",
    )
    month_args.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO 8601, UTC unless stated; by default now",
    )
    date_args.add_argument(
        "--first",
        type=date.fromisoformat,
        help="YYYY-MM-DD; by default the calendar's first day",
    )
    date_args.add_argument(
        "--last",
        type=date.fromisoformat,
        help="YYYY-MM-DD; by default the calendar's last day",
    )

    add_command("create", _create_schema).add_argument(
        "--data", help="a folder with the eleven fact_*.parquet tables"
    )
    add_command("calendar", _fill_calendar, date_args)
    fetch = add_command("fetch", _fetch, month_args)
    fetch.add_argument(
        "--endpoint",
        default=os.environ.get(ENDPOINT_ENV_VAR),
        help="may contain {source_id}",
    )
    fetch.add_argument(
        "--sources",
        type=int,
        nargs="+",
        default=[1],
        help="the ids of the sources to ask",
    )
    fetch.add_argument(
        "--source-list",
        help="a folder with feed_sources, to ask each source at its own endpoint",
    )
    fetch.add_argument("--since", help="the first month to backfill, as YYYYMM")
    add_command("daily-load", _daily_load, data_args, month_args).add_argument(
        "group", choices=_FEED_GROUPS
    )
    refresh = add_command("refresh-months", _refresh_months, data_args)
    refresh.add_argument(
        "--full",
        action="store_true",
        help="also load again what an earlier refresh has dealt with",
    )
    rebuild = add_command("refresh-all", _refresh_all, data_args)
    rebuild.add_argument("--run-id", required=True, help="a name for this run")
    rebuild.add_argument(
        "--strict",
        action="store_true",
        help="let quality findings stop the run before the mart",
    )
    compact = add_command("compact", _compact)
    compact.add_argument(
        "--archive-before",
        type=datetime.fromisoformat,
        help="replaced fetches before this time move",
    )
    compact.add_argument(
        "--abandon-before",
        type=datetime.fromisoformat,
        help="give up held fetches silent since then",
    )
    add_command("quality-gate", _quality_gate)
    add_command("build-mart", _build_mart).add_argument(
        "--by-sector", action="store_true", help="keep sectors apart"
    )
    add_command("merge-dimensions", _merge_dimensions)
    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="a folder with a subfolder of Parquet files per table",
    )
    inspect = add_command("inspect", _inspect)
    inspect.add_argument("table")
    inspect.add_argument("--order-by", nargs="+", help="by default the first column")
    inspect.add_argument(
        "--rows", type=int, default=5, help="how many rows to show at each end"
    )
    sql = add_command("sql", _sql)
    sql.add_argument("query")
    sql.add_argument("--rows", type=int, default=20, help="how many rows to show")
    extract = add_command("extract", _extract, date_args)
    extract.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    extract.add_argument(
        "--accounts", nargs="+", default=HEADLINE_ACCOUNTS, help="account names"
    )
    publish = add_command("publish", _publish)
    publish.add_argument("table", choices=_TABLE_SPECS, metavar="table")
    publish.add_argument("--url", required=True, help="a JDBC URL")
    return parser


def _get_reporting_month(options: Options) -> str:
    return resolve_load_month(
        options.month, os.environ.get(MONTH_ENV_VAR), options.run_time
    )


def _load_pages(warehouse: Warehouse, options: Options) -> DataFrame:
    return read_pages(warehouse.spark, options.data or warehouse.root)


def _read_required_tables(
    warehouse: Warehouse, specs: Collection[TableSpec]
) -> FactFrames:
    """Read the given tables, raising ``FileNotFoundError`` if none of them exists.

    Missing tables read as empty, so a mistyped path would otherwise pass the quality gate or empty a published table.
    """
    if not any(warehouse.table(spec).exists for spec in specs):
        raise FileNotFoundError(
            f"{warehouse.root} has none of the tables {', '.join(spec.name for spec in specs)}"
        )
    return warehouse.read_all(specs)


def _print_rows_written(table: Table) -> None:
    print(f"{table.spec.name}: {table.version.rows_written} rows written")


def _show_totals(report_df: DataFrame, keys: Sequence[str], *count_cols: str) -> None:
    _show_all_rows(
        report_df.groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .orderBy(*keys)
    )


def _show_all_rows(df: DataFrame) -> None:
    df.show(df.count(), truncate=False)
