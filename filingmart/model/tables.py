"""Table specs for the star schema (three dimensions, eleven facts, one mart) and its ingestion tracking tables."""

from filingmart.model.feeds import COMPANY_FEEDS, FEEDS
from filingmart.model.specs import ColumnSpec, TableSpec

SECTORS = ("life", "nonlife")
COMPANY_NAME_WIDTH = 100

# Korean labels used in the filings and the warehouse.
TOTAL_ASSETS = "총자산"
STAFF_SUBTOTAL = "합계"
AGENT = "설계사"
DEATH = "사망"
INJURY = "부상"
MOTOR_LABEL = "자동차"
SECTOR_LABELS = {"life": "생명", "nonlife": "손해"}
COMPANY_TYPES = {"life": "생명보험", "nonlife": "손해보험"}

# Each (source, feed, month) can be fetched multiple times, and each fetch is paginated.
FEED_MONTH_KEY = ("source_id", "dataset", "bas_ym")
FETCH_KEY = (*FEED_MONTH_KEY, "run_at")
PAGE_KEY = (*FETCH_KEY, "page_no")

# Identifies a snapshot: the fact rows loaded by one fetch and overwritten by the next.
SNAPSHOT_KEY = ("source_id", "date_key")

FACT_TABLES = tuple(feed.table for feed in FEEDS)
COMPANY_FACT_TABLES = tuple(feed.table for feed in COMPANY_FEEDS)

DIM_DATE = TableSpec(
    "dim_date",
    columns=(
        ColumnSpec("date_key", "string", 8),
        ColumnSpec("full_date", "date"),
        ColumnSpec("year", "int"),
        ColumnSpec("month", "int"),
        ColumnSpec("day", "int"),
        ColumnSpec("quarter", "int"),
        ColumnSpec("week_of_year", "int"),
        ColumnSpec("day_of_week", "int"),
        ColumnSpec("is_weekend", "boolean"),
        ColumnSpec("created_at", "timestamp_ntz"),
    ),
    required=(
        "date_key",
        "full_date",
        "year",
        "month",
        "day",
        "quarter",
        "week_of_year",
        "day_of_week",
        "is_weekend",
    ),
    key=("date_key",),
    time_column="created_at",
    constrained=True,
)

DIM_COMPANY = TableSpec(
    "dim_insurance_company",
    columns=(
        ColumnSpec("company_id", "bigint"),
        ColumnSpec("company_name", "string", COMPANY_NAME_WIDTH),
        ColumnSpec("company_type", "string", 20),
        ColumnSpec("added_in_run", "int"),
        ColumnSpec("created_at", "timestamp_ntz"),
    ),
    required=("company_name",),
    key=("company_name",),
    id_column="company_id",
    time_column="created_at",
    constrained=True,
)

DIM_PRODUCT = TableSpec(
    "dim_insurance_type",
    columns=(
        ColumnSpec("type_id", "bigint"),
        ColumnSpec("type_name", "string", COMPANY_NAME_WIDTH),
        ColumnSpec("type_category", "string", 50),
        ColumnSpec("added_in_run", "int"),
    ),
    required=("type_name",),
    key=("type_name", "type_category"),
    id_column="type_id",
    constrained=True,
)

MART = TableSpec(
    "mart_monthly_summary",
    columns=(
        ColumnSpec("id", "bigint"),
        ColumnSpec("date_key", "string", 8),
        ColumnSpec("company_name", "string", COMPANY_NAME_WIDTH),
        ColumnSpec("company_type", "string", 20),
        ColumnSpec("total_employee_cnt", "bigint"),
        ColumnSpec("total_asset", "bigint"),
        ColumnSpec("new_contract_cnt", "bigint"),
        ColumnSpec("updated_at", "timestamp_ntz"),
    ),
    id_column="id",
    time_column="updated_at",
    month_column="date_key",
)

STAR_SCHEMA = (DIM_DATE, DIM_COMPANY, DIM_PRODUCT, *FACT_TABLES, MART)

FETCH_COLUMNS = (
    ColumnSpec("source_id", "bigint"),
    ColumnSpec("dataset", "string"),
    ColumnSpec("bas_ym", "string"),
    ColumnSpec("run_at", "timestamp_ntz"),
)

FEED_PAGES = TableSpec(
    "feed_pages",
    columns=(
        *FETCH_COLUMNS,
        ColumnSpec("page_no", "int"),
        ColumnSpec("received_at", "timestamp_ntz"),
        ColumnSpec("payload", "string"),
    ),
    key=PAGE_KEY,
    month_column="bas_ym",
    folder_column="dataset",
)

FEED_SOURCES = TableSpec(
    "feed_sources",
    columns=(
        ColumnSpec("source_id", "bigint"),
        ColumnSpec("source_name", "string"),
        ColumnSpec("endpoint", "string"),
    ),
    key=("source_id",),
)

# A mirror of the service, holding each source's response to each request.
SERVICE_RESPONSES = TableSpec(
    "service_responses",
    columns=tuple(
        column
        for column in FEED_PAGES.columns
        if column.name not in ("run_at", "received_at")
    ),
)

FETCH_LOG = TableSpec(
    "fetch_log",
    columns=(
        *FETCH_COLUMNS,
        ColumnSpec("status", "string"),
        ColumnSpec("pages_saved", "bigint"),
        ColumnSpec("page_copies", "bigint"),
        ColumnSpec("item_count", "bigint"),
    ),
    key=FETCH_KEY,
    month_column="bas_ym",
)


def get_company_fact_table(sector: str, subject: str) -> TableSpec:
    """Return the fact table for a sector and subject (``general``, ``finance``, ``business`` or ``kpi``)."""
    return {table.name: table for table in COMPANY_FACT_TABLES}[
        f"fact_{sector}_{subject}"
    ]


def get_sector(table: TableSpec) -> str:
    """Return the sector of a fact table: ``life``, ``nonlife`` or ``auto``."""
    return table.name.split("_")[1]
