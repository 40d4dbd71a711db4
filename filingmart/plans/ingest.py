"""Ingest responses from the service or a landing directory, and load their individual items into the warehouse."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from filingmart.functions.dates import (
    is_month_in_calendar,
    month_index,
    month_from_index,
    utc_timestamp_lit,
)
from filingmart.model.feeds import FEEDS
from filingmart.model.specs import Feed, TableSpec
from filingmart.model.tables import (
    FEED_MONTH_KEY,
    FEED_PAGES,
    FEED_SOURCES,
    FETCH_KEY,
    PAGE_KEY,
    SERVICE_RESPONSES,
)
from filingmart.operators.joins import semi_join, anti_join, lookup_join
from filingmart.operators.merge import insert_if_absent
from filingmart.operators.rules import ConstraintViolation
from filingmart.runtime.parallel import (
    map_concurrently,
    ensure_min_partitions,
    run_concurrently,
)
from filingmart.runtime.scratch import new_output_path
from filingmart.sources import http
from filingmart.sources.fetches import FetchFilter, read_fetches, read_raw_fetches
from filingmart.sources.items import (
    raw_item_fields,
    select_feed_columns,
    field_name_for_slot,
)
from filingmart.sources.page_files import read_page_files, write_page_files
from filingmart.sources.pages import summarize_pages, trace_pagination
from filingmart.sources.service import (
    LiveService,
    RecordedService,
    ServiceSettings,
    paginate_fetches,
)
from filingmart.sources.stored import read_pages, read_tables
from filingmart.sources.warehouse import Table, Warehouse

REQUEST_LOG = TableSpec("request_log", month_column="bas_ym")
RAW_ITEMS = TableSpec("raw_items", folder_column="dataset")
BROKEN_PAGES_QUARANTINE = "quarantine_broken_pages"
BAD_ITEMS_QUARANTINE = "quarantine_bad_items"

# A replay makes no network calls, so these settings only affect the logged requests.
_REPLAY_SETTINGS = ServiceSettings(
    endpoint="recorded://{source_id}", service_key="unused"
)


def generate_feed_months(
    sources: DataFrame, feeds: Sequence[Feed], first_month: Column, last_month: Column
) -> DataFrame:
    """Generate one row per ``source_id``, feed and month from ``first_month`` through ``last_month``.

    If ``sources`` has an ``endpoint`` column, it is retained and sources with a null or empty endpoint are dropped.
    """
    if "endpoint" in sources.columns:
        selected_sources = sources.filter("endpoint != ''").selectExpr(
            "source_id", "trim(TRAILING '/' FROM endpoint) AS endpoint"
        )
    else:
        selected_sources = sources.select("source_id")
    first_index = month_index(first_month)
    last_index = month_index(last_month)
    months = transform(
        when(first_index <= last_index, sequence(first_index, last_index)),
        month_from_index,
    )
    return (
        selected_sources.dropDuplicates(["source_id"])
        .withColumn("dataset", explode(lit([feed.name for feed in feeds])))
        .withColumn("bas_ym", explode(months))
    )


def find_missing_feed_months(
    feed_months: DataFrame, saved_pages: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Return the ``feed_months`` that have no complete fetch in ``saved_pages``."""
    pagination = trace_pagination(
        summarize_pages(saved_pages, feeds), sized_by=saved_pages
    )
    return anti_join(
        feed_months, pagination.filter("state = 'complete'"), FEED_MONTH_KEY
    )


def fetch_feed_months(
    warehouse: Warehouse,
    feed_months: DataFrame,
    settings: ServiceSettings,
    feeds: Sequence[Feed] = FEEDS,
    run_time: datetime | None = None,
    transport: Callable[[str, float], str] = http.get_text,
) -> DataFrame:
    """Fetch all pages for each source, feed and month in ``feed_months``, landing the responses in ``feed_pages``.

    Returns this run's requests, which are also appended to ``request_log``.
    """
    service = LiveService(settings, feeds, warehouse, transport)
    requests = paginate_fetches(
        service, feed_months.withColumn("run_at", utc_timestamp_lit(run_time))
    )
    warehouse.table(REQUEST_LOG).append(requests)
    return requests


def fetch_from_mirror(
    warehouse: Warehouse,
    feed_months: DataFrame,
    responses: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run the equivalent of :func:`fetch_feed_months` offline, against a table of recorded service ``responses``.

    A request with no matching row gets no response, and only requested pages are landed.
    """
    run_at = utc_timestamp_lit(run_time)
    pages = responses.withColumns({"run_at": run_at, "received_at": run_at})
    requests = paginate_fetches(
        RecordedService(_REPLAY_SETTINGS, feeds, pages),
        feed_months.withColumn("run_at", run_at),
    )
    insert_if_absent(
        warehouse.table(FEED_PAGES),
        semi_join(pages, requests, PAGE_KEY).dropDuplicates(list(PAGE_KEY)),
    )
    warehouse.table(REQUEST_LOG).append(requests)
    return requests


def write_raw_items(
    warehouse: Warehouse, pages: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> Table:
    """Write the items of all complete fetches to ``raw_items`` with all their ``fields``, without validating values.

    Malformed pages do not fail the job. They are written to ``quarantine_broken_pages`` with their payloads, unless
    another copy of the page is readable. Both tables are produced from a single scan of ``pages``.
    """
    fetches = read_raw_fetches(
        pages,
        feeds,
        lambda df: df.withColumn("fields", raw_item_fields(col("item"))),
        keep_broken=True,
    )
    items = fetches.items(FetchFilter.COMPLETE).select(
        *FETCH_KEY, "item_no", "page_no", "fields"
    )
    unreadable_keys = fetches.pages.filter("item_count IS NULL").select(*PAGE_KEY)
    malformed_pages = lookup_join(
        fetches.broken_copies(), unreadable_keys, PAGE_KEY, "left_semi"
    ).select(*pages.columns)
    raw_items, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(RAW_ITEMS).replace(items),
        lambda: warehouse.table(BROKEN_PAGES_QUARANTINE).replace(malformed_pages),
    )
    return raw_items


def load_permissive(
    warehouse: Warehouse, pages: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Load the valid items of all complete fetches, whereas a strict load rejects a fetch for a single invalid value.

    Valid items are written to ``lenient_<feed>`` as typed rows, and invalid items to ``quarantine_bad_items`` in raw
    form. Nothing is published unless the rows written reconcile with the items read. Returns one row per invalid value,
    with the reason.
    """
    spark = warehouse.spark
    fetches = read_fetches(pages, feeds)
    items = fetches.items(FetchFilter.COMPLETE)
    item_key = (*FETCH_KEY, "item_no")
    field_errors = transform(
        expr("filter(map_entries(faults), fault -> fault.value IS NOT NULL)"),
        lambda entry: struct(
            field_name_for_slot(feeds, entry.key).alias("field"),
            entry.value.alias("reason"),
        ),
    )

    def draft_valid_items(feed: Feed) -> Table:
        valid_items = fetches.items(FetchFilter.COMPLETE, feed).filter("NOT is_bad")
        return warehouse.table(f"lenient_{feed.name}").draft(
            select_feed_columns(valid_items, feed, *item_key)
        )

    valid_drafts, quarantine_draft, (items_read,) = run_concurrently(
        spark,
        partial(map_concurrently, spark, feeds, draft_valid_items),
        lambda: warehouse.table(BAD_ITEMS_QUARANTINE).draft(
            items.filter("is_bad").select(
                *item_key, "raw_item", field_errors.alias("faults")
            )
        ),
        fetches.pages.filter(f"needed AND {FetchFilter.COMPLETE.value}")
        .selectExpr("coalesce(sum(item_count), 0)")
        .first,
    )
    drafts = [*valid_drafts.values(), quarantine_draft]
    if (
        rows_written := sum(draft.version.rows_written for draft in drafts)
    ) != items_read:
        raise ConstraintViolation(
            f"{items_read} items were read but {rows_written} were written"
        )
    warehouse.publish(drafts)
    invalid_values = quarantine_draft.read().selectExpr(
        *item_key, "raw_item", "inline(faults)"
    )
    return invalid_values.selectExpr(
        *item_key, "field", "raw_item[field] AS raw_value", "reason"
    )


def fetch_paged_replay(
    spark: SparkSession, data_dir: str, settings: ServiceSettings = _REPLAY_SETTINGS
) -> DataFrame:
    """Replay the pagination of every saved fetch against its recorded pages and return the required requests."""
    service = RecordedService(settings, FEEDS, read_pages(spark, data_dir))
    return paginate_fetches(service, service.fetches()).filter("outcome != 'surplus'")


def fetch_live_feeds(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Fetch the feed months that have no complete saved fetch, from every listed source with an endpoint.

    The ``service_responses`` table in ``data_dir`` replaces network calls and determines the month range. The pages
    land in a new warehouse, and its request log is returned.
    """
    sources, responses = read_tables(
        spark, data_dir, [FEED_SOURCES, SERVICE_RESPONSES]
    ).values()
    first_month, last_month = (
        responses.filter(is_month_in_calendar(col("bas_ym")))
        .select(F.min("bas_ym"), F.max("bas_ym"))
        .first()
    )
    feed_months = generate_feed_months(
        sources, FEEDS, lit(first_month or ""), lit(last_month or "")
    )
    missing_feed_months = find_missing_feed_months(
        feed_months, read_pages(spark, data_dir), FEEDS
    )
    return fetch_from_mirror(
        Warehouse.fresh(spark),
        missing_feed_months,
        ensure_min_partitions(responses),
        run_time=run_time,
    )


def ingest_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved pages as text files to a landing directory, ingest it and return the raw items."""
    landing_dir = new_output_path(spark, "landing")
    write_page_files(
        read_pages(spark, data_dir).hint("rebalance", "dataset", "bas_ym"), landing_dir
    )
    raw_items = write_raw_items(
        Warehouse.fresh(spark), read_page_files(spark, landing_dir)
    )
    return raw_items.read().selectExpr(
        *FETCH_KEY,
        "item_no",
        "page_no",
        "size(fields) AS field_count",
        "fields['basYm'] AS item_ym",
        "fields['fncoCd'] AS company_code",
        "fields['fncoNm'] AS company_name",
    )


def bad_value_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved pages permissively into a new warehouse and return each value that would fail a strict load."""
    return load_permissive(Warehouse.fresh(spark), read_pages(spark, data_dir))
