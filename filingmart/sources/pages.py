"""Extract a feed's items from the JSON envelope of response pages, and determine which pages a fetch requires.

A response looks like ``{"response": {"body": {"tableList": [{"title", "totalCount", "items": {"item": [...]}}]}}}``.
``item`` may be a single object, and ``items``, ``item`` and ``totalCount`` may be absent. Any other structure marks
the page as *broken* (malformed). A broken page must never be treated as empty, because an empty fetch deletes the
stored data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    transform,
    when,
)

from filingmart.functions.json_text import (
    LITERAL_MARKER,
    STRICT_JSON_OPTIONS,
    JSON_STRING_PATTERN,
    strip_literal_marker,
    mark_unquoted_literals,
    quote_nested_fields,
)
from filingmart.functions.text import decode
from filingmart.model.specs import Feed
from filingmart.model.tables import FETCH_KEY, PAGE_KEY
from filingmart.operators.groups import Groups, apply_per_group

# Item schemas: fields as strings with unquoted literals marked, fields with their JSON types, or count only.
TEXT_ITEM_TYPE = "map<string,string>"
VARIANT_ITEM_TYPE = "map<string,variant>"
COUNT_ONLY_ITEM_TYPE = "struct<_unused:string>"

# Matches a key with an array or object value after the start of the items. Most payloads have none.
_NESTED_FIELD_PATTERN = r'(?s)\A(?>.*?"item"\s*+:).*?:\s*+[\[{]'


def parse_pages(
    pages: DataFrame, feeds: Sequence[Feed], item_type: str = TEXT_ITEM_TYPE
) -> DataFrame:
    """Parse the pages of ``feeds``, replacing ``payload`` with ``items``, ``item_count`` and ``total_count``.

    ``items`` and ``item_count`` are null for a broken page.
    """
    prepared_df = pages.filter(col("dataset").isin([feed.name for feed in feeds]))
    payload = col("payload")
    if item_type == TEXT_ITEM_TYPE:
        flat_payload = when(
            payload.rlike(_NESTED_FIELD_PATTERN), quote_nested_fields(payload, "item")
        ).otherwise(payload)
        prepared_df = prepared_df.withColumn("payload", flat_payload)
        payload = mark_unquoted_literals(payload)
    prepared_df = prepared_df.withColumns(
        {
            # Spark ignores anything after the first JSON value, so wrap the payload in an array with a sentinel.
            # The sentinel is the second element only if the payload is exactly one JSON value.
            "payload": concat(
                lit(f'{{"{LITERAL_MARKER}":['),
                payload,
                lit(f',{{"{LITERAL_MARKER}":true}}]}}'),
            ),
            "_title": decode(col("dataset"), {feed.name: feed.title for feed in feeds}),
        }
    )
    parsed_df = _parse_irregular_pages(
        _parse_regular_pages(prepared_df, item_type), item_type
    )
    total_is_valid = expr(rf"""CASE coalesce(schema_of_variant(_total), 'BIGINT')
        WHEN 'BIGINT' THEN true
        WHEN 'STRING' THEN string(_total) RLIKE r'^(?:{LITERAL_MARKER}-?)?\d+\z'
        ELSE string(_total) RLIKE r'^-?\d{{19,}}\z'
    END""")
    reported_total = strip_literal_marker(expr("string(_total)"))
    all_items_are_objects = ~expr("exists(_items, item -> item IS NULL)")
    return parsed_df.select(
        *(name for name in pages.columns if name != "payload"),
        when(total_is_valid & all_items_are_objects, col("_items")).alias("items"),
        # A double avoids overflow on very large totals and is exact for any item count the pages can reach.
        coalesce(when(total_is_valid, reported_total.cast("double")), lit(0.0)).alias(
            "total_count"
        ),
    ).withColumn("item_count", array_size("items").cast("bigint"))


def summarize_pages(pages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per distinct page with ``item_count`` (null if broken), ``total_count`` and ``received_at``."""
    counts_df = parse_pages(pages, feeds, COUNT_ONLY_ITEM_TYPE)
    return counts_df.groupBy(*PAGE_KEY).agg(
        *(
            F.max(name).alias(name)
            for name in ("item_count", "total_count", "received_at")
        )
    )


def trace_pagination(
    page_summaries: DataFrame,
    at_most: int | None = None,
    sized_by: DataFrame | None = None,
    **fetch_aggs: Column,
) -> DataFrame:
    """Trace each fetch from page 1 to the first page that is missing, broken or empty, or that reaches the total.

    ``page_summaries`` has one row per distinct page. Adds ``running_count`` and ``needed`` per page, and
    ``last_page_no``, ``state`` (``complete``, ``broken``, or ``waiting`` for a missing page) and any ``fetch_aggs``
    per fetch. See :func:`~filingmart.operators.groups.apply_per_group` for ``at_most`` and ``sized_by``.
    """

    def add_pagination_stats(pages: DataFrame, fetch_groups: Groups) -> DataFrame:
        cumulative_df = fetch_groups.running(
            pages,
            ["page_no"],
            _pages_so_far=expr("if(page_no > 0, 1, NULL)"),
            running_count=expr("if(page_no > 0, item_count, NULL)"),
        ).withColumn("_unbroken_no", expr("if(page_no = _pages_so_far, page_no, NULL)"))
        stop_condition = (
            "item_count IS NULL OR item_count = 0 OR running_count >= total_count"
        )
        return fetch_groups.overall(
            cumulative_df,
            _final_no=expr(f"min(if({stop_condition}, _unbroken_no, NULL))"),
            _broken_no=expr("min(if(item_count IS NULL, _unbroken_no, NULL))"),
            _reached_no=F.max("_unbroken_no"),
            **fetch_aggs,
        )

    state = "CASE WHEN _final_no IS NULL THEN 'waiting' WHEN _final_no = _broken_no THEN 'broken' ELSE 'complete' END"
    return (
        apply_per_group(
            page_summaries, FETCH_KEY, add_pagination_stats, at_most, sized_by
        )
        .withColumns(
            {
                "last_page_no": expr("coalesce(_final_no, _reached_no + 1, 1)"),
                "state": expr(state),
            }
        )
        .selectExpr(
            *page_summaries.columns,
            *fetch_aggs,
            "running_count",
            "page_no BETWEEN 1 AND last_page_no AS needed",
            "last_page_no",
            "state",
        )
    )


def _parse_regular_pages(pages: DataFrame, item_type: str) -> DataFrame:
    """Parse the feed's table into ``_regular`` in one typed pass. It is null unless the whole page fits the schema."""
    table_type = (
        f"struct<title:string,totalCount:variant,items:struct<item:array<{item_type}>>>"
    )
    tables_df = _with_envelope_tables(pages, col("payload"), table_type)
    return tables_df.withColumn("_regular", _select_feed_table(col("_tables.title")))


def _parse_irregular_pages(pages: DataFrame, item_type: str) -> DataFrame:
    """Add ``_items`` and ``_total``, re-parsing the few pages without a regular item array one table at a time.

    This isolates the feed's table from malformed sibling tables and distinguishes an absent key from a null value.
    Items, whether a single object or an array, go through the same parser as on a regular page.
    """
    # Tables are parsed as strings. Prefix JSON strings that contain an object with a space so they are not
    # mistaken for tables.
    guarded_payload = regexp_replace(
        "payload",
        rf'[\[,]\s*+(?="(?:\{{|\\u007[bB]))(?={JSON_STRING_PATTERN}\s*+[,\]])"',
        "$0 ",
    )
    raw_tables_df = _with_envelope_tables(
        pages, when(expr("_regular.items.item IS NULL"), guarded_payload), "string"
    )
    object_tables_df = raw_tables_df.withColumn(
        "_tables",
        expr("transform(_tables, text -> if(startswith(text, '{'), text, NULL))"),
    )
    titles = transform(
        "_tables", lambda table_json: from_json(table_json, "title string")["title"]
    )
    table = col("_table")
    parse_attempts = {
        "_shape": _parse_strict_json(
            table, "totalCount variant, items map<string,string>"
        ),
        "_listed": _parse_strict_json(table, f"items struct<item:array<{item_type}>>"),
        "_lone": _parse_strict_json(table, f"items struct<item:{item_type}>"),
    }
    items_expr = """CASE
        WHEN _table IS NULL THEN _regular.items.item
        WHEN _shape.irregular IS NOT NULL THEN NULL
        WHEN NOT array_contains(json_object_keys(_table), 'items') THEN array()
        WHEN NOT map_contains_key(_shape.items, 'item') THEN array()
        WHEN _listed.irregular IS NULL THEN _listed.items.item
        WHEN _lone.irregular IS NULL THEN array(_lone.items.item)
    END"""
    return (
        object_tables_df.withColumn("_table", _select_feed_table(titles))
        .withColumns(parse_attempts)
        .withColumns(
            {
                "_items": expr(items_expr),
                "_total": coalesce("_shape.totalCount", "_regular.totalCount"),
            }
        )
    )


def _parse_strict_json(json_col: Column, schema: str) -> Column:
    """Parse strict JSON. The corrupt-record field ``irregular`` is set on invalid JSON or a schema mismatch."""
    return from_json(
        json_col,
        f"{schema}, irregular string",
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "irregular"},
    )


def _with_envelope_tables(
    pages: DataFrame, wrapped_payload: Column, table_type: str
) -> DataFrame:
    """Add the envelope's ``_tables``, null unless the payload is one JSON value and all tables match ``table_type``."""
    envelope_type = f"struct<response:struct<body:struct<tableList:array<{table_type}>>>,{LITERAL_MARKER}:boolean>"
    values = f"_document.{LITERAL_MARKER}"
    is_well_formed = (
        f"_document.irregular IS NULL AND get({values}, 1).{LITERAL_MARKER}"
    )
    return pages.withColumn(
        "_document",
        _parse_strict_json(wrapped_payload, f"{LITERAL_MARKER} array<{envelope_type}>"),
    ).withColumn(
        "_tables",
        expr(f"if({is_well_formed}, get({values}, 0).response.body.tableList, NULL)"),
    )


def _select_feed_table(titles: Column) -> Column:
    """Return the first of ``_tables`` that exactly matches the feed's title, or the first table if it has no title."""
    title = col("_title")
    return get(
        "_tables",
        when(title.isNull(), 0).otherwise(
            array_position(titles, title).cast("int") - 1
        ),
    )
