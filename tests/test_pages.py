"""Tests for response envelope parsing, pagination and fetch validation. The malformed payloads are synthetic."""

import json
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import transform

from filingmart.model.feeds import AUTO_VICTIM, LIFE_KPI, NONLIFE_KPI
from filingmart.model.specs import Feed, decimal, derived, integer, text
from filingmart.model.tables import FEED_PAGES
from filingmart.sources.fetches import FetchFilter, read_fetches
from filingmart.sources.items import raw_item_fields
from filingmart.sources.page_files import read_page_files, write_page_files
from filingmart.sources.pages import (
    COUNT_ONLY_ITEM_TYPE,
    TEXT_ITEM_TYPE,
    VARIANT_ITEM_TYPE,
    parse_pages,
)
from tests.support import (
    RUN_AT,
    count_values,
    make_envelope,
    make_df,
    make_kpi_item,
    make_page,
    make_raw_page,
)

BROKEN = None


def table(**fields):
    return {"title": LIFE_KPI.title, **fields}


ITEM_COUNT_CASES = [
    (make_envelope(table(items={"item": [{}, {"a": 1}]})), 2),
    (make_envelope(table(items={"item": {"a": 1}})), 1),
    (make_envelope(table(items={"item": []})), 0),
    (make_envelope(table(items={})), 0),
    (make_envelope(table()), 0),
    (make_envelope(table(items={"item": [{}]}), table(items={"item": [{}, {}]})), 1),
    (make_envelope({"title": "other", "items": ""}, 5, table(items={"item": [{}]})), 1),
    *((make_envelope(table(totalCount=total)), 0) for total in (0, -3, "007", 10**30)),
    *(
        (make_envelope(table(totalCount=total)), BROKEN)
        for total in (None, "", "-3", " 3", "3\n", 3.0, 2.5, True, [3])
    ),
    *((make_envelope(table(items=items)), BROKEN) for items in (None, "", [], "{}", 0)),
    *(
        (make_envelope(table(items={"item": item})), BROKEN)
        for item in (None, "", "[]", 0, [None], [{}, "a"], [[]])
    ),
    (make_envelope({"title": LIFE_KPI.title + " "}), BROKEN),
    (make_envelope(), BROKEN),
    ('{"response":{"body":{"tableList":{"title":"' + LIFE_KPI.title + '"}}}}', BROKEN),
    (make_envelope(table())[:-1], BROKEN),
    (make_envelope(table(items={"item": [{}]})) + "}", BROKEN),
    (make_envelope(table(items={"item": [{}]})) + " trailing", BROKEN),
    (make_envelope(table(items={"item": [{}]})).replace('"', "'"), BROKEN),
    (make_envelope(table(items={"item": [{"a": 1}]})).replace("1", "01"), BROKEN),
    *(
        (make_envelope(table()) + suffix, BROKEN)
        for suffix in (',"error":"timeout"', ",{}", '],"a":[{}', ',"whole":true}')
    ),
    (make_envelope(json.dumps(table(), ensure_ascii=False)), BROKEN),
    (
        make_envelope(table(items={"item": {"a": [1, 2]}})).replace("1, 2", "1,, 2"),
        BROKEN,
    ),
    (make_envelope(table(items={"item": {"a": 1, "b": 2}})).replace('"b"', '"a"'), 1),
    (
        make_envelope(5, table(items={"item": [{"a": 1, "b": 2}]})).replace(
            '"b"', '"a"'
        ),
        1,
    ),
    (f"[{make_envelope(table())}]", BROKEN),
    *(
        (payload, BROKEN)
        for payload in (None, "", "null", "<fault/>", '{"response":{}}')
    ),
]


def read_test_fetches(spark, pages, feed=LIFE_KPI):
    return read_fetches(make_df(spark, FEED_PAGES, pages), [feed])


@pytest.mark.parametrize(
    "item_type", [TEXT_ITEM_TYPE, VARIANT_ITEM_TYPE, COUNT_ONLY_ITEM_TYPE]
)
def test_parses_irregular_pages_and_flags_malformed_pages(spark, item_type):
    pages_df = make_df(
        spark,
        FEED_PAGES,
        [
            make_raw_page(payload, page_no=i)
            for i, (payload, _) in enumerate(ITEM_COUNT_CASES)
        ],
    )
    counts = dict(
        parse_pages(pages_df, [LIFE_KPI], item_type)
        .select("page_no", "item_count")
        .collect()
    )
    assert [
        (payload, counts[i]) for i, (payload, _) in enumerate(ITEM_COUNT_CASES)
    ] == ITEM_COUNT_CASES


def reference_parse_items(payload):
    """Parse a page's items with Python's JSON parser, keeping numbers and ``true`` as their source text."""
    try:
        tables = json.loads(payload, parse_int=str, parse_float=str)["response"][
            "body"
        ]["tableList"]
        feed_table = next(
            entry
            for entry in tables
            if isinstance(entry, dict) and entry.get("title") == LIFE_KPI.title
        )
        items = feed_table.get("items", {}).get("item", [])
        int(feed_table.get("totalCount", "0"), 10)
    except (ValueError, KeyError, TypeError, AttributeError, StopIteration):
        return BROKEN
    items = [items] if isinstance(items, dict) else items
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        return BROKEN
    return [
        {key: "true" if value is True else value for key, value in item.items()}
        for item in items
    ]


def test_single_character_mutations_match_reference_parser(spark):
    items = [{"aa": ':0,"', "bb": 10.5}, {"cc": True}]
    array_payload = make_envelope(
        {"title": "other"}, table(totalCount=12, items={"item": items})
    )
    object_payload = make_envelope(
        table(totalCount=1, items={"item": {"aa": 0, "bb": None}})
    )
    payloads = [
        original[:offset] + inserted + original[offset + num_removed :]
        for original in (array_payload, object_payload)
        for offset in range(len(original) + 1)
        for inserted in ["", *'{}[]",:\\0-.e \n']
        for num_removed in (0, 1)
    ]
    pages_df = make_df(
        spark,
        FEED_PAGES,
        [make_raw_page(payload, page_no=i) for i, payload in enumerate(payloads)],
    )
    items_by_page = dict(
        parse_pages(pages_df, [LIFE_KPI])
        .select("page_no", transform("items", raw_item_fields))
        .collect()
    )
    assert [
        payload
        for i, payload in enumerate(payloads)
        if items_by_page[i] != reference_parse_items(payload)
    ] == []


def test_pagination_stops_at_total_count_or_first_failed_page(spark):
    def generate_pages(source_id, total, page_sizes):
        for page_no, size in page_sizes.items():
            page_key = {"source_id": source_id, "page_no": page_no}
            yield (
                make_raw_page(None, **page_key)
                if size is BROKEN
                else make_page([make_kpi_item("a", "1")] * size, total, **page_key)
            )

    cases = [
        (1001, {1: 500, 2: 500, 3: 1}, ("current", 1001)),
        (3, {1: 2, 2: 2, 3: 2}, ("current", 4)),
        (10, {1: 2, 2: 0, 3: 2}, ("current", 2)),
        (0, {1: 2, 2: 2}, ("current", 2)),
        (2, {0: BROKEN, 1: 2, 2: BROKEN}, ("current", 2)),
        (4, {1: 2, 3: 2}, ("missing_page", None)),
        (2, {2: 2}, ("missing_page", None)),
        (4, {1: 2, 2: BROKEN, 3: 2}, ("broken_page", None)),
    ]
    pages = [
        page
        for source_id, (total, page_sizes, _) in enumerate(cases)
        for page in generate_pages(source_id, total, page_sizes)
    ]
    statuses = read_test_fetches(spark, pages).verdicts().orderBy("source_id").collect()
    assert [(row.status, row.item_count) for row in statuses] == [
        expected for *_, expected in cases
    ]


@pytest.mark.parametrize("page_size", [1, 7, 500])
def test_items_are_independent_of_page_size_order_and_duplicates(spark, page_size):
    items = [make_kpi_item("a", i % 10) for i in range(40)]
    offsets = range(0, len(items), page_size)
    pages = [
        make_page(items[offset : offset + page_size], len(items), page_no=page_no)
        for page_no, offset in enumerate(offsets, 1)
    ]
    df = read_test_fetches(spark, pages[::-1] + pages[:1] * 30).rows(LIFE_KPI)
    assert count_values(df, "item_no", "kpi_amount") == {
        (i + 1, i % 10): 1 for i in range(40)
    }


def test_latest_accepted_fetch_is_current_even_if_empty(spark):
    def make_run_page(day_offset, items, **overrides):
        return make_page(items, run_at=RUN_AT + timedelta(days=day_offset), **overrides)

    fetches = read_test_fetches(
        spark,
        [
            make_run_page(0, [make_kpi_item("old", "1")]),
            make_run_page(1, [make_kpi_item("new", "2")]),
            make_run_page(1, [make_kpi_item("surplus", "junk")], page_no=2),
            make_run_page(
                2, [make_kpi_item("good", "3"), make_kpi_item("bad", "junk")]
            ),
            make_run_page(3, [make_kpi_item("x" * 101, "3")]),
            make_run_page(0, [make_kpi_item("withdrawn", "4")], source_id=2),
            make_run_page(1, [], source_id=2),
            make_run_page(0, [make_kpi_item("early", "5")], bas_ym="201912"),
        ],
    )
    assert count_values(fetches.rows(LIFE_KPI), "company_name", "date_key") == {
        ("new", "20240131"): 1
    }
    assert set(
        count_values(fetches.rows(LIFE_KPI, FetchFilter.ACCEPTED), "company_name")
    ) == {"old", "new", "withdrawn"}
    assert count_values(fetches.verdicts(), "status") == {
        "current": 2,
        "superseded": 2,
        "bad_value": 2,
        "bad_month": 1,
    }


def test_max_length_is_measured_in_code_points(spark):
    pages = [
        make_page([{"dablYn": flag}], feed=AUTO_VICTIM, source_id=i)
        for i, flag in enumerate(["😀", "YN", "Y "])
    ]
    assert count_values(
        read_test_fetches(spark, pages, AUTO_VICTIM).rows(AUTO_VICTIM),
        "is_disabled",
        "person_cnt",
    ) == {("😀", 0): 1}


@pytest.mark.parametrize("odd_neighbours", [[], [5, {"items": ""}]])
@pytest.mark.parametrize("as_lone_objects", [False, True])
def test_free_text_preserves_source_text_and_blanks_falsy_scalars(
    spark, as_lone_objects, odd_neighbours
):
    cases = {
        "null": "",
        "0": "",
        "-0.00": "",
        "0e5": "",
        "false": "",
        '""': "",
        "true": "True",
    }
    cases |= {
        '"0"': "0",
        '"-"': "-",
        '"false"': "false",
        "100.0": "100.0",
        "1.50": "1.50",
        "1e3": "1e3",
    }
    cases |= {
        '"\ufdd00"': "\ufdd00",
        '"\\ufdd0x"': "\ufdd0x",
        '"first", "cpaqItemValCtt": "last"': "last",
    }
    nested_values = (
        '{"a":1.50,"b":true}',
        '[1,"x"]',
        "[1.50, 1e3]",
        '{"b": [ {"item": {}}, "]\\"\\u00e9" ],\n"a":0}',
        "[]",
    )
    cases |= {raw_json: raw_json for raw_json in (*nested_values, "1234567890" * 4)}
    item = {"before": {"a": ["}"]}, "cpaqItemValCtt": "VALUE"}
    items = {"item": item if as_lone_objects else [item]}
    template = make_envelope(
        *odd_neighbours, {"title": NONLIFE_KPI.title, "items": items}
    )
    pages = [
        make_raw_page(template.replace('"VALUE"', value), NONLIFE_KPI, source_id=i)
        for i, value in enumerate(cases)
    ]
    rows = (
        read_test_fetches(spark, pages, NONLIFE_KPI)
        .rows(NONLIFE_KPI)
        .orderBy("source_id")
        .collect()
    )
    assert [row.kpi_value for row in rows] == list(cases.values())


def test_reads_custom_feed_alongside_built_in_feed(spark):
    columns = (text("branch", "nm", 3), integer("desks", "n"), decimal("rent", "r"))
    custom_feed = Feed(
        "branches", (*columns, derived("big", "boolean", "desks > 9")), title="지점"
    )
    pages = [
        make_page([{"nm": "부산", "n": "1,0", "r": 0.12345}], feed=custom_feed),
        make_page([make_kpi_item("a", "5")]),
    ]
    fetches = read_fetches(make_df(spark, FEED_PAGES, pages), [custom_feed, LIFE_KPI])
    assert count_values(
        fetches.rows(custom_feed), "branch", "desks", "rent", "big"
    ) == {("부산", 10, Decimal("0.1235"), True): 1}
    assert count_values(fetches.rows(LIFE_KPI), "company_name", "kpi_amount") == {
        ("a", 5): 1
    }


def test_page_files_round_trip(spark, tmp_path):
    payloads = [None, "", "\n", "{\r\n 한글\n}\n", "before\x1eafter" * 20, "﻿{}"]
    pages = [make_raw_page(payload, page_no=i) for i, payload in enumerate(payloads)]
    pages += [
        make_raw_page("{}", bas_ym=month, run_at=RUN_AT.replace(microsecond=1))
        for month in ("", "007", "a/b=c")
    ]
    pages_df = make_df(spark, FEED_PAGES, pages)
    write_page_files(pages_df, str(tmp_path))
    assert count_values(
        read_page_files(spark, str(tmp_path)), *pages_df.columns
    ) == count_values(pages_df, *pages_df.columns)
    assert (tmp_path / "feed=life_kpi" / "month=202401").is_dir()
