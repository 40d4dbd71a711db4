"""Generate small test tables dominated by edge cases. All data, including the malformed JSON, is synthetic."""

import json
import random
import unicodedata
from datetime import datetime, timedelta
from decimal import Decimal

from filingmart.model.feeds import FEEDS
from filingmart.model.specs import CleaningRule
from filingmart.plans.complaints import COMPLAINTS
from tests.support import make_envelope, make_raw_page

_MONTH_ENDS = [
    "20220131",
    "20220228",
    "20220430",
    "20221231",
    "20230131",
    "20230228",
    "20230630",
    "20231231",
]
_INVALID_DATES = [None, "", "20230229", "2023013", "20230131\n", " 20230131"]
_EDGE_CASE_DATES = [*_INVALID_DATES, "20230215", "20240229", "20191231", "18991231"]
_COMPANY_NAMES = (
    ["가생명"] * 6
    + ["나화재"] * 3
    + ["ABC", "(주)가 생명", unicodedata.normalize("NFD", "가생명"), "ａｂｃ", "㈜", ""]
)

_LABELS_BY_COLUMN = {
    "company_name": [*_COMPANY_NAMES, ' a,"b"\r\nc\\ ', "😀" * 100, "￦"],
    "employee_type": ["합계", "전속설계사", "임원"],
    "account_code": ["A"] * 4
    + [
        "A.1",
        "A.1.1",
        "A.1.2",
        "A.1.2.1",
        "A.10",
        "A.2",
        "A.3",
        "A.5.1",
        "A.",
        ".1",
        "",
    ],
    "account_name": ["총자산", "총자산", "운용자산", " 총자산", ""],
    "kpi_code": ["K3", "K3", "K3", "K1"],
    "kpi_value": [
        "149.99",
        "150",
        "1,200.5 %",
        "-3",
        "87%",
        "N/A",
        "-",
        "",
        "1e3",
        "12.",
        "160\n",
    ],
    "death_injury_type": ["사망", "부상", "기타"],
    "is_disabled": ["Y", "N", ""],
    "injury_level": ["01급-1", "01급-2-3", "02급", "-9", ""],
    "title": ["제목"],
    "ins_type": ["개인용"] * 4 + [""],
    "coverage": ["대물"] * 4 + ["대물 "],
}
_DEFAULT_LABELS = ["a", "a", "A", "b", ""]

_VALID_NUMBERS = [
    "1,234",
    "7",
    "7",
    7,
    -12.75,
    " +5 ",
    "2.5e2",
    "-0.00005",
    ".5",
    "3.",
    "-",
    "",
    None,
    0,
    "99.99995",
]
_INVALID_NUMBERS = [
    "N/A",
    " ",
    " - ",
    ",",
    "1.2.3",
    "9223372036854775808",
    "4e41",
    True,
    "5\n",
]
_FREE_TEXTS = ["0", "-", "1,234", "비고\n둘째 줄", 0, 0.0, False, True, None, 12, 1.5]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    tables = {feed.table.name: _generate_fact_rows(rng, feed.table) for feed in FEEDS}
    pages = [
        page
        for feed in (*FEEDS, COMPLAINTS)
        for page in _generate_feed_pages(rng, feed)
    ]
    rng.shuffle(pages)
    return {**tables, "feed_pages": pages}


def _random_label(rng, column_name):
    return rng.choice(_LABELS_BY_COLUMN.get(column_name, _DEFAULT_LABELS))


def _generate_fact_rows(rng, spec):
    def random_value(column):
        if column.name == "date_key":
            return rng.choice(_EDGE_CASE_DATES if rng.random() < 0.15 else _MONTH_ENDS)
        if rng.random() < 0.06:
            return None
        if column.type == "string":
            return (
                "긴" * (column.width + 1)
                if column.width and rng.random() < 0.02
                else _random_label(rng, column.name)
            )
        if column.type == "bigint":
            return (
                rng.choice([0, -40, 2**53 + 1, 150])
                if rng.random() < 0.15
                else rng.randint(100, 200)
            )
        return Decimal(rng.choice(["100", "100.5", "99.4999", "0", "-3.25"]))

    def random_created_at():
        weeks = rng.choice([0, 1, 1, 2, 11])
        jitter = timedelta(microseconds=rng.choice([0, 0, 1]))
        return (
            None
            if rng.random() < 0.1
            else datetime(2022, 12, 25, 2, 30) + timedelta(weeks=weeks) + jitter
        )

    rows = [
        {column.name: random_value(column) for column in spec.content}
        for _ in range(300)
    ]
    rows += rng.sample(rows, 30)
    ids = rng.sample(range(-50, 5000), len(rows))
    return [
        {
            **row,
            "id": row_id,
            "source_id": rng.choice([1, 1, 2, 3, *range(10, 40)]),
            "created_at": random_created_at(),
        }
        for row_id, row in zip(ids, rows, strict=True)
    ]


def _generate_feed_pages(rng, feed):
    months = (
        ["202312"] * 4
        + ["202402", "202403"] * 2
        + ["202301", "202413", "201912", "", "2024-3"]
    )
    for run in range(45):
        # The first run falls in the daylight saving gap of the test session's time zone.
        run_at = datetime(2024, 3, 10, 2, 30) + timedelta(
            days=3 * run, microseconds=run
        )
        fetch_kwargs = {
            "feed": feed,
            "source_id": rng.choice([1, 1, 2, 4]),
            "bas_ym": rng.choice(months),
            "run_at": run_at,
        }
        page_sizes = [
            rng.choice([0, 1, 1, 3, 3, 6, 6])
            for _ in range(rng.choice([1, 1, 2, 3, 6]))
        ]
        total_count = rng.choice(
            [sum(page_sizes)] * 6 + [str(sum(page_sizes)), 1, -1, 10**25]
        )
        for page_no, page_size in enumerate(page_sizes, 1):
            if rng.random() > 0.04:
                page = make_raw_page(
                    _generate_payload(rng, feed, page_size, total_count),
                    page_no=page_no,
                    **fetch_kwargs,
                )
                page["received_at"] += timedelta(days=rng.choice([0, 0, 0, 90]))
                yield from [page] * rng.choice([1, 1, 1, 3])
        if rng.random() < 0.15:
            yield make_raw_page(
                _generate_payload(rng, feed, 2, total_count),
                page_no=rng.choice([0, -1, 500]),
                **fetch_kwargs,
            )


def _generate_payload(rng, feed, page_size, total_count):
    items = [_generate_item(rng, feed) for _ in range(page_size)]
    table = {
        "title": feed.title or "any",
        "totalCount": total_count,
        "items": {"item": items[0] if page_size == 1 else items},
    }
    if page_size == 0:
        table = rng.choice([table, {**table, "items": {}}, {"title": table["title"]}])
    if rng.random() < 0.05:
        table |= rng.choice(
            [
                {"items": None},
                {"items": ""},
                {"items": {"item": None}},
                {"items": {"item": [1]}},
            ]
        )
    if rng.random() < 0.02:
        table["totalCount"] = rng.choice([None, "many", 2.5, "-1"])
    unrelated_table = {
        "title": "decoy",
        "totalCount": "x",
        "items": rng.choice(["", {"item": [_generate_item(rng, feed)]}]),
    }
    payload = make_envelope(
        *rng.choice(
            [
                [table],
                [table],
                [table, unrelated_table],
                [unrelated_table, table] if feed.title else [table],
            ]
        )
    )
    if rng.random() < 0.04:
        return rng.choice(
            [
                None,
                "",
                payload[:-1],
                payload + "}",
                "<fault>\x1e\r\n</fault>",
                make_envelope(),
                "[]",
            ]
        )
    return json.dumps(json.loads(payload), indent=1) if rng.random() < 0.3 else payload


def _generate_item(rng, feed):
    def random_value(column):
        if column.is_number:
            return rng.choice(
                _INVALID_NUMBERS if rng.random() < 0.01 else _VALID_NUMBERS
            )
        if column.cleaning is CleaningRule.FREE_TEXT:
            return rng.choice(_FREE_TEXTS)
        if rng.random() < 0.003:
            return "긴" * (column.width + 1)
        return (
            rng.choice([None, 5])
            if rng.random() < 0.06
            else _random_label(rng, column.name)
        )

    item = {
        column.field: random_value(column)
        for column in feed.mapped
        if rng.random() > 0.04
    }
    extra_fields = {
        "basYm": "209901",
        "fncoCd": rng.choice([None, "", *(f"F{n}" for n in range(300))]),
        "Note": [{"a": 1}],
    }
    return item | {
        name: value for name, value in extra_fields.items() if rng.random() < 0.04
    }
