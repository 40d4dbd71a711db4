import json
import re
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, from_json, lit, map_values, struct, transform

from filingmart.functions import dates, numbers
from filingmart.functions.json_text import strip_literal_marker, mark_unquoted_literals
from filingmart.functions.text import normalize_company_name
from filingmart.plans.calendar import generate_calendar

NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def evaluate(spark, values, expression, value_type="string"):
    df = spark.createDataFrame(pa.table({"raw": pa.array(values, value_type)}))
    return [row[0] for row in df.select(expression).collect()]


def expected_number(raw, scale, is_in_range):
    cleaned = raw.replace(",", "").strip(" ")
    if not NUMBER_PATTERN.fullmatch(cleaned):
        return None
    exact = Decimal(cleaned)
    value = (
        exact.quantize(Decimal("1e-4"), ROUND_HALF_UP, Context(prec=500))
        if scale
        else int(exact)
    )
    return value if is_in_range(value) else None


def test_parse_integer_truncates_without_precision_loss(spark):
    cases = {
        "1,234": 1234,
        "12.9": 12,
        "-12.9": -12,
        "1e3": 1000,
        " 12 ": 12,
        "+.5": 0,
        "0." + "9" * 60: 0,
        "0e999999999999": 0,
        "1e-999999999": 0,
        "0" * 50 + "7": 7,
        "9223372036854775807.9": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
        "9223372036854775808": None,
    }
    assert evaluate(spark, list(cases), numbers.parse_integer("raw")) == list(
        cases.values()
    )


def test_parse_decimal_rounds_half_away_from_zero(spark):
    cases = {
        "1,234.5": "1234.5",
        "1.23445": "1.2345",
        "-1.23445": "-1.2345",
        "5e-5": "0.0001",
    }
    parsed = evaluate(
        spark, [*cases, "999999.99994", "999999.99995"], numbers.parse_decimal("raw")
    )
    assert parsed == [*map(Decimal, cases.values()), Decimal("999999.9999"), None]


def test_parse_error_reason_matches_null_markers_exactly_and_distinguishes_invalid_from_overflow(
    spark,
):
    cases = {None: None, "": None, "-": None, "7": None, "4e41": "overflow"}
    cases |= dict.fromkeys(
        [" ", " - ", ",", "abc", "1_000", "NaN", "5\n", "\t5", "１２", "1e", "0x10"],
        "not_number",
    )
    df = spark.createDataFrame(pa.table({"raw": list(cases)})).withColumn(
        "parsed", numbers.parse_integer("raw")
    )
    assert (
        dict(df.select("raw", numbers.parse_error_reason("raw", "parsed")).collect())
        == cases
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(
            r" ?[+-]?[0-9,]{0,22}(\.[0-9]{0,25})?([eE][+-]?[0-9]{1,2})? ?",
            fullmatch=True,
        ),
        min_size=60,
        max_size=60,
    )
)
def test_parsers_match_exact_arithmetic(spark, raw_values):
    parsed = evaluate(
        spark,
        raw_values,
        struct(numbers.parse_integer("raw"), numbers.parse_decimal("raw")),
    )
    assert [tuple(pair) for pair in parsed] == [
        (
            expected_number(raw, 0, lambda n: -(2**63) <= n < 2**63),
            expected_number(raw, 4, lambda n: abs(n) < 10**6),
        )
        for raw in raw_values
    ]


def test_mark_unquoted_literals_preserves_number_text_and_strings(spark):
    edge_cases = [":1.5,", '": 2.50', 'a\\":3', "true", "x"]
    payload = (
        '{"n" :\n1.50, "e":1E+3, "big":0.12345678901234567890123, "b":false, "s":'
        + json.dumps(edge_cases[0])
        + ","
    )
    payload += (
        ",".join(f'"s{i}": {json.dumps(text)}' for i, text in enumerate(edge_cases[1:]))
        + "}"
    )
    fields = from_json(mark_unquoted_literals(col("raw")), "map<string,string>")
    (values,) = evaluate(
        spark, [payload], transform(map_values(fields), strip_literal_marker)
    )
    assert values == ["1.50", "1E+3", "0.12345678901234567890123", "false", *edge_cases]


def test_month_end_keys(spark):
    cases = {
        "202402": "20240229",
        "202302": "20230228",
        "190002": "19000228",
        "202412": "20241231",
    }
    cases |= dict.fromkeys(
        ["202413", "202400", "189912", "2024-3", "202401\n", "", None]
    )
    assert evaluate(spark, list(cases), dates.month_end_key(col("raw"))) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("run_time", "month_settings", "expected"),
    [
        (datetime(2024, 3, 31, 14, 59, 59), [], "202401"),
        (datetime(2024, 3, 31, 15), ["", None], "202402"),
        (datetime(2024, 1, 1, tzinfo=timezone(timedelta(hours=9))), [], "202311"),
        (datetime(2024, 3, 31, 15), ["", "202105"], "202105"),
        (datetime(2024, 3, 31, 15), ["202001", "202105"], "202001"),
    ],
)
def test_resolve_month_prefers_settings_and_falls_back_to_seoul_time(
    spark, run_time, month_settings, expected
):
    month = dates.resolve_month(
        dates.utc_timestamp_lit(run_time), *map(lit, month_settings)
    )
    assert evaluate(spark, [""], month) == [expected]


def test_is_in_calendar_accepts_only_valid_dates_in_range(spark):
    date_keys = [
        "20200101",
        "20301231",
        "20240229",
        "20230229",
        "20191231",
        "20310101",
        "2023013",
        "20230131 ",
        "2023013a",
    ]
    assert (
        evaluate(spark, date_keys, dates.is_in_calendar(col("raw")))
        == [True] * 3 + [False] * 6
    )


def test_calendar_matches_standard_library(spark):
    days = [date(2020, 1, 1) + timedelta(days=offset) for offset in range(4018)]
    assert [tuple(row) for row in generate_calendar(spark).collect()] == [
        (
            f"{d:%Y%m%d}",
            d,
            d.year,
            d.month,
            d.day,
            (d.month + 2) // 3,
            *d.isocalendar()[1:],
            d.isoweekday() > 5,
        )
        for d in days
    ]


def test_normalize_company_name_unifies_variants_but_not_distinct_names(spark):
    names = ["㈜ＡＢ 생명", "(주)ab 생명", "( 주 )Ab\u0085생명", "É생명", "㈜"]
    assert evaluate(spark, names, normalize_company_name(col("raw"))) == [
        "ab생명"
    ] * 3 + ["É생명", ""]
