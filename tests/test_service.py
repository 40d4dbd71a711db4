"""Tests for the statistics service client, using stub transports and a dummy endpoint and service key."""

import json
from dataclasses import replace
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.sql.functions import lit

from filingmart.model.feeds import AUTO_VICTIM, LIFE_KPI
from filingmart.model.tables import FEED_PAGES, FEED_SOURCES, SERVICE_RESPONSES
from filingmart.plans.ingest import (
    generate_feed_months,
    fetch_feed_months,
    fetch_from_mirror,
    fetch_live_feeds,
    find_missing_feed_months,
)
from filingmart.plans.loads import load_feeds
from filingmart.plans.sql import UNSAVED_FEED_MONTHS_SQL
from filingmart.sources import http
from filingmart.sources.service import (
    RecordedService,
    ServiceSettings,
    build_page_requests,
    paginate_fetches,
)
from tests.support import (
    RUN_AT,
    assert_matches_sql,
    count_values,
    make_df,
    make_kpi_item,
    make_page,
    make_raw_page,
)

SERVICE_KEY = "made-up+key=="
SERVICE_SETTINGS = ServiceSettings(
    "https://host-{source_id}.invalid/api/",
    SERVICE_KEY,
    retry_pauses=(0,),
    connections=2,
)


@pytest.mark.parametrize(
    ("endpoint", "key", "lacking"),
    [("", SERVICE_KEY, "endpoint"), ("https://a.invalid", None, "service_key")],
)
def test_endpoint_and_key_are_required(endpoint, key, lacking):
    with pytest.raises(ValueError, match=lacking):
        ServiceSettings(endpoint, key)


def test_requests_use_feed_specific_month_parameter(spark):
    settings = ServiceSettings(
        SERVICE_SETTINGS.endpoint,
        SERVICE_KEY,
        {"auto_victim": "https://other.invalid/victims"},
    )
    pages_df = make_df(
        spark,
        FEED_PAGES,
        [make_raw_page(None, AUTO_VICTIM), make_raw_page(None, page_no=2, source_id=7)],
    )
    victim_feed = replace(AUTO_VICTIM, extra_params=(("until", "{bas_ym}31"),))
    auto_request, life_request = (
        build_page_requests(pages_df, [victim_feed, LIFE_KPI], settings)
        .orderBy("dataset")
        .collect()
    )
    common_params = {"numOfRows": "500", "resultType": "json"}
    assert auto_request.parameters == {
        **common_params,
        "pageNo": "1",
        "likeAtmbAcdnCnlsYm": "202401",
        "until": "20240131",
    }
    assert life_request.parameters == {
        **common_params,
        "pageNo": "2",
        "basYm": "202401",
        "title": LIFE_KPI.title,
    }
    assert auto_request.address == "https://other.invalid/victims"
    assert life_request.address == f"https://host-7.invalid/api/{LIFE_KPI.operation}"


def test_client_retries_up_to_limit_and_redacts_key(caplog):
    outcomes = [
        TimeoutError(),
        f"echo {SERVICE_KEY}",
        OSError(SERVICE_KEY),
        ValueError(SERVICE_KEY),
    ]

    def transport(_url, _timeout):
        outcome = outcomes.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    client = http.ApiClient(SERVICE_KEY, 1, (0,), transport)
    assert [client.get("https://a.invalid", {}) for _ in range(2)] == [
        f"echo {http.REDACTED}",
        None,
    ]
    assert "TimeoutError" in caplog.text
    assert SERVICE_KEY not in caplog.text + repr(client) + repr(SERVICE_SETTINGS)


def test_default_transport_decodes_utf8(tmp_path):
    (tmp_path / "page.json").write_text("한글", encoding="utf-8")
    assert http.get_text((tmp_path / "page.json").as_uri(), 1) == "한글"


def test_missing_months_are_fetched_landed_and_loaded(spark, warehouse):
    def transport(url, _timeout):
        params = dict(parse_qsl(urlsplit(url).query))
        if params["serviceKey"] != "made-up+key==" or params["basYm"] == "202404":
            raise TimeoutError(url)
        items = [{"cpaqItemAmt": amount} for amount in range(5)][
            2 * int(params["pageNo"]) - 2 :
        ][:2]
        tables = [{"title": params["title"], "totalCount": 5, "items": {"item": items}}]
        return json.dumps({"response": {"echo": url, "body": {"tableList": tables}}})

    existing_df = make_df(
        spark, FEED_PAGES, [make_page([]), make_raw_page(None, bas_ym="202402")]
    )
    missing_df = find_missing_feed_months(
        generate_feed_months(existing_df, [LIFE_KPI], lit("202401"), lit("202404")),
        existing_df,
        [LIFE_KPI],
    )
    log_df = fetch_feed_months(
        warehouse, missing_df, SERVICE_SETTINGS, [LIFE_KPI], RUN_AT, transport
    )

    expected_outcomes = {
        ("202402", 3, "total_reached"): 1,
        ("202403", 3, "total_reached"): 1,
        ("202404", 1, "broken"): 1,
    }
    assert (
        count_values(log_df.filter("outcome != 'more'"), "bas_ym", "page_no", "outcome")
        == expected_outcomes
    )
    landed_df = warehouse.read(FEED_PAGES)
    assert "made-up" not in str(landed_df.collect() + log_df.collect())
    assert count_values(
        load_feeds(warehouse, landed_df, [LIFE_KPI])[LIFE_KPI].read(), "kpi_amount"
    ) == dict.fromkeys(range(5), 2)


def test_incorrect_totals_less_than_double_request_count_and_all_requests_are_logged(
    spark,
):
    growing_total_pages = [
        make_page([make_kpi_item("a", "1")], min(page_no + 1, 30), page_no=page_no)
        for page_no in range(1, 31)
    ]
    inflated_total_pages = [
        make_page(
            [make_kpi_item("a", "1")] * (page_no < 3),
            10**18,
            page_no=page_no,
            source_id=2,
        )
        for page_no in range(1, 4)
    ]
    service = RecordedService(
        SERVICE_SETTINGS,
        [LIFE_KPI],
        make_df(spark, FEED_PAGES, growing_total_pages + inflated_total_pages),
    )
    batch_sizes, original_answer = [], service.answer
    service.answer = lambda requests_df: batch_sizes.append(
        requests_df.count()
    ) or original_answer(requests_df)
    log_df = paginate_fetches(service, service.fetches())
    expected_outcomes = [
        (1, 30, "total_reached"),
        (1, 31, "surplus"),
        (1, 32, "surplus"),
        (2, 3, "empty"),
        (2, 4, "surplus"),
    ]
    assert count_values(
        log_df.filter("outcome != 'more'"), "source_id", "page_no", "outcome"
    ) == dict.fromkeys(expected_outcomes, 1)
    assert batch_sizes == [2, 2, 4, 4, 8, 16]
    assert log_df.count() == sum(batch_sizes)


def test_requests_use_source_specific_endpoints(spark):
    sources = [
        {"source_id": source_id, "endpoint": endpoint}
        for source_id, endpoint in enumerate(["https://a.invalid/", "", None])
    ]
    feed_months_df = generate_feed_months(
        make_df(spark, FEED_SOURCES, sources), [LIFE_KPI], lit("202401"), lit("202401")
    )
    requests_df = build_page_requests(
        feed_months_df.withColumn("page_no", lit(1)),
        [LIFE_KPI],
        ServiceSettings("{endpoint}", SERVICE_KEY),
    )
    assert count_values(requests_df, "address") == {
        f"https://a.invalid/{LIFE_KPI.operation}": 1
    }


def test_mirror_fetch_lands_only_requested_pages(spark, warehouse):
    responses = [
        make_page([make_kpi_item("a", "1")], 2, page_no=page_no, bas_ym=month)
        for month in ("202401", "202403")
        for page_no in (1, 2, 2, 3)
    ]
    mirror_df = make_df(spark, SERVICE_RESPONSES, responses)
    log_df = fetch_from_mirror(
        warehouse,
        generate_feed_months(mirror_df, [LIFE_KPI], lit("202401"), lit("202402")),
        mirror_df,
    )
    expected_outcomes = [
        ("202401", "more"),
        ("202401", "total_reached"),
        ("202402", "missing"),
    ]
    assert count_values(log_df, "bas_ym", "outcome") == dict.fromkeys(
        expected_outcomes, 1
    )
    assert count_values(warehouse.read(FEED_PAGES), "bas_ym", "page_no") == {
        ("202401", 1): 1,
        ("202401", 2): 1,
    }


def test_fetches_exactly_the_feed_months_without_a_complete_fetch(spark, tiny_dir):
    last_pages_df = fetch_live_feeds(spark, tiny_dir).filter(
        "outcome NOT IN ('more', 'surplus')"
    )
    assert_matches_sql(
        last_pages_df.select("source_id", "dataset", "bas_ym"),
        tiny_dir,
        UNSAVED_FEED_MONTHS_SQL,
    )
