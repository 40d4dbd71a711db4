"""Tests for streaming jobs with out-of-order data, mid-batch failures and restarts."""

import uuid
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from filingmart.model import feeds
from filingmart.model.tables import FACT_TABLES, FEED_PAGES, FETCH_LOG
from filingmart.plans.upkeep import ARCHIVED_PAGES
from filingmart.streaming.facts import (
    LOSS_MATCHES,
    alert_table,
    match_losses,
    monitor_quality,
    quality_report_table,
)
from filingmart.streaming.pages import FETCH_PROGRESS, land_pages, track_fetches
from filingmart.streaming.snapshots import (
    PENDING_PAGES,
    abandon_stalled_fetches,
    refresh_snapshots,
)
from tests.support import (
    RUN_AT,
    make_arrow_table,
    count_values,
    make_kpi_item,
    make_page,
    make_raw_page,
    fail_on_publish,
)

KPI = feeds.LIFE_KPI.table
CONTRACT = feeds.AUTO_CONTRACT.table
LOSS = feeds.AUTO_LOSS.table
SEGMENT_VALUES = {
    "date_key": "20240131",
    "ins_type": "개인용",
    "coverage": "대물",
    "car_type": "공통",
}


@pytest.fixture
def feed(warehouse, tmp_path):
    """Return a function that writes rows to the input directory and runs a job from its checkpoint."""
    for spec in (*FACT_TABLES, FEED_PAGES):
        (tmp_path / "inbox" / spec.name).mkdir(parents=True)

    def write_and_run(job, spec=None, *rows):
        if rows:
            pq.write_table(
                make_arrow_table(spec, rows),
                tmp_path / "inbox" / spec.name / f"{uuid.uuid4().hex}.parquet",
            )
        job(warehouse, str(tmp_path / "inbox"))

    return write_and_run


def test_pages_are_deduplicated_across_batches_and_restarts(warehouse, feed):
    kpi_page = make_page([])
    loss_page = make_raw_page(None, feeds.AUTO_LOSS, bas_ym="junk")
    feed(land_pages, FEED_PAGES, kpi_page, kpi_page)
    with fail_on_publish(FEED_PAGES.name, after=True):
        feed(land_pages, FEED_PAGES, kpi_page, loss_page)
    feed(land_pages, FEED_PAGES, loss_page)
    landed_df = warehouse.read(FEED_PAGES)
    assert count_values(landed_df, "dataset") == {"life_kpi": 1, "auto_loss": 1}
    assert any("dataset=auto_loss" in path for path in landed_df.inputFiles())


def test_fetch_waits_for_missing_page(warehouse, feed):
    def read_progress():
        return count_values(
            warehouse.read(FETCH_PROGRESS),
            "state",
            "last_page_no",
            "items_so_far",
            "settled_at",
        )

    page_1, page_2, page_3 = (
        make_page([make_kpi_item("a", "1")], 3, page_no=page_no)
        for page_no in (1, 2, 3)
    )
    feed(track_fetches, FEED_PAGES, page_3, page_1)
    assert read_progress() == {("waiting", 2, 1, None): 1}
    with fail_on_publish(FETCH_PROGRESS.name):
        feed(track_fetches, FEED_PAGES, page_2, page_1)
    feed(track_fetches)
    assert read_progress() == {("complete", 3, 3, page_3["received_at"]): 1}


@pytest.mark.parametrize(
    "stopped_table", [KPI.name, FETCH_LOG.name, PENDING_PAGES.name]
)
def test_snapshots_are_applied_when_complete_despite_mid_batch_failure(
    warehouse, feed, stopped_table
):
    def make_run_page(day_offset, company_name, total_count=1, page_no=1):
        return make_page(
            [make_kpi_item(company_name, "1")],
            total_count,
            page_no=page_no,
            run_at=RUN_AT + timedelta(days=day_offset),
        )

    feed(
        refresh_snapshots,
        FEED_PAGES,
        make_run_page(0, "first"),
        make_run_page(2, "tail", 2, 2),
    )
    assert count_values(warehouse.read(KPI), "company_name") == {"first": 1}
    with fail_on_publish(stopped_table):
        feed(refresh_snapshots, FEED_PAGES, make_run_page(2, "head", 2, 1))
    feed(
        refresh_snapshots,
        FEED_PAGES,
        make_run_page(1, "overtaken"),
        make_run_page(2, "tail", 2, 2),
        make_run_page(3, "x" * 101),
    )
    assert count_values(warehouse.read(KPI), "company_name") == {"head": 1, "tail": 1}
    statuses = [
        row.status for row in warehouse.read(FETCH_LOG).orderBy("run_at").collect()
    ]
    assert statuses == ["superseded", "superseded", "current", "bad_value"]
    assert warehouse.read(PENDING_PAGES).isEmpty()


def test_stalled_fetch_is_archived_once_and_ignores_late_page_while_recent_fetch_completes(
    warehouse, feed
):
    def make_partial_fetch_page(source_id, page_no, day_offset):
        return make_page(
            [make_kpi_item("a", "1")],
            2,
            source_id=source_id,
            page_no=page_no,
            run_at=RUN_AT + timedelta(days=day_offset),
        )

    cutoff = RUN_AT + timedelta(days=1)
    feed(
        refresh_snapshots,
        FEED_PAGES,
        make_partial_fetch_page(1, 1, 0),
        make_partial_fetch_page(2, 1, 2),
    )
    with fail_on_publish(PENDING_PAGES.name):
        abandon_stalled_fetches(warehouse, cutoff)
    assert count_values(abandon_stalled_fetches(warehouse, cutoff), "source_id") == {
        1: 1
    }
    assert count_values(warehouse.read(ARCHIVED_PAGES), "source_id", "payload") == {
        (1, make_partial_fetch_page(1, 1, 0)["payload"]): 1
    }
    assert count_values(warehouse.read(PENDING_PAGES), "source_id") == {2: 1}
    feed(
        refresh_snapshots,
        FEED_PAGES,
        make_partial_fetch_page(1, 2, 0),
        make_partial_fetch_page(2, 2, 2),
    )
    assert count_values(warehouse.read(FETCH_LOG), "source_id", "status") == {
        (1, "abandoned"): 1,
        (2, "current"): 1,
    }
    assert count_values(warehouse.read(KPI), "source_id") == {2: 2}
    assert warehouse.table(PENDING_PAGES).compact().is_empty


def test_batch_does_not_rewrite_rows_or_pending_pages_of_other_sources(warehouse, feed):
    pending_page = make_page([make_kpi_item("waits", "1")], 2, source_id=3)
    feed(
        refresh_snapshots,
        FEED_PAGES,
        make_page([make_kpi_item("old", "1")]),
        make_page([make_kpi_item("other", "1")] * 5, source_id=2),
        pending_page,
    )
    feed(
        refresh_snapshots,
        FEED_PAGES,
        make_page([make_kpi_item("new", "1")], run_at=RUN_AT + timedelta(days=1)),
    )
    assert [
        warehouse.table(spec).version.rows_written
        for spec in (KPI, PENDING_PAGES, FETCH_LOG)
    ] == [1, 0, 2]
    assert count_values(warehouse.read(KPI), "company_name") == {"new": 1, "other": 5}
    assert count_values(warehouse.read(PENDING_PAGES), "source_id") == {3: 1}


def test_duplicate_key_alerts_once_in_batch_of_first_duplicate(warehouse, feed):
    report_spec = quality_report_table(CONTRACT)
    feed(monitor_quality, CONTRACT, SEGMENT_VALUES, {})
    with fail_on_publish(report_spec.name):
        feed(monitor_quality, CONTRACT, SEGMENT_VALUES)
    feed(monitor_quality, CONTRACT, SEGMENT_VALUES, {})
    assert count_values(
        warehouse.read(alert_table(CONTRACT)), "date_key", "batch_no"
    ) == {("20240131", 1): 1, (None, 2): 1}
    assert {tuple(row) for row in warehouse.read(report_spec).collect()} == {
        ("20240131", 3, 0, 1, 2),
        (None, 2, 2, 1, 1),
    }


def test_late_arriving_premium_is_matched_once(warehouse, feed):
    load_time = datetime(2024, 3, 8)
    match_window = timedelta(hours=168)
    feed(
        match_losses, LOSS, {**SEGMENT_VALUES, "created_at": load_time}, SEGMENT_VALUES
    )
    assert count_values(warehouse.read(LOSS_MATCHES), "contract_rows") == {0: 2}
    with fail_on_publish(LOSS_MATCHES.name):
        feed(
            match_losses,
            CONTRACT,
            {
                **SEGMENT_VALUES,
                "created_at": load_time + match_window,
                "elapsed_premium": 5,
            },
        )
    row_before_window = {
        **SEGMENT_VALUES,
        "created_at": load_time - match_window - timedelta(microseconds=1),
        "elapsed_premium": 100,
    }
    feed(
        match_losses,
        CONTRACT,
        {**SEGMENT_VALUES, "created_at": load_time - match_window},
        row_before_window,
    )
    matches = count_values(
        warehouse.read(LOSS_MATCHES), "loss_id", "contract_rows", "elapsed_premium"
    )
    assert matches == {(1, 2, 5): 1, (2, 0, None): 1}
