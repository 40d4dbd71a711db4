"""Test the task memory, shuffle and driver footprint of jobs using the Spark event log."""

import json
import random
import re
from contextlib import contextmanager
from datetime import datetime

from filingmart.model.feeds import FEEDS, LIFE_GENERAL, LIFE_KPI
from filingmart.model.tables import FEED_PAGES, FETCH_LOG
from filingmart.operators.merge import replace_by_key
from filingmart.operators.rules import find_duplicate_candidates
from filingmart.plans.ingest import (
    BROKEN_PAGES_QUARANTINE,
    bad_value_quarantine,
    write_raw_items,
)
from filingmart.plans.rebuild import refresh_all
from filingmart.plans.refresh import calendar_extension_load, refresh_months
from filingmart.plans.upkeep import ARCHIVED_PAGES, compact_pages
from filingmart.quality.feeds import feed_schema_drift, number_cleaning_report
from filingmart.quality.reconcile import preload_quality
from filingmart.quality.repair import publish_deduplicated
from filingmart.runtime.parallel import KEYS_PER_TASK_SETTING
from filingmart.runtime.scratch import materialize
from filingmart.runtime.session import session_defaults
from filingmart.sources.fetches import (
    BROADCAST_INDEX_BYTES_SETTING,
    FetchFilter,
    read_fetches,
)
from filingmart.sources.service import (
    RecordedService,
    ServiceSettings,
    paginate_fetches,
)
from filingmart.streaming.snapshots import PENDING_PAGES, apply_page_batch
from tests.support import (
    count_values,
    make_df,
    make_kpi_item,
    make_page,
    make_raw_page,
    write_tables,
)

FULL_PATH_SETTINGS = {"spark.sql.maxMetadataStringLength": "2000"}


@contextmanager
def capture_spark_events(spark, tmp_path):
    """Yield a list that is populated with the block's Spark events once the block exits."""
    log_dir = tmp_path / "events"
    jvm = spark._jvm
    context = spark._jsc.sc()
    log_dir.mkdir()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.addSparkListener(listener)
    events = []
    try:
        yield events
        context.listenerBus().waitUntilEmpty(120_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events.extend(map(json.loads, (log_dir / "log").read_bytes().splitlines()))


def find_plan_nodes(plans, node_name):
    for plan in plans:
        if plan["nodeName"] == node_name:
            yield plan
        yield from find_plan_nodes(plan["children"], node_name)


def extract_plans(events):
    return [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]


def test_pagination_does_not_broadcast(spark, tmp_path):
    pages_df = make_df(
        spark,
        FEED_PAGES,
        [
            make_page([make_kpi_item("a", "1")], 2, page_no=page_no)
            for page_no in (1, 2)
        ],
    )
    # The URL and API key are dummy values.
    service = RecordedService(
        ServiceSettings("https://a.invalid", "made-up"), [LIFE_KPI], pages_df
    )
    with capture_spark_events(spark, tmp_path) as events:
        log_df = paginate_fetches(service, service.fetches())
    assert count_values(log_df, "page_no", "outcome") == {
        (1, "more"): 1,
        (2, "total_reached"): 1,
    }
    assert extract_plans(events)
    assert not any(find_plan_nodes(extract_plans(events), "BroadcastExchange"))


def run_without_sorting_items(spark, tmp_path, job, pages):
    """Run a job on ``pages`` and assert that no task buffers the parsed items for a sort."""
    with capture_spark_events(spark, tmp_path) as events:
        result = job(spark, write_tables(tmp_path, feed_pages=pages))

    def explodes_items(plans):
        return any(
            "posexplode(items" in node["simpleString"]
            for node in find_plan_nodes(plans, "Generate")
        )

    assert [
        explodes_items(extract_plans(events)),
        explodes_items(find_plan_nodes(extract_plans(events), "Sort")),
    ] == [True, False]
    return result


def test_calendar_extension_does_not_sort_parsed_items(spark, tmp_path):
    pages = [
        make_page([make_kpi_item("a", "1")]),
        make_page([make_kpi_item("a", "2"), make_kpi_item("b", "3")], bas_ym="202403"),
    ]
    outcomes_df = run_without_sorting_items(
        spark, tmp_path, calendar_extension_load, pages
    )
    assert count_values(outcomes_df, "bas_ym", "loaded_in_run", "measure_total") == {
        ("202401", 1, 1): 1,
        ("202403", 2, 5): 1,
    }


def test_materialize_keeps_all_rows_when_partitions_exceed_max_open_writers(spark):
    df = spark.range(200, numPartitions=1).selectExpr("id", "id % 20 AS folder")
    assert count_values(materialize(df, ["folder"]), "id", "folder") == {
        (i, i % 20): 1 for i in range(200)
    }


def test_session_default_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    first_context = session_defaults(spark, {key: "2"})
    first_context.__enter__()
    with session_defaults(spark, {key: "2"}):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key, None) == "2"
    assert spark.conf.get(key, None) is None


def total_shuffle_bytes(events):
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )


def generate_incompressible_text(seed, length):
    """Generate synthetic text that shuffle compression cannot shrink."""
    return random.Random(seed).randbytes(length // 2).hex()


def test_deduplication_shuffles_unique_rows_only_for_write(spark, warehouse, tmp_path):
    rows = [
        {
            "date_key": "20240131",
            "company_name": generate_incompressible_text(seed, 2_000),
        }
        for seed in (0, *range(500))
    ]
    with capture_spark_events(spark, tmp_path) as events:
        duplicates_df = publish_deduplicated(
            warehouse, {LIFE_KPI.table: make_df(spark, LIFE_KPI.table, rows)}
        )
    assert count_values(duplicates_df, "first_id", "kept_id", "row_count") == {
        (1, 2, 2): 1
    }
    assert warehouse.read(LIFE_KPI.table).count() == 500
    assert 0 < total_shuffle_bytes(events) < 1.5 * 500 * 2_000


def test_hash_collisions_are_not_treated_as_duplicates(spark, warehouse):
    df = make_df(
        spark,
        LIFE_KPI.table,
        [{"company_name": "a"}, {"kpi_code": "a"}, {}, {}, {"kpi_code": "b"}],
    )
    assert count_values(find_duplicate_candidates(df, LIFE_KPI.table.key), "id") == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
    }
    assert count_values(
        publish_deduplicated(warehouse, {LIFE_KPI.table: df}), "first_id", "kept_id"
    ) == {(3, 4): 1}
    assert count_values(warehouse.read(LIFE_KPI.table), "id") == {
        1: 1,
        2: 1,
        4: 1,
        5: 1,
    }


def test_preload_quality_does_not_sort_parsed_items(spark, tmp_path):
    pages = [
        make_page(
            [make_kpi_item("a", "1"), make_kpi_item("b", "2"), make_kpi_item("b", "3")]
        ),
        make_page([make_kpi_item("a", "4"), make_kpi_item("c", "5")], source_id=2),
    ]
    findings_df = run_without_sorting_items(spark, tmp_path, preload_quality, pages)
    assert count_values(
        findings_df, "source_id", "duplicate_groups", "across_sources"
    ) == {(1, 2, 1): 1, (2, 1, 1): 1}


def test_rebuild_does_not_sort_parsed_items(spark, tmp_path):
    pages = [
        make_page([{"fncoNm": "a", "xcsmPlnpnCnt": "7"}], feed=LIFE_GENERAL),
        make_page([make_kpi_item("a", "1")]),
    ]
    mart_df = run_without_sorting_items(spark, tmp_path, refresh_all, pages)
    assert count_values(mart_df, "company_name", "total_employee_cnt") == {("a", 7): 1}


def test_refresh_months_does_not_sort_parsed_items(spark, tmp_path):
    report_df = run_without_sorting_items(
        spark,
        tmp_path,
        refresh_months,
        [make_page([make_kpi_item("a", "1"), make_kpi_item("b", "2")])],
    )
    assert count_values(report_df, "action", "rows_after", "measure_total") == {
        ("added", 2, 3): 1
    }


def test_permissive_load_does_not_sort_parsed_items(spark, tmp_path):
    quarantine_df = run_without_sorting_items(
        spark,
        tmp_path,
        bad_value_quarantine,
        [make_page([make_kpi_item("a", "1"), make_kpi_item("b", "?")])],
    )
    assert count_values(quarantine_df, "item_no", "raw_value", "reason") == {
        (2, "?", "not_number"): 1
    }


def test_cleaning_report_does_not_sort_parsed_items(spark, tmp_path):
    report_df = run_without_sorting_items(
        spark,
        tmp_path,
        number_cleaning_report,
        [make_page([make_kpi_item("a", "0"), make_kpi_item("b", "-")])],
    )
    assert count_values(report_df, "item_count", "missing_count", "zero_count") == {
        (2, 1, 1): 1
    }


def test_schema_drift_does_not_sort_parsed_items(spark, tmp_path):
    drift_df = run_without_sorting_items(
        spark,
        tmp_path,
        feed_schema_drift,
        [make_page([make_kpi_item("a", "1"), make_kpi_item("b", 2)])],
    )
    assert count_values(
        drift_df.filter("field = 'cpaqItemAmt'"), "json_type", "item_count"
    ) == {("string", 1): 1, ("number", 1): 1}


def test_page_batch_is_scanned_only_for_keys_items_and_pending_pages(spark, warehouse):
    first_df, second_df = (
        make_df(
            spark,
            FEED_PAGES,
            [make_page([make_kpi_item("a", str(page_no))], 2, page_no=page_no)],
        )
        for page_no in (1, 2)
    )
    apply_page_batch(warehouse, first_df, [LIFE_KPI])
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    apply_page_batch(
        warehouse, second_df.mapInArrow(count_rows, second_df.schema), [LIFE_KPI]
    )
    assert count_values(warehouse.read(LIFE_KPI.table), "kpi_amount") == {1: 1, 2: 1}
    assert 0 < rows_scanned.value <= 3


def test_compaction_shuffles_unique_pages_only_for_parse_and_write(
    spark, warehouse, tmp_path
):
    pages = [
        make_page(
            [{"note": generate_incompressible_text(f"{source_id}-{month}", 20_000)}],
            source_id=source_id,
            run_at=datetime(2024, month, 1),
        )
        for source_id in range(50)
        for month in (4, 5)
    ]
    warehouse.table(FEED_PAGES).append(make_df(spark, FEED_PAGES, pages + pages[:2]))
    with capture_spark_events(spark, tmp_path) as events:
        counts = count_values(
            compact_pages(warehouse, datetime(2024, 7, 1)),
            "copies_removed",
            "pages_archived",
            "pages_kept",
        )
    assert counts == {(0, 1, 1): 49, (2, 1, 1): 1}
    assert 0 < total_shuffle_bytes(events) < 2.5 * 100 * 20_000


def run_without_page_broadcast(spark, tmp_path, job, pages, settings=None):
    """Run a job as if the page index were too large to auto-broadcast, and assert that staged items are hash joined, not sorted."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", **(settings or {})}
    with session_defaults(spark, settings), capture_spark_events(
        spark, tmp_path
    ) as events:
        result = materialize(job(spark, write_tables(tmp_path, feed_pages=pages)))

    def joins_items_with(*strategies):
        join_nodes = (
            node
            for strategy in strategies
            for node in find_plan_nodes(extract_plans(events), strategy)
        )
        return any(
            re.search(r"\b(copy_id|block)#", node["simpleString"])
            for node in join_nodes
        )

    assert [
        joins_items_with("BroadcastHashJoin", "ShuffledHashJoin"),
        joins_items_with("SortMergeJoin"),
    ] == [True, False]
    return result, extract_plans(events)


def test_cleaning_report_joins_items_to_many_pages_without_sorting(spark, tmp_path):
    pages = [
        make_page(
            [make_kpi_item("a", "0"), make_kpi_item("b", "-")],
            2 if i % 3 else 5,
            source_id=i,
        )
        for i in range(900)
    ]
    report_df, _ = run_without_page_broadcast(
        spark, tmp_path, number_cleaning_report, pages + pages[:100]
    )
    assert count_values(report_df, "item_count", "missing_count", "zero_count") == {
        (1_200, 600, 600): 1
    }


def test_schema_drift_partitions_index_too_large_to_broadcast(spark, tmp_path):
    pages = [
        make_page(
            [make_kpi_item("a", "1"), make_kpi_item("b", 2)],
            2 if i % 3 else 5,
            source_id=i,
        )
        for i in range(900)
    ]
    drift_df, plans = run_without_page_broadcast(
        spark, tmp_path, feed_schema_drift, pages, {BROADCAST_INDEX_BYTES_SETTING: "0"}
    )
    amount_types = count_values(
        drift_df.filter("field = 'cpaqItemAmt'"),
        "json_type",
        "item_count",
        "source_count",
    )
    assert amount_types == {("string", 600, 600): 1, ("number", 600, 600): 1}
    assert not any(find_plan_nodes(plans, "BroadcastExchange"))


def test_permissive_load_numbers_items_across_many_pages_without_sorting(
    spark, tmp_path
):
    items = [
        make_kpi_item("a", f"?{item_no}" if item_no % 2 else "1")
        for item_no in range(1, 2_701)
    ]
    pages = [
        make_page(items[3 * page_no - 3 : 3 * page_no], len(items), page_no=page_no)
        for page_no in range(1, 901)
    ]
    pages += [
        *pages[::7],
        *(
            make_page([{"fncoNm": "a"}], feed=LIFE_GENERAL, source_id=i)
            for i in range(200)
        ),
    ]
    random.Random(0).shuffle(pages)
    quarantine_df, _ = run_without_page_broadcast(
        spark, tmp_path, bad_value_quarantine, pages
    )
    assert count_values(quarantine_df, "item_no", "raw_value") == {
        (item_no, f"?{item_no}"): 1 for item_no in range(1, 2_701, 2)
    }


def test_refresh_months_joins_items_to_many_pages_without_sorting(spark, tmp_path):
    pages = [
        make_page([make_kpi_item("a", "1"), make_kpi_item("b", "2")]),
        make_page([make_kpi_item("a", "9")], run_at=datetime(2024, 2, 1)),
    ]
    report_df, _ = run_without_page_broadcast(spark, tmp_path, refresh_months, pages)
    assert count_values(report_df, "action", "rows_after", "measure_total") == {
        ("added", 2, 3): 1
    }


def test_read_does_not_broadcast_month_list_per_replaced_key(
    spark, warehouse, tmp_path
):
    rows = [
        {"date_key": date_key, "kpi_amount": 1} for date_key in ("20240131", "20240229")
    ]
    table = warehouse.table(LIFE_KPI.table).replace(
        make_df(spark, LIFE_KPI.table, rows)
    )
    restated_df = make_df(
        spark, LIFE_KPI.table, [{"id": 3, "date_key": "20240131", "kpi_amount": 2}]
    )
    table = replace_by_key(table, restated_df, ["source_id"], months=["202401"])
    with capture_spark_events(spark, tmp_path) as events:
        assert count_values(table.read(), "date_key", "kpi_amount") == {
            ("20240131", 2): 1,
            ("20240229", 1): 1,
        }
    broadcasts = list(find_plan_nodes(extract_plans(events), "BroadcastExchange"))
    assert broadcasts
    assert not any(
        "[202401]" in node["simpleString"]
        for node in find_plan_nodes(broadcasts, "Project")
    )


def test_rebuild_scales_shuffle_partitions_with_key_count(spark, tmp_path):
    staff_items = [{"fncoNm": f"c{i % 49}", "xcsmPlnpnCnt": "7"} for i in range(50)]
    pages = [make_page(staff_items, feed=LIFE_GENERAL)]
    mart_df, plans = run_without_page_broadcast(
        spark, tmp_path, refresh_all, pages, {KEYS_PER_TASK_SETTING: "5"}
    )
    assert count_values(mart_df, "total_employee_cnt") == {7: 48, 14: 1}
    shuffles = [
        node["simpleString"]
        for node in find_plan_nodes(plans, "Exchange")
        if "key_0_" in node["simpleString"]
    ]
    assert {
        re.search(r"(\d+)\), ENSURE_REQUIREMENTS", shuffle)[1] for shuffle in shuffles
    } == {"11"}


def max_shuffle_rows_per_task(events):
    """Return the maximum shuffle rows written and the maximum read by any single task."""
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return (
        max(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        ),
        max(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
            for metrics in task_metrics
        ),
    )


def limit_keys_per_task(spark, max_keys, settings=None):
    """Lower the keys-per-task limit and the size below which AQE always coalesces shuffle partitions."""
    limits = {
        KEYS_PER_TASK_SETTING: str(max_keys),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    return session_defaults(spark, {**limits, **(settings or {})})


def test_schema_drift_scales_tasks_with_distinct_item_schemas(spark, tmp_path):
    optional_fields = [f"optional{bit}" for bit in range(13)]
    items = [
        {field: 1 for bit, field in enumerate(optional_fields) if mask >> bit & 1}
        for mask in range(8_192)
    ]
    data_dir = write_tables(tmp_path, feed_pages=[make_page(items)])
    with limit_keys_per_task(spark, 500), capture_spark_events(
        spark, tmp_path
    ) as events:
        field_counts = count_values(
            feed_schema_drift(spark, data_dir),
            "field",
            "json_type",
            "item_count",
            "source_count",
        )
    assert field_counts == {
        **{(field, "number", 4_096, 1): 1 for field in optional_fields},
        **{(column.field, "absent", 8_192, 1): 1 for column in LIFE_KPI.mapped},
    }
    max_written, max_read = max_shuffle_rows_per_task(events)
    assert 0 < max_written <= 500
    assert 0 < max_read < 1.5 * 500


def test_fetch_validation_scales_tasks_with_page_count(spark, tmp_path):
    pages = [
        make_page([make_kpi_item("a", "1")], 1 if i % 3 else 5, source_id=i)
        for i in range(3_000)
    ]
    small_partition_settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    with limit_keys_per_task(
        spark, 200, small_partition_settings
    ), capture_spark_events(spark, tmp_path) as events:
        fetches = read_fetches(make_df(spark, FEED_PAGES, pages), [LIFE_KPI])
    assert count_values(fetches.verdicts(), "status") == {
        "current": 2_000,
        "missing_page": 1_000,
    }
    _, max_read = max_shuffle_rows_per_task(events)
    assert 0 < max_read < 1.5 * 200


def test_schema_drift_is_empty_without_readable_pages(spark, tmp_path_factory):
    for pages in ([], [make_raw_page(None)]):
        assert feed_schema_drift(
            spark, write_tables(tmp_path_factory.mktemp("pages"), feed_pages=pages)
        ).isEmpty()


def get_scanned_columns(events, path):
    """Return the read schema of each planned Parquet scan under ``path``. Plans must be logged with ``FULL_PATH_SETTINGS``."""
    initial_plans = extract_plans(
        event for event in events if event["Event"].endswith("SQLExecutionStart")
    )
    scans = (
        node["metadata"] for node in find_plan_nodes(initial_plans, "Scan parquet ")
    )
    return [scan["ReadSchema"] for scan in scans if path in scan["Location"]]


def total_rows_read(events):
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


def test_fetch_validation_does_not_read_valid_items(spark, tmp_path):
    valid_items = [make_kpi_item("a", "1")] * 500
    pages = [
        make_page(valid_items),
        make_page([*valid_items, make_kpi_item("b", "?")], source_id=2),
    ]
    with capture_spark_events(spark, tmp_path) as events:
        fetches = read_fetches(make_df(spark, FEED_PAGES, pages), [LIFE_KPI])
    assert count_values(fetches.verdicts(), "status", "item_count") == {
        ("current", 500): 1,
        ("bad_value", 501): 1,
    }
    assert 0 < total_rows_read(events) < 10


def test_fetch_validation_handles_duplicates_null_keys_and_pages_without_valid_items(
    spark,
):
    bad_first_item_page = make_page(
        [make_kpi_item("a", "?"), make_kpi_item("b", "1")], source_id=None
    )
    extra_page = make_page([make_kpi_item("d", "?")], page_no=2)
    pages = [
        bad_first_item_page,
        make_page([make_kpi_item("c", "1")]),
        extra_page,
        make_page([], source_id=2),
        make_raw_page(None, source_id=3),
    ]
    fetches = read_fetches(make_df(spark, FEED_PAGES, pages * 2), [LIFE_KPI])
    statuses = count_values(fetches.verdicts(), "source_id", "status", "page_copies")
    assert statuses == {
        (None, "bad_value", 1): 1,
        (1, "current", 2): 1,
        (2, "current", 1): 1,
        (3, "broken_page", 1): 1,
    }
    complete_df = fetches.rows(LIFE_KPI, FetchFilter.COMPLETE)
    assert count_values(complete_df, "company_name", "item_no") == {
        ("a", 1): 1,
        ("b", 2): 1,
        ("c", 1): 1,
    }
    assert count_values(fetches.rows(LIFE_KPI), "company_name", "item_no") == {
        ("c", 1): 1
    }


def test_page_batch_does_not_rescan_all_pages_per_feed(spark, warehouse, tmp_path):
    feeds = FEEDS[:6]
    pages = [
        make_page([{}], feed=feed, source_id=i) for feed in feeds for i in range(50)
    ]
    with capture_spark_events(spark, tmp_path) as events:
        apply_page_batch(warehouse, make_df(spark, FEED_PAGES, pages), feeds)
    assert [warehouse.table(feed.table).version.rows_written for feed in feeds] == [
        50
    ] * 6
    assert 0 < total_rows_read(events) <= 10 * len(pages)


def test_page_batch_scans_fetch_log_and_pending_pages_once_and_matches_null_keys(
    spark, warehouse, tmp_path
):
    first_page, last_page = (
        make_page([make_kpi_item("new", "1")], 2, source_id=None, page_no=page_no)
        for page_no in (1, 2)
    )
    old_page = make_page(
        [make_kpi_item("old", "1")], source_id=None, run_at=datetime(2024, 2, 1)
    )
    apply_page_batch(
        warehouse,
        make_df(
            spark,
            FEED_PAGES,
            [old_page, last_page, make_page([make_kpi_item("other", "1")])],
        ),
        [LIFE_KPI],
    )
    with capture_spark_events(spark, tmp_path) as events, session_defaults(
        spark, FULL_PATH_SETTINGS
    ):
        apply_page_batch(
            warehouse, make_df(spark, FEED_PAGES, [first_page, first_page]), [LIFE_KPI]
        )
    assert count_values(
        warehouse.read(LIFE_KPI.table), "source_id", "company_name"
    ) == {(None, "new"): 2, (1, "other"): 1}
    statuses = count_values(warehouse.read(FETCH_LOG), "source_id", "status")
    assert statuses == {
        (None, "superseded"): 1,
        (None, "current"): 1,
        (1, "current"): 1,
    }
    assert warehouse.read(PENDING_PAGES).isEmpty()
    assert [
        len(get_scanned_columns(events, warehouse.table(spec).path))
        for spec in (FETCH_LOG, PENDING_PAGES)
    ] == [1, 1]


def test_write_raw_items_scans_once_and_does_not_shuffle_valid_payloads(
    spark, warehouse, tmp_path
):
    pages = [
        make_page([{"note": generate_incompressible_text(i, 20_000)}], source_id=i)
        for i in range(50)
    ]
    data_dir = write_tables(
        tmp_path, feed_pages=[*pages, make_raw_page(None, source_id=50)]
    )
    settings = {**FULL_PATH_SETTINGS, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with capture_spark_events(spark, tmp_path) as events, session_defaults(
        spark, settings
    ):
        raw_items = write_raw_items(
            warehouse, spark.read.parquet(f"{data_dir}/feed_pages.parquet")
        )
    assert (
        raw_items.read().count(),
        count_values(warehouse.read(BROKEN_PAGES_QUARANTINE), "source_id"),
    ) == (50, {50: 1})
    assert len(get_scanned_columns(events, "feed_pages.parquet")) == 1
    assert 0 < total_shuffle_bytes(events) < 0.1 * 50 * 20_000


def test_all_copies_of_broken_page_are_quarantined_unchanged_unless_one_parses(
    spark, warehouse
):
    # The malformed payloads are synthetic test data.
    truncated_page = make_raw_page(
        '{"item": [{"a": 1.50, "b": [true]}\n', source_id=None
    )
    broken_pages = [
        truncated_page,
        truncated_page,
        {**truncated_page, "received_at": None},
        make_raw_page(None, source_id=2),
        make_raw_page("", bas_ym=""),
    ]
    other_pages = [
        make_raw_page("<fault/>"),
        make_page([make_kpi_item("a", "1")]),
        make_page([], source_id=3),
        {**truncated_page, "dataset": "unknown"},
    ]
    raw_items = write_raw_items(
        warehouse, make_df(spark, FEED_PAGES, broken_pages + other_pages)
    )
    expected_df = make_df(spark, FEED_PAGES, broken_pages)
    quarantine_df = warehouse.read(BROKEN_PAGES_QUARANTINE)
    assert (
        quarantine_df.dtypes,
        count_values(quarantine_df, *expected_df.columns),
    ) == (expected_df.dtypes, count_values(expected_df, *expected_df.columns))
    assert raw_items.read().columns == [
        "source_id",
        "dataset",
        "bas_ym",
        "run_at",
        "item_no",
        "page_no",
        "fields",
    ]
    assert write_raw_items(
        warehouse, make_df(spark, FEED_PAGES, other_pages[2:])
    ).is_empty
    assert warehouse.table(BROKEN_PAGES_QUARANTINE).is_empty


def test_compaction_reads_payloads_once_per_step_and_parses_only_later_fetches(
    spark, warehouse, tmp_path
):
    items = [make_kpi_item("a", "1")] * 500
    old_page = make_page(items, run_at=datetime(2024, 4, 1))
    new_page = make_page([make_kpi_item("a", "2")], run_at=datetime(2024, 5, 1))
    recent_pages = [
        make_page(items, source_id=3, run_at=datetime(2024, month, 1))
        for month in (7, 8)
    ]
    pages = [
        old_page,
        old_page,
        new_page,
        new_page,
        make_page(items, source_id=2),
        *recent_pages,
    ]
    landing_table = warehouse.table(FEED_PAGES).append(
        make_df(spark, FEED_PAGES, pages)
    )
    with capture_spark_events(spark, tmp_path) as events, session_defaults(
        spark, FULL_PATH_SETTINGS
    ):
        report_df = compact_pages(warehouse, datetime(2024, 7, 1))
    assert count_values(
        report_df, "copies_removed", "pages_archived", "pages_kept"
    ) == {(2, 1, 1): 1, (0, 0, 1): 1, (0, 0, 2): 1}
    assert (
        sum(
            "payload" in columns
            for columns in get_scanned_columns(events, landing_table.path)
        )
        == 3
    )
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    assert (
        0
        < sum(metrics["Output Metrics"]["Records Written"] for metrics in task_metrics)
        < len(items)
    )


def test_compaction_handles_null_keys_rejected_fetches_and_empty_input(
    spark, warehouse
):
    def make_run_page(month, source_id, amount="1", **overrides):
        return make_page(
            [make_kpi_item("a", amount)],
            source_id=source_id,
            run_at=datetime(2024, month, 1),
            **overrides,
        )

    cutoff = datetime(2024, 7, 1)
    assert compact_pages(warehouse, cutoff).isEmpty()
    archived_pages = [
        make_run_page(4, None),
        {**make_run_page(4, 1), "payload": None},
        make_run_page(5, 1),
        make_run_page(5, 1, page_no=9),
    ]
    retained_pages = [
        make_run_page(5, None),
        make_run_page(7, 1),
        make_run_page(8, 1),
        {**make_run_page(3, 1), "run_at": None},
        make_run_page(4, 2),
        make_run_page(5, 2, "?"),
    ]
    retained_pages += [
        {**make_run_page(month, 3), **invalid_fields}
        for month in (4, 5)
        for invalid_fields in ({"dataset": None}, {"bas_ym": "2024-1"})
    ]
    archived_pages.append(make_run_page(4, 4, bas_ym=None))
    retained_pages.append(make_run_page(5, 4, bas_ym=None))
    for copies in (1, 2):
        warehouse.table(FEED_PAGES).append(
            make_df(spark, FEED_PAGES, (archived_pages + retained_pages) * copies)
        )
    assert compact_pages(warehouse, cutoff).groupBy().sum("copies_removed").first()[
        0
    ] == 2 * len(archived_pages + retained_pages)
    for spec, rows in ((ARCHIVED_PAGES, archived_pages), (FEED_PAGES, retained_pages)):
        expected_df = make_df(spark, spec, rows)
        assert count_values(warehouse.read(spec), *expected_df.columns) == count_values(
            expected_df, *expected_df.columns
        )


def test_compaction_does_not_restore_pages_replaced_by_key(spark, warehouse):
    pages = [make_page([], source_id=i) for i in (1, 2, 3, 3)]
    landing_table = warehouse.table(FEED_PAGES).append(
        make_df(spark, FEED_PAGES, pages)
    )
    for source_id, key in ((1, FEED_PAGES.key), (2, ["source_id"])):
        landing_table = replace_by_key(
            landing_table,
            make_df(spark, FEED_PAGES, [make_raw_page(None, source_id=source_id)]),
            key,
        )
    counts = count_values(
        compact_pages(warehouse, datetime(2024, 7, 1)),
        "source_id",
        "rows_before",
        "pages_kept",
    )
    assert counts == {(1, 1, 1): 1, (2, 1, 1): 1, (3, 2, 1): 1}
    assert count_values(warehouse.read(FEED_PAGES), "payload") == {
        None: 2,
        pages[2]["payload"]: 1,
    }
    assert not warehouse.table(FEED_PAGES).unused_folders()
