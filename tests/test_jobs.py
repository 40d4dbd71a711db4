"""Test warehouse job outputs, idempotency, failure recovery and handling of invalid input."""

from datetime import datetime

import pytest

from filingmart.functions.dates import END_DATE_CONF_KEY
from filingmart.model import feeds
from filingmart.model.tables import (
    DIM_COMPANY,
    FACT_TABLES,
    FEED_PAGES,
    FETCH_LOG,
    MART,
    STAR_SCHEMA,
)
from filingmart.operators.rules import ConstraintViolation, get_declared_checks
from filingmart.plans import rebuild
from filingmart.plans.calendar import populate_calendar
from filingmart.plans.daily import load_month
from filingmart.plans.dimensions import (
    OVERLONG_PRODUCTS_REPORT,
    merge_companies,
    merge_products,
    try_append_entries,
)
from filingmart.plans.history import merge_kpi_history
from filingmart.plans.ingest import (
    BAD_ITEMS_QUARANTINE,
    BROKEN_PAGES_QUARANTINE,
    write_raw_items,
    load_permissive,
)
from filingmart.plans.merges import upsert_restated
from filingmart.plans.refresh import refresh_changed_months, refresh_facts
from filingmart.plans.setup import REJECTED_ROWS_QUARANTINE, copy_facts, migrate_facts
from filingmart.plans.star import verify_foreign_keys
from filingmart.plans.upkeep import ARCHIVED_PAGES, compact_pages
from filingmart.quality.gate import (
    QualityGateError,
    run_quality_checks,
    raise_on_findings,
)
from filingmart.quality.repair import (
    DUPLICATE_ROWS_QUARANTINE,
    FAILED_SNAPSHOTS_QUARANTINE,
    SNAPSHOT_RESULTS_TABLE,
    publish_valid_snapshots,
    publish_deduplicated,
)
from filingmart.reports.names import mart_unified_names
from filingmart.runtime.session import session_defaults
from filingmart.sources.fetches import FetchFilter, read_fetches
from filingmart.sources.warehouse import Warehouse
from tests.support import (
    count_values,
    make_df,
    make_kpi_item,
    make_page,
    make_raw_page,
    fail_on_publish,
    write_tables,
)

KPI = feeds.LIFE_KPI.table
GENERAL = feeds.LIFE_GENERAL.table
LOSS = feeds.AUTO_LOSS.table


def make_kpi_row(company="a", date_key="20240131", **overrides):
    return {
        "date_key": date_key,
        "company_name": company,
        "kpi_code": "K1",
        **overrides,
    }


def make_staff_page(headcount, **overrides):
    return make_page(
        [{"fncoNm": "a", "xcsmPlnpnDcdNm": "임원", "xcsmPlnpnCnt": headcount}],
        feed=feeds.LIFE_GENERAL,
        **overrides,
    )


def count_full_rows(df):
    return count_values(df, *df.columns)


def test_mart_aggregates_name_variants_under_canonical_name(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        fact_life_general=[
            make_kpi_row("가생명", employee_cnt=3),
            make_kpi_row("가생명", employee_cnt=4),
            make_kpi_row(None, employee_cnt=1),
        ],
        fact_life_finance=[make_kpi_row("㈜가 생명", account_name="총자산", amount=50)],
        fact_life_business=[
            make_kpi_row("가생명 ", quarter_cnt=6),
            make_kpi_row("나생명", quarter_cnt=9),
        ],
    )
    unified_df = mart_unified_names(spark, data_dir).drop("date_key", "company_type")
    assert count_full_rows(unified_df) == {("가생명", 7, 50, 6): 1, (None, 1, 0, 0): 1}


def test_migration_creates_schema_quarantines_rejected_rows_and_is_idempotent(
    spark, warehouse
):
    rows = [
        make_kpi_row(),
        make_kpi_row(date_key=None),
        make_kpi_row("x" * 101),
        make_kpi_row("x" * 101, "20310131"),
    ]
    facts = {KPI: make_df(spark, KPI, rows)}
    report = count_full_rows(migrate_facts(warehouse, facts))
    assert report == {(KPI.name, 1, 4, 2, 1, 1): 1}
    assert sum(warehouse.table(spec).exists for spec in STAR_SCHEMA) == 15
    assert count_full_rows(migrate_facts(warehouse, facts)) == report
    assert count_full_rows(warehouse.read(KPI)) == count_full_rows(
        facts[KPI].filter("id <= 2")
    )
    too_long_df = (
        warehouse.read(REJECTED_ROWS_QUARANTINE)
        .filter("reason = 'too_long'")
        .select(facts[KPI].columns)
    )
    assert count_full_rows(too_long_df) == count_full_rows(facts[KPI].filter("id = 3"))


@pytest.mark.parametrize("ids", [(1, 1), (1, None)])
def test_migration_rejects_duplicate_or_null_ids(spark, warehouse, ids):
    with pytest.raises(ConstraintViolation):
        migrate_facts(
            warehouse,
            {KPI: make_df(spark, KPI, [make_kpi_row(id=row_id) for row_id in ids])},
        )
    assert warehouse.table(KPI).is_empty


def test_daily_load_replaces_all_months_of_source_and_isolates_feed_failures(
    spark, warehouse, tmp_path
):
    existing_rows = [
        make_kpi_row("old", "20230131", source_id=source_id)
        for source_id in (1, 2, 3, 4)
    ]
    copy_facts(
        warehouse,
        {
            KPI: make_df(spark, KPI, existing_rows),
            GENERAL: make_df(spark, GENERAL, existing_rows[:1]),
        },
    )
    pages = [
        make_page([make_kpi_item("new", "5")]),
        make_page([], source_id=2),
        make_page([make_kpi_item("bad", "?")], source_id=3),
        make_staff_page("9"),
    ]
    pages.append(
        make_page([make_kpi_item("other month", "1")], source_id=4, bas_ym="202402")
    )
    load_args = (
        warehouse,
        write_tables(tmp_path, feed_pages=pages),
        [feeds.LIFE_GENERAL, feeds.LIFE_KPI],
    )
    expected = {(1, "new"): 1, (3, "old"): 1, (4, "old"): 1}

    with fail_on_publish(GENERAL.name):
        load_month(*load_args, "202401")
    assert count_values(warehouse.read(GENERAL), "company_name") == {"old": 1}
    assert count_values(warehouse.read(KPI), "source_id", "company_name") == expected

    report_df = (
        load_month(*load_args, "202401")
        .filter(f"table_name = '{KPI.name}'")
        .orderBy("source_id")
    )
    assert [row.outcome for row in report_df.collect()] == [
        "replaced",
        "replaced",
        "failed",
        "not_fetched",
    ]
    assert count_values(warehouse.read(KPI), "source_id", "company_name") == expected
    assert count_values(warehouse.read(FETCH_LOG), "status") == {
        "current": 3,
        "bad_value": 1,
    }

    table = warehouse.table(KPI)
    assert table.version.rows_written == 1
    load_month(*load_args, "202403")
    assert warehouse.table(KPI) == table


def test_refresh_replaces_only_fetched_snapshots_and_is_idempotent(spark, warehouse):
    existing_rows = [
        make_kpi_row("restated"),
        make_kpi_row(source_id=2),
        make_kpi_row(date_key="20240115"),
        make_kpi_row(date_key="20231231"),
    ]
    copy_facts(warehouse, {KPI: make_df(spark, KPI, existing_rows)})
    pages_df = make_df(
        spark,
        FEED_PAGES,
        [
            make_page([make_kpi_item("new", "5")]),
            make_page([make_kpi_item("bad", "?")], bas_ym="202312"),
        ],
    )
    for _ in range(2):
        refresh_facts(warehouse, read_fetches(pages_df, [feeds.LIFE_KPI]))
        kpi_df = warehouse.read(KPI)
        assert count_full_rows(kpi_df.filter("company_name = 'a'")) == count_full_rows(
            make_df(spark, KPI, existing_rows).filter("id > 1")
        )
        assert count_values(kpi_df.filter("company_name != 'a'"), "company_name") == {
            "new": 1
        }
        assert warehouse.table(KPI).version.rows_written == 1


def test_incremental_refresh_processes_only_new_pages_and_months_added_to_calendar(
    spark, warehouse
):
    def append_and_refresh(*pages):
        warehouse.table(FEED_PAGES).append(make_df(spark, FEED_PAGES, pages))
        report_df = refresh_changed_months(warehouse, warehouse.root, [feeds.LIFE_KPI])
        return report_df and set(
            count_values(report_df.filter("action != 'kept'"), "source_id", "date_key")
        )

    populate_calendar(warehouse)
    first_page, last_page = (
        make_page([make_kpi_item("a", page_no)], 2, page_no=page_no, source_id=2)
        for page_no in (1, 2)
    )
    assert append_and_refresh(
        make_page([make_kpi_item("a", 5)]),
        make_page([make_kpi_item("a", 6)], bas_ym="203101"),
        first_page,
    ) == {(1, "20240131")}
    with session_defaults(spark, {END_DATE_CONF_KEY: "2031-01-31"}):
        populate_calendar(warehouse)
    assert append_and_refresh(last_page) == {(1, "20310131"), (2, "20240131")}
    assert append_and_refresh(first_page) is None
    assert count_values(warehouse.read(KPI, ["203101"]), "kpi_amount") == {6: 1}


def test_compaction_preserves_pages_on_failure_and_deletes_only_its_own_files(
    spark, warehouse
):
    old_page, new_page = (
        make_page([], run_at=datetime(2024, month, 1)) for month in (4, 5)
    )
    earlier_run = Warehouse(spark, warehouse.root)
    cutoff = datetime(2024, 7, 1)
    earlier_run.table(FEED_PAGES).append(
        make_df(spark, FEED_PAGES, [old_page, new_page])
    )
    warehouse.table(FEED_PAGES).append(
        make_df(
            spark,
            FEED_PAGES,
            [new_page, make_raw_page(None, run_at=datetime(2024, 6, 1))],
        )
    )
    with fail_on_publish(FEED_PAGES.name):
        compact_pages(warehouse, cutoff)
    assert warehouse.read(FEED_PAGES).count() == 4

    count_columns = "rows_before", "copies_removed", "pages_archived", "pages_kept"
    assert count_values(compact_pages(warehouse, cutoff), *count_columns) == {
        (4, 1, 1, 2): 1
    }
    assert count_values(warehouse.read(ARCHIVED_PAGES), "run_at") == {
        old_page["run_at"]: 1
    }
    landing_table = warehouse.table(FEED_PAGES)
    assert (len(landing_table.read().inputFiles()), landing_table.unused_folders()) == (
        1,
        list(earlier_run.own_parts),
    )
    assert count_values(compact_pages(warehouse, cutoff), *count_columns) == {
        (2, 0, 0, 2): 1
    }
    assert warehouse.table(FEED_PAGES) == landing_table


def test_interrupted_rebuild_resumes_without_rerunning_finished_stages(
    spark, warehouse
):
    pages_df = make_df(
        spark,
        FEED_PAGES,
        [make_staff_page("9"), make_page([make_kpi_item("a", "1")] * 2)],
    )
    with fail_on_publish(GENERAL.name):
        rebuild.rebuild_warehouse(warehouse, pages_df, "night")
    with pytest.raises(QualityGateError, match="fact_life_kpi duplicate_groups=1"):
        rebuild.rebuild_warehouse(warehouse, pages_df, "night", strict=True)
    assert not warehouse.table(MART).exists

    log_df = rebuild.rebuild_warehouse(warehouse, pages_df, "night").entries()
    assert count_values(warehouse.read(MART), "company_name", "total_employee_cnt") == {
        ("a", 9): 1
    }
    assert {warehouse.table(spec).version.number for spec in FACT_TABLES} == {1}
    assert count_values(log_df, "outcome") == {"finished": 16, "failed": 1}
    assert count_values(log_df.filter(f"stage = '{KPI.name}'"), "row_count") == {2: 1}


def test_quality_gate_reports_duplicates_only_when_null_checks_pass(spark):
    valid_row = {
        "date_key": "20240101",
        "ins_type": "",
        "coverage": "종합",
        "car_type": "승용차",
    }

    def get_findings(loss_rows, kpi_rows):
        return run_quality_checks(
            get_declared_checks(
                {
                    LOSS: make_df(spark, LOSS, loss_rows),
                    KPI: make_df(spark, KPI, kpi_rows),
                }
            )
        )

    raise_on_findings(get_findings([valid_row], []))
    with pytest.raises(
        QualityGateError,
        match=r": fact_auto_loss.coverage null=1, fact_life_kpi.date_key null=2$",
    ):
        raise_on_findings(
            get_findings(
                [valid_row, valid_row, {**valid_row, "coverage": None}],
                [make_kpi_row(date_key=None)] * 2,
            )
        )
    assert sorted(
        map(
            tuple,
            get_findings(
                [valid_row] * 3, [make_kpi_row(), make_kpi_row("b")] * 2
            ).collect(),
        )
    ) == [
        (1, "duplicates", LOSS.name, None, 1, "fact_auto_loss duplicate_groups=1"),
        (2, "duplicates", KPI.name, None, 2, "fact_life_kpi duplicate_groups=2"),
    ]


def test_repairs_publish_or_quarantine_every_row(spark, warehouse):
    rows = [
        make_kpi_row(),
        make_kpi_row(kpi_amount=2),
        make_kpi_row("b"),
        make_kpi_row("c", source_id=2),
        make_kpi_row(None, None, source_id=3),
    ]
    facts = {KPI: make_df(spark, KPI, rows)}
    publish_deduplicated(warehouse, facts)
    assert count_values(warehouse.read(KPI), "id") == {2: 1, 3: 1, 4: 1, 5: 1}
    assert count_values(warehouse.read(DUPLICATE_ROWS_QUARANTINE), "id", "kept_id") == {
        (1, 2): 1
    }
    with fail_on_publish(SNAPSHOT_RESULTS_TABLE):
        publish_valid_snapshots(warehouse, facts)
    assert (
        warehouse.read(KPI).count(),
        warehouse.table(FAILED_SNAPSHOTS_QUARANTINE).exists,
    ) == (4, False)
    publish_valid_snapshots(warehouse, facts)
    assert count_values(warehouse.read(KPI), "id") == {4: 1}
    assert count_values(warehouse.read(FAILED_SNAPSHOTS_QUARANTINE), "reason") == {
        "duplicates": 3,
        "nulls": 1,
    }


def test_merge_companies_keeps_ids_stable_and_updates_types(spark, warehouse):
    nonlife_spec = feeds.NONLIFE_KPI.table
    facts = {
        KPI: make_df(
            spark, KPI, [make_kpi_row("m"), make_kpi_row(None), make_kpi_row("x" * 101)]
        )
    }
    (original,) = merge_companies(warehouse, facts).read().collect()
    facts[nonlife_spec] = make_df(
        spark, nonlife_spec, [make_kpi_row("m"), make_kpi_row("a")]
    )
    inserted, updated = (
        merge_companies(warehouse, facts).read().orderBy("company_name").collect()
    )
    assert (original.company_type, updated.company_type, inserted.company_type) == (
        "생명보험",
        None,
        "손해보험",
    )
    assert 0 < original.company_id == updated.company_id < inserted.company_id
    assert merge_companies(warehouse, facts).read().orderBy(
        "company_name"
    ).collect() == [inserted, updated]


def test_merge_products_inserts_once_and_reports_overlong_names(spark, warehouse):
    facts = {
        LOSS: make_df(
            spark, LOSS, [{"ins_type": name} for name in ("a", "a", None, "x" * 101)]
        )
    }
    first_result = count_full_rows(merge_products(warehouse, facts).read())
    assert len(first_result) == 1
    assert count_full_rows(merge_products(warehouse, facts).read()) == first_result
    assert count_values(warehouse.read(OVERLONG_PRODUCTS_REPORT), "type_name") == {
        "x" * 101: 1
    }


def test_try_append_entries_rejects_entire_batch_and_reports_violations(
    spark, warehouse
):
    def try_append(*names):
        return try_append_entries(
            warehouse,
            DIM_COMPANY,
            make_df(spark, DIM_COMPANY, [{"company_name": x} for x in names]),
        )

    assert try_append("a") == (1, 0, 0, 0, None, 1)
    expected_error = "dim_insurance_company(company_name) not_null=1, dim_insurance_company(company_name) unique=2"
    assert try_append("a", "b", "b", "c", None) == (5, 1, 1, 1, expected_error, 1)


def test_verify_foreign_keys_rejects_unknown_id(spark, warehouse):
    warehouse.table(DIM_COMPANY).create()
    fact_df = spark.range(1).selectExpr(
        "string(NULL) AS date_key", "7L AS company_id", "bigint(NULL) AS type_id"
    )
    with pytest.raises(ConstraintViolation, match="of company_id that"):
        verify_foreign_keys(warehouse, fact_df)


@pytest.mark.parametrize(
    "merges", [["1", "1, 2", "3, 4", "5, 6", "6"], ["1, 6", "3, 5", "2, 4"]]
)
def test_kpi_history_is_independent_of_merge_order(spark, warehouse, merges):
    amounts_by_run = [["1"], ["9", "1"], ["2"], [], [], ["2"]]
    days = [datetime(2024, 4, day) for day in range(1, 7)]
    pages = [
        make_page([make_kpi_item(None, amount) for amount in amounts], run_at=day)
        for day, amounts in zip(days, amounts_by_run, strict=True)
    ]
    fetches = read_fetches(make_df(spark, FEED_PAGES, pages), [feeds.LIFE_KPI])
    runs_df = fetches.keys(FetchFilter.ACCEPTED)
    items_df = fetches.rows(feeds.LIFE_KPI, FetchFilter.ACCEPTED)
    for merged_days in merges:
        history = merge_kpi_history(
            warehouse, runs_df.filter(f"day(run_at) IN ({merged_days})"), items_df
        )
    assert count_values(
        history.read(),
        "version_no",
        "kpi_amount",
        "valid_from",
        "valid_to",
        "fetch_count",
    ) == {
        (1, 1, days[0], days[2], 2): 1,
        (2, 2, days[2], days[3], 1): 1,
        (3, 2, days[5], None, 1): 1,
    }


def test_permissive_and_raw_loads_write_or_quarantine_every_record(spark, warehouse):
    bad_item = {**make_kpi_item("b", "junk"), "unmapped": 1.5}
    pages_df = make_df(
        spark,
        FEED_PAGES,
        [
            make_page([make_kpi_item("a", "1,000"), bad_item]),
            make_raw_page("<fault/>", source_id=2),
        ],
    )
    load_permissive(warehouse, pages_df, [feeds.LIFE_KPI])
    assert count_values(
        warehouse.read("lenient_life_kpi"), "company_name", "kpi_amount"
    ) == {("a", 1000): 1}
    assert warehouse.read(BAD_ITEMS_QUARANTINE).first().raw_item == {
        **bad_item,
        "unmapped": "1.5",
    }
    assert write_raw_items(warehouse, pages_df).read().filter(
        "item_no = 2"
    ).first().fields == {**bad_item, "unmapped": "1.5"}
    assert count_values(
        warehouse.read(BROKEN_PAGES_QUARANTINE), "source_id", "payload"
    ) == {(2, "<fault/>"): 1}


def test_upsert_quarantines_rows_with_null_keys(spark, warehouse):
    fetches = read_fetches(
        make_df(
            spark,
            FEED_PAGES,
            [make_page([make_kpi_item("a", "1"), make_kpi_item(None, "2")])],
        ),
        [feeds.LIFE_KPI],
    )
    assert count_values(
        upsert_restated(warehouse, fetches, feeds.LIFE_KPI), "kpi_amount", "action"
    ) == {(1, "inserted"): 1}
    assert count_values(
        warehouse.read("quarantine_life_kpi"), "reason", "kpi_amount"
    ) == {("null_key", 2): 1}
