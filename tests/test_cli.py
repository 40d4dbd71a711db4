from functools import partial
from pathlib import Path

import pytest

from filingmart import cli
from filingmart.cli import MONTH_ENV_VAR, SERVICE_KEY_ENV_VAR, main
from filingmart.model.feeds import LIFE_FINANCE, LIFE_GENERAL, LIFE_KPI
from filingmart.model.tables import FEED_PAGES, FETCH_LOG, MART
from filingmart.reports.companies import company_growth
from tests.support import count_values, make_df, make_page, write_tables


@pytest.fixture
def run(warehouse, capsys):
    def run_command(*arguments, status=0):
        assert main([*arguments, "--warehouse", warehouse.root]) == status
        return "".join(capsys.readouterr())

    return run_command


def test_nightly_pipeline_builds_mart_from_feed_pages(
    spark, warehouse, run, tmp_path, monkeypatch
):
    staff_item = {"fncoNm": "가생명", "xcsmPlnpnDcdNm": "임원", "xcsmPlnpnCnt": "1,200"}
    asset_item = {
        "fncoNm": "가생명",
        "astSmryStfnpsAcitCd": "A",
        "astSmryStfnpsAcitCdNm": "총자산",
        "astSmryStfnpsAcitAmt": 7,
    }
    pages = [
        make_page([staff_item], feed=LIFE_GENERAL),
        make_page([asset_item], feed=LIFE_FINANCE),
        make_page([staff_item, staff_item], feed=LIFE_GENERAL, bas_ym="202402"),
        make_page([asset_item], total=2, feed=LIFE_FINANCE, bas_ym="202402"),
    ]
    data_dir = write_tables(tmp_path, feed_pages=pages)

    assert "dim_date: 4018 rows written" in run("create")
    assert "dim_date: 1 rows written" in run("calendar", "--last", "2031-01-01")
    assert "replaced" in run(
        "daily-load", "life", "--data", data_dir, "--run-time", "2024-03-31T14:59:59"
    )
    assert "passed" in run("quality-gate")
    run("build-mart")
    assert count_values(
        warehouse.read(MART), "date_key", "total_employee_cnt", "total_asset"
    ) == {("20240131", 1200, 7): 1}
    assert count_values(company_growth(spark, warehouse.root), "total_asset") == {7: 1}
    assert "dim_insurance_company: 1 rows" in run("merge-dimensions")
    assert "20310101" in run("inspect", "dim_date")
    assert "2024-01-31" in run(
        "sql",
        "SELECT full_date FROM mart_monthly_summary JOIN dim_date USING (date_key)",
    )
    assert "1 rows written" in run("extract", "--output", str(tmp_path / "csv"))
    assert (
        next((tmp_path / "csv" / "year=2024").glob("*.csv"))
        .read_text("utf-8")
        .startswith("row_no,sector,id,")
    )

    monkeypatch.setenv(MONTH_ENV_VAR, "202402")
    assert "only rejected fetches" in run(
        "daily-load", "life", "--data", data_dir, status=1
    )
    assert "fact_life_general duplicate_groups=1" in run("quality-gate", status=1)
    assert "no longer used" in run("compact")
    assert "stalled fetches abandoned: 0" in run(
        "compact", "--abandon-before", "2024-05-01"
    )
    assert warehouse.table(LIFE_GENERAL.table).scattered_months() == []


def test_daily_load_prunes_partitions_by_feed_and_month_and_continues_after_corrupt_file(
    spark, warehouse, run
):
    months = ("202101", "202401", "202402")
    pages = [
        make_page([{"fncoNm": "a"}], feed=feed, bas_ym=ym)
        for feed in (LIFE_GENERAL, LIFE_KPI)
        for ym in months
    ]
    landed = warehouse.table(FEED_PAGES).append(make_df(spark, FEED_PAGES, pages))
    for file in Path(landed.path).rglob("*.parquet"):
        if not file.match("part_month=202401/part_dataset=life_general/*"):
            # Simulate a corrupt Parquet file.
            file.write_bytes(b"damaged")

    output = run("daily-load", "life", "--month", "202401", status=1)
    assert (output.count("was not loaded"), "life_kpi was not loaded" in output) == (
        1,
        True,
    )
    assert count_values(warehouse.read(LIFE_GENERAL.table), "date_key") == {
        "20240131": 1
    }
    assert count_values(warehouse.read(FETCH_LOG), "dataset", "status") == {
        ("life_general", "current"): 1
    }


@pytest.mark.parametrize("month", ["2024-13", "202413", "20241", "202401\n"])
def test_rejects_invalid_month_before_writing(warehouse, run, tmp_path, month):
    assert "YYYYMM" in run(
        "daily-load",
        "life",
        "--data",
        write_tables(tmp_path),
        "--month",
        month,
        status=1,
    )
    assert not Path(warehouse.root).exists()


def test_fetch_reports_missing_service_key(run, monkeypatch):
    monkeypatch.delenv(SERVICE_KEY_ENV_VAR, raising=False)
    assert "service_key" in run(
        "fetch", "--endpoint", "https://statistics.invalid", status=1
    )


def test_fetch_fails_when_endpoint_is_unreachable(run, tmp_path, monkeypatch):
    # Dummy service key, not a real credential.
    monkeypatch.setenv(SERVICE_KEY_ENV_VAR, "made-up-key")
    monkeypatch.setattr(
        cli,
        "ServiceSettings",
        partial(cli.ServiceSettings, retry_pauses=(), connections=1),
    )
    assert "11 fetches ended" in run(
        "fetch", "--endpoint", tmp_path.as_uri(), "--month", "202401", status=1
    )


@pytest.mark.parametrize(
    "command",
    [["quality-gate"], ["build-mart"], ["refresh-months"], ["inspect", "fetch_log"]],
)
def test_rejects_nonexistent_warehouse(run, command):
    assert "error: " in run(*command, status=1)
