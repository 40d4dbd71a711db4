"""Check that each deterministic job matches its reference SQL on both realistic and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from filingmart.plans import (
    complaints,
    daily,
    history,
    ingest,
    loads,
    merges,
    rebuild,
    refresh,
    setup,
    star,
    upkeep,
)
from filingmart.plans import sql as plans_sql
from filingmart.quality import completeness, feeds, gate, profile, reconcile, repair
from filingmart.quality import sql as quality_sql
from filingmart.reports import (
    balance_sheets,
    companies,
    estimates,
    motor,
    names,
    products,
    solvency,
)
from filingmart.reports import sql as reports_sql
from filingmart.streaming import facts, pages, snapshots
from filingmart.streaming import sql as streaming_sql
from tests.support import assert_matches_sql, write_tables

SQL_BY_JOB = {
    setup.create_warehouse: plans_sql.CREATE_WAREHOUSE_SQL,
    daily.daily_load_auto: plans_sql.DAILY_LOAD_AUTO_SQL,
    daily.daily_load_life: plans_sql.DAILY_LOAD_LIFE_SQL,
    daily.daily_load_nonlife: plans_sql.DAILY_LOAD_NONLIFE_SQL,
    loads.load_auto_contract: plans_sql.LOAD_AUTO_CONTRACT_SQL,
    loads.load_auto_loss: plans_sql.LOAD_AUTO_LOSS_SQL,
    loads.load_auto_victim: plans_sql.LOAD_AUTO_VICTIM_SQL,
    loads.load_life_general: plans_sql.LOAD_LIFE_GENERAL_SQL,
    loads.load_life_finance: plans_sql.LOAD_LIFE_FINANCE_SQL,
    loads.load_life_business: plans_sql.LOAD_LIFE_BUSINESS_SQL,
    loads.load_life_kpi: plans_sql.LOAD_LIFE_KPI_SQL,
    loads.load_nonlife_general: plans_sql.LOAD_NONLIFE_GENERAL_SQL,
    loads.load_nonlife_finance: plans_sql.LOAD_NONLIFE_FINANCE_SQL,
    loads.load_nonlife_business: plans_sql.LOAD_NONLIFE_BUSINESS_SQL,
    loads.load_nonlife_kpi: plans_sql.LOAD_NONLIFE_KPI_SQL,
    complaints.custom_feed_load: plans_sql.CUSTOM_FEED_LOAD_SQL,
    rebuild.refresh_all: plans_sql.REFRESH_ALL_SQL,
    refresh.refresh_months: plans_sql.REFRESH_MONTHS_SQL,
    refresh.mart_incremental_refresh: plans_sql.MART_INCREMENTAL_REFRESH_SQL,
    refresh.calendar_extension_load: plans_sql.CALENDAR_EXTENSION_LOAD_SQL,
    upkeep.compact_landed_pages: plans_sql.COMPACT_LANDED_PAGES_SQL,
    ingest.fetch_paged_replay: plans_sql.FETCH_PAGED_REPLAY_SQL,
    ingest.ingest_page_files: plans_sql.INGEST_PAGE_FILES_SQL,
    ingest.bad_value_quarantine: plans_sql.BAD_VALUE_QUARANTINE_SQL,
    merges.insert_absent_facts: plans_sql.INSERT_ABSENT_FACTS_SQL,
    merges.upsert_facts: plans_sql.UPSERT_FACTS_SQL,
    star.star_business_fact: plans_sql.STAR_BUSINESS_FACT_SQL,
    history.restatement_report: plans_sql.RESTATEMENT_REPORT_SQL,
    history.figure_history: plans_sql.FIGURE_HISTORY_SQL,
    history.headcount_vintages: plans_sql.HEADCOUNT_VINTAGES_SQL,
    gate.quality_nulls: quality_sql.QUALITY_NULLS_SQL,
    gate.quality_duplicates: quality_sql.QUALITY_DUPLICATES_SQL,
    gate.quality_gate: quality_sql.QUALITY_GATE_SQL,
    repair.required_null_rows: quality_sql.REQUIRED_NULL_ROWS_SQL,
    repair.duplicate_key_repair: quality_sql.DUPLICATE_KEY_REPAIR_SQL,
    repair.gated_publish: quality_sql.GATED_PUBLISH_SQL,
    profile.column_profile: quality_sql.COLUMN_PROFILE_SQL,
    profile.table_head_tail: quality_sql.TABLE_HEAD_TAIL_SQL,
    completeness.check_date_reference: quality_sql.CHECK_DATE_REFERENCE_SQL,
    completeness.reporting_gaps: quality_sql.REPORTING_GAPS_SQL,
    completeness.snapshot_monitor: quality_sql.SNAPSHOT_MONITOR_SQL,
    feeds.fetch_audit: quality_sql.FETCH_AUDIT_SQL,
    feeds.reporting_month: quality_sql.REPORTING_MONTH_SQL,
    feeds.number_cleaning_report: quality_sql.NUMBER_CLEANING_REPORT_SQL,
    feeds.feed_schema_drift: quality_sql.FEED_SCHEMA_DRIFT_SQL,
    reconcile.load_reconciliation: quality_sql.LOAD_RECONCILIATION_SQL,
    reconcile.preload_quality: quality_sql.PRELOAD_QUALITY_SQL,
    reconcile.source_scorecard: quality_sql.SOURCE_SCORECARD_SQL,
    balance_sheets.account_tree_check: reports_sql.ACCOUNT_TREE_CHECK_SQL,
    balance_sheets.asset_ratio_check: reports_sql.ASSET_RATIO_CHECK_SQL,
    balance_sheets.figure_outliers: reports_sql.FIGURE_OUTLIERS_SQL,
    companies.company_growth: reports_sql.COMPANY_GROWTH_SQL,
    companies.company_quarterly_summary: reports_sql.COMPANY_QUARTERLY_SUMMARY_SQL,
    companies.market_concentration: reports_sql.MARKET_CONCENTRATION_SQL,
    companies.workforce_mix: reports_sql.WORKFORCE_MIX_SQL,
    estimates.approx_top_claim_models: reports_sql.APPROX_TOP_CLAIM_MODELS_SQL,
    motor.auto_monthly_mart: reports_sql.AUTO_MONTHLY_MART_SQL,
    motor.auto_trailing_loss_ratio: reports_sql.AUTO_TRAILING_LOSS_RATIO_SQL,
    motor.auto_premium_cube: reports_sql.AUTO_PREMIUM_CUBE_SQL,
    motor.victim_severity_mix: reports_sql.VICTIM_SEVERITY_MIX_SQL,
    names.company_identity: reports_sql.COMPANY_IDENTITY_SQL,
    products.life_product_mix: reports_sql.LIFE_PRODUCT_MIX_SQL,
    products.nonlife_peer_ranking: reports_sql.NONLIFE_PEER_RANKING_SQL,
    solvency.solvency_ratio_check: reports_sql.SOLVENCY_RATIO_CHECK_SQL,
    solvency.solvency_as_of: reports_sql.SOLVENCY_AS_OF_SQL,
    solvency.solvency_breach_spells: reports_sql.SOLVENCY_BREACH_SPELLS_SQL,
    pages.stream_page_landing: streaming_sql.STREAM_PAGE_LANDING_SQL,
    pages.stream_fetch_progress: streaming_sql.STREAM_FETCH_PROGRESS_SQL,
    snapshots.stream_snapshot_refresh: streaming_sql.STREAM_SNAPSHOT_REFRESH_SQL,
    facts.stream_quality_monitor: streaming_sql.STREAM_QUALITY_MONITOR_SQL,
    facts.stream_mart_summary: streaming_sql.STREAM_MART_SUMMARY_SQL,
    facts.stream_premium_loss_match: streaming_sql.STREAM_PREMIUM_LOSS_MATCH_SQL,
}

JOBS_WITH_SKEW_HANDLING = [
    feeds.fetch_audit,
    ingest.fetch_paged_replay,
    history.figure_history,
    balance_sheets.figure_outliers,
    products.life_product_mix,
    products.nonlife_peer_ranking,
]

JOBS_WITH_ROWS_ON_EMPTY_INPUT = [
    gate.quality_nulls,
    gate.quality_duplicates,
    profile.column_profile,
]


def assert_job_matches_sql(spark, job, data_dir):
    assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["job"], case["tables"]): pool.submit(
            assert_job_matches_sql,
            spark,
            case["job"],
            request.getfixturevalue(case["tables"]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_matches_sql_on_sample_and_edge_case_data(comparisons, job, tables):
    comparisons[job, tables].result()


@pytest.mark.usefixtures("hot_groups")
@pytest.mark.parametrize("job", JOBS_WITH_SKEW_HANDLING)
def test_matches_sql_with_skewed_groups(spark, awkward_dir, job):
    assert_job_matches_sql(spark, job, awkward_dir)


@pytest.mark.parametrize(
    "job", [*JOBS_WITH_ROWS_ON_EMPTY_INPUT, gate.quality_gate, rebuild.refresh_all]
)
def test_matches_sql_on_empty_tables(spark, tmp_path, job):
    assert_job_matches_sql(spark, job, write_tables(tmp_path))


def test_custom_quality_rules_match_sql(spark, sample_dir):
    assert_matches_sql(
        gate.custom_quality_rules(spark, sample_dir),
        sample_dir,
        quality_sql.CUSTOM_QUALITY_RULES_SQL,
    )
