"""Tests for the ML models, evaluated on holdout months."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from filingmart.learning.anomalies import filing_anomaly_model
from filingmart.learning.claims import claim_frequency_model, claim_severity_model
from filingmart.learning.forecast import premium_forecast
from filingmart.learning.peers import INVESTMENT_CODES, insurer_peer_groups
from filingmart.learning.solvency import solvency_early_warning
from filingmart.learning.tariff import (
    RATING_DIMENSIONS,
    TARIFF_FACTORS_TABLE,
    TariffConvergenceError,
    auto_rate_balancing,
    balance_tariff,
    build_rating_cells,
)
from filingmart.model.feeds import AUTO_CONTRACT
from filingmart.model.sql import union_sectors, filter_to_calendar, month_index_sql
from filingmart.reports.sql import SOLVENCY_READINGS_SQL
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, make_df, query_duckdb, write_tables

SEGMENT_COLUMNS = ["ins_type", "coverage", "car_type"]

RATING_CELLS_SQL = f"""
SELECT * FROM (SELECT ins_type, coverage, car_type, ym, sum(join_cnt)::BIGINT AS vehicles
               FROM {filter_to_calendar("fact_auto_contract")} GROUP BY ALL)
JOIN (SELECT ins_type, coverage, car_type, ym, sum(coalesce(injury_cnt, 0) + coalesce(death_cnt, 0))::BIGINT AS claims
      FROM {filter_to_calendar("fact_auto_loss")} GROUP BY ALL) USING (ins_type, coverage, car_type, ym)
WHERE vehicles > 0 AND claims >= 0"""

LOSSES_SQL = f"""
SELECT id, ym, injury_cnt + death_cnt AS claims, loss_amount FROM {filter_to_calendar("fact_auto_loss")}
WHERE loss_amount > 0 AND injury_cnt >= 0 AND death_cnt >= 0 AND claims > 0"""

PREMIUMS_SQL = f"""
SELECT ins_type, coverage, car_type, ym, sum(elapsed_premium)::BIGINT AS premium FROM {filter_to_calendar("fact_auto_contract")}
WHERE ins_type || coverage || car_type || elapsed_premium IS NOT NULL GROUP BY ALL"""

ESTABLISHED_SEGMENTS_SQL = f"""
SELECT ins_type, coverage, car_type, arg_max(premium, ym) AS last_premium FROM ({PREMIUMS_SQL})
WHERE ym < '202307' GROUP BY ALL HAVING count(*) >= 24"""


@pytest.fixture(params=["sample_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def relative_absolute_error(actual, predicted, baseline):
    assert len(actual) >= 500
    assert np.isfinite(predicted).all()
    return (predicted - actual).abs().sum() / (baseline - actual).abs().sum()


def training_ratio(data_dir, query, numerator, denominator):
    return query_duckdb(
        data_dir,
        f"SELECT sum({numerator}) / sum({denominator}) FROM ({query}) WHERE ym < '202307'",
    )[0][0].as_py()


def test_claim_frequency_beats_mean_rate_baseline(spark, data_dir):
    result = claim_frequency_model(spark, data_dir)
    assert_matches_sql(
        result.drop("predicted_claims"),
        data_dir,
        f"{RATING_CELLS_SQL} AND ym >= '202307'",
    )
    cells = result.toPandas()
    mean_rate = training_ratio(data_dir, RATING_CELLS_SQL, "claims", "vehicles")
    assert (
        relative_absolute_error(
            cells.claims, cells.predicted_claims, cells.vehicles * mean_rate
        )
        < 0.4
    )


def test_claim_severity_beats_mean_cost_baseline(spark, data_dir):
    result = claim_severity_model(spark, data_dir)
    assert_matches_sql(
        result.drop("predicted_loss"), data_dir, f"{LOSSES_SQL} AND ym >= '202307'"
    )
    losses = result.toPandas()
    mean_cost = training_ratio(data_dir, LOSSES_SQL, "loss_amount", "claims")
    assert (
        relative_absolute_error(
            losses.loss_amount, losses.predicted_loss, losses.claims * mean_cost
        )
        < 0.7
    )


def test_premium_forecast_beats_last_value_baseline(spark, data_dir):
    result = premium_forecast(spark, data_dir)
    expected_sql = f"""SELECT ins_type, coverage, car_type, ym, premium AS actual_premium
        FROM (SELECT *, unnest(range(202307, 202313))::VARCHAR AS ym FROM ({ESTABLISHED_SEGMENTS_SQL}))
        LEFT JOIN ({PREMIUMS_SQL}) USING (ins_type, coverage, car_type, ym)"""
    assert_matches_sql(result.drop("forecast_premium"), data_dir, expected_sql)
    holdout = (
        result.dropna()
        .toPandas()
        .merge(
            query_duckdb(data_dir, ESTABLISHED_SEGMENTS_SQL).to_pandas(),
            on=SEGMENT_COLUMNS,
        )
    )
    assert (
        relative_absolute_error(
            holdout.actual_premium, holdout.forecast_premium, holdout.last_premium
        )
        < 0.8
    )


def test_solvency_model_assigns_higher_risk_to_future_breaches(spark, data_dir):
    result = solvency_early_warning(spark, data_dir)
    expected_sql = f"""WITH readings AS ({SOLVENCY_READINGS_SQL})
        SELECT a.*, b.solvency_ratio < 150 AS breached FROM readings a JOIN readings b USING (sector, company_name)
        WHERE {month_index_sql("b.ym")} = {month_index_sql("a.ym")} + 3 AND a.solvency_ratio >= 150 AND a.ym >= '202301'"""
    assert_matches_sql(result.drop("risk"), data_dir, expected_sql)
    holdout = result.toPandas()
    assert holdout.risk.between(0, 1).all()
    risk_diffs = np.subtract.outer(
        holdout.risk[holdout.breached].to_numpy(),
        holdout.risk[~holdout.breached].to_numpy(),
    )
    assert (np.sign(risk_diffs).mean() + 1) / 2 > 0.8


def test_peer_groups_explain_most_of_the_variance(spark, data_dir):
    shares_sql = ", ".join(
        f"sum(if(account_code = '{code}', amount, 0)) / total"
        for code in INVESTMENT_CODES
    )
    sql = f"""SELECT sector, company_name, ym, sum(amount)::BIGINT AS total, [{shares_sql}] AS mix
        FROM {filter_to_calendar(union_sectors("finance"))}
        WHERE company_name IS NOT NULL AND amount > 0 AND account_code IN {INVESTMENT_CODES} GROUP BY 1, 2, 3"""
    rows = (
        insurer_peer_groups(spark, data_dir)
        .toPandas()
        .merge(query_duckdb(data_dir, sql).to_pandas(), how="outer")
    )
    assert (rows.invested == rows.total).all()
    features = np.stack(rows.mix)
    centroids = np.stack(
        [features[rows.peer_group == group].mean(axis=0) for group in range(5)]
    )
    assert rows.distance.to_numpy() == pytest.approx(
        np.linalg.norm(features - centroids[rows.peer_group], axis=1)
    )
    assert (rows.distance**2).sum() < (
        (features - features.mean(axis=0)) ** 2
    ).sum() / 2


def assert_balanced_and_multiplicative(tariff_df):
    cells = tariff_df.toPandas()
    for dimension in RATING_DIMENSIONS:
        totals = cells.groupby(dimension)[["premium", "fitted_premium"]].sum()
        assert totals.fitted_premium.to_numpy() == pytest.approx(
            totals.premium.to_numpy(), rel=1e-6
        )
    design_matrix = pd.get_dummies(cells[list(RATING_DIMENSIONS)]).to_numpy(float)
    log_rates = np.log(cells.fitted_premium / cells.vehicles).to_numpy()
    assert design_matrix @ np.linalg.lstsq(design_matrix, log_rates)[
        0
    ] == pytest.approx(log_rates, abs=1e-8)


def make_rating_cells(spark, cells):
    contracts = [
        dict(
            zip((*RATING_DIMENSIONS, "join_cnt", "elapsed_premium"), cell, strict=True)
        )
        for cell in cells
    ]
    return build_rating_cells(make_df(spark, AUTO_CONTRACT.table, contracts))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_tariff_is_multiplicative_and_matches_marginal_totals(spark, request, tables):
    assert_balanced_and_multiplicative(
        auto_rate_balancing(spark, request.getfixturevalue(tables))
    )


def test_tariff_balances_nearly_collinear_dimensions(spark, warehouse):
    cells = [("m", "1", "x", 1000, 100_000), ("m", "1", "y", 1, 300)]
    cells += [("m", "2", "x", 1, 50), ("m", "2", "y", 1000, 400_000)]
    assert_balanced_and_multiplicative(
        balance_tariff(warehouse, make_rating_cells(spark, cells))
    )


def test_tariff_balances_high_cardinality_dimension(spark, warehouse):
    rng = random.Random(4)
    cell_keys = [
        (rng.choice("mf"), str(age), car) for age in range(450) for car in "xyz"
    ]
    cells = [(*key, rng.randint(5, 9), rng.randint(50, 99)) for key in cell_keys]
    assert_balanced_and_multiplicative(
        balance_tariff(warehouse, make_rating_cells(spark, cells))
    )
    assert warehouse.read(TARIFF_FACTORS_TABLE).where("factor > 0").count() == 455


def test_tariff_raises_on_non_convergence_and_accepts_empty_input(spark, warehouse):
    cells_df = make_rating_cells(
        spark, [("m", "1", "x", 5, 50), ("f", "1", "x", 1, 60)]
    )
    with pytest.raises(TariffConvergenceError):
        balance_tariff(
            warehouse, cells_df.withColumn("vehicles", cells_df.vehicles - 1)
        )
    assert not warehouse.table(TARIFF_FACTORS_TABLE).exists
    assert balance_tariff(warehouse, cells_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("job", "table", "changed"),
    [
        (claim_frequency_model, "fact_auto_loss", "injury_cnt"),
        (claim_severity_model, "fact_auto_loss", "loss_amount"),
    ],
)
def test_edge_case_predictions_are_positive_and_free_of_target_leakage(
    spark, awkward_dir, tmp_path, job, table, changed
):
    tables = generate_edge_case_tables()
    for row in tables[table]:
        if (row["date_key"] or "") >= "202307" and (row[changed] or 0) > 0:
            row[changed] *= 3
    input_dirs = awkward_dir, write_tables(tmp_path, **tables)
    original, perturbed = (
        sorted(row[-1] for row in job(spark, input_dir).collect())
        for input_dir in input_dirs
    )
    assert 0 < original[0] <= original[-1] < np.inf
    assert perturbed == pytest.approx(original)


def test_models_predict_with_empty_training_set(spark, tmp_path):
    segment_key = {"date_key": "20230831", **dict.fromkeys(SEGMENT_COLUMNS, "new")}
    reading = {"company_name": "a", "kpi_code": "K3", "kpi_amount": 160}
    data_dir = write_tables(
        tmp_path,
        fact_auto_contract=[{**segment_key, "join_cnt": 5}],
        fact_auto_loss=[
            {**segment_key, "loss_amount": 9, "injury_cnt": 1, "death_cnt": 0}
        ],
        fact_life_kpi=[
            {**reading, "date_key": "20230131"},
            {**reading, "date_key": "20230430"},
        ],
    )
    for job in (claim_frequency_model, claim_severity_model, solvency_early_warning):
        (row,) = job(spark, data_dir).collect()
        assert 0 < row[-1] < np.inf


def test_forecast_captures_seasonality_despite_outliers(spark, tmp_path):
    def seasonal_premium(month):
        return int(1000 * 1.1 ** (month / 12) * (1.2 if month % 12 == 9 else 1))

    def make_row(car, month, premium):
        date_key = f"{2021 + month // 12}{month % 12 + 1:02d}01"
        return {
            "ins_type": "a",
            "coverage": "b",
            "car_type": car,
            "date_key": date_key,
            "elapsed_premium": premium,
        }

    outlier_factors = {("x", 29): 1000, ("y", 28): -1, ("z", 31): 1000}
    rows = [
        make_row(
            car, month, seasonal_premium(month) * outlier_factors.get((car, month), 1)
        )
        for car in "vwxyz"
        for month in range(36)
    ]
    rows += [make_row("refunds", month, -5) for month in range(30)] + [
        make_row("young", month, 5) for month in range(7, 36)
    ]
    forecast_df = premium_forecast(
        spark, write_tables(tmp_path, fact_auto_contract=rows)
    ).orderBy("car_type", "ym")
    expected = [0] * 6 + [seasonal_premium(month) for month in range(30, 36)] * 5
    assert [row.forecast_premium for row in forecast_df.collect()] == pytest.approx(
        expected, rel=0.02
    )


@pytest.mark.parametrize("slip", [1000, -(10**9)])
def test_anomaly_model_ranks_injected_outlier_first(spark, tmp_path, slip):
    rng = random.Random(5)
    date_keys = [f"2023{month:02d}01" for month in range(1, 13)]
    filings = [
        {"company_name": f"c{magnitude}", "date_key": date_key}
        for magnitude in range(3, 9)
        for date_key in date_keys
    ]
    filings.append({"company_name": "newcomer5", "date_key": "20230101"})

    def sample_typical_value(filing):
        return int(10 ** int(filing["company_name"][-1]) * rng.uniform(0.9, 1.1))

    assets = [
        {**filing, "account_name": "총자산", "amount": sample_typical_value(filing)}
        for filing in filings
    ]
    assets[4]["amount"] *= slip
    headcounts = [
        {**filing, "employee_cnt": sample_typical_value(filing)} for filing in filings
    ]
    ranked_df = filing_anomaly_model(
        spark,
        write_tables(tmp_path, fact_life_finance=assets, fact_life_general=headcounts),
    )
    first, second, *others = ranked_df.orderBy(
        desc("anomaly_score"), "review_rank"
    ).collect()
    assert (first.company_name, first.ym, first.oddest_figure) == (
        "c3",
        "202305",
        "assets",
    )
    assert np.inf > first.anomaly_score > 10 * second.anomaly_score
    assert [row.review_rank for row in (first, second, *others)] == list(
        range(1, len(filings) + 1)
    )
