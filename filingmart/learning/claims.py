"""Frequency and severity models for motor claims."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, substring

from filingmart.functions.dates import filter_to_calendar, month_index
from filingmart.learning.factors import FactorModel
from filingmart.model.feeds import AUTO_LOSS
from filingmart.reports.motor import (
    MOTOR_FACT_TABLES,
    SEGMENT_COLUMNS,
    aggregate_motor_totals,
)
from filingmart.runtime.scratch import materialize, materialize_with_metrics
from filingmart.sources.stored import FactFrames, read_table, read_tables
from filingmart.sources.warehouse import Warehouse

FREQUENCY_MODEL_TABLE = "model_claim_frequency"
SEVERITY_MODEL_TABLE = "model_claim_severity"
COST_CAP = 20.0

_FREQUENCY_TERMS = (("coverage",), ("ins_type", "coverage"), ("car_type",), ("season",))
_SEVERITY_TERMS = (("coverage",), ("car_type",))

# Claim count at which a factor level's own experience gets 50% credibility. Costs have higher variance than counts.
_FREQUENCY_CREDIBILITY = 10
_SEVERITY_CREDIBILITY = 30
# Costs drift with inflation, so the weight of older months decays exponentially with this half-life.
_HALF_LIFE_MONTHS = 12


def build_exposure_cells(facts: FactFrames) -> DataFrame:
    """Return ``vehicles`` and ``claims`` for each segment and month present in both motor tables with valid counts."""
    return (
        aggregate_motor_totals(facts, SEGMENT_COLUMNS)
        .dropna(subset=list(SEGMENT_COLUMNS))
        .filter("contract_rows > 0 AND loss_rows > 0")
        .selectExpr(
            *SEGMENT_COLUMNS,
            "ym",
            "join_cnt AS vehicles",
            "injury_cnt + death_cnt AS claims",
        )
        .filter("vehicles > 0 AND claims >= 0")
    )


def train_frequency(warehouse: Warehouse, exposure_df: DataFrame) -> None:
    """Fit and save a model of claims per vehicle by coverage, vehicle use, vehicle model and month of the year."""
    (base_rate,) = exposure_df.selectExpr(
        "coalesce((sum(double(claims)) + 0.5d) / sum(double(vehicles)), 1d)"
    ).first()
    training_df = _with_season(exposure_df).withColumns(
        {
            "actual": col("claims").cast("double"),
            "expected": col("vehicles") * base_rate,
        }
    )
    model = FactorModel.fit(
        training_df,
        _FREQUENCY_TERMS,
        _FREQUENCY_CREDIBILITY,
        {"claims_per_vehicle": base_rate},
    )
    model.save(warehouse, FREQUENCY_MODEL_TABLE)


def predict_claims(warehouse: Warehouse, exposure_df: DataFrame) -> DataFrame:
    """Add ``predicted_claims`` from the saved model, using only each cell's rating factors, month and vehicle count."""
    model = FactorModel.load(warehouse, FREQUENCY_MODEL_TABLE, _FREQUENCY_TERMS)
    baseline = col("vehicles") * model.constants()["claims_per_vehicle"]
    return model.predict(_with_season(exposure_df), baseline, "predicted_claims").drop(
        "season"
    )


def filter_valid_losses(losses_df: DataFrame) -> DataFrame:
    """Keep loss rows in the calendar that have a positive amount and claim count, adding a ``claims`` column."""
    valid_df = filter_to_calendar(losses_df).filter(
        "loss_amount > 0 AND injury_cnt >= 0 AND death_cnt >= 0"
    )
    return valid_df.withColumn("claims", expr("injury_cnt + death_cnt")).filter(
        "claims > 0"
    )


def train_severity(
    warehouse: Warehouse, losses_df: DataFrame, cost_cap: float = COST_CAP
) -> None:
    """Fit and save the cost of an injury or repair claim and of a death or write-off, by coverage and vehicle model.

    In training, each row's cost per claim is capped at ``cost_cap`` times the median to limit the effect of amounts in
    the wrong units. Both fitted costs are floored at the median divided by ``cost_cap``. Infinity disables both limits.
    """
    month = month_index(col("ym"))
    median_cost, latest_month = losses_df.select(
        expr("percentile_approx(loss_amount / claims, 0.5)"), F.max(month)
    ).first()
    median_cost = median_cost or 1.0
    weight = F.pow(0.5, ((latest_month or 0) - month) / _HALF_LIFE_MONTHS)
    cells_df, moments = materialize_with_metrics(
        losses_df.groupBy(
            "coverage", "car_type", "ym", expr("death_cnt > 0 AS with_deaths")
        ).agg(
            F.sum(
                weight * least("loss_amount", col("claims") * (median_cost * cost_cap))
            ).alias("actual"),
            F.sum(weight * col("injury_cnt")).alias("injuries"),
            F.sum(weight * col("death_cnt")).alias("deaths"),
        ),
        **{
            f"{left} {right}": expr(
                f"coalesce(sum({left} * {right} / (injuries + deaths)), 0d)"
            )
            for left in ("injuries", "deaths")
            for right in ("injuries", "deaths", "actual")
        },
    )
    costs = _fit_claim_costs(moments, median_cost, cost_cap)
    training_df = cells_df.withColumn(
        "expected", _baseline_cost("injuries", "deaths", costs)
    )
    FactorModel.fit(
        training_df, _SEVERITY_TERMS, _SEVERITY_CREDIBILITY * median_cost, costs
    ).save(warehouse, SEVERITY_MODEL_TABLE)


def predict_losses(warehouse: Warehouse, losses_df: DataFrame) -> DataFrame:
    """Add ``predicted_loss`` from the saved model, using only each row's rating factors and claim counts."""
    model = FactorModel.load(warehouse, SEVERITY_MODEL_TABLE, _SEVERITY_TERMS)
    return model.predict(
        losses_df,
        _baseline_cost("injury_cnt", "death_cnt", model.constants()),
        "predicted_loss",
    )


def claim_frequency_model(
    spark: SparkSession, data_dir: str, cutoff_month: str = "202307"
) -> DataFrame:
    """Train the frequency model on months before ``cutoff_month`` and predict claims from that month onward."""
    warehouse = Warehouse.fresh(spark)
    exposure_df = materialize(
        build_exposure_cells(read_tables(spark, data_dir, MOTOR_FACT_TABLES))
    )
    train_frequency(warehouse, exposure_df.filter(col("ym") < cutoff_month))
    return predict_claims(warehouse, exposure_df.filter(col("ym") >= cutoff_month))


def claim_severity_model(
    spark: SparkSession,
    data_dir: str,
    cutoff_month: str = "202307",
    cost_cap: float = COST_CAP,
) -> DataFrame:
    """Train the severity model on months before ``cutoff_month`` and predict losses from that month onward."""
    warehouse = Warehouse.fresh(spark)
    losses_df = filter_valid_losses(read_table(spark, data_dir, AUTO_LOSS.table))
    train_severity(
        warehouse, losses_df.filter(col("date_key") < cutoff_month), cost_cap
    )
    predictions_df = predict_losses(
        warehouse, losses_df.filter(col("date_key") >= cutoff_month)
    )
    return predictions_df.select("id", "ym", "claims", "loss_amount", "predicted_loss")


def _with_season(df: DataFrame) -> DataFrame:
    return df.withColumn("season", substring("ym", 5, 2))


def _fit_claim_costs(
    moments: Mapping[str, float], median_cost: float, cost_cap: float
) -> dict[str, float]:
    """Fit both costs by weighted least squares. One median-cost pseudo-observation per claim type keeps it solvable."""
    claim_types = ("injuries", "deaths")
    gram = np.array(
        [[moments[f"{left} {right}"] for right in claim_types] for left in claim_types]
    ) + np.eye(2)
    target = (
        np.array([moments[f"{claim_type} actual"] for claim_type in claim_types])
        + median_cost
    )
    injury_cost, death_cost = np.maximum(
        np.linalg.lstsq(gram, target)[0], median_cost / cost_cap
    )
    return {"injury_cost": float(injury_cost), "death_cost": float(death_cost)}


def _baseline_cost(
    injuries_col: str, deaths_col: str, costs: Mapping[str, float]
) -> Column:
    return (
        col(injuries_col) * costs["injury_cost"] + col(deaths_col) * costs["death_cost"]
    )
