"""A multiplicative motor tariff fitted by the method of marginal totals (Bailey, 1963).

The factors are chosen so that total fitted premium equals total actual premium for every level of every rating
dimension. They are found by minimising the Poisson deviance with the vector-free L-BFGS of Chen et al., "Large-scale
L-BFGS using MapReduce" (2014): the factors and their step history stay in a DataFrame with one row per level, and only
a small matrix of inner products is collected to the driver. Dimensions may therefore have arbitrarily high cardinality.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, lit, when, zip_with

from filingmart.model.feeds import AUTO_CONTRACT
from filingmart.operators.joins import lookup_join
from filingmart.runtime.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)
from filingmart.sources.stored import read_table
from filingmart.sources.warehouse import Warehouse

TARIFF_FACTORS_TABLE = "model_tariff_factors"
RATING_DIMENSIONS = ("sex", "age_group", "car_type")

_LEVEL_KEYS = ("dimension", "level")
_LBFGS_HISTORY_SIZE = 20
# Bounds on the largest log-factor change in a step. The line search backtracks until the step falls to the minimum.
_MAX_STEP_SIZE = 4
_MIN_STEP_SIZE = 1e-12


class TariffConvergenceError(ArithmeticError):
    """Raised when the fitted premium fails to converge to the actual totals."""


@dataclass(frozen=True)
class _OptimizerState:
    """Per-level log factors, gradients (``gap``) and step history in ``levels``, plus the convergence metrics."""

    levels: DataFrame
    deviance: float
    imbalance: float
    slope: float


def build_rating_cells(
    contracts: DataFrame, dimensions: Sequence[str] = RATING_DIMENSIONS
) -> DataFrame:
    """Aggregate ``vehicles`` and ``premium`` by the rating dimensions, using only rows where both are positive."""
    valid_df = contracts.dropna(subset=list(dimensions)).filter(
        "join_cnt > 0 AND elapsed_premium > 0"
    )
    return valid_df.groupBy(*dimensions).agg(
        F.sum("join_cnt").alias("vehicles"), F.sum("elapsed_premium").alias("premium")
    )


def balance_tariff(
    warehouse: Warehouse,
    cells: DataFrame,
    dimensions: Sequence[str] = RATING_DIMENSIONS,
    tolerance: float = 1e-6,
    patience: int = 50,
) -> DataFrame:
    """Fit and save the factors, and add each cell's ``fitted_premium``: its vehicles times one factor per dimension.

    The highest-cardinality dimension should come last, since the last one is balanced exactly in every pass. Iterates
    until every level's total is within the relative ``tolerance``. Raises :class:`TariffConvergenceError` if the line
    search fails, or if ``patience`` consecutive iterations improve neither the deviance nor the largest imbalance.
    """
    cells = materialize(cells)
    checkpointer = IterationCheckpointer()
    level_keys_df = (
        _explode_dimensions(cells, dimensions).select(*_LEVEL_KEYS).distinct()
    )
    initial_df = level_keys_df.selectExpr(
        "*", "0d log_factor", "0d gap", "0d move", "array() steps", "array() changes"
    )
    state = _evaluate_step(cells, dimensions, initial_df, remembered=0)
    for dimension in dimensions[:-1]:
        coordinate_step = when(
            col("dimension") == dimension, -col("log_ratio")
        ).otherwise(0.0)
        if tolerance / 2 < state.imbalance < math.inf:
            state = _evaluate_step(
                cells,
                dimensions,
                state.levels.withColumn("move", coordinate_step),
                remembered=0,
            )

    best_deviance = math.inf
    best_imbalance = math.inf
    n_stalled = 0
    while state.imbalance > tolerance / 2:
        n_stalled = (
            0
            if state.deviance < best_deviance or state.imbalance < best_imbalance
            else n_stalled + 1
        )
        best_deviance = min(best_deviance, state.deviance)
        best_imbalance = min(best_imbalance, state.imbalance)
        with checkpointer.next():
            next_state = (
                _line_search(cells, dimensions, state)
                if n_stalled < patience and state.imbalance < math.inf
                else None
            )
        if next_state is None:
            raise TariffConvergenceError(
                f"the fit has stalled with a premium total off by {state.imbalance:.2g}"
            )
        state = next_state
    warehouse.table(TARIFF_FACTORS_TABLE).replace(
        state.levels.selectExpr(*_LEVEL_KEYS, "exp(log_factor) AS factor")
    )
    return _with_fitted_premium(cells, dimensions, state.levels)


def auto_rate_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tariff by sex, age and vehicle model that reproduces the stored premium totals of each."""
    return balance_tariff(
        Warehouse.fresh(spark),
        build_rating_cells(read_table(spark, data_dir, AUTO_CONTRACT.table)),
    )


def _line_search(
    cells: DataFrame, dimensions: Sequence[str], state: _OptimizerState
) -> _OptimizerState | None:
    """Run a backtracking line search along the quasi-Newton direction. Return None if no step is accepted."""
    direction_df = state.levels.withColumn("direction", _lbfgs_direction(state.levels))
    max_norm, slope = direction_df.selectExpr(
        "max(abs(direction))", "sum(gap * direction)"
    ).first()
    step_size = _MAX_STEP_SIZE / max(max_norm, _MAX_STEP_SIZE)
    while step_size * max_norm > _MIN_STEP_SIZE:
        trial = _evaluate_step(
            cells,
            dimensions,
            direction_df.withColumn("move", col("direction") * step_size),
        )
        # Near the minimum, rounding error hides changes in deviance, but the slope still detects an overshoot.
        is_acceptable_plateau = (
            trial.deviance <= state.deviance * (1 + 1e-12)
            and trial.slope <= -slope * step_size / 2
        )
        if trial.deviance < state.deviance or is_acceptable_plateau:
            return trial
        step_size /= 4
    return None


def _lbfgs_direction(levels: DataFrame) -> Column:
    """Compute the search direction with the L-BFGS two-loop recursion, applied to coefficients instead of vectors.

    The initial inverse Hessian is the diagonal ``scale``, which maps a level's gradient (``gap``) to the step that
    would zero it with all other levels held fixed.
    """
    left_sql = "concat(steps, transform(changes, y -> y * scale))"
    right_sql = "array_append(changes, gap)"
    exploded_df = levels.selectExpr(
        f"posexplode({left_sql}) AS (row, a)", f"{right_sql} AS right"
    )
    pairs_df = exploded_df.selectExpr("row", "a", "posexplode(right) AS (column, b)")
    inner_products_df = pairs_df.groupBy("row", "column").agg(expr("sum(a * b)"))
    inner_products = [total for *_, total in sorted(inner_products_df.collect())]
    history_size = math.isqrt(len(inner_products) // 2)
    step_products, change_products = np.reshape(
        inner_products, (2, history_size, history_size + 1)
    )

    positive_curvature_indices = [
        i for i in range(history_size) if step_products[i, i] > 0
    ]
    step_coeffs = np.zeros(history_size)
    change_coeffs = np.append(np.zeros(history_size), 1)
    for i in reversed(positive_curvature_indices):
        change_coeffs[i] = -(step_products[i] @ change_coeffs) / step_products[i, i]
    for i in positive_curvature_indices:
        dot_product = (
            change_products[i] @ change_coeffs + step_coeffs @ step_products[:, i]
        )
        step_coeffs[i] = -change_coeffs[i] - dot_product / step_products[i, i]

    def linear_combination(vectors_sql: str, coefficients: np.ndarray) -> Column:
        terms = zip_with(
            expr(vectors_sql), lit(coefficients), lambda value, weight: value * weight
        )
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    return -(
        linear_combination("steps", step_coeffs)
        + col("scale") * linear_combination(right_sql, change_coeffs)
    )


def _evaluate_step(
    cells: DataFrame,
    dimensions: Sequence[str],
    levels: DataFrame,
    remembered: int = _LBFGS_HISTORY_SIZE,
) -> _OptimizerState:
    """Apply each level's ``move``, balance the last dimension exactly, and recompute the gradients in one pass.

    ``remembered`` is the number of steps to retain in the L-BFGS history.
    """
    last_dimension = dimensions[-1]
    fitted_df = _with_fitted_premium(
        cells, dimensions, levels.withColumn("log_factor", expr("log_factor + move"))
    )
    corrections_df = fitted_df.groupBy(last_dimension).agg(
        expr("try_divide(sum(double(premium)), sum(fitted_premium)) correction")
    )
    balanced_df = lookup_join(fitted_df, corrections_df, [last_dimension]).withColumn(
        "fitted", expr("fitted_premium * correction")
    )
    totals_df = (
        _explode_dimensions(balanced_df, dimensions)
        .groupBy(*_LEVEL_KEYS)
        .agg(
            expr("sum(double(premium)) AS actual"),
            expr("sum(fitted) - sum(double(premium)) AS new_gap"),
            expr("ln(try_divide(sum(fitted), sum(double(premium)))) AS new_log_ratio"),
            expr(
                "sum(coalesce(premium * ln(try_divide(premium, fitted)), 0) - premium + fitted) AS new_deviance"
            ),
            expr(
                f"if(dimension = '{last_dimension}', ln(max(correction)), 0) AS correction"
            ),
        )
    )
    history_slice_args = f"greatest(size(steps) + 2 - {remembered}, 1), {remembered}"
    updated_df = lookup_join(levels, totals_df, _LEVEL_KEYS).selectExpr(
        *_LEVEL_KEYS,
        f"slice(array_append(steps, move + correction), {history_slice_args}) AS steps",
        f"slice(array_append(changes, new_gap - gap), {history_slice_args}) AS changes",
        "log_factor + move + correction AS log_factor",
        "if(abs(new_log_ratio) > 1e-9, try_divide(new_log_ratio, new_gap), try_divide(1, actual)) AS scale",
        "new_gap * move AS slope",
        *(f"new_{name} AS {name}" for name in ("gap", "log_ratio", "deviance")),
    )
    materialized_df, metrics = materialize_with_metrics(
        updated_df,
        deviance=expr("sum(coalesce(deviance, double('inf')))"),
        imbalance=expr("coalesce(max(coalesce(abs(log_ratio), double('inf'))), 0d)"),
        slope=expr("coalesce(sum(slope), 0d)"),
    )
    return _OptimizerState(materialized_df, **metrics)


def _explode_dimensions(cells: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Explode each cell into one row per ``dimension``, with the cell's ``level`` in that dimension."""
    structs_sql = ", ".join(
        f"struct('{name}' AS dimension, string(`{name}`) AS level)"
        for name in dimensions
    )
    return cells.selectExpr("*", f"inline(array({structs_sql}))")


def _with_fitted_premium(
    cells: DataFrame, dimensions: Sequence[str], levels: DataFrame
) -> DataFrame:
    """Add ``fitted_premium``. All dimensions join to the same factor table, so Spark distributes it only once."""
    factors_df = levels.selectExpr("array(dimension, level) AS _level", "log_factor")
    rated_df = cells.withColumn("_log_rate", lit(0.0))
    for name in dimensions:
        joined_df = lookup_join(
            rated_df.withColumn("_level", expr(f"array('{name}', string(`{name}`))")),
            factors_df,
            ["_level"],
        )
        rated_df = joined_df.selectExpr(
            *cells.columns, "_log_rate + log_factor AS _log_rate"
        )
    return rated_df.selectExpr(
        *cells.columns, "vehicles * exp(_log_rate) AS fitted_premium"
    )
