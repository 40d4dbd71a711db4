"""Early-warning model that predicts whether an adequately capitalised insurer will breach the minimum solvency ratio."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    greatest,
    least,
    lit,
    ln,
    stddev_pop,
)

from filingmart.functions.dates import month_index
from filingmart.reports.companies import COMPANY_KEY
from filingmart.reports.solvency import MIN_SOLVENCY_RATIO, get_solvency_ratios
from filingmart.runtime.scratch import materialize, new_output_path
from filingmart.sources.stored import read_sectors

HORIZON_MONTHS = 3

# Two synthetic examples (a breach at the threshold and a non-breach far above it) keep the fit well defined when the
# training set is small or contains only one class.
PRIOR_EXAMPLES = (((0.0, 0.0, 0.0), True), ((1.0, 1.0, 0.0), False))


def build_warning_examples(
    ratios_df: DataFrame, headroom_range: tuple[float, float] = (0.5, math.e)
) -> DataFrame:
    """Return rows that meet the minimum ratio, with the features ``signals`` and the label ``breached``.

    The features are the current log headroom and its mean and standard deviation over the trailing year. Headroom is
    the ratio as a multiple of the threshold, clipped to ``headroom_range`` so that a value filed in the wrong unit does
    not dominate. ``breached`` is whether the ratio is below the threshold three months later, or null if unknown.
    """
    min_headroom, max_headroom = map(lit, headroom_range)
    company_window = Window.partitionBy(*COMPANY_KEY).orderBy("month")
    trailing_window = company_window.rangeBetween(-11, 0)
    horizon_window = company_window.rangeBetween(HORIZON_MONTHS, HORIZON_MONTHS)
    log_headroom = ln(
        least(
            greatest(col("solvency_ratio") / MIN_SOLVENCY_RATIO, min_headroom),
            max_headroom,
        )
    )
    features = array(
        "headroom",
        avg("headroom").over(trailing_window),
        stddev_pop("headroom").over(trailing_window),
    )
    return (
        ratios_df.withColumns(
            {"month": month_index(col("ym")), "headroom": log_headroom}
        )
        .select(
            *ratios_df.columns,
            (F.max("solvency_ratio").over(horizon_window) < MIN_SOLVENCY_RATIO).alias(
                "breached"
            ),
            features.alias("signals"),
        )
        .filter(col("solvency_ratio") >= MIN_SOLVENCY_RATIO)
    )


def train_warning_model(
    examples_df: DataFrame,
    model_dir: str,
    prior_examples: Sequence[tuple[Sequence[float], bool]] = PRIOR_EXAMPLES,
) -> None:
    """Fit a logistic regression on labelled examples and save it to ``model_dir``, which must not exist yet.

    ``prior_examples`` are (features, label) pairs appended to the training set.
    """
    training_df = examples_df.select("signals", "breached")
    for features, label in prior_examples:
        training_df = training_df.union(
            examples_df.sparkSession.range(0, 1, 1, 1).select(
                lit(list(features)), lit(label)
            )
        )
    labelled_df = training_df.select(
        array_to_vector("signals").alias("features"), expr("double(breached) AS label")
    )
    LogisticRegression(regParam=1e-3, tol=1e-4).fit(labelled_df).save(model_dir)


def score_risk(examples_df: DataFrame, model_dir: str) -> DataFrame:
    """Replace ``signals`` with ``risk``, the breach probability predicted by the saved model."""
    scored_df = LogisticRegressionModel.load(model_dir).transform(
        examples_df.withColumn("features", array_to_vector("signals"))
    )
    return scored_df.select(
        *examples_df.drop("signals").columns,
        vector_to_array("probability")[1].alias("risk"),
    )


def solvency_early_warning(
    spark: SparkSession, data_dir: str, first_scored_ym: str = "202301"
) -> DataFrame:
    """Train on outcomes known before ``first_scored_ym``, and return predicted risk and outcome from that month on."""
    ratios_df = get_solvency_ratios(read_sectors(spark, data_dir, "kpi"))
    examples_df = materialize(
        build_warning_examples(ratios_df).filter("breached IS NOT NULL")
    )
    model_dir = new_output_path(spark, "model-solvency")
    is_known_before_cutoff = month_index(col("ym")) + HORIZON_MONTHS < month_index(
        lit(first_scored_ym)
    )
    train_warning_model(examples_df.filter(is_known_before_cutoff), model_dir)
    return score_risk(examples_df.filter(col("ym") >= first_scored_ym), model_dir)
