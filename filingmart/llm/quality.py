"""Document quality scoring with a Bradley-Terry ranking model.

A document's *strength* is a linear function of its features, and the probability that one document is preferred to
another is the logistic function of their strength difference. The weights minimise logistic loss over preference pairs.
Strengths are only relative, so the acceptance threshold is a quantile of the strengths across the whole corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, count_if, exp, explode

from filingmart.llm.arrays import (
    Words,
    make_byte_mask,
    to_line_buffer,
    make_list_array,
    lower_ascii,
    mix,
    apply_in_blocks,
    run_start_mask,
)
from filingmart.llm.bounded import sample_rows
from filingmart.operators.joins import lookup_join
from filingmart.runtime.scratch import materialize, materialize_and_clean_up

# Score of a document whose strength is exactly at the threshold.
PASS_SCORE = 0.3

_BYTE_RATIO_MASKS = {
    "lower_case": make_byte_mask(lambda byte: byte.islower() or not byte.isascii()),
    "upper_case": make_byte_mask(bytes.isupper),
    "digits": make_byte_mask(bytes.isdigit),
    "line_breaks": make_byte_mask(lambda byte: byte == b"\n"),
    "punctuation": make_byte_mask(lambda byte: byte in b".,;:'\"()-"),
    "exclamations": make_byte_mask(lambda byte: byte in b"!?"),
    "symbols": make_byte_mask(lambda byte: byte in b"#$%&*+/<=>@[\\]^_`{|}~"),
}
_WORD_RATIO_FEATURES = (
    "short_words",
    "words_without_letters",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
)
FEATURES = (*_BYTE_RATIO_MASKS, *_WORD_RATIO_FEATURES, "word_length", "size")

_WORD_BYTE_MASK = make_byte_mask(lambda byte: not byte.isspace())
_LETTER_MASK = _BYTE_RATIO_MASKS["lower_case"] | _BYTE_RATIO_MASKS["upper_case"]
_STRENGTH_DIGITS = 3
_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one weight per entry in ``FEATURES``."""

    weights: tuple[float, ...]

    def strength(self, features: Column) -> Column:
        """Compute the Bradley-Terry strength. Features are in [0, 1], so rounding bounds the result's cardinality."""
        return F.round(
            sum(features[i] * weight for i, weight in enumerate(self.weights)),
            _STRENGTH_DIGITS,
        )


@dataclass(frozen=True)
class QualityThreshold:
    """The minimum ``strength`` for a document to pass, and the corresponding ``quantile`` of the corpus."""

    strength: float
    quantile: float

    def score(self, strength: Column) -> Column:
        """Map strengths monotonically to [0, 1], with ``PASS_SCORE`` at the threshold."""
        return F.round(
            1 / (1 + (1 / PASS_SCORE - 1) * exp(self.strength - strength)), 12
        )


def quality_features(text: Column | str) -> Column:
    """Compute the ``FEATURES`` of the full text, each in [0, 1]. Null is treated as empty."""
    return apply_in_blocks(text, _compute_block_features, "array<double>")


def build_preference_pairs(labels: DataFrame, max_pairs: int = 50_000) -> DataFrame:
    """Pair ``winner`` ids (``quality`` 1) with ``loser`` ids (``quality`` 0), sampling at most ``max_pairs`` of each.

    Each sampled id is used about equally often. The result is empty unless both classes are present.
    """
    class_dfs = (
        labels.filter(f"doc_id IS NOT NULL AND quality = {label}").select("doc_id")
        for label in (1, 0)
    )
    samples = [
        sample_rows(class_df, max_pairs, "doc_id").toArrow() for class_df in class_dfs
    ]
    n_pairs = min(max_pairs, len(samples[0]) * len(samples[1]))
    rng = np.random.default_rng(0)
    winners, losers = (
        sample["doc_id"].take(rng.permutation(n_pairs) % max(len(sample), 1))
        for sample in samples
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": winners, "loser": losers})
    )


def fit_ranker(
    features: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 50_000,
    penalty: float = 1e-5,
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` ``preferences`` (``winner``, ``loser``).

    ``features`` has the columns ``doc_id`` and ``features``. Pairs that reference an unknown document are ignored.
    With no pairs, all documents get the same strength.
    """
    pairs = materialize(
        sample_rows(preferences.select("winner", "loser"), max_pairs, "winner", "loser")
    )
    pair_ids = pairs.select(explode(array("winner", "loser")).alias("doc_id"))
    pair_features = (
        features.join(broadcast(pair_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("features"))
    )
    features_by_id = {
        doc_id: np.array(values) for doc_id, values in pair_features.collect()
    }
    differences = [
        features_by_id[pair.winner] - features_by_id[pair.loser]
        for pair in pairs.collect()
        if features_by_id.keys() >= set(pair)
    ]
    return Ranker(
        tuple(
            _minimize_logistic_loss(
                np.reshape(differences, (-1, len(FEATURES))), penalty
            ).tolist()
        )
    )


def compute_quality_threshold(
    strengths: DataFrame, quantile: float
) -> QualityThreshold:
    """Compute the threshold that rejects the bottom ``quantile`` by ``strength``, or less to avoid splitting a tie."""
    if not 0 <= quantile <= 1:
        raise ValueError("the quantile must lie between 0 and 1")
    histogram = strengths.groupBy("strength").count().toArrow().sort_by("strength")
    if not len(histogram):
        return QualityThreshold(0.0, 0.0)
    values = histogram["strength"].to_numpy()
    counts = histogram["count"].to_numpy()
    cdf = np.cumulative_sum(counts, include_initial=True) / counts.sum()
    thresholds = np.concatenate(
        [values[:1] - 1, (values[:-1] + values[1:]) / 2, values[-1:] + 1]
    )
    index = np.searchsorted(cdf, quantile, "right") - 1
    return QualityThreshold(float(thresholds[index]), float(cdf[index]))


def find_optimal_quantile(strengths: DataFrame, labels: DataFrame) -> float:
    """Find the quantile of ``strengths`` that misclassifies the fewest ``labels``.

    The threshold is placed midway between adjacent labelled strengths.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .dropna()
    )
    count_exprs = count("*").alias("all"), *(
        count_if(col("quality") == x).alias(f"label_{x}") for x in (0, 1)
    )
    histogram = (
        lookup_join(strengths, valid_labels, ["doc_id"])
        .groupBy("strength")
        .agg(*count_exprs)
        .toArrow()
        .sort_by("strength")
    )
    values, totals, negatives, positives = (
        column.to_numpy() for column in histogram.columns
    )
    is_labelled = negatives + positives > 0
    split_index = int(
        np.cumulative_sum(
            (positives - negatives)[is_labelled], include_initial=True
        ).argmin()
    )
    if not split_index:
        return 0.0
    threshold = np.append(values[is_labelled], math.inf)[
        split_index - 1 : split_index + 1
    ].mean()
    return float(totals[values < threshold].sum() / totals.sum())


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    max_pairs: int = 50_000,
) -> DataFrame:
    """Rank documents using preferences from ``labels`` (``doc_id``, ``quality``) and reject the bottom ``quantile``.

    ``quantile`` defaults to :func:`find_optimal_quantile`. Returns ``doc_id``, ``strength``, ``score`` (0 to 1) and
    ``accepted`` (score of at least ``PASS_SCORE``) for every row, including duplicates and null ids. Null text is
    scored as empty, tied strengths are accepted or rejected together, and other columns and null labels are ignored.
    With no labels, every document is accepted.
    """
    labels = labels.select("doc_id", "quality")
    features = materialize(
        docs.select("doc_id", quality_features("text").alias("features"))
    )
    ranker = fit_ranker(features, build_preference_pairs(labels, max_pairs), max_pairs)
    strengths = features.select(
        "doc_id", ranker.strength(col("features")).alias("strength")
    )
    threshold = compute_quality_threshold(
        strengths,
        find_optimal_quantile(strengths, labels) if quantile is None else quantile,
    )
    scored = strengths.withColumn("score", threshold.score(col("strength")))
    return scored.withColumn("accepted", col("score") >= PASS_SCORE)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, quantile: float | None = None
) -> DataFrame:
    """Drop rows whose id is rejected by :func:`score_quality`. All other rows and all columns are preserved."""
    rejected = materialize_and_clean_up(
        lambda: score_quality(docs, labels, quantile)
        .filter("NOT accepted")
        .select("doc_id")
    )
    return docs.join(
        rejected, docs["doc_id"].eqNullSafe(rejected["doc_id"]), "left_anti"
    )


def _minimize_logistic_loss(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise the mean of log(1 + exp(-w . d)) plus a ridge ``penalty`` using Newton's method."""
    weights = np.zeros(differences.shape[1])
    n_pairs = max(len(differences), 1)
    for _ in range(_MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = penalty * weights - error_prob @ differences / n_pairs
        hessian = (
            differences.T * error_prob * (1 - error_prob)
        ) @ differences / n_pairs + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _compute_block_features(texts: pa.Array) -> pa.Array:
    data, text_starts = to_line_buffer(texts)
    n_bytes = np.diff(text_starts) - 1
    histograms = np.array(
        [
            np.bincount(line[:-1], minlength=256)
            for line in np.split(data, text_starts[1:-1])
        ]
    )
    byte_ratios = (
        histograms
        @ np.array(list(_BYTE_RATIO_MASKS.values()), float).T
        / np.maximum(n_bytes, 1)[:, None]
    )

    words = Words.marked(lower_ascii(data), text_starts, _WORD_BYTE_MASK.take(data))
    row_ids = words.owners()
    hashes = words.hashes()
    lengths = words.ends - words.starts
    positions = np.arange(len(row_ids)) - words.offsets[row_ids]
    trigram_hashes = mix(mix(mix(hashes) + np.roll(hashes, 1)) + np.roll(hashes, 2))
    rows_by_feature = (
        row_ids[lengths <= 3],
        row_ids[~np.logical_or.reduceat(_LETTER_MASK.take(data), words.starts)],
        row_ids[(positions > 0) & (hashes == np.roll(hashes, 1))],
        _find_duplicate_hash_rows(row_ids, hashes),
        _find_duplicate_hash_rows(
            row_ids[positions > 1], trigram_hashes[positions > 1]
        ),
    )
    n_words = np.maximum(words.counts, 1)
    word_ratios = [
        np.bincount(rows, minlength=len(texts)) / n_words for rows in rows_by_feature
    ]
    mean_length = np.bincount(row_ids, lengths, len(texts)) / n_words
    log_size = np.log1p(words.counts)
    features = np.column_stack(
        [
            byte_ratios,
            *word_ratios,
            mean_length / (mean_length + 5),
            log_size / (log_size + 5),
        ]
    )
    return make_list_array(np.arange(len(texts) + 1) * len(FEATURES), features.ravel())


def _find_duplicate_hash_rows(row_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the row index of each hash already seen in its row. A block's row indices fit in a key's top 16 bits."""
    keys = np.sort(row_ids.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16))
    return (keys[~run_start_mask(keys)] >> np.uint64(48)).astype(np.intp)
