import numpy as np
import pytest
from pyspark.sql.functions import col

from filingmart.llm.quality import (
    FEATURES,
    compute_quality_threshold,
    fit_ranker,
    quality_features,
    score_quality,
)
from filingmart.llm.queries import document_quality
from filingmart.llm.tables import read_corpus_table
from tests.llm.support import collect_by_doc_id, make_documents_df, generate_text
from tests.support import count_values


def test_held_out_predictions_match_labels(spark, sample_dir):
    scored = document_quality(spark, sample_dir).toPandas()
    assert scored.score.between(0, 1).all()
    assert ((scored.score >= 0.3) == scored.predicted).all()
    held_out = scored[scored.held_out].merge(
        read_corpus_table(spark, sample_dir, "labels").toPandas()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9


def test_features_are_fractions_of_full_text(spark):
    actual = collect_by_doc_id(
        make_documents_df(spark, ["ab AB | 1.", None, ""]).withColumn(
            "values", quality_features("text")
        ),
        "values",
    )
    expected = {
        "lower_case": 0.2,
        "upper_case": 0.2,
        "digits": 0.1,
        "punctuation": 0.1,
        "symbols": 0.1,
    }
    expected |= {"line_breaks": 0, "exclamations": 0, "short_words": 1}
    expected |= {
        "words_without_letters": 0.5,
        "doubled_words": 0.25,
        "repeated_words": 0.25,
        "repeated_triples": 0,
    }
    assert {
        name: value for name, value in zip(FEATURES, actual[0]) if name in expected
    } == pytest.approx(expected)
    assert actual[1] == actual[2] == [0] * len(FEATURES)


def test_ranker_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    features = rng.random((200, len(FEATURES)))
    weights = rng.normal(size=len(FEATURES))
    pairs = rng.integers(200, size=(8000, 2))
    swap_mask = (
        rng.logistic(size=len(pairs))
        > (features[pairs[:, 0]] - features[pairs[:, 1]]) @ weights
    )
    pairs[swap_mask] = pairs[swap_mask, ::-1]
    ranker = fit_ranker(
        spark.createDataFrame(
            list(enumerate(features.tolist())), "doc_id long, features array<double>"
        ),
        spark.createDataFrame(
            [*pairs.tolist(), [1, 999], [None, 1]], "winner long, loser long"
        ),
    )
    assert ranker.weights == pytest.approx(tuple(weights), abs=0.3)


@pytest.mark.parametrize(
    ("quantile", "rejected"), [(0, 0), (0.2, 2), (0.5, 2), (0.6, 6), (1, 10)]
)
def test_quantile_threshold_does_not_split_ties(spark, quantile, rejected):
    strengths_df = spark.range(10).selectExpr(
        "double(if(id BETWEEN 2 AND 5, 2, id)) AS strength"
    )
    threshold = compute_quality_threshold(strengths_df, quantile)
    assert (
        strengths_df.where(threshold.score(col("strength")) < 0.3).count(),
        threshold.quantile,
    ) == (rejected, rejected / 10)


def test_scores_edge_case_rows_and_accepts_all_without_labels(spark):
    texts = [
        generate_text(seed) if seed % 4 else f"BUY{seed}!! " * 40 for seed in range(40)
    ]
    docs_df = make_documents_df(
        spark,
        [*texts, None, "", "$$$ " * 400_000, texts[1], texts[1]],
        [*range(43), 1, None],
    )
    valid_labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(30)]
    labels_df = spark.createDataFrame(
        [*valid_labels, (35, None), (None, 0)], "doc_id long, quality int"
    )
    rows = score_quality(docs_df, labels_df).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == 45
    assert {row.doc_id for row in rows if not row.accepted} - {40, 41} == {
        *range(0, 40, 4),
        42,
    }
    assert (scores[40], scores[None]) == (scores[41], scores[1])
    assert count_values(score_quality(docs_df, labels_df.limit(0)), "accepted") == {
        True: 45
    }
