import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from filingmart.llm.lattice import Pieces, sample_text_segmentations
from filingmart.llm.queries import document_segmentations
from filingmart.llm.segmentation import (
    DEFAULT_MODEL,
    decode_ids,
    load_pieces,
    sample_segmentations,
)
from tests.llm.support import make_documents_df, generate_text, load_sample_documents

TOY_LOG_PROBS = {
    b"a": -1.0,
    b"b": -2.0,
    b"ab": -2.5,
    b"ba": -3.5,
    b"aba": -5.0,
    b" ": -1.5,
    b" a": -2.0,
}
TOY_PIECES = Pieces.of(
    [*TOY_LOG_PROBS, *(bytes([byte]) for byte in range(256))],
    np.array([*TOY_LOG_PROBS.values(), *[-9.0] * 256]),
    range(7, 7 + 256),
)


def enumerate_segmentations(text):
    """Map every segmentation of ``text`` to its unnormalized probability."""
    if not text:
        return {(): 1.0}
    return {
        (piece_id, *suffix_ids): math.exp(TOY_LOG_PROBS[surface]) * weight
        for piece_id, surface in enumerate(TOY_LOG_PROBS)
        if text.startswith(surface)
        for suffix_ids, weight in enumerate_segmentations(text[len(surface) :]).items()
    }


def draw(text, num_trials, k):
    return sample_text_segmentations(
        pa.array([text] * num_trials), np.arange(num_trials), TOY_PIECES, k, 1.0
    )


@pytest.fixture(scope="module")
def pieces():
    return load_pieces()


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def test_k_above_path_count_returns_each_path_once_with_its_probability():
    path_weights = enumerate_segmentations(b"abab aba")
    for samples in draw(b"abab aba", 5, 100):
        assert len(samples) == len(path_weights)
        actual = {
            tuple(sample.ids): math.exp(sample.log_prob) * sum(path_weights.values())
            for sample in samples
        }
        assert actual == pytest.approx(path_weights)
        assert {sample.log_inclusion for sample in samples} == {0}


def test_samples_without_replacement_with_unbiased_inclusion_scores():
    weights = enumerate_segmentations(b"aba ab")
    num_trials = 8000
    probs = {path: weight / sum(weights.values()) for path, weight in weights.items()}
    trials = draw(b"aba ab", num_trials, 3)
    first_counts, second_counts = (
        Counter(tuple(samples[position].ids) for samples in trials)
        for position in (0, 1)
    )
    estimates = Counter()
    for sample in (sample for samples in trials for sample in samples):
        estimates[tuple(sample.ids)] += (
            math.exp(sample.log_prob - sample.log_inclusion) / num_trials
        )
    for path, prob in probs.items():
        second_prob = sum(
            other_prob * prob / (1 - other_prob)
            for other_path, other_prob in probs.items()
            if other_path != path
        )
        actual = (
            first_counts[path] / num_trials,
            second_counts[path] / num_trials,
            estimates[path],
        )
        assert actual == pytest.approx((prob, second_prob, prob), abs=0.02)


def test_edge_case_texts_round_trip_and_sampling_is_deterministic_per_row(
    spark, pieces
):
    texts = [
        None,
        "",
        " ",
        "  a  b\r\n\t",
        "▁ 한글 😀\0 <s> <0x41>",
        "ab" * 3000,
        generate_text(1, 200_000),
        generate_text(2),
        generate_text(2),
    ]
    docs_df = make_documents_df(spark, texts)
    rows = (
        sample_segmentations(docs_df, pieces, k=3)
        .withColumn("text", decode_ids("ids", pieces))
        .collect()
    )
    assert {(row.doc_id, row.text) for row in rows} == set(enumerate(texts))
    assert all(row.round_trip for row in rows)
    assert (
        len({(row.doc_id, str(row.ids)) for row in rows})
        == len(rows)
        == 1 + 1 + 2 + 3 * 6
    )

    def get_samples(result_rows, doc_id):
        return sorted(
            (row.draw, row.ids, row.log_prob, row.log_inclusion)
            for row in result_rows
            if row.doc_id == doc_id
        )

    duplicate_rows = sample_segmentations(
        make_documents_df(spark, [generate_text(2)] * 2, [7, 7]), pieces, k=3
    ).collect()
    assert get_samples(duplicate_rows, 7) == sorted(get_samples(rows, 7) * 2)
    assert get_samples(rows, 7) != get_samples(rows, 8)
    assert sample_segmentations(make_documents_df(spark, []), pieces).isEmpty()


def test_decode_skips_control_and_invalid_ids(spark, pieces, processor):
    ids = [
        1,
        *processor.encode("ok"),
        None,
        -5,
        10**6,
        processor.piece_to_id("<0xFF>"),
        2,
    ]
    assert (
        spark.createDataFrame([(ids,)], "ids array<int>")
        .select(decode_ids("ids", pieces))
        .first()[0]
        == "ok�"
    )


def test_sample_documents_round_trip_through_sentencepiece(spark, tiny_dir, processor):
    texts = load_sample_documents(spark, tiny_dir).set_index("doc_id").text
    rows = document_segmentations(spark, tiny_dir).collect()
    assert {row.doc_id for row in rows} == set(texts.index)
    assert all(
        processor.decode(row.ids) == texts[row.doc_id] and row.log_inclusion <= 0
        for row in rows
    )
    assert all(row.round_trip for row in rows)
