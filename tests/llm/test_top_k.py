import math
import random

import pytest

from filingmart.llm.queries import nearest_embeddings
from filingmart.llm.sql import NEAREST_EMBEDDINGS_SQL
from filingmart.llm.top_k import top_k_inner_products
from tests.support import assert_matches_sql


def make_vectors_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "x") for row in rows],
        "vec_id long, embedding array<double>, score string",
    )


def brute_force_top_k(rows, k):
    quantized_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for query_id, query in (row for row in quantized_rows if row[0] % 10 == 0):
        candidates = (row for row in quantized_rows if row[0] != query_id)
        scored = sorted(
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in candidates
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def search(spark, rows, k, **options):
    vectors_df = make_vectors_df(spark, rows).coalesce(3)
    return sorted(
        map(
            tuple,
            top_k_inner_products(
                vectors_df.filter("vec_id % 10 = 0"), vectors_df, k, **options
            ).collect(),
        )
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"bin_bits": 12, "block_bytes": 250_000}],
    ids=["whole", "in blocks"],
)
def test_matches_brute_force_with_many_ties(spark, options):
    rng = random.Random(1)
    rows = [
        (
            vec_id,
            [0.5, 0.5, -0.25] if vec_id % 3 else [rng.uniform(-1, 1) for _ in range(3)],
        )
        for vec_id in range(90)
    ]
    rows += [(100, None), (110, [None, 1.0]), (120, [math.nan]), (130, [-math.inf])]
    rows += [(140, []), (150, [1.0]), (None, [9.0])]
    assert search(spark, rows + rows[1:2], 7, **options) == brute_force_top_k(
        rows + rows[1:2], 7
    )


def test_returns_all_candidates_when_fewer_than_k_and_large_scores_are_exact(spark):
    rows = [
        (0, [2.0**20 + 2**-10, 2**-10]),
        (1, [2.0**20, 0.0]),
        (2, [2.0**20, 2**-10]),
        (3, [-(2.0**20), 0.0]),
    ]
    assert search(spark, rows, 10, bin_bits=16) == brute_force_top_k(rows, 10)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    assert search(spark, rows, 3) == []


def test_nearest_embeddings_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        nearest_embeddings(spark, sample_dir), sample_dir, NEAREST_EMBEDDINGS_SQL
    )
