import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from filingmart.llm.near_dedup import (
    MinMaxHasher,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from filingmart.llm.queries import near_duplicate_documents
from filingmart.llm.sql import NEAR_DUPLICATE_DOCUMENTS_SQL
from tests.llm.support import make_documents_df, generate_text
from tests.support import assert_matches_sql, count_values


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def generate_near_duplicate_texts():
    """Return a shuffled mix of near-threshold clusters and chains, many texts sharing one passage, and edge cases."""
    rng = random.Random(5)
    texts = [
        f"{generate_text(0, 80)} {generate_text(seed, rng.randint(8, 40))}"
        for seed in range(1, 120)
    ]
    for cluster_seed in range(200, 215):
        words = generate_text(cluster_seed, 70).split()
        for _ in range(8):
            words[rng.randrange(70)] = f"changed{rng.random()}"
            texts += [" ".join(words)] * rng.choice([0, 1, 1, 3])
    texts += [
        make_numbered_words(0, 34),
        make_numbered_words(0, 44),
        make_numbered_words(100, 133),
        make_numbered_words(100, 143),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
        generate_text(9, 150_000),
    ]
    rng.shuffle(texts)
    return texts


def test_similarity_estimate_is_unbiased_with_half_the_variance_of_minhash():
    shingle_sets = MinMaxHasher(shingle_words=1).shingle_sets(
        pa.array([make_numbered_words(0, 30), make_numbered_words(10, 40)])
    )
    hashers = (MinMaxHasher(permutations=16, seed=seed) for seed in range(1000))
    signature_matches = np.array(
        [np.equal(*hasher.signatures(shingle_sets)) for hasher in hashers]
    )
    assert signature_matches.mean() == pytest.approx(0.5, abs=0.015)
    assert (
        signature_matches.mean(axis=1).var()
        < 0.6 * signature_matches[:, :16].mean(axis=1).var()
    )


@pytest.mark.parametrize(
    "hasher",
    [MinMaxHasher(), MinMaxHasher(permutations=8, band_size=1)],
    ids=["usual", "dense"],
)
def test_groups_match_all_pairs_comparison(spark, tmp_path, hasher):
    docs = make_documents_df(spark, generate_near_duplicate_texts())
    pq.write_table(
        docs.select("doc_id", "text").toArrow(), tmp_path / "documents.parquet"
    )
    assert_matches_sql(
        find_near_duplicate_groups(docs, hasher=hasher),
        tmp_path,
        NEAR_DUPLICATE_DOCUMENTS_SQL,
    )


def test_keeps_all_rows_and_columns_of_first_document_per_group(spark):
    docs = make_documents_df(
        spark,
        [
            generate_text(1),
            generate_text(1),
            generate_text(1) + " more",
            generate_text(1),
            None,
        ],
        [4, 4, 7, None, 9],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert count_values(deduplicated_df, "doc_id") == {4: 2, None: 1, 9: 1}


def test_sample_documents_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        near_duplicate_documents(spark, sample_dir),
        sample_dir,
        NEAR_DUPLICATE_DOCUMENTS_SQL,
    )
