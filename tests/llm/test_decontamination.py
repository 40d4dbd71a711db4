import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filingmart.llm.decontamination import find_benchmark_overlaps, drop_contaminated
from filingmart.llm.queries import contaminated_documents
from filingmart.llm.sql import CONTAMINATION_COUNTS_SQL
from filingmart.llm.suffix_array import SuffixArray
from tests.llm.support import collect_by_doc_id, make_documents_df, generate_text
from tests.support import assert_matches_sql, count_values


def make_benchmark_df(spark, texts):
    rows = [(item_id, text, "extra") for item_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, "item_id long, text string, doc_id string")


def brute_force_overlap(text, items, window):
    """Return the word count, matched word count and longest match per item by comparing all pairs of positions."""
    words, *items = (
        re.findall(rb"[a-z0-9\x80-\xff]+", (raw_text or "").encode().lower())
        for raw_text in (text, *items)
    )
    matched_positions, longest_matches = set(), []
    for item_id, item in enumerate(items):
        matches = []
        for doc_start, item_start in (
            (doc_start, item_start)
            for doc_start in range(len(words))
            for item_start in range(len(item))
        ):
            is_equal = [
                left == right
                for left, right in zip(words[doc_start:], item[item_start:])
            ]
            length = [*is_equal, False].index(False)
            if length >= min(window, len(item)):
                matched_positions.update(range(doc_start, doc_start + length))
                matches.append((-length, doc_start, item_start))
        longest_matches += [
            (item_id, item_start, doc_start, -length)
            for length, doc_start, item_start in sorted(matches)[:1]
        ]
    return len(words), len(matched_positions), longest_matches


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(ids):
    ids = [*ids, 3]
    assert list(SuffixArray(np.array(ids)).order) == sorted(
        range(len(ids)), key=lambda start: ids[start:]
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 500, "block_bytes": 200}], ids=["whole", "in pieces"]
)
def test_overlaps_match_brute_force(spark, sizes):
    rng = random.Random(3)

    def random_text(num_words):
        return "".join(
            rng.choice(["a", "A", "b", "é9"]) + rng.choice([" ", "_", ".\n"])
            for _ in range(num_words)
        )

    texts = [random_text(rng.randint(0, 40)) for _ in range(60)] + [None, "", "a " * 50]
    items = [random_text(num_words) for num_words in (4, 5, 6, 7, 12, 20)] + [
        None,
        "",
        "...",
        "a " * 9,
    ]
    overlaps_df = find_benchmark_overlaps(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        window=6,
        **sizes,
    )
    expected = {
        doc_id: brute_force_overlap(text, items, 6) for doc_id, text in enumerate(texts)
    }
    assert collect_by_doc_id(overlaps_df, "n_words", "n_hit", "matches") == expected


def test_removes_only_contaminated_documents(spark):
    item_words = generate_text(1, 30).split()
    contaminated_text = (
        f"{generate_text(2, 700_000)} {' '.join(item_words[5:15]).upper()}"
    )
    texts = [
        contaminated_text,
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
        None,
        None,
    ]
    docs = make_documents_df(spark, texts, [1, 2, 3, 4, 4])
    benchmark_df = make_benchmark_df(spark, [" ".join(item_words)])
    clean_df = drop_contaminated(docs, benchmark_df.union(benchmark_df))
    assert clean_df.columns == docs.columns
    assert count_values(clean_df, "doc_id") == {2: 1, 3: 1, 4: 2}
    assert (
        drop_contaminated(docs.filter("doc_id > 1"), benchmark_df.limit(0)).count() == 4
    )


def test_sample_documents_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        contaminated_documents(spark, sample_dir).drop("matches"),
        sample_dir,
        CONTAMINATION_COUNTS_SQL,
    )
