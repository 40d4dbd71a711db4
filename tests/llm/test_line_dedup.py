import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filingmart.llm.line_dedup import (
    bounded_levenshtein,
    drop_duplicate_lines,
    find_duplicate_lines,
    iter_variant_keys,
)
from tests.llm.support import collect_by_doc_id, make_documents_df, generate_text
from tests.support import count_values


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        diagonal, row[0] = row[0], i
        for j, b in enumerate(right, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (a != b)
            )
    return row[-1]


@settings(deadline=None, max_examples=300)
@given(st.text("ab😀", max_size=6), st.text("ab😀", max_size=6), st.integers(1, 2))
def test_lines_share_variant_key_iff_within_max_edit_distance(left, right, max_edits):
    lines = [np.array(list(map(ord, line)), np.uint32) for line in (left, right)]
    left_keys, right_keys = (
        set(np.concatenate(list(iter_variant_keys(line, max_edits)))) for line in lines
    )
    assert bool(left_keys & right_keys) == (edit_distance(left, right) <= max_edits)
    assert bounded_levenshtein(*lines, max_edits) == min(
        edit_distance(left, right), max_edits + 1
    )


@pytest.mark.parametrize("edits", [1, 2])
def test_line_deduplication_matches_brute_force(spark, edits):
    rng = random.Random(edits)
    doc_lines = [
        ["".join(rng.choices("ab😀 ", k=rng.randint(0, 12))) for _ in range(8)]
        for _ in range(40)
    ]
    seen_lines, expected = [], {}
    for doc_id, lines in enumerate(doc_lines):
        retained_lines = []
        for line in lines:
            if not line.strip() or all(
                edit_distance(line, seen_line) > edits for seen_line in seen_lines
            ):
                retained_lines.append(line)
            seen_lines += [line] * bool(line.strip())
        expected[doc_id] = ("\n".join(retained_lines), len(lines) - len(retained_lines))
    deduplicated_df = drop_duplicate_lines(
        make_documents_df(spark, ["\n".join(lines) for lines in doc_lines]),
        edits,
        count_as="n",
    )
    assert collect_by_doc_id(deduplicated_df, "text", "n") == expected


def test_edge_case_rows_preserve_columns_and_duplicates_reference_their_source(spark):
    long_line = generate_text(1, 30_000)
    rows = [
        (1, long_line),
        (2, f"own line\n{long_line[:999]}#{long_line[999:]}"),
        (3, None),
        (4, ""),
        (5, long_line),
        (None, "own lines"),
    ]
    rows += [
        (6, "stated twice"),
        (6, "stated twice"),
        (6, "another text\nanother text"),
    ]
    docs = make_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduplicated_df = drop_duplicate_lines(docs)
    assert deduplicated_df.columns == docs.columns
    expected_rows = [
        (1, long_line),
        (2, ""),
        (3, None),
        (4, ""),
        (5, ""),
        (None, "own lines"),
        (6, "another text"),
    ]
    assert count_values(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        expected_rows, 1
    ) | {(6, "stated twice"): 2}
    expected_duplicates = {
        (2, 0, None, 0, 1),
        (2, 1, 1, 0, 1),
        (5, 0, 1, 0, 0),
        (6, 1, 6, 0, 0),
    }
    assert set(map(tuple, find_duplicate_lines(docs).collect())) == expected_duplicates


def test_empty_input_returns_empty_result(spark):
    assert drop_duplicate_lines(make_documents_df(spark, [])).isEmpty()
