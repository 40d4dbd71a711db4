import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from filingmart.llm.arrays import Words, iter_block_slices, make_byte_mask
from filingmart.llm.bounded import collect_in_blocks


def test_block_slices_respect_limit_without_splitting_oversized_rows():
    assert list(iter_block_slices(np.array([2, 3, 1, 9, 0, 5]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 6),
    ]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbé😀\0 \n\x85", max_size=30), min_size=1))
def test_word_split_matches_regex_and_hashes_do_not_collide(texts):
    words = Words.split(
        pa.array(["skipped", *texts], pa.string())[1:],
        make_byte_mask(lambda byte: not byte.isspace()),
    )
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    actual = words.strings().to_pylist()
    assert [
        actual[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == expected
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes())))
    )


def test_collected_blocks_are_bounded_and_deduplicated(spark):
    blocks = [
        block["id"].to_pylist()
        for block in collect_in_blocks(
            spark.range(40).union(spark.range(5)), lit(3), 30
        )
    ]
    assert sorted(sum(blocks, [])) == list(range(40))
    assert max(map(len, blocks)) <= 10
