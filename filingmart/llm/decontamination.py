"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array for each. Every suffix of every
benchmark item is binary-searched in every shard to find its longest exact matches and their positions. Words are
compared as strings, not hashes, and the corpus is not shuffled. The benchmark is broadcast one bounded block at a time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    collect_set,
    expr,
    flatten,
    greatest,
    make_valid_utf8,
    octet_length,
    struct,
)

from filingmart.llm.arrays import (
    Words,
    iter_block_slices,
    make_byte_mask,
    expand_runs,
    make_list_array,
    apply_in_blocks,
    run_start_mask,
    make_struct_array,
)
from filingmart.llm.bounded import collect_in_blocks
from filingmart.llm.suffix_array import SuffixMatches, SuffixArray
from filingmart.operators.joins import union_all
from filingmart.runtime.scratch import materialize, materialize_and_clean_up

SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

_WORD_BYTE_MASK = make_byte_mask(lambda byte: byte.isalnum() or not byte.isascii())
_OCCURRENCE_BATCH_SIZE = 1 << 19
_OOV_CODE = -1


class _EncodedBenchmark(NamedTuple):
    """A block of benchmark items, dictionary-encoded as ``codes`` into ``vocabulary``.

    ``suffixes`` holds the start of each suffix long enough to match, and ``at_least`` its minimum match length.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    item_starts: np.ndarray
    suffixes: np.ndarray
    at_least: np.ndarray


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find where documents contain ``window`` consecutive words of a benchmark item (``item_id``, ``text``).

    Items shorter than ``window`` must match in full. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased. Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match) and ``matches``: the
    longest match of each matched item as ``item_id``, ``item_start``, ``doc_start`` and ``length``. Positions are
    zero-based word offsets, and ties go to the earliest match.

    Null and empty texts have no words and match nothing. Duplicate rows in either table count once, a null id is
    treated like any other id, and other columns are ignored.
    """
    items_df = benchmark.select(
        "item_id", make_valid_utf8("text").alias("text")
    ).filter("text IS NOT NULL")
    item_id_type = items_df.schema["item_id"].dataType.simpleString()
    block_results = [
        _search_corpus(
            docs, _encode_benchmark(block, window), item_id_type, shard_bytes
        )
        for block in collect_in_blocks(items_df, octet_length("text") + 16, block_bytes)
    ]
    spans, matches = (
        array_sort(flatten(collect_set(name))) for name in ("spans", "matches")
    )
    by_document = union_all(block_results).groupBy("doc_id", "edition", "n_words")
    return by_document.agg(
        _count_covered_positions(spans).alias("n_hit"), matches.alias("matches")
    ).drop("edition")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents matched by :func:`find_benchmark_overlaps`. All other rows and all columns are unchanged."""
    contaminated_df = materialize_and_clean_up(
        lambda: find_benchmark_overlaps(docs, benchmark, window)
        .filter("n_hit > 0")
        .select("doc_id")
    )
    return docs.join(
        contaminated_df,
        docs["doc_id"].eqNullSafe(contaminated_df["doc_id"]),
        "left_anti",
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by ``spans``, which must be sorted by start and may overlap."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        newly_covered = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["total"] + newly_covered).alias("total"), max_end.alias("reach")
        )

    return aggregate(spans, expr("named_struct('total', 0L, 'reach', 0L)"), merge_span)[
        "total"
    ]


def _encode_benchmark(items: pa.Table, window: int) -> _EncodedBenchmark:
    words = Words.split(items["text"].combine_chunks(), _WORD_BYTE_MASK)
    encoded = words.strings().dictionary_encode()
    codes = np.insert(
        encoded.indices.to_numpy(), words.offsets[1:], len(encoded.dictionary)
    )
    item_starts = words.offsets[:-1] + np.arange(len(items))
    min_lengths = np.clip(words.counts, 1, window)
    item_idx, word_offset = expand_runs(words.counts - min_lengths + 1)
    item_ids = items["item_id"].combine_chunks()
    return _EncodedBenchmark(
        item_ids,
        encoded.dictionary,
        codes,
        item_starts,
        item_starts[item_idx] + word_offset,
        min_lengths[item_idx],
    )


def _search_corpus(
    docs: DataFrame, benchmark: _EncodedBenchmark, item_id_type: str, shard_bytes: int
) -> DataFrame:
    """Broadcast one benchmark block and search the corpus for it in a single pass."""
    benchmark_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(benchmark))
    result_type = f"""struct<n_words:bigint, spans:array<struct<start:bigint,end:bigint>>,
        matches:array<struct<item_id:{item_id_type},item_start:bigint,doc_start:bigint,length:bigint>>>"""
    result_col = apply_in_blocks(
        "text",
        lambda texts: _search_shard(
            texts, _EncodedBenchmark(*benchmark_broadcast.value)
        ),
        result_type,
        shard_bytes,
    )
    results_df = docs.select(
        "doc_id", F.hash("text").alias("edition"), result_col.alias("found")
    )
    materialized_df = materialize(results_df.select("doc_id", "edition", "found.*"))
    benchmark_broadcast.destroy()
    return materialized_df


def _search_shard(texts: pa.Array, benchmark: _EncodedBenchmark) -> pa.Array:
    words = Words.split(texts, _WORD_BYTE_MASK)
    encoded = words.strings().dictionary_encode()
    # Terminate each document with a unique sentinel id so that matches cannot cross document boundaries.
    token_ids = np.insert(
        encoded.indices.to_numpy(),
        words.offsets[1:],
        len(encoded.dictionary) + np.arange(len(texts)),
    )
    doc_starts = words.offsets + np.arange(len(texts) + 1)
    local_ids = (
        pc.index_in(benchmark.vocabulary, encoded.dictionary)
        .fill_null(_OOV_CODE)
        .to_numpy()
    )
    patterns = np.append(local_ids, _OOV_CODE)[benchmark.codes]

    suffix_array = SuffixArray(token_ids)
    match_ends = np.zeros(len(token_ids), np.int64)
    longest_matches = np.zeros((5, 0), np.int64)
    for benchmark_pos, shard_pos, length in _iter_occurrences(
        suffix_array,
        suffix_array.search(patterns, benchmark.suffixes, benchmark.at_least),
    ):
        np.maximum.at(match_ends, shard_pos, shard_pos + length)
        doc_idx = np.searchsorted(doc_starts, shard_pos, "right") - 1
        item_idx = np.searchsorted(benchmark.item_starts, benchmark_pos, "right") - 1
        candidates = np.stack(
            [
                doc_idx,
                item_idx,
                -length,
                shard_pos - doc_starts[doc_idx],
                benchmark_pos - benchmark.item_starts[item_idx],
            ]
        )
        longest_matches = _deduplicate_by_pair(np.hstack([longest_matches, candidates]))

    doc_idx, item_idx, negated_length, doc_start, item_start = longest_matches
    matches = make_struct_array(
        item_id=benchmark.item_ids.take(item_idx),
        item_start=item_start,
        doc_start=doc_start,
        length=-negated_length,
    )
    matches_by_doc = make_list_array(
        np.searchsorted(doc_idx, np.arange(len(texts) + 1)), matches
    )
    return make_struct_array(
        n_words=words.counts,
        spans=_build_match_spans(match_ends, doc_starts),
        matches=matches_by_doc,
    )


def _iter_occurrences(
    suffix_array: SuffixArray, ranges: Iterator[SuffixMatches]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Expand suffix array ranges into batches of benchmark positions, shard positions and match lengths."""
    for start, low, high, length in ranges:
        for batch in iter_block_slices(high - low, _OCCURRENCE_BATCH_SIZE):
            range_idx, offset = expand_runs(high[batch] - low[batch])
            yield start[batch][range_idx], suffix_array.order[
                low[batch][range_idx] + offset
            ], length[batch][range_idx]


def _deduplicate_by_pair(records: np.ndarray) -> np.ndarray:
    """Sort ``records`` (one per column) and deduplicate on the first two fields, keeping the first record."""
    sorted_records = records[:, np.lexsort(records[::-1])]
    return sorted_records[
        :, run_start_mask(sorted_records[0]) | run_start_mask(sorted_records[1])
    ]


def _build_match_spans(match_ends: np.ndarray, doc_starts: np.ndarray) -> pa.Array:
    """Return each document's merged spans of matched words, given the end of the longest match at each position."""
    is_matched = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    starts, ends = np.flatnonzero(np.diff(is_matched, prepend=False)).reshape(-1, 2).T
    doc_offsets = doc_starts[np.searchsorted(doc_starts, starts, "right") - 1]
    return make_list_array(
        np.searchsorted(starts, doc_starts),
        make_struct_array(start=starts - doc_offsets, end=ends - doc_offsets),
    )
