"""Exact and near-duplicate line detection using a join on deletion neighbourhoods.

A *variant* of a line has one gap per allowed edit, and each gap deletes zero or one character. The variant key hashes
the remaining characters together with the gap positions, like the deletion lists in Bocek et al., "Fast
Similarity Search in Large Dictionaries" (2007). Two lines are within the edit distance bound if and only if they share
a variant, so each line is compared only with the earliest line for each key rather than with all of them.

A line of n characters has about (2n)^k / k! variants for k edits. Two lossless steps limit the cost: identical lines
are deduplicated first, and variants are generated only for lines that share a segment with another line. Lines are
split into k + 1 segments, so k edits must leave at least one intact.

Texts are joined to their line numbers with hash joins to avoid sorting the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    floor,
    lit,
    make_valid_utf8,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from filingmart.llm.arrays import make_list_array, mix, counts_to_offsets
from filingmart.operators.joins import lookup_join
from filingmart.runtime.scratch import materialize, materialize_and_clean_up

# The edition column is a hash of the text. It distinguishes different texts that share a doc_id.
_DOCUMENT_KEYS = ("doc_id", "edition")
_LINE_HASH_COLUMNS = ("high", "low")
_CODE_POINT_BITS = np.uint64(21)
_GAP_SYMBOL = np.uint64(0x110000)
_KEYS_PER_BATCH = 1 << 19


def find_duplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return every line within ``max_edits`` character edits of an earlier line, which may itself be a duplicate.

    Lines are split on ``\\n`` and ordered by ``doc_id`` (nulls first), then by zero-based ``line_no``. Returns
    ``doc_id``, ``line_no``, the earlier line as ``first_doc_id`` and ``first_line_no``, and their Levenshtein
    ``distance``. Blank lines and null texts are ignored. Rows with the same id and text count as one document.
    """
    first_line_cols = "first.doc_id AS first_doc_id", "first.line_no AS first_line_no"
    return (
        _find_duplicates(docs, max_edits)
        .selectExpr("place.doc_id", "place.line_no", *first_line_cols, "distance")
        .distinct()
    )


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, count_as: str | None = None
) -> DataFrame:
    """Remove the lines found by :func:`find_duplicate_lines` from ``text``, preserving all rows and other columns.

    Null texts stay null, and a text whose lines are all removed becomes empty. If given, ``count_as`` names an output
    column for the number of lines removed.
    """
    removed_line_numbers = collect_set("line_no").alias("removed")
    removals_df = materialize_and_clean_up(
        lambda: _find_duplicates(docs, max_edits)
        .select("place.*")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(removed_line_numbers)
    )
    keyed_df = docs.select(
        "doc_id", F.hash("text").alias("edition"), struct("*").alias("row")
    )
    lines = when(col("removed").isNotNull(), split("row.text", "\n"))
    joined_df = lookup_join(
        keyed_df, removals_df.hint("shuffle_hash"), _DOCUMENT_KEYS
    ).withColumn("lines", lines)
    remaining_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), number -> lines[number])"
    )
    text = when(col("removed").isNull(), col("row.text")).otherwise(
        array_join(remaining_lines, "\n")
    )
    row = col("row").withField("text", text)
    if count_as:
        row = row.withField(
            count_as, coalesce(array_size("removed"), lit(0)).cast("long")
        )
    return joined_df.select(row.alias("row")).select("row.*")


def iter_variant_keys(
    code_points: np.ndarray, num_gaps: int, start: int = 0
) -> Iterator[np.ndarray]:
    """Yield the keys of all variants of ``code_points``, in chunks of at most about twice the line length.

    A key is the sum of the hashes of each symbol and its position, so prefix sums give the keys for every position of
    the last gap at once.
    """
    positions = (
        np.arange(start, start + len(code_points) + 1, dtype=np.uint64)
        << _CODE_POINT_BITS
    )
    prefix_sums = np.cumulative_sum(
        mix(positions[:-1] + code_points), include_initial=True
    )
    prefix_sums_with_gap = prefix_sums + mix(positions + _GAP_SYMBOL)
    if num_gaps == 1:
        shifted_sums = np.cumulative_sum(
            mix(positions[1:] + code_points), include_initial=True
        )
        yield np.concatenate(
            [
                prefix_sums_with_gap[:-1] + (prefix_sums[-1] - prefix_sums[1:]),
                prefix_sums_with_gap + (shifted_sums[-1] - shifted_sums),
            ]
        )
        return
    for gap_index, prefix_key in enumerate(prefix_sums_with_gap):
        for suffix_start in range(gap_index, min(gap_index + 1, len(code_points)) + 1):
            for suffix_keys in iter_variant_keys(
                code_points[suffix_start:], num_gaps - 1, start + gap_index + 1
            ):
                yield prefix_key + suffix_keys


def bounded_levenshtein(left: np.ndarray, right: np.ndarray, max_distance: int) -> int:
    """Return the Levenshtein distance, capped at ``max_distance`` + 1.

    This is linear in the line length, whereas Spark's built-in function takes quadratic time even with a threshold.
    """
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    if not len(mismatches):
        return min(abs(len(left) - len(right)), max_distance + 1)
    if not max_distance:
        return 1
    left, right = left[mismatches[0] :], right[mismatches[0] :]
    return 1 + min(
        bounded_levenshtein(left[i:], right[j:], max_distance - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def _code_points(line: pa.Scalar) -> np.ndarray:
    return np.frombuffer(line.as_py().encode("utf-32-le"), np.uint32)


def _find_duplicates(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return the locations of each duplicate line (``place``) and its earliest match (``first``), with ``distance``."""
    if max_edits < 1:
        raise ValueError("the edit bound must be at least 1")
    texts_df = docs.select("doc_id", F.hash("text").alias("edition"), "text")
    line = col("line")
    lines_df = materialize(
        texts_df.select(
            *_DOCUMENT_KEYS, posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .filter(line.rlike(r"\S"))
        .withColumn("length", F.length(line).cast("long"))
        .select(
            struct(*_DOCUMENT_KEYS, "line_no").alias("place"),
            xxhash64(line).alias("high"),
            xxhash64("length", line).alias("low"),
            _segment_keys(line, col("length"), max_edits).alias("segments"),
        )
    )
    aggregations = (
        F.min("place").alias("first"),
        count("*").alias("copies"),
        first("segments").alias("segments"),
    )
    distinct_lines_df = materialize(
        lines_df.groupBy(*_LINE_HASH_COLUMNS).agg(*aggregations)
    )
    occurrences_df = lookup_join(
        lines_df,
        distinct_lines_df.filter("copies > 1").select(*_LINE_HASH_COLUMNS, "first"),
        _LINE_HASH_COLUMNS,
        "inner",
    )
    exact_duplicates_df = occurrences_df.filter("place != first").selectExpr(
        "place", "first", "0 AS distance"
    )
    return exact_duplicates_df.union(
        _find_near_duplicates(
            _with_line_text(_find_candidate_lines(distinct_lines_df), texts_df),
            max_edits,
        )
    )


def _segment_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Hash the line's segments and the substrings that could match a segment of a line up to ``max_edits`` shorter."""
    keys = []
    for length_diff in range(max_edits + 1):
        other_length = length - length_diff
        for segments_before in range(max_edits + 1):
            segments_after = max_edits - segments_before
            start, end = (
                floor(other_length * boundary / (max_edits + 1))
                for boundary in (segments_before, segments_before + 1)
            )
            for shift in range(
                max(-segments_before, length_diff - segments_after),
                min(segments_before, length_diff + segments_after) + 1,
            ):
                keys.append(
                    xxhash64(
                        other_length,
                        lit(segments_before),
                        line.substr(start + shift + 1, end - start),
                    )
                )
    return array_distinct(array(*keys))


def _find_candidate_lines(distinct_lines_df: DataFrame) -> DataFrame:
    """Return the locations of distinct lines that share a segment key with another and so may be near-duplicates."""
    segments_df = distinct_lines_df.select(
        "first.*", explode("segments").alias("segment")
    )
    shared_segments_df = (
        segments_df.groupBy("segment").count().filter("count > 1").select("segment")
    )
    return lookup_join(segments_df, shared_segments_df, ["segment"], "left_semi")


def _with_line_text(locations_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Look up the text of the ``line`` at each location (``place``)."""
    line_numbers_df = materialize(
        locations_df.groupBy(*_DOCUMENT_KEYS).agg(
            collect_set("line_no").alias("numbers")
        )
    )
    # The outer transform only binds the lines to a variable, so the text is split once instead of once per line number.
    select_lines_expr = "transform(array(split(text, '\\n')), lines -> transform(numbers, n -> struct(n, lines[n])))[0]"
    matched_docs_df = lookup_join(
        texts_df, line_numbers_df.hint("shuffle_hash"), _DOCUMENT_KEYS, "inner"
    )
    lines_df = matched_docs_df.selectExpr(
        *_DOCUMENT_KEYS, f"inline({select_lines_expr}) AS (line_no, line)"
    )
    location = struct(*_DOCUMENT_KEYS, "line_no")
    return materialize(
        lines_df.select(location.alias("place"), make_valid_utf8("line").alias("line"))
    )


def _find_near_duplicates(lines_df: DataFrame, max_edits: int) -> DataFrame:
    """Match each distinct line to the earliest line that shares a variant, and verify the edit distance.

    Lines with the same key differ only at its gaps, so window partition size is bounded by the alphabet, not the corpus.
    """

    def compute_distances(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(map(_code_points, left), map(_code_points, right))
        return pa.array(
            [bounded_levenshtein(*pair, max_edits) for pair in pairs], pa.int32()
        )

    distance_udf = arrow_udf(compute_distances, "int").asNondeterministic()
    first_location = F.min("place").over(Window.partitionBy("key"))
    pairs_df = (
        _explode_variant_keys(lines_df, max_edits)
        .select("place", first_location.alias("first"))
        .filter("place != first")
        .distinct()
    )
    line_pairs_df = lookup_join(
        lookup_join(pairs_df, lines_df, ["place"], "inner"),
        lines_df.toDF("first", "first_line"),
        ["first"],
        "inner",
    )
    distances_df = line_pairs_df.select(
        "place", "first", distance_udf("line", "first_line").alias("distance")
    )
    earliest_match = F.min(struct("first", "distance")).alias("match")
    return (
        distances_df.filter(col("distance") <= max_edits)
        .groupBy("place")
        .agg(earliest_match)
        .select("place", "match.*")
    )


def _explode_variant_keys(lines_df: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per variant, with its ``key`` and the line's location (``place``)."""

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, chunks in _iter_key_batches(batch["line"], max_edits):
                keys = make_list_array(
                    counts_to_offsets(list(map(len, chunks))),
                    np.concatenate(chunks).view(np.int64),
                )
                yield pa.record_batch(
                    {"place": batch["place"].take(row_indices), "keys": keys}
                )

    schema = StructType(
        [lines_df.schema["place"], StructField("keys", ArrayType(LongType()))]
    )
    return lines_df.mapInArrow(generate_keys, schema).select(
        "place", explode("keys").alias("key")
    )


def _iter_key_batches(
    lines: pa.Array, max_edits: int
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Yield row indices and their chunks of variant keys, buffered into batches of about ``_KEYS_PER_BATCH`` keys."""
    row_indices, chunks, num_keys = [], [], 0
    for row_index, line in enumerate(lines):
        for keys in iter_variant_keys(_code_points(line), max_edits):
            row_indices.append(row_index)
            chunks.append(keys)
            num_keys += len(keys)
            if num_keys >= _KEYS_PER_BATCH:
                yield row_indices, chunks
                row_indices, chunks, num_keys = [], [], 0
    if row_indices:
        yield row_indices, chunks
