"""Near-duplicate document detection using min-max hashing.

Each permutation of a document's shingles gives two signature values, its minimum and its maximum, so a signature takes
half the hashing of plain MinHash and gives an unbiased estimate of Jaccard similarity with slightly lower variance
(Ji et al., "Min-Max Hash for Jaccard Similarity", ICDM 2013). Documents that match on a band of the signature share an
LSH bucket, and every candidate pair is verified against the full shingle sets.

Buckets are never expanded into all pairs. Identical sets are deduplicated first, and each bucket member is then
compared only with the bucket's first member. This resolves nearly all buckets, regardless of size. The remaining ones
are resolved exactly with the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (WWW 2008), pairing only documents that are not already connected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    least,
    row_number,
    struct,
)

from filingmart.llm.arrays import (
    Words,
    make_byte_mask,
    make_list_array,
    mix,
    counts_to_offsets,
    apply_in_blocks,
    run_start_mask,
    make_struct_array,
)
from filingmart.operators.components import find_connected_components
from filingmart.operators.joins import semi_join, lookup_join
from filingmart.runtime.scratch import materialize, materialize_and_clean_up

_WORD_BYTE_MASK = make_byte_mask(lambda byte: not byte.isspace())


@dataclass(frozen=True)
class MinMaxHasher:
    """Computes shingle sets, signatures and LSH bands. The defaults miss 1 in 190,000 pairs at similarity 0.75."""

    shingle_words: int = 5
    permutations: int = 64
    band_size: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if self.permutations % self.band_size:
            raise ValueError("the band size must divide the number of permutations")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than a shingle counts as one."""
        words = Words.split(texts, _WORD_BYTE_MASK)
        hashes = words.hashes()
        words_left = np.repeat(words.offsets[1:], words.counts) - np.arange(len(hashes))
        shingles = np.zeros(len(hashes), np.uint64)
        for offset in range(self.shingle_words):
            shingles = mix(shingles + np.roll(hashes, -offset) * (words_left > offset))
        counts = np.minimum(
            words.counts, np.maximum(words.counts - self.shingle_words + 1, 1)
        )
        sorted_shingles = (
            np.sort(shingles[start : start + count])
            for start, count in zip(words.offsets, counts)
        )
        return [values[run_start_mask(values)] for values in sorted_shingles]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set: its minimum under each permutation, followed by its maxima. Empty sets get zeros."""
        sizes = np.array([len(values) for values in sets])
        shingles = np.concatenate(sets)
        non_empty = np.flatnonzero(sizes)
        starts = counts_to_offsets(sizes)[non_empty]
        multipliers, increments = mix(
            mix(np.array([self.seed])) + np.arange(2 * self.permutations, dtype="u8")
        ).reshape(2, -1)
        signatures = np.zeros((2, self.permutations, len(sets)), np.uint64)
        for i, (multiplier, increment) in enumerate(
            zip(multipliers | np.uint64(1), increments)
        ):
            permuted = shingles * multiplier
            permuted += increment
            signatures[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
            signatures[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
        return signatures.reshape(-1, len(sets)).T

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band to a key. A permutation's minimum and maximum are not independent, so no band contains both."""
        banded = signatures.reshape(len(signatures), -1, self.band_size)
        keys = mix(np.arange(banded.shape[1]))
        for offset in range(self.band_size):
            keys = mix(keys + banded[:, :, offset])
        return keys.view(np.int64)

    def sketch(self, text: str) -> Column:
        """Return a struct of the 128-bit ``fingerprint``, ``size`` and LSH ``bands`` of a text's shingle set."""

        def compute_sketches(texts: pa.Array) -> pa.Array:
            sets = self.shingle_sets(texts)
            keys = self.bands(self.signatures(sets))
            bands = make_list_array(
                np.arange(len(sets) + 1) * keys.shape[1], keys.ravel()
            )
            return make_struct_array(
                fingerprint=_fingerprints(sets),
                size=np.array(list(map(len, sets))),
                bands=bands,
            )

        return apply_in_blocks(
            text,
            compute_sketches,
            "struct<fingerprint:binary,size:bigint,bands:array<bigint>>",
        )

    def full_set(self, text: str) -> Column:
        """Return a struct of the ``fingerprint`` of a text's shingle set and all its ``shingles``."""

        def compute_shingle_sets(texts: pa.Array) -> pa.Array:
            sets = self.shingle_sets(texts)
            shingles = make_list_array(
                counts_to_offsets(list(map(len, sets))),
                np.concatenate(sets).view(np.int64),
            )
            return make_struct_array(fingerprint=_fingerprints(sets), shingles=shingles)

        return apply_in_blocks(
            text,
            compute_shingle_sets,
            "struct<fingerprint:binary,shingles:array<bigint>>",
        )


def find_near_duplicate_groups(
    docs: DataFrame, threshold_pct: int = 75, hasher: MinMaxHasher = MinMaxHasher()
) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity of at least ``threshold_pct``.

    Texts are split on ASCII whitespace and A-Z is lowercased. Returns ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id in the group) and ``kept`` (whether the document has that id).

    A null or blank text has no shingles and forms its own group. The output has one row per id: duplicate rows count
    once, one text is chosen deterministically if an id has several, and null ids are dropped. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    sketches_df = materialize(_deduplicate_by_id(docs, hasher.sketch("text")))
    by_fingerprint = sketches_df.filter("size > 0").groupBy("fingerprint")
    representatives_df = materialize(
        by_fingerprint.agg(F.min("doc_id").alias("node"), first("bands").alias("bands"))
    )

    members_df = _find_candidate_buckets(representatives_df)
    # Use a hash join to avoid sorting the texts, most of which are not needed.
    candidate_ids_df = (
        members_df.selectExpr("node AS doc_id").distinct().hint("shuffle_hash")
    )
    candidate_docs_df = lookup_join(docs, candidate_ids_df, ["doc_id"], "left_semi")
    sets_df = materialize(
        _deduplicate_by_id(candidate_docs_df, hasher.full_set("text")).selectExpr(
            "doc_id AS node", "shingles"
        )
    )
    edges_df = _verify_pairs(members_df.select("node", "pivot"), sets_df, threshold_pct)
    roots_df = _resolve_components(
        semi_join(sets_df, _find_unresolved_members(members_df, edges_df), ["node"]),
        sets_df,
        edges_df,
        threshold_pct,
    )

    doc_nodes_df = lookup_join(
        sketches_df.drop("bands"), representatives_df.drop("bands"), ["fingerprint"]
    )
    components_df = _with_root(
        doc_nodes_df.withColumn("node", coalesce("node", "doc_id")), roots_df
    )
    return components_df.selectExpr(
        "doc_id", "size AS n_shingles", "root AS component_id", "doc_id = root AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold_pct: int = 75, hasher: MinMaxHasher = MinMaxHasher()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows that share an id are kept or dropped together. Rows with a null id are always kept.
    """
    duplicate_ids_df = materialize_and_clean_up(
        lambda: find_near_duplicate_groups(docs, threshold_pct, hasher)
        .filter("NOT kept")
        .select("doc_id")
    )
    return docs.join(
        duplicate_ids_df, docs["doc_id"] == duplicate_ids_df["doc_id"], "left_anti"
    )


def _fingerprints(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(values.tobytes()) for values in sets], pa.binary()
    )


def _deduplicate_by_id(docs: DataFrame, features: Column) -> DataFrame:
    """Return one row of ``features`` per id, taken from the text with the smallest fingerprint."""
    features_df = docs.select("doc_id", features.alias("described"))
    return (
        features_df.groupBy("doc_id")
        .agg(F.min("described").alias("described"))
        .select("doc_id", "described.*")
    )


def _with_root(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    return lookup_join(df, roots_df, ["node"]).withColumn(
        "root", coalesce("root", "node")
    )


def _find_candidate_buckets(representatives_df: DataFrame) -> DataFrame:
    """Return each ``node`` of every ``bucket`` with multiple members, with the bucket's smallest node as ``pivot``."""
    entries_df = representatives_df.select("node", explode("bands").alias("bucket"))
    buckets_df = entries_df.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("members")
    )
    return materialize(
        lookup_join(entries_df, buckets_df.filter("members > 1"), ["bucket"], "inner")
    )


def _verify_pairs(
    pairs_df: DataFrame, sets_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the (``node``, ``pivot``) pairs whose full shingle sets meet the Jaccard threshold.

    The pivot's set is joined last, so a hot pivot shows up as a skewed partition that adaptive query execution splits.
    """
    node_sets_df = lookup_join(
        pairs_df.filter("node != pivot").distinct(), sets_df, ["node"], "inner"
    )
    pair_sets_df = lookup_join(
        node_sets_df, sets_df.toDF("pivot", "others"), ["pivot"], "inner"
    )
    is_similar = _meets_jaccard_threshold(
        F.size(array_intersect("shingles", "others")),
        F.size("shingles"),
        F.size("others"),
        threshold_pct,
    )
    return materialize(pair_sets_df.filter(is_similar).select("node", "pivot"))


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold_pct: int
) -> Column:
    """Check whether two sets of the given sizes with ``overlap`` elements in common meet the Jaccard threshold."""
    return (
        overlap.cast("long") * (100 + threshold_pct)
        >= (size.cast("long") + other_size) * threshold_pct
    )


def _find_unresolved_members(members_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple roots and so may still contain undetected similar pairs."""
    labelled_df = _with_root(
        members_df.filter("members > 2"),
        edges_df.groupBy("node").agg(F.min("pivot").alias("root")),
    )
    return lookup_join(
        members_df,
        _find_multi_root_keys(labelled_df, "bucket"),
        ["bucket"],
        "left_semi",
    )


def _find_multi_root_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur with more than one root."""
    return (
        df.groupBy(key)
        .agg((F.min("root") < F.max("root")).alias("divided"))
        .filter("divided")
        .select(key)
    )


def _resolve_components(
    unresolved_df: DataFrame,
    sets_df: DataFrame,
    edges_df: DataFrame,
    threshold_pct: int,
) -> DataFrame:
    """Return the component roots after adding all edges among the sets in ``unresolved_df`` to ``edges_df``.

    Comparing each set with the most representative set for each of its rare shingles connects the large clusters. Only
    shingles that still span multiple components after that generate further comparisons.
    """
    entries_df = _select_prefix_shingles(unresolved_df, threshold_pct)
    roots_df = find_connected_components(
        edges_df.union(
            _verify_pairs(entries_df.select("node", "pivot"), sets_df, threshold_pct)
        )
    )
    labelled_df = _with_root(entries_df.drop("pivot"), roots_df)
    multi_root_df = materialize(
        lookup_join(
            labelled_df,
            _find_multi_root_keys(labelled_df, "shingle"),
            ["shingle"],
            "left_semi",
        )
    )
    cross_edges_df = _verify_pairs(
        _find_cross_component_pairs(multi_root_df, threshold_pct),
        sets_df,
        threshold_pct,
    )
    return (
        roots_df
        if cross_edges_df.isEmpty()
        else find_connected_components(roots_df.union(cross_edges_df))
    )


def _select_prefix_shingles(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Apply the prefix filter: keep the shingles of each set that could be the rarest one shared with a similar set.

    With shingles ordered from rare to common, the overlap of two sets is at most ``rest``, the number of shingles from
    their first shared one onward. ``leads`` marks the indexing prefix, where that overlap is enough to match a set at
    least as large. Other entries are kept only if their shingle is in the indexing prefix of a small enough set.
    """
    entries_df = sets_df.select(
        "node", F.size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    shared_df = lookup_join(
        entries_df,
        entries_df.groupBy("shingle").count().filter("count > 1"),
        ["shingle"],
        "inner",
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    max_overlap, size = col("rest"), col("size")
    ranked_df = shared_df.select(
        "shingle", "node", "size", row_number().over(frequency_window).alias("rest")
    )
    prefixes_df = materialize(
        ranked_df.filter(
            _meets_jaccard_threshold(max_overlap, size, max_overlap, threshold_pct)
        ).withColumn(
            "leads", _meets_jaccard_threshold(max_overlap, size, size, threshold_pct)
        )
    )
    pivot_node = F.min(struct(size / max_overlap, "node"))["node"]
    pivots_df = (
        prefixes_df.filter("leads")
        .groupBy("shingle")
        .agg(pivot_node.alias("pivot"), F.min("size").alias("least"))
    )
    joined_df = lookup_join(prefixes_df, pivots_df, ["shingle"], "inner")
    return materialize(
        joined_df.filter(
            _meets_jaccard_threshold(max_overlap, size, col("least"), threshold_pct)
        ).drop("least")
    )


def _find_cross_component_pairs(entries_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each entry with its shingle's indexing-prefix entries in other components, never joining within its own."""
    index_df = entries_df.filter("leads").selectExpr(
        "shingle",
        "root AS other_root",
        "node AS pivot",
        "size AS other_size",
        "rest AS other_rest",
    )
    probes_df = lookup_join(
        entries_df,
        index_df.select("shingle", "other_root").distinct(),
        ["shingle"],
        "inner",
    )
    pairs_df = lookup_join(
        probes_df.filter("root != other_root"),
        index_df,
        ["shingle", "other_root"],
        "inner",
    )
    passes_positional_filter = _meets_jaccard_threshold(
        least("rest", "other_rest"), col("size"), col("other_size"), threshold_pct
    )
    return pairs_df.filter(
        passes_positional_filter & expr("(other_size, pivot) < (size, node)")
    ).select("node", "pivot")
