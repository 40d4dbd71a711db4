"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character 1- to 3-grams. Spherical k-means fits
several centroids per language, so different registers and scripts can be modeled separately. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if its distance to that centroid exceeds
a radius estimated from the language's training texts.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    make_valid_utf8,
    row_number,
    xxhash64,
)

from filingmart.llm.arrays import (
    make_list_array,
    counts_to_offsets,
    apply_in_blocks,
    run_start_mask,
    make_struct_array,
    iter_text_block_slices,
)
from filingmart.llm.bounded import estimate_hash_threshold
from filingmart.runtime.scratch import materialize

UNDETERMINED = "und"
MAX_CENTROIDS = 1024

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
_KMEANS_ITERATIONS = 8
_LETTER_PATTERN = r"\p{L}"


class _SparseVectors(NamedTuple):
    """Sparse vectors in CSR format: row i is the slice ``offsets[i]:offsets[i + 1]`` of ``buckets`` and ``values``."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bucket indices and L2-normalized values of each row."""
        for start, end in zip(self.offsets, self.offsets[1:]):
            values = self.values[start:end]
            yield self.buckets[start:end], values / (
                np.sqrt(np.square(values).sum()) or 1
            )


@dataclass(frozen=True)
class LanguageModel:
    """Per-bucket ``idf`` weights and ``centroids`` (one per column) with their ``languages`` and rejection ``radii``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    radii: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the nearest ``language``, its cosine similarity ``score`` and a ``rejected`` flag.

        A text is rejected if it falls outside the language's radius. Null texts and texts without letters are labelled
        ``und``, scored 0 and rejected, as is every text if the model is empty. Ties go to the language that sorts first.
        """
        return apply_in_blocks(
            text,
            self._identify_block,
            "struct<language:string,score:double,rejected:boolean>",
        )

    def _identify_block(self, texts: pa.Array) -> pa.Array:
        """Classify a block of texts. ``und`` is appended last, so it wins only if all other scores are masked out."""
        similarities = _cosine_similarities(
            _tf_idf(texts, self.idf).rows(), self.centroids
        )
        similarities[
            ~pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        ] = -1
        similarities = np.column_stack([similarities, np.zeros(len(texts))])
        nearest = similarities.argmax(axis=1)
        scores = similarities.max(axis=1).clip(0, 1).round(6)
        rejected = 1 - scores > np.append(self.radii, 0)[nearest]
        languages = pa.array([*self.languages, UNDETERMINED])
        return make_struct_array(
            language=languages.take(nearest), score=scores, rejected=rejected
        )


def fit_language_model(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 2000,
    coverage: float = 0.99,
    slack: float = 0.25,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and a ``text`` containing a letter, ignoring other rows and columns.

    Document frequencies are computed over all such rows, including duplicates. Centroids are fitted on at most
    ``sample_per_language`` texts per language. Each language's rejection radius is the ``coverage`` quantile of the
    cosine distances in its sample, widened by the fraction ``slack`` of the remaining distance to 1.
    """
    training_df = labelled_df.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    )
    training_df = training_df.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    training_df = training_df.withColumn("place", xxhash64("text"))
    hashes_df = materialize(training_df.drop("text"))
    max_languages = MAX_CENTROIDS // centroids_per_language
    count_aggs = F.count("*").alias("texts"), approx_count_distinct("place").alias(
        "distinct"
    )
    language_stats = hashes_df.groupBy("lang").agg(*count_aggs).head(max_languages + 1)
    if len(language_stats) > max_languages:
        raise ValueError(
            f"there are more than {max_languages} languages; ask for fewer centroids per language"
        )
    if not language_stats:
        return LanguageModel(
            np.ones(_NUM_BUCKETS, np.float32),
            np.zeros((_NUM_BUCKETS, 0), np.float32),
            (),
            np.zeros(0),
        )
    idf = (
        1
        + np.log(
            (1 + sum(row.texts for row in language_stats))
            / (1 + _document_frequencies(training_df))
        )
    ).astype(np.float32)

    def vectorize(texts: pa.Array) -> pa.Array:
        offsets, buckets, values = _tf_idf(texts, idf)
        return make_struct_array(
            buckets=make_list_array(offsets, buckets.astype(np.int32)),
            weights=make_list_array(offsets, values),
        )

    def fit_centroids(sample: pa.Table) -> pa.Table:
        buckets, weights = (
            sample.sort_by("place")[name].combine_chunks()
            for name in ("buckets", "weights")
        )
        offsets = counts_to_offsets(pc.list_value_length(buckets).to_numpy())
        vectors = list(
            _SparseVectors(
                offsets, buckets.flatten().to_numpy(), weights.flatten().to_numpy()
            ).rows()
        )
        centroids = _spherical_kmeans(vectors, centroids_per_language)
        radius = 1 - (1 - slack) * float(
            np.quantile(
                _cosine_similarities(vectors, centroids).max(axis=1), 1 - coverage
            )
        )
        flat_centroids = make_list_array([0, centroids.size], centroids.ravel())
        return pa.table(
            {
                "lang": sample["lang"][:1],
                "radius": [radius],
                "centroids": flat_centroids,
            }
        )

    vector_col = apply_in_blocks(
        "text", vectorize, "struct<buckets:array<int>,weights:array<float>>"
    )
    thresholds = _compute_sample_thresholds(
        hashes_df,
        {row.lang: row.distinct for row in language_stats},
        sample_per_language,
    )
    sample_df = training_df.filter(_is_within_threshold(thresholds)).distinct()
    vectors_df = sample_df.select("lang", "place", vector_col.alias("vector")).select(
        "lang", "place", "vector.*"
    )
    clusters_df = vectors_df.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, radius double, centroids array<float>"
    )
    clusters = clusters_df.toArrow().sort_by("lang")
    centroids = [
        flat_centroids.values.to_numpy().reshape(_NUM_BUCKETS, -1)
        for flat_centroids in clusters["centroids"]
    ]
    centroid_metadata = clusters.take(
        np.repeat(np.arange(len(clusters)), [matrix.shape[1] for matrix in centroids])
    )
    return LanguageModel(
        idf,
        np.hstack(centroids),
        tuple(centroid_metadata["lang"].to_pylist()),
        centroid_metadata["radius"].to_numpy(),
    )


def _count_ngrams(texts: pa.Array) -> _SparseVectors:
    """Count the hashed n-grams of each text. Blocks are small enough to pack row and bucket into a 32-bit sort key."""
    padded = [f" {text} ".lower() for text in texts.fill_null("").to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    # Treat digits and symbols as spaces. Otherwise spam and tables would form clusters that span languages.
    code_points = np.where(
        (code_points - ord("a") < 26) | (code_points > 127), code_points, ord(" ")
    )
    row_bits = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << _BUCKET_BITS, list(map(len, padded))
    )
    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ code_points[shift:]) * np.uint32(0x9E3779B1)
        keys.append(
            (row_bits[shift:] | hashes >> 32 - _BUCKET_BITS)[
                row_bits[shift:] == row_bits[: len(hashes)]
            ]
        )
    sorted_keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(run_start_mask(sorted_keys))
    unique_keys = sorted_keys[run_starts]
    offsets = np.searchsorted(
        unique_keys, np.arange(len(padded) + 1, dtype=np.uint32) << _BUCKET_BITS
    )
    return _SparseVectors(
        offsets,
        (unique_keys % _NUM_BUCKETS).astype(np.intp),
        np.diff(run_starts, append=len(sorted_keys)),
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    offsets, buckets, counts = _count_ngrams(texts)
    return _SparseVectors(
        offsets, buckets, (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    )


def _document_frequencies(df: DataFrame) -> np.ndarray:
    """Count the texts that contain each bucket. Each task pre-aggregates and emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_NUM_BUCKETS, np.int64)
        for batch in batches:
            for block in iter_text_block_slices(batch["text"]):
                totals += np.bincount(
                    _count_ngrams(batch["text"][block]).buckets, minlength=_NUM_BUCKETS
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    partial_counts_df = df.select("text").mapInArrow(
        count_partition, "bucket long, texts long"
    )
    bucket_counts = (
        partial_counts_df.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    return np.bincount(
        bucket_counts["bucket"].to_numpy(),
        bucket_counts["texts"].to_numpy(),
        _NUM_BUCKETS,
    )


def _compute_sample_thresholds(
    hashes_df: DataFrame, distinct_counts: Mapping[str, int], sample_size: int
) -> dict[str, int]:
    """Return the hash threshold per language that selects up to ``sample_size`` distinct texts.

    Filtering on the threshold means only sampled texts are shuffled. About twice ``sample_size`` hashes are ranked per
    language, regardless of its share of the corpus.
    """
    candidates_df = hashes_df.filter(
        _is_within_threshold(
            {
                lang: estimate_hash_threshold(count, sample_size)
                for lang, count in distinct_counts.items()
            }
        )
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("place"))
    sample_df = (
        candidates_df.distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= sample_size)
    )
    return dict(sample_df.groupBy("lang").max("place").collect())


def _is_within_threshold(thresholds: Mapping[str, int]) -> Column:
    return (
        col("place")
        <= create_map(*(lit(value) for pair in thresholds.items() for value in pair))[
            col("lang")
        ]
    )


def _cosine_similarities(
    vectors: Iterator[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [values @ centroids.take(buckets, axis=0) for buckets, values in vectors],
        np.float64,
    )


def _spherical_kmeans(
    vectors: list[tuple[np.ndarray, np.ndarray]], k: int
) -> np.ndarray:
    """Return unit-length centroids as columns, initialized from the first ``k`` vectors. Empty clusters are dropped."""
    assignments = np.arange(min(k, len(vectors)))
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((assignments.max() + 1, _NUM_BUCKETS), np.float32)
        for cluster, (buckets, values) in zip(assignments, vectors):
            sums[cluster, buckets] += values
        sums = sums[sums.any(axis=1)]
        centroids = np.ascontiguousarray(
            (sums / np.linalg.norm(sums, axis=1, keepdims=True)).T
        )
        assignments = _cosine_similarities(vectors, centroids).argmax(axis=1)
    return centroids
