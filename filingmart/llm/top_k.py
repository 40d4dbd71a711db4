"""Exact top-k inner-product search by distributed histogram selection.

Scores are never stored, sorted or shuffled. Each pass scores all candidates against a block of queries and adds up one
histogram per query over the range known to hold its k-th best score. The bin that holds it is the range of the next
pass, until a bin is a single value. A last pass keeps what reaches that value.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, row_number, size

from filingmart.llm.arrays import expand_runs
from filingmart.llm.bounded import collect_in_blocks
from filingmart.operators.joins import union_all
from filingmart.runtime.scratch import materialize

QUERY_BLOCK_BYTES = 32 << 20

_SCORE_BATCH_SIZE = 1 << 20
_MAX_EXACT_DOUBLE_INT = 2**53
_MAX_SCORE = 2**63 - 1


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    bin_bits: int = 8,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Each query's ``k`` best candidates other than itself, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables have an integer ``vec_id`` and an ``embedding``, whose components x count as floor(``scale`` * x). The
    score is their exact inner product, held at the ends of the bigint range, and ties go to the smaller id.

    Rows whose id or vector is null, or that have a null or non-finite component, take no part. A shorter vector counts
    as padded with zeros. A repeated candidate can take several ranks, a query id is answered once, for its smallest
    vector, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates = _filter_valid_vectors(candidates)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    largest = (
        candidates.selectExpr(
            "max(greatest(array_max(embedding), -array_min(embedding)))"
        ).first()[0]
        or 0
    )
    found = []
    for block in collect_in_blocks(
        queries, 8 * (size("embedding") + (1 << bin_bits)), block_bytes
    ):
        ids = block["vec_id"].to_numpy()
        vectors = _quantize(block["embedding"].combine_chunks(), scale)
        bound = float(np.abs(vectors).sum(axis=1).max(initial=0)) * min(
            largest * scale + 1, _MAX_SCORE
        )
        search = _TopKSearch(
            candidates.sparkSession.sparkContext.broadcast((ids, vectors)),
            k,
            scale,
            bin_bits,
        )
        kth_scores = _find_kth_scores(
            candidates, search, len(ids), min(math.ceil(bound), _MAX_SCORE).bit_length()
        )
        finalists = candidates.mapInArrow(
            search.finalists(kth_scores), "query_id long, vec_id long, score long"
        )
        found.append(materialize(finalists))
        search.queries.destroy()
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        union_all(found)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


@dataclass(frozen=True)
class _TopKSearch:
    """The passes over a task's candidates for one block of queries."""

    queries: Broadcast
    k: int
    scale: int
    bin_bits: int

    def histograms(self, first_bins: np.ndarray, shift: int):
        """Count scores in bins of width 2^``shift``, from each query's ``first_bins`` on."""
        n_bins = 1 << self.bin_bits

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((len(first_bins), n_bins), np.int64)
            for _, scores, eligible in self._tiles(batches):
                bins = (scores >> shift) - first_bins[:, None]
                inside = eligible & (bins.view(np.uint64) < n_bins)
                np.add.at(
                    counts.ravel(),
                    (bins + n_bins * np.arange(len(bins))[:, None])[inside],
                    1,
                )
            # Bins below a task's own k best cannot hold the k-th best of all, so they need not travel.
            above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
            query, place = np.nonzero((counts > 0) & (above < self.k))
            yield pa.record_batch(
                {
                    "query": query,
                    "bin": first_bins[query] + place,
                    "n": counts[query, place],
                }
            )

        return count

    def finalists(self, kth_scores: np.ndarray):
        """Keep what reaches the k-th score. However many candidates tie there, a task passes on k per query."""

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = np.zeros((3, 0), np.int64)
            for ids, scores, eligible in self._tiles(batches):
                query, row = np.nonzero(eligible & (scores >= kth_scores[:, None]))
                best = np.hstack(
                    [best, np.stack([ids[row], -scores[query, row], query])]
                )
                best = best[:, np.lexsort(best)]
                best = best[:, expand_runs(np.bincount(best[2]))[1] < self.k]
            yield pa.record_batch(
                {
                    "query_id": self.queries.value[0][best[2]],
                    "vec_id": best[0],
                    "score": -best[1],
                }
            )

        return keep

    def _tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """A few candidates at a time: their ids, their scores by query, and which of those count."""
        query_ids, vectors = self.queries.value
        step = _SCORE_BATCH_SIZE // max(*vectors.shape, 1) + 1
        for batch in batches:
            for start in range(0, len(batch), step):
                tile = batch.slice(start, step)
                ids = tile["vec_id"].to_numpy()
                others = _quantize(tile["embedding"], self.scale)
                yield ids, _inner_products(vectors, others), query_ids[:, None] != ids


def _find_kth_scores(
    candidates: DataFrame, search: _TopKSearch, n_queries: int, magnitude_bits: int
) -> np.ndarray:
    """Each query's k-th best score, or its lowest if it has fewer. Only one row per query is fetched in a pass."""
    shift = max(magnitude_bits + 1 - search.bin_bits, 0)
    first_bins = np.full(n_queries, -(1 << magnitude_bits) >> shift)
    wanted = np.full(n_queries, search.k)
    while True:
        counts = candidates.mapInArrow(
            search.histograms(first_bins.copy(), shift), "query long, bin long, n long"
        )
        located = _find_kth_score_bins(counts, wanted)
        query, chosen, above = (
            located[name].to_numpy() for name in ("query", "bin", "above")
        )
        first_bins[query] = chosen
        wanted[query] -= above
        if not shift:
            return first_bins
        finer = min(search.bin_bits, shift)
        first_bins = first_bins << finer
        shift = shift - finer


def _find_kth_score_bins(counts: DataFrame, wanted: np.ndarray) -> pa.Table:
    """Add the tasks' histograms up; find each query's ``bin`` with its ``wanted``-th score and the count ``above``."""
    targets = counts.sparkSession.createDataFrame(
        pa.table({"query": np.arange(len(wanted)), "wanted": wanted})
    )
    totals = counts.groupBy("query", "bin").agg(F.sum("n").alias("n"))
    above = F.sum("n").over(Window.partitionBy("query").orderBy(desc("bin"))) - col("n")
    reached = (
        totals.withColumn("above", above)
        .join(broadcast(targets), "query")
        .filter("above < wanted")
    )
    return (
        reached.groupBy("query")
        .agg(F.min("bin").alias("bin"), F.max("above").alias("above"))
        .toArrow()
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {finite}"
    )


def _quantize(embeddings: pa.Array, scale: int) -> np.ndarray:
    """A matrix of whole numbers, held as doubles, with a row for each vector."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    limit = _MAX_SCORE / scale
    values = np.clip(embeddings.flatten().to_numpy().astype(np.float64), -limit, limit)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(values * scale)
    return matrix


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact products: in floating point where no partial sum can lose a digit, and in whole numbers elsewhere."""
    width = min(queries.shape[1], candidates.shape[1])
    queries, candidates = queries[:, :width], candidates[:, :width]
    query_norms = np.linalg.norm(queries, axis=1)
    norms = np.linalg.norm(candidates, axis=1)
    scores = np.clip(
        queries @ candidates.T, -_MAX_EXACT_DOUBLE_INT, _MAX_EXACT_DOUBLE_INT
    ).astype(np.int64)
    for query in np.flatnonzero(2 * query_norms * norms.max() > _MAX_EXACT_DOUBLE_INT):
        for row in np.flatnonzero(
            2 * query_norms[query] * norms > _MAX_EXACT_DOUBLE_INT
        ):
            exact = sum(
                int(left) * int(right)
                for left, right in zip(queries[query], candidates[row])
            )
            scores[query, row] = max(-_MAX_SCORE, min(exact, _MAX_SCORE))
    return scores
