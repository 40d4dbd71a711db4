"""Subword segmentation lattice, with a Gumbel-perturbed A* search that samples distinct paths from it.

Adding Gumbel noise to the log-probability of every path and taking the top k samples k paths without replacement. The
search draws the noise top-down, one value per unexpanded set of paths, and uses the exact probability mass of all
completions as its heuristic (Maddison et al., "A* Sampling", 2014; Kool et al., "Stochastic Beams and Where
to Find Them", 2019).

Pieces never cross a word boundary, so the lattice of a text is a concatenation of word lattices. These are built once
per distinct word in a block of texts, while the search runs over the whole text.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from filingmart.llm.arrays import from_byte_buffer, counts_to_offsets, to_byte_buffer

SPACE = ord(" ")


@dataclass(frozen=True)
class Pieces:
    """Subword vocabulary: the bytes and log-weight of each id, the byte fallback ids, and a trie of the other pieces."""

    surfaces: pa.Array
    weights: np.ndarray
    byte_ids: np.ndarray
    arcs: pd.Index
    piece_at_node: np.ndarray

    @classmethod
    def of(
        cls, surfaces: Sequence[bytes], weights: np.ndarray, byte_ids: Sequence[int]
    ) -> "Pieces":
        """Build the vocabulary and its trie. Arc i has the key ``256 * node + byte`` and leads to node i + 1."""
        arcs: dict[int, int] = {}
        terminal_pieces: dict[int, int] = {}
        for piece_id in sorted(set(range(len(surfaces))) - set(byte_ids)):
            node = 0
            for byte in surfaces[piece_id]:
                node = arcs.setdefault(256 * node + byte, len(arcs) + 1)
            terminal_pieces[node] = piece_id
        piece_at_node = np.array(
            [-1, *(terminal_pieces.get(node, -1) for node in arcs.values())], np.int32
        )
        trie = pd.Index(list(arcs), "int64"), piece_at_node
        return cls(
            pa.array(surfaces, pa.binary()),
            weights,
            np.array(byte_ids, np.int32),
            *trie
        )


class Sample(NamedTuple):
    """A sampled segmentation with its log-probability and log inclusion probability."""

    ids: np.ndarray
    log_prob: float
    log_inclusion: float


class _Branch(NamedTuple):
    """The paths that start with ``prefix`` and whose next edge is not in ``barred``; ``score`` is their top score."""

    score: float
    prefix: np.ndarray
    barred: tuple[int, ...]


class Lattice:
    """Segmentation lattice for distinct words. The outgoing edges of node n are ``first_edge[n]:first_edge[n + 1]``.

    Nodes are byte positions, numbered by distance from the end of the word so that the backward pass works on
    contiguous slices. ``log_take`` is an edge's log-probability conditional on reaching its ``start`` node, and
    ``log_leave`` is the log-probability of taking any other edge from that node.
    """

    def __init__(self, words: pa.Array, pieces: Pieces, alpha: float):
        data, word_starts = to_byte_buffer(words)
        bytes_left = np.repeat(word_starts[1:], np.diff(word_starts)) - np.arange(
            len(data)
        )
        bytes_left = bytes_left.astype(np.min_scalar_type(bytes_left.max(initial=0)))
        positions = np.argsort(bytes_left, kind="stable")
        distances = bytes_left[positions]
        position_to_node = np.zeros(len(data) + 1, np.int32)
        position_to_node[positions] = np.arange(len(data))

        self.first_node = position_to_node[word_starts[:-1]]
        self.start, self.length, self.piece = _build_edges(
            data, positions, distances, pieces
        )
        self.first_edge = counts_to_offsets(
            np.bincount(self.start, minlength=len(data))
        )
        self.closes_word = self.length == distances[self.start]
        self.end = np.where(
            self.closes_word,
            len(data),
            position_to_node[positions[self.start] + self.length],
        )
        self.log_take = self._conditional(
            (alpha * pieces.weights).take(self.piece),
            counts_to_offsets(np.bincount(distances)),
        )
        self.take = np.exp(self.log_take)
        with np.errstate(divide="ignore"):
            self.log_leave = np.log(-np.expm1(self.log_take))

    def descend(
        self, word_ids: np.ndarray, positions: np.ndarray, uniforms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path through each word in ``word_ids``, vectorized across words.

        Each step follows the child that inherits its parent's score, which amounts to a categorical draw using the
        value in ``uniforms`` for the current byte of the text. ``positions`` holds the byte offset of each word.
        Returns the sampled edges in text order and their starting byte offsets.
        """
        edge_at_position = np.full(len(uniforms), -1, np.int32)
        nodes = self.first_node[word_ids]
        while len(nodes):
            edges = self.first_edge.take(nodes)
            residuals = uniforms[positions] - self.take[edges]
            pending = np.flatnonzero(residuals > 0)
            residuals = residuals[pending]
            while len(pending):
                edges[pending] = next_edges = edges[pending] + 1
                residuals -= self.take[next_edges]
                still_pending = np.flatnonzero(residuals > 0)
                pending = pending[still_pending]
                residuals = residuals[still_pending]
            edge_at_position[positions] = edges
            active = np.flatnonzero(~self.closes_word[edges])
            edges = edges[active]
            nodes = self.end[edges]
            positions = positions[active] + self.length[edges]
        starts = np.flatnonzero(edge_at_position >= 0)
        return edge_at_position[starts].astype(np.intp), starts

    def draw(
        self, node: int, excluded: tuple[int, ...], rng: np.random.Generator
    ) -> tuple[int, float]:
        """Sample a non-``excluded`` edge from ``node``; return it with the log-probability of the other candidates."""
        candidates = [
            edge
            for edge in range(self.first_edge[node], self.first_edge[node + 1])
            if edge not in excluded
        ]
        edge = candidates.pop(
            (self.log_take[candidates] + rng.gumbel(size=len(candidates))).argmax()
        )
        return edge, np.logaddexp.reduce(self.log_take[candidates])

    def _conditional(
        self, weights: np.ndarray, layer_offsets: np.ndarray
    ) -> np.ndarray:
        """Run the backward pass and return each edge's log-probability conditional on its start node.

        ``layer_offsets`` holds the first node at each distance, starting at 0. A layer depends only on earlier layers.
        """
        backward_scores = np.zeros(len(self.first_edge))
        log_probs = np.empty_like(weights)
        for start, end in pairwise(layer_offsets[1:].tolist()):
            edges = slice(self.first_edge[start], self.first_edge[end])
            nodes = self.start[edges] - start
            log_masses = weights[edges] + backward_scores.take(self.end[edges])
            maxima = np.full(end - start, -np.inf)
            np.maximum.at(maxima, nodes, log_masses)
            backward_scores[start:end] = log_totals = maxima + np.log(
                np.bincount(nodes, np.exp(log_masses - maxima[nodes]))
            )
            log_probs[edges] = log_masses - log_totals[nodes]
        return log_probs


def sample_text_segmentations(
    texts: pa.Array, seeds: np.ndarray, pieces: Pieces, k: int, alpha: float
) -> list[list[Sample]]:
    """Sample up to ``k`` distinct segmentations per text. Each result depends only on that text and its seed."""
    data, text_starts = to_byte_buffer(texts)
    is_word_start = np.append(
        np.diff((data == SPACE).view(np.int8), prepend=0) > 0, True
    )
    is_word_start[text_starts] = True
    word_starts = np.flatnonzero(is_word_start)
    words = from_byte_buffer(data, word_starts).dictionary_encode()
    lattice = Lattice(words.dictionary, pieces, alpha)

    rngs = [np.random.default_rng(seed) for seed in seeds.tolist()]
    sizes = np.diff(text_starts).tolist()
    # float32 draws stay far enough below 1 that they never exceed a node's total probability, even with rounding error.
    uniforms = np.hstack(
        [rng.random((k, size), np.float32) for rng, size in zip(rngs, sizes)]
    )
    presampled_paths: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in sizes]
    for row in uniforms:
        edges, positions = lattice.descend(
            words.indices.to_numpy(), word_starts[:-1], row
        )
        edge_offsets = np.searchsorted(positions, text_starts).tolist()
        for text_paths, start, end in zip(
            presampled_paths, edge_offsets, edge_offsets[1:]
        ):
            text_paths.append((edges[start:end], positions[start:end]))
    return [
        _sample_paths(lattice, text_paths, rng)
        for text_paths, rng in zip(presampled_paths, rngs)
    ]


def _sample_paths(
    lattice: Lattice,
    presampled_paths: list[tuple[np.ndarray, np.ndarray]],
    rng: np.random.Generator,
) -> list[Sample]:
    """Repeatedly pop the top-scoring branch, expand it to its best path, and enqueue the branches that diverge from it.

    The highest score left in the queue is the threshold exceeded by all sampled paths, which determines their inclusion
    probabilities. Branches that can neither be popped nor become that threshold are pruned.
    """
    queue = [_Branch(rng.gumbel(), np.zeros(0, np.intp), ())]
    paths = []
    while queue and len(paths) < len(presampled_paths):
        branch = queue.pop()
        path, log_remaining = _best_path(
            lattice, branch, *presampled_paths[len(paths)], rng
        )
        prefix_log_probs = np.cumulative_sum(
            lattice.log_take[path], include_initial=True
        )
        paths.append((lattice.piece[path], float(prefix_log_probs[-1])))

        prefix_length = len(branch.prefix)
        log_masses = (
            prefix_log_probs[prefix_length:-1] + lattice.log_leave[path[prefix_length:]]
        )
        if branch.barred:
            log_masses[0] = prefix_log_probs[prefix_length] + log_remaining
        perturbed = log_masses - np.log(rng.standard_exponential(len(log_masses)))
        for _ in range(min(len(presampled_paths) - len(paths) + 1, len(perturbed))):
            step = int(perturbed.argmax())
            if perturbed[step] == -np.inf:
                break
            truncated_score = -np.logaddexp(-branch.score, -perturbed[step])
            excluded = (
                *(branch.barred if step == 0 else ()),
                int(path[prefix_length + step]),
            )
            queue.append(
                _Branch(truncated_score, path[: prefix_length + step], excluded)
            )
            perturbed[step] = -np.inf
        queue.sort(key=lambda entry: entry.score)
    threshold = queue[-1].score if queue else -math.inf
    return [
        Sample(ids, log_prob, _log_inclusion_probability(log_prob - threshold))
        for ids, log_prob in paths
    ]


def _best_path(
    lattice: Lattice,
    branch: _Branch,
    presampled_path: np.ndarray,
    positions: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, float]:
    """Sample edges from the branch's prefix to the end of the current word, then continue with ``presampled_path``."""
    if not branch.barred:
        return presampled_path, -math.inf
    edge, log_remaining = lattice.draw(
        lattice.start[branch.barred[0]], branch.barred, rng
    )
    word_edges = [edge]
    while not lattice.closes_word[edge]:
        edge, _ = lattice.draw(lattice.end[edge], (), rng)
        word_edges.append(edge)
    head = np.concatenate([branch.prefix, word_edges])
    return (
        np.concatenate(
            [
                head,
                presampled_path[
                    positions.searchsorted(positions[0] + lattice.length[head].sum()) :
                ],
            ]
        ),
        log_remaining,
    )


def _log_inclusion_probability(margin: float) -> float:
    """Compute log(1 - exp(-exp(margin))), which tends to ``margin`` for very negative values and to 0 for large ones."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))


def _build_edges(
    data: np.ndarray, positions: np.ndarray, distances: np.ndarray, pieces: Pieces
) -> tuple[np.ndarray, ...]:
    """Traverse the trie from all node ``positions`` at once, and return each edge's start node, length and piece id.

    Each node's edges are ordered longest first. Nodes with no matching piece get a byte fallback edge.
    """
    edge_groups = []
    starts = np.arange(len(data))
    trie_nodes = np.zeros(len(data), np.int64)
    needs_fallback = np.ones(len(data), bool)
    while len(starts):
        length = len(edge_groups) + 1
        trie_nodes = (
            pieces.arcs.get_indexer(
                256 * trie_nodes + data[length - 1 :][positions[starts]]
            )
            + 1
        )
        ids = pieces.piece_at_node[trie_nodes]
        matched = np.flatnonzero(ids >= 0)
        edge_groups.append(
            (starts[matched], np.full(len(matched), length, np.int16), ids[matched])
        )
        needs_fallback[edge_groups[-1][0]] = False
        active = np.flatnonzero((trie_nodes > 0) & (distances[starts] > length))
        starts = starts[active]
        trie_nodes = trie_nodes[active]
    edge_groups.append(
        (
            np.flatnonzero(needs_fallback),
            np.ones(needs_fallback.sum(), np.int16),
            pieces.byte_ids[data[positions[needs_fallback]]],
        )
    )
    starts, lengths, ids = (
        np.concatenate(column) for column in zip(*reversed(edge_groups))
    )
    order = np.argsort(starts, kind="stable")
    return starts[order], lengths[order], ids[order]
