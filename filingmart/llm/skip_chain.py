"""A skip-chain conditional random field with loopy belief propagation.

Chain edges connect adjacent tokens, and skip edges connect distant mentions of the same entity. All skip edges share
one potential table, and they propagate evidence from one mention to the others (Sutton and McCallum, "Collective
Segmentation and Labeling of Distant Entities in Information Extraction", 2004). Documents are batched as disconnected
components of one graph, so each inference step is a few vectorized array operations.

Skip edges link each mention to a shared *entity* node, so any two mentions of an entity are two edges apart. For each
label, an entity max-pools its incoming messages instead of multiplying them. Repeated mentions are not independent
evidence: in a product, many weakly informative mentions would outweigh a single informative one.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from filingmart.llm.arrays import run_start_mask

MESSAGE_TOLERANCE = 1e-4

_TOLERANCE_GROWTH = 1.2
_ENTITY_END = 3
# Prior log-odds that a mention has the same label as its entity rather than any one other label.
_PRIOR_AGREEMENT = 12


class TokenGraph(NamedTuple):
    """A token graph. ``features`` has a column of feature ids per token; ``chain`` and ``skip``, a node pair per edge.

    For each edge type, a token is the source of at most one edge and the target of at most one. Entity nodes are
    indexed after the tokens and have no features. Each entity is the target of a contiguous run of skip edges.
    """

    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


@dataclass(frozen=True)
class SkipChainCRF:
    """CRF log-potentials: ``unary`` indexed by label and feature, ``pairwise`` by edge type and endpoint labels."""

    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the probability of each label (row) at each token (column). Label 0 is the background class."""
        return self._propagate(graph, self._evidence(graph))[0][
            :, : graph.features.shape[1]
        ]

    def _evidence(self, graph: TokenGraph) -> np.ndarray:
        scores = _pad_entity_columns(
            graph, sum(self.unary.take(features, axis=1) for features in graph.features)
        )
        return np.exp((scores - scores.max(axis=0)).clip(min=-30))

    def _propagate(
        self, graph: TokenGraph, evidence: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run belief propagation to convergence. Return the beliefs and the messages to each side of each edge type.

        A message is updated only if it changes by more than its tolerance, so each connected component converges
        independently. The tolerance grows with each update, which stops oscillation without limiting how far evidence
        can propagate.
        """
        endpoints = [*graph.chain, *graph.skip]
        potentials = [
            table for forward in np.exp(self.pairwise) for table in (forward, forward.T)
        ]
        messages = [
            np.ones((len(evidence), len(nodes)), evidence.dtype) for nodes in endpoints
        ]
        tolerances = [np.full(len(nodes), MESSAGE_TOLERANCE) for nodes in endpoints]
        beliefs = evidence.copy()
        pooled = np.ones_like(messages[_ENTITY_END])
        step = 0
        last_updated = np.full(evidence.shape[1], -1)
        while (active := last_updated >= step - len(endpoints)).any():
            side = step % len(endpoints)
            edges = np.flatnonzero(active[endpoints[side ^ 1]])
            cavity = beliefs.take(endpoints[side ^ 1][edges], axis=1) / messages[
                side ^ 1
            ].take(edges, axis=1)
            message = _normalize_columns(potentials[side] @ cavity)
            ratio = message / messages[side].take(edges, axis=1)
            changed = np.abs(np.log(ratio)).max(axis=0) > tolerances[side][edges]
            edges = edges[changed]
            ratio = ratio.compress(changed, axis=1)
            messages[side][:, edges] = message.compress(changed, axis=1)
            tolerances[side][edges] *= _TOLERANCE_GROWTH
            last_updated[endpoints[side][edges]] = step
            if side == _ENTITY_END:
                edges = np.flatnonzero(last_updated[endpoints[side]] == step)
                max_odds = _max_entity_odds(
                    messages[side].take(edges, axis=1), endpoints[side][edges]
                )
                ratio = max_odds / pooled.take(edges, axis=1)
                pooled[:, edges] = max_odds
            nodes = endpoints[side][edges]
            beliefs[:, nodes] = _normalize_columns(beliefs.take(nodes, axis=1) * ratio)
            step += 1
        return _normalize_columns(beliefs), messages

    def expectations(
        self, graph: TokenGraph, label_mask: np.ndarray | bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token marginals and expected label-pair counts per edge type, conditioned on ``label_mask``."""
        beliefs, messages = self._propagate(graph, self._evidence(graph) * label_mask)
        pair_counts = []
        for edge_type, (edges, potential) in enumerate(
            zip((graph.chain, graph.skip), np.exp(self.pairwise))
        ):
            src, dst = (
                beliefs.take(edges[side], axis=1) / messages[2 * edge_type + side]
                for side in (0, 1)
            )
            pair_counts.append(
                potential * ((src / (src * (potential @ dst)).sum(axis=0)) @ dst.T)
            )
        return beliefs[:, : graph.features.shape[1]], np.array(pair_counts)


def fit_crf(
    graph: TokenGraph,
    label_mask: np.ndarray,
    n_features: int,
    steps: int = 60,
    l2_penalty: float = 0.1,
) -> SkipChainCRF:
    """Fit a CRF with AdaGrad, maximising the L2-regularised likelihood of the labels allowed by ``label_mask``.

    A token may allow several labels or all of them, and an entity allows any label that one of its mentions does. The
    gradient is the difference between the expectations with the mask (clamped) and without it (free). Skip potentials
    are initialised to and regularised towards a prior that favours agreement, so the mentions of an entity share its
    label unless the training data shows otherwise.
    """
    n_labels = len(label_mask)
    label_mask = _pad_entity_columns(graph, label_mask)
    np.logical_or.at(label_mask.T, graph.skip[1], label_mask.T[graph.skip[0]])
    prior = np.multiply.outer([0, _PRIOR_AGREEMENT], np.eye(n_labels)).astype("f4")
    crf = SkipChainCRF(np.zeros((n_labels, n_features), "f4"), prior.copy())
    sq_sums = [np.full_like(weights, 1e-2) for weights in (crf.unary, crf.pairwise)]
    for _ in range(steps):
        (clamped, clamped_pairs), (free, free_pairs) = crf.expectations(
            graph, label_mask
        ), crf.expectations(graph, True)
        unary_grad = [
            sum(np.bincount(row, diff, n_features) for row in graph.features)
            for diff in clamped - free
        ]
        data_grads = unary_grad, clamped_pairs - free_pairs
        for weights, prior_mean, sq_sum, data_grad in zip(
            (crf.unary, crf.pairwise), (0, prior), sq_sums, data_grads
        ):
            gradient = np.array(data_grad, "f4") - l2_penalty * (weights - prior_mean)
            sq_sum += gradient**2
            weights += 0.5 * gradient / np.sqrt(sq_sum)
    return crf


def _pad_entity_columns(graph: TokenGraph, columns: np.ndarray) -> np.ndarray:
    """Append a column of zeros for each entity node after the token columns."""
    last_token = columns.shape[1] - 1
    return np.pad(
        columns, ((0, 0), (0, graph.skip.max(initial=last_token) - last_token))
    )


def _max_entity_odds(messages: np.ndarray, entities: np.ndarray) -> np.ndarray:
    """For each edge, return the maximum odds of each label against label 0 over all messages to its entity."""
    is_run_start = run_start_mask(entities)
    max_odds = np.maximum.reduceat(
        messages / messages[0], np.flatnonzero(is_run_start), axis=1
    )
    return max_odds.take(np.cumsum(is_run_start) - 1, axis=1)


def _normalize_columns(columns: np.ndarray) -> np.ndarray:
    return columns / columns.sum(axis=0)
