"""A suffix array over one shard of word ids, with vectorized binary search for batches of patterns."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from filingmart.llm.arrays import run_start_mask


class SuffixMatches(NamedTuple):
    """Match ranges: suffixes ``order[low:high]`` share a prefix of exactly ``length`` with the pattern at ``start``."""

    start: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray


class SuffixArray:
    """A suffix array (``order``) over non-negative ``ids``. The last id must be a unique sentinel."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.order = _sort_suffixes(ids)

    def search(
        self, patterns: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[SuffixMatches]:
        """Yield all matches of at least ``min_lengths`` ids for the suffixes of ``patterns`` at offsets ``starts``.

        Every pattern must end with a sentinel id that is absent from the shard. Each pattern's suffix range is narrowed
        one id at a time, so a suffix that leaves the range at a given depth has a match of exactly that length.
        """
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        depth = 0
        while len(starts):
            target_ids = patterns[starts + depth]
            next_low = self._first_at_least(target_ids, depth, low, high)
            next_high = self._first_at_least(target_ids + 1, depth, next_low, high)
            for left, right in ((low, next_low), (next_high, high)):
                matched = np.flatnonzero((left < right) & (depth >= min_lengths))
                if len(matched):
                    yield SuffixMatches(
                        starts[matched],
                        left[matched],
                        right[matched],
                        np.full(len(matched), depth),
                    )
            active = next_low < next_high
            starts = starts[active]
            min_lengths = min_lengths[active]
            low = next_low[active]
            high = next_high[active]
            depth += 1

    def _first_at_least(
        self, target_ids: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary-search each range for its lower bound: the first suffix whose id at ``depth`` is >= the target id."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_below = self.ids[self.order[middle] + depth] < target_ids[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(ids: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, "Faster Suffix Sorting", 2007)."""
    order = np.arange(len(ids))
    tied = np.arange(len(ids))
    ranks = ids.astype(np.int64)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + prefix_length, mode="clip")
        sort_indices = np.argsort(keys)
        order[tied] = suffixes = suffixes[sort_indices]
        is_run_start = run_start_mask(keys[sort_indices])
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_length *= 2
    return order
