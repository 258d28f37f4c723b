"""A suffix array over token ids, with vectorized search for many patterns at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.batches import is_run_start

# Terminates every text and is never part of a match, so suffixes are only sorted up to their first sentinel.
SENTINEL = 0


class SuffixArray:
    """Suffix array for sentinel-terminated ``tokens``. ``order`` holds the start positions of the sorted suffixes."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.order = _sort_suffixes(tokens)

    def descend(
        self, pattern: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Search for every suffix of the sentinel-terminated ``pattern``, extending matches one token at a time.

        Yields ``(depth, starts, lows, highs)`` for each depth from 1. ``starts`` identifies the suffixes whose
        first ``depth`` tokens match, and ``lows`` and ``highs`` bound their occurrences in ``order``.
        """
        starts = np.flatnonzero(pattern)
        lows = np.zeros_like(starts)
        highs = np.full_like(starts, len(self.order))
        depth = 0
        while len(starts):
            targets = pattern[starts + depth]
            lows = self._bisect(lows, highs, depth, targets)
            highs = self._bisect(lows, highs, depth, targets + 1)
            is_match = (lows < highs) & (targets != SENTINEL)
            starts = starts[is_match]
            lows = lows[is_match]
            highs = highs[is_match]
            depth = depth + 1
            yield depth, starts, lows, highs

    def _bisect(
        self, lows: np.ndarray, highs: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Return the first index in each range whose suffix has a token at ``depth`` that is at least the target."""
        lows, highs = lows.copy(), highs.copy()
        active = np.flatnonzero(lows < highs)
        while len(active):
            mids = (lows[active] + highs[active]) // 2
            is_below = self.tokens[self.order[mids] + depth] < targets[active]
            lows[active[is_below]] = mids[is_below] + 1
            highs[active[~is_below]] = mids[~is_below]
            active = active[lows[active] < highs[active]]
        return lows


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied and have not reached a sentinel."""
    sentinel_idx = np.flatnonzero(tokens == SENTINEL)
    suffix_lengths = np.repeat(
        sentinel_idx, np.diff(sentinel_idx, prepend=-1)
    ) - np.arange(len(tokens))
    order = np.flatnonzero(tokens)
    ranks = np.zeros(len(tokens), np.int64)
    active_idx = np.arange(len(order))
    positions = order
    keys = tokens[order]
    depth = 1
    while len(active_idx):
        sort_idx = np.argsort(keys)
        order[active_idx] = positions = positions[sort_idx]
        is_group_start = is_run_start(keys[sort_idx])
        ranks[positions] = np.maximum.accumulate(active_idx * is_group_start) + 1
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True)) & (
            suffix_lengths[positions] >= depth
        )
        active_idx = active_idx[is_tied]
        positions = positions[is_tied]
        keys = ranks[positions] * (len(tokens) + 1) + ranks[positions + depth]
        depth *= 2
    return order
