"""Suffix array construction for one corpus shard, and vectorized binary search for multiple patterns."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from blockreach.llm.arrays import run_bounds

# Sentinel that terminates every sequence. It never matches any symbol, including itself.
BARRIER = -1


class SuffixRanges(NamedTuple):
    """Suffix array ranges ``low:high`` that match the first ``length`` symbols of the patterns at ``starts``."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, excluding ``BARRIER`` positions.

    Uses prefix doubling: each pass doubles the prefix length compared and sorts only the suffixes that
    are still tied (Larsson and Sadakane, "Faster suffix sorting", 2007).
    """
    size = len(symbols)
    suffix_array = np.flatnonzero(symbols != BARRIER)
    rank = np.arange(size)
    tied_idx = np.arange(len(suffix_array))
    prefix_length = 1
    keys = symbols[suffix_array].astype(np.min_scalar_type(max(symbols.max(), 0)))
    while len(tied_idx):
        sort_idx = np.argsort(keys, kind="stable" if keys.itemsize <= 2 else None)
        suffix_array[tied_idx] = positions = suffix_array[tied_idx][sort_idx]
        group_bounds = run_bounds(keys[sort_idx])
        group_sizes = np.diff(group_bounds)
        rank[positions] = size + np.repeat(tied_idx[group_bounds[:-1]], group_sizes)
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        tied_idx = tied_idx[is_tied]
        positions = positions[is_tied]
        keys = rank[positions] * (2 * size) + rank[positions + prefix_length]
        prefix_length *= 2
    return suffix_array


def search(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    patterns: np.ndarray,
    starts: np.ndarray,
    prune_after: int,
) -> Iterator[SuffixRanges]:
    """Yield the matching range for each suffix of ``patterns`` at ``starts``, one symbol at a time, until it is empty.

    After ``prune_after`` symbols, a suffix is pruned if the preceding suffix covers all of its
    occurrences, so that a long match is extended only from its start.
    """
    low, high, length = (
        np.zeros(len(starts), np.int64),
        np.full(len(starts), len(suffix_array)),
        0,
    )

    def find_lower_bound(
        targets: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending]) >> 1
            is_below = symbols[suffix_array[middle] + length] < targets[pending]
            low[pending[is_below]], high[pending[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
            pending = pending[low[pending] < high[pending]]
        return low

    while len(starts):
        targets, prev_counts = patterns[starts + length], high - low
        low = find_lower_bound(targets, low, high)
        high = np.where(
            targets == BARRIER, low, find_lower_bound(targets + 1, low, high)
        )
        length += 1
        is_active = low < high
        if length > prune_after:
            is_active[1:] &= (np.diff(starts) > 1) | (
                (high - low)[:-1] < prev_counts[1:]
            )
        starts, low, high = starts[is_active], low[is_active], high[is_active]
        yield SuffixRanges(length, starts, low, high)
