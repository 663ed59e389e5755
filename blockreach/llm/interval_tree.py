"""Find maximal repeats among the text segments of one bucket using an enhanced suffix array.

Suffixes with a common prefix form an interval of the suffix array. These longest common prefix (LCP)
intervals nest into a tree that can be traversed in a single pass with a stack. An interval is a
maximal repeat if its suffixes are not all preceded by the same byte (Abouelhoda, Kurtz and Ohlebusch,
"Replacing suffix trees with enhanced suffix arrays", 2004).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from blockreach.llm.arrays import sizes_to_bounds, enumerate_groups

# Size of the length field at the end of a packed string.
LENGTH_BYTES = 2


class Repeats(NamedTuple):
    """The ``segment`` and ``offset`` of every occurrence of the repeats of one ``length``, ordered by ``group``."""

    length: int
    group: np.ndarray
    segment: np.ndarray
    offset: np.ndarray


def pack_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Pack byte ranges into fixed-width values that preserve string equality and sort order."""
    rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    rows &= (np.tri(width, k=-1, dtype=np.uint8) * 255).take(lengths, 0)
    rows[:, -2], rows[:, -1] = lengths >> 8, lengths & 255
    return rows.view(f"S{width}").ravel()


def unpack_strings(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return packed strings as rows of bytes, along with their lengths."""
    rows = np.ascontiguousarray(strings).view(np.uint8).reshape(-1, strings.itemsize)
    return rows, rows[:, -2].astype(np.int64) << 8 | rows[:, -1]


def find_lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return the internal nodes of the LCP interval tree as rows of (prefix length, start, exclusive end).

    ``lcp[i]`` is the common prefix length of suffixes ``i - 1`` and ``i``; the array starts and ends with 0.
    """
    intervals, stack = [], [(0, 0)]
    change_points = np.flatnonzero(np.diff(lcp)) + 1
    for position, length in zip(change_points.tolist(), lcp[change_points].tolist()):
        start = position - 1
        while length < stack[-1][0]:
            prefix_length, start = stack.pop()
            intervals.append((prefix_length, start, position))
        if length > stack[-1][0]:
            stack.append((length, start))
    return np.array(intervals, np.int64).reshape(-1, 3)


def find_maximal_repeats(
    segments: np.ndarray,
    is_duplicated: np.ndarray,
    may_overlap: np.ndarray,
    min_length: int,
) -> Iterator[Repeats]:
    """Yield the maximal repeats of at least ``min_length`` bytes among distinct packed segments, shortest first.

    A segment flagged in ``is_duplicated`` represents several copies, so it is a repeat by itself. Only
    segments flagged in ``may_overlap`` contribute suffixes beyond the one at offset 0.
    """
    rows, lengths = unpack_strings(segments)
    segment_idx, offset = enumerate_groups(
        np.where(may_overlap, lengths - min_length + 1, 1)
    )
    starts = segment_idx * segments.itemsize + offset
    suffixes = pack_strings(
        rows.ravel(), starts, lengths[segment_idx] - offset, segments.itemsize
    )
    order = np.argsort(suffixes)
    segment_idx = segment_idx[order]
    offset = offset[order]
    starts = starts[order]

    suffixes, lengths = unpack_strings(suffixes[order])
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(order) + 1, np.int64)
    lcp[1:-1] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    lcp[lcp < min_length] = 0

    # A suffix at offset 0 has no preceding byte, so give it a unique negative sentinel.
    prev_bytes = np.where(offset > 0, rows.ravel()[starts - 1], -1 - segment_idx)
    cumulative_changes = sizes_to_bounds(prev_bytes[1:] != prev_bytes[:-1])
    nodes = find_lcp_intervals(lcp)
    nodes = nodes[cumulative_changes[nodes[:, 2] - 1] > cumulative_changes[nodes[:, 1]]]
    leaves = np.flatnonzero(
        (offset == 0)
        & is_duplicated[segment_idx]
        & (lengths > np.maximum(lcp[:-1], lcp[1:]))
    )
    nodes = np.concatenate(
        [nodes, np.column_stack([lengths[leaves], leaves, leaves + 1])]
    )

    for length in np.flatnonzero(np.bincount(nodes[:, 0])).tolist():
        _, node_starts, node_ends = nodes[nodes[:, 0] == length].T
        group, position = enumerate_groups(node_ends - node_starts)
        yield Repeats(
            length,
            group,
            segment_idx[node_starts[group] + position],
            offset[node_starts[group] + position],
        )
