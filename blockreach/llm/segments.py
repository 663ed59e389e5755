"""Splitting texts into overlapping segments so that identical substrings are partitioned into the same bucket.

A *window* is a substring of the minimum repeat length. Its *anchor* (minimizer) is the smallest
hash among its shorter fixed-length substrings, so identical windows have the same anchor regardless
of position. Adjacent windows usually share an anchor, and each such run is shuffled as one *segment*
(Li et al., "Memory efficient minimum substring partitioning", 2013).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from blockreach.llm import arrays
from blockreach.llm.exchange import make_records
from blockreach.llm.interval_tree import LENGTH_BYTES, pack_strings, unpack_strings
from blockreach.llm.words import byte_lengths, text_bytes


@dataclass(frozen=True)
class Segmenter:
    """Splits texts into segments for a window size of ``window`` bytes."""

    window: int

    def __post_init__(self) -> None:
        if not 8 <= self.window <= 1000:
            raise ValueError("Repeats must be sought from a length of 8 to 1000 bytes")

    @property
    def anchor_bytes(self) -> int:
        """Anchor length in bytes, long enough for most anchors to be unique."""
        return min(max(self.window // 16, 1), 3) * 8

    @property
    def max_windows(self) -> int:
        """Maximum number of windows per segment. The average segment has half as many."""
        return self.window - self.anchor_bytes + 1

    @property
    def dtype(self) -> np.dtype:
        """Structured dtype holding a segment's content, anchor and source location."""
        width = self.window + self.max_windows - 1 + LENGTH_BYTES
        fields = {
            "content": f"S{width}",
            "anchor": "<u4",
            "doc_id": "<i8",
            "digest": "<i8",
            "start": "<i4",
        }
        return np.dtype(list(fields.items()))

    def _anchors(self, data: bytes, size: int) -> np.ndarray:
        """Compute the anchor of the window at each of the first ``size`` positions."""
        hash_count = size + self.max_windows - 1
        blocks = arrays.sliding_uint64_view(data).copy()
        anchors = blocks[:hash_count] * arrays.GOLDEN
        for offset in range(8, self.anchor_bytes, 8):
            anchors ^= anchors >> 32
            anchors += blocks[offset : offset + hash_count]
            anchors *= arrays.GOLDEN
        covered = 1
        while covered < self.max_windows:
            step = min(covered, self.max_windows - covered)
            anchors = np.minimum(anchors[:-step], anchors[step:])
            covered = covered + step
        return anchors

    def cut(
        self, batch: pa.RecordBatch, wave: int = 0, waves: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment the ``piece`` column and return the segments assigned to ``wave``, with their anchor hashes."""
        bounds = arrays.sizes_to_bounds(byte_lengths(batch["piece"]))
        data = b"".join([*text_bytes(batch["piece"]), bytes(self.window)])
        anchors = self._anchors(data, bounds[-1])
        start_limits = bounds[1:] - self.window + 1

        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[bounds] = is_boundary[start_limits] = True
        run_bounds = np.flatnonzero(is_boundary)
        starts = run_bounds[:-1]
        sizes = np.diff(run_bounds)
        row_idx = arrays.group_indices(np.searchsorted(run_bounds, bounds))
        hashes = arrays.mix64(anchors[starts])
        is_selected = (starts < start_limits[row_idx]) & (
            arrays.mix64(hashes) % waves == wave
        )

        run_idx, part_idx = arrays.enumerate_groups(
            is_selected * ((sizes - 1) // self.max_windows + 1)
        )
        offset = part_idx * self.max_windows
        row_idx = row_idx[run_idx]
        hashes = hashes[run_idx]
        starts = starts[run_idx] + offset
        lengths = (
            np.minimum(sizes[run_idx] - offset, self.max_windows) + self.window - 1
        )
        segments = make_records(
            self.dtype,
            content=pack_strings(
                np.frombuffer(data, np.uint8),
                starts,
                lengths,
                self.dtype["content"].itemsize,
            ),
            anchor=hashes >> 32,
            doc_id=batch["doc_id"].to_numpy()[row_idx],
            digest=batch["digest"].to_numpy()[row_idx],
            start=starts + (batch["start"].to_numpy() - bounds[:-1])[row_idx],
        )
        return segments, hashes

    def single_windows(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Explode segments into single windows, keep the ``earliest_occurrences`` and anchor each by content hash."""
        rows, lengths = unpack_strings(segments["content"])
        segment_idx, offset = arrays.enumerate_groups(lengths - self.window + 1)
        windows = segments.take(segment_idx)
        width = rows.shape[1]
        lengths = np.full_like(offset, self.window)
        windows["content"] = pack_strings(
            rows.ravel(), segment_idx * width + offset, lengths, width
        )
        windows["start"] += offset
        windows = earliest_occurrences(windows)
        hashes = hash_substrings(windows, 0, self.window)
        windows["anchor"] = hashes >> 32
        return windows, hashes


def hash_substrings(
    segments: np.ndarray, offsets: np.ndarray | int, length: int
) -> np.ndarray:
    """Compute a 64-bit hash of ``length`` bytes of each segment, starting at ``offsets``."""
    content = segments["content"]
    blocks = arrays.sliding_uint64_view(content.tobytes() + bytes(8))
    starts = np.arange(len(content)) * content.itemsize + offsets
    hashes = np.full(len(content), length, np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = arrays.hash_pair(hashes, blocks[starts + offset])
    return hashes


def group_identical_segments(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the segments sorted by content, and the bounds of each run of identical content."""
    segments = segments.take(np.argsort(segments["content"], kind="stable"))
    return segments, arrays.run_bounds(segments["content"])


def earliest_occurrences(segments: np.ndarray) -> np.ndarray:
    """Drop segments whose content also occurs in a document with a smaller id."""
    segments, bounds = group_identical_segments(segments)
    min_doc_ids = np.minimum.reduceat(segments["doc_id"], bounds[:-1])
    return segments.compress(
        segments["doc_id"] == np.repeat(min_doc_ids, np.diff(bounds))
    )
