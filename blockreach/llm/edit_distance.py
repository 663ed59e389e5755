"""Bounded edit distance between two strings, and vectorized lower bounds for pruning candidate pairs."""

from bisect import bisect_left
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from blockreach.llm import arrays
from blockreach.llm.words import chunk_slices, code_points

_HISTOGRAM_BINS = 64

# Characters compared per step, and the alignment window size (one row per bit of a 16-bit vector).
_STRIDE, _WINDOW = 64, 16

# The stride grows up to this size while a pair keeps matching.
_MAX_STRIDE = 4096

# Wider bands are first tried at one eighth of their width, which is enough for near-duplicates.
_NARROW_BAND = 256

# Approximate sum of the edit limits in one alignment batch. Long lines are weighted by length instead.
_EDITS_PER_STEP, _CHARS_PER_EDIT = 30_000, 16

# The q-gram length and the segments per line. Each line's index records which segments contain each q-gram.
_PIECE, _STRETCHES = 4, 16
_QGRAMS_PER_BATCH = 30_000


def _common_prefix_length(first: str, second: str) -> int:
    return bisect_left(
        range(1, len(second) + 1), True, key=lambda size: first[:size] != second[:size]
    )


def bounded_distance(first: str, second: str, limit: int) -> int:
    """Return the Levenshtein distance, or ``limit + 1`` if it exceeds ``limit``.

    Only the ``2 * limit + 1`` diagonals around the main diagonal are computed. Each column of that band is
    stored as two bit vectors of positive and negative vertical deltas, and updated with a few bitwise operations
    (Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003).
    """
    if len(first) < len(second):
        first, second = second, first
    distance = len(first) - len(second)
    if distance > limit:
        return limit + 1
    if (
        limit > _NARROW_BAND
        and (narrow_distance := bounded_distance(first, second, limit // 8))
        <= limit // 8
    ):
        return narrow_distance
    for _ in ("prefix", "suffix"):
        prefix_length = _common_prefix_length(first, second)
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]

    band_mask = 2 ** (2 * limit + 1) - 1
    high_bit = 2 ** (2 * limit)
    final_diagonal = 2 ** (limit + distance)
    v_pos, v_neg = (band_mask >> limit) << limit, 0
    # Map each character to the column where it last entered the band and its row mask at that column.
    char_masks = {}
    for column in range(-limit, len(second)):
        if column + limit < len(first):
            last_column, mask = char_masks.get(first[column + limit], (column, 0))
            char_masks[first[column + limit]] = (
                column,
                (mask >> (column - last_column)) | high_bit,
            )
        if column < 0:
            continue
        last_column, mask = char_masks.get(second[column], (column, 0))
        match_mask = mask >> (column - last_column)
        diag_zero = (
            (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        ) & band_mask
        if not diag_zero & final_diagonal:
            distance += 1
            if distance > limit:
                break
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        v_pos = (h_neg | ~((diag_zero >> 1) | h_pos)) & band_mask
        v_neg = (diag_zero >> 1) & h_pos
    return distance


def _hash_to_slots(qgrams: np.ndarray, table_sizes: np.ndarray) -> np.ndarray:
    return arrays.hash_to_range(
        qgrams * np.uint64(arrays.GOLDEN), table_sizes.view(np.uint64)
    )


class LowerBoundFilter:
    """Prune pairs of non-empty lines using edit-distance lower bounds. A pair that fails any bound cannot match."""

    def __init__(self, lines: pa.Array) -> None:
        bigram_counts = []
        char_counts = []
        padded = []
        lengths = []
        max_points = []
        for rows in chunk_slices(lines, 1 << 17):
            points, bounds = code_points(lines[rows])
            previous = np.roll(points, 1)
            previous[bounds[:-1]] = 0
            bin_offsets = np.repeat(
                np.arange(len(bounds) - 1, dtype=np.uint32) * _HISTOGRAM_BINS,
                np.diff(bounds),
            )
            for counts, values in (
                (bigram_counts, previous * 29 + points),
                (char_counts, points),
            ):
                bins = bin_offsets | (values & (_HISTOGRAM_BINS - 1))
                counts.append(
                    np.bincount(
                        bins, minlength=(len(bounds) - 1) * _HISTOGRAM_BINS
                    ).astype(np.int8)
                )
            max_points.append(np.maximum.reduceat(points, bounds[:-1]))
            # Neither truncating code points to bytes nor padding all lines equally can increase a distance.
            padded.append(
                np.insert(
                    points.astype(np.uint8), np.repeat(bounds[1:], _STRIDE + _WINDOW), 0
                )
            )
            lengths.append(np.diff(bounds))
        self.lengths = np.concatenate(lengths)
        self.one_byte = np.concatenate(max_points) < 256
        self._letters = np.concatenate(char_counts).reshape(-1, _HISTOGRAM_BINS)
        self._histograms = np.concatenate(bigram_counts).reshape(-1, _HISTOGRAM_BINS)
        self._starts = arrays.sizes_to_bounds(self.lengths + _STRIDE + _WINDOW)
        # An alignment may read past the end of a line by its edit limit plus one stride.
        self._text = text = np.concatenate(
            [*padded, np.zeros(self.lengths.max() + _MAX_STRIDE, np.uint8)]
        )
        self._text_at = sliding_window_view(text, _MAX_STRIDE)
        self._eight_at = arrays.sliding_uint64_view(text)
        self._piece_at = np.ndarray(len(text) - _PIECE + 1, "<u4", text, strides=(1,))
        # Each segment spans 2 ** _stretch_bits characters.
        self._stretch_bits = np.frexp(self.lengths // _STRETCHES)[1]
        batches = pairwise(arrays.run_bounds(self._starts[:-1] // _QGRAMS_PER_BATCH))
        self._stretches = np.concatenate(
            [self._index_pieces(low, high) for low, high in batches]
        )

    def _index_pieces(self, low: int, high: int) -> np.ndarray:
        """Build a hash table from q-gram to segment bitmask for each line in ``low:high``, sized to its padded text."""
        bounds, segment_bits = (
            self._starts[low : high + 1] - self._starts[low],
            self._stretch_bits[low:high],
        )
        qgrams = self._piece_at[self._starts[low] : self._starts[high] - _PIECE]
        sizes = np.diff(bounds)
        start, size, segment_bits = (
            np.repeat(values, sizes)[: len(qgrams)]
            for values in (bounds[:-1], sizes, segment_bits)
        )
        segments = np.minimum(
            (np.arange(len(qgrams)) - start) >> segment_bits, _STRETCHES - 1
        )
        table = np.zeros(bounds[-1] * _STRETCHES, bool)
        table[(start + _hash_to_slots(qgrams, size)) * _STRETCHES + segments] = True
        return np.packbits(table, bitorder="little").view("<u2")

    def _missing_pieces(
        self, first: np.ndarray, second: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Flag the first line's non-overlapping q-grams that have no match at a feasible offset in the second.

        Returns the mask and each pair's bounds within it. Each missing q-gram requires a separate edit.
        """
        counts = self.lengths[first] // _PIECE
        length_diffs = self.lengths[second] - self.lengths[first]
        repeat = partial(np.repeat, repeats=counts)
        bounds = arrays.sizes_to_bounds(counts)
        offsets = (np.arange(bounds[-1]) - repeat(bounds[:-1])) * _PIECE
        segment_bits = repeat(self._stretch_bits[second])
        slots = _hash_to_slots(
            self._piece_at[repeat(self._starts[first]) + offsets],
            repeat(self.lengths[second] + _STRIDE + _WINDOW),
        )
        low = (
            np.maximum(offsets + repeat((length_diffs - limits) // 2), 0)
            >> segment_bits
        )
        high = (offsets + repeat((length_diffs + limits) // 2)) >> segment_bits
        segment_masks = (2 << np.minimum(high, _STRETCHES)) - (1 << low)
        found = (
            self._stretches.take(repeat(self._starts[second]) + slots) & segment_masks
        )
        return found == 0, bounds

    def passing(
        self, first: np.ndarray, second: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the line pairs that may be within their edit limits."""
        length_diffs = np.abs(self.lengths[first] - self.lengths[second])
        candidates = np.flatnonzero(length_diffs <= limits)
        # A substitution changes the character counts by 2 in total, and an insertion or deletion by 1.
        count_diffs = np.abs(
            self._letters.take(first[candidates], 0)
            - self._letters.take(second[candidates], 0)
        )
        candidates = candidates[
            count_diffs.sum(axis=1, dtype=np.int16) + length_diffs[candidates]
            <= 2 * limits[candidates]
        ]
        # One edit changes the hashed bigram counts, modulo 256, by at most 4 in total.
        count_diffs = np.abs(
            self._histograms.take(first[candidates], 0)
            - self._histograms.take(second[candidates], 0)
        )
        candidates = candidates[
            count_diffs.sum(axis=1, dtype=np.int16) <= 4 * limits[candidates]
        ]
        passes = np.ones(len(candidates), bool)
        # A single window cannot detect more edits than half its width.
        for limit in np.unique(
            limits[candidates][limits[candidates] < _WINDOW // 2]
        ).tolist():
            batch = limits[candidates] == limit
            passes[batch] = (
                self._first_edits(
                    first[candidates[batch]], second[candidates[batch]], limit
                )
                <= limit
            )
        wide_band = np.flatnonzero(limits[candidates] >= _WINDOW // 2)
        batch_ids = (
            np.cumsum(self.lengths[first[candidates[wide_band]]] // _PIECE)
            // _QGRAMS_PER_BATCH
        )
        for low, high in pairwise(arrays.run_bounds(batch_ids)):
            batch = candidates[wide_band[low:high]]
            missing, bounds = self._missing_pieces(
                first[batch], second[batch], limits[batch]
            )
            passes[wide_band[low:high]] = (
                arrays.sum_groups(missing.astype(np.int64), bounds) <= limits[batch]
            )
        return candidates[passes]

    def byte_distances(
        self, first: np.ndarray, second: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute ``bounded_distance`` on each character's low byte: a lower bound, exact for ``one_byte`` lines.

        A pair's limit must not exceed the length of either line.
        """
        distances, order = limits + 1, np.argsort(limits)
        shorter, longer = np.where(
            self.lengths[first] <= self.lengths[second],
            [first, second],
            [second, first],
        )
        order = order[(self.lengths[longer] - self.lengths[shorter] <= limits)[order]]
        costs = np.maximum(distances, self.lengths[shorter] // _CHARS_PER_EDIT)
        for low, high in pairwise(
            arrays.run_bounds(np.cumsum(costs[order]) // _EDITS_PER_STEP)
        ):
            self._align(order[low:high], shorter, longer, distances)
        return distances

    def _align(
        self,
        pairs: np.ndarray,
        first: np.ndarray,
        second: np.ndarray,
        distances: np.ndarray,
    ) -> None:
        """Update ``distances`` in place for ``pairs`` by extending each diagonal as far as possible per edit.

        See Ukkonen, "Algorithms for approximate string matching", 1985. A pair is pruned once its remaining
        missing q-grams exceed its remaining edit budget. A diagonal may extend past the end of the second
        line, since reaching the final diagonal from there costs the same.
        """
        first_ids = first[pairs]
        second_ids = second[pairs]
        limit = distances[pairs] - 1
        start = self._starts[first_ids]
        length_diff = self.lengths[second_ids] - self.lengths[first_ids]
        missing, bounds = self._missing_pieces(first_ids, second_ids, limit)
        missing = arrays.sizes_to_bounds(missing)
        ends = start + self.lengths[first_ids], self._starts[second_ids] - start
        state = np.stack(
            [
                pairs,
                limit,
                length_diff,
                *ends,
                (bounds[:-1] + 1) * _PIECE - 1 - start,
                bounds[1:],
            ]
        )
        # The furthest text offset reached in the first line, per diagonal (starting at min_diagonal) and pair.
        wavefront, min_diagonal, edits = start[None], 0, 0
        while True:
            pairs, limit, length_diff, end, line_offset, qgram_offset, qgram_end = state
            # Keep only the diagonals from which some pair can reach its final diagonal with its remaining edits.
            low = max((length_diff - limit).min() + edits, min_diagonal)
            high = (length_diff + limit).max() - edits
            wavefront = np.minimum(
                wavefront[low - min_diagonal : high + 1 - min_diagonal], end
            )
            min_diagonal = low
            second_pos = wavefront + line_offset
            second_pos += np.arange(min_diagonal, min_diagonal + len(wavefront))[
                :, None
            ]
            extendable = np.flatnonzero(
                self._text.take(wavefront) == self._text.take(second_pos)
            )
            first_pos = wavefront.take(extendable)
            ends = end.take(extendable - extendable // len(end) * len(end))
            wavefront.put(
                extendable,
                first_pos
                + self._agreeing(
                    first_pos, second_pos.take(extendable), ends - first_pos
                ),
            )

            furthest = wavefront.max(axis=0)
            remaining_missing = (
                missing[qgram_end]
                - missing[np.minimum((furthest + qgram_offset) // _PIECE, qgram_end)]
            )
            is_active = edits + np.maximum(remaining_missing, 1) <= limit
            if len(done := np.flatnonzero((furthest == end) & (length_diff <= edits))):
                done = done[
                    wavefront[length_diff[done] - min_diagonal, done] == end[done]
                ]
                distances[pairs[done]], is_active[done] = edits, False
            if not is_active.all():
                if not is_active.any():
                    return
                state = state.compress(is_active, 1)
                wavefront = wavefront.compress(is_active, 1)
            next_wavefront = np.zeros(
                (len(wavefront) + 2, wavefront.shape[1]), np.int64
            )
            next_wavefront[2:] = wavefront
            wavefront += 1
            for rows in (next_wavefront[1:-1], next_wavefront[:-2]):
                np.maximum(rows, wavefront, out=rows)
            wavefront = next_wavefront
            min_diagonal = min_diagonal - 1
            edits = edits + 1

    def _agreeing(
        self, first_pos: np.ndarray, second_pos: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length at each pair of text positions, capped at ``max_lengths``."""
        mismatches = self._eight_at[first_pos] ^ self._eight_at[second_pos]
        prefix_lengths = (np.bitwise_count((mismatches - 1) & ~mismatches) >> 3).astype(
            np.int64
        )
        pending = np.flatnonzero(mismatches == 0)
        stride = _STRIDE
        while len(pending := pending[prefix_lengths[pending] < max_lengths[pending]]):
            offsets = prefix_lengths[pending]
            mismatches = (
                self._text_at[first_pos[pending] + offsets, :stride]
                != self._text_at[second_pos[pending] + offsets, :stride]
            )
            first_mismatch = mismatches.argmax(axis=1)
            all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
            prefix_lengths[pending] = offsets + first_mismatch + all_equal * stride
            pending = pending[all_equal]
            stride = min(4 * stride, _MAX_STRIDE)
        return np.minimum(prefix_lengths, max_lengths)

    def _common_prefixes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        shorter_lengths = np.minimum(self.lengths[first], self.lengths[second])
        return self._agreeing(
            self._starts[first], self._starts[second], shorter_lengths
        )

    def _first_edits(
        self, first: np.ndarray, second: np.ndarray, limit: int
    ) -> np.ndarray:
        """Count the edits needed in the window after each pair's common prefix, using Myers' bit-vector algorithm."""
        prefix_lengths = self._common_prefixes(first, second)
        width = max(_WINDOW - limit, 0)
        patterns = self._text_at[self._starts[first] + prefix_lengths, :_WINDOW]
        v_pos = ~np.zeros(len(patterns), np.uint16)
        v_neg = np.zeros(len(patterns), np.uint16)
        for column in self._text_at[self._starts[second] + prefix_lengths, :width].T:
            match_mask = np.packbits(
                patterns == column[:, None], bitorder="little"
            ).view(np.uint16)
            diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
            h_pos = ((v_neg | ~(diag_zero | v_pos)) << 1) | 1
            h_neg = (diag_zero & v_pos) << 1
            v_pos = h_neg | ~(diag_zero | h_pos)
            v_neg = diag_zero & h_pos
        prefix_masks = ((1 << np.arange(_WINDOW + 1)) - 1).astype(np.uint16)[:, None]
        return (
            int(width)
            + np.bitwise_count(v_pos & prefix_masks)
            - np.bitwise_count(v_neg & prefix_masks)
        ).min(axis=0)
