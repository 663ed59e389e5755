"""Edit-distance self-join of lines, using segment partitioning.

If two lines are within t edits and the shorter is split into t + 1 segments, one segment occurs
unchanged in the other line, close to its original position. Segments are therefore indexed by line length
and segment number, and each line probes those indexes with a few of its substrings (Li, Deng, Wang and
Feng, "Pass-Join: a partition-based method for similarity joins", 2011).

The number of probes is cubic in t, so lines that allow more than a few edits are indexed by length
band, with a fixed segment width per band. A line probes a band with every substring of that width.
Each join key also encodes the approximate line length and segment position, which avoids most
coincidental matches on a repeated phrase. Both are checked exactly once a probe is joined to a segment.

In a large corpus, unrelated lines still share common phrases at the same position, so the text after
the segment is compared too. Treated as a ring, a matching line has an unchanged segment whose next k
segments contain at most k edits, for every k, plus one more such segment for each extra segment (Qin and
Xiao, "Pigeonring: a principle for faster thresholded similarity search", 2018).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach.functions.sql import exprs_to_columns, named
from blockreach.llm import arrays
from blockreach.llm.crowded_keys import split_crowds
from blockreach.llm.edit_distance import LowerBoundFilter, bounded_distance
from blockreach.llm.exchange import shuffle_records, make_records
from blockreach.llm.frames import BROADCAST_ROWS, join_key_stats
from blockreach.llm.key_filter import (
    MAX_FILTER_KEYS,
    KeyFilter,
    blocks_might_contain,
    shared_filter,
    derive_key_variants,
)
from blockreach.llm.line_tiles import search_tiles
from blockreach.llm.words import batch_chunks, character_bytes, chunk_slices
from blockreach.scratch import drop_materialized, materialize, materialize_with_count
from blockreach.sizing import coalesce_scan, task_count

TILE_LINES = 4096

# Materialized lines per task, for scans that skip the text column.
LINES_PER_TASK = 250_000

_BUCKET_ENTRIES = 500_000
_CANDIDATE_SCHEMA = (
    "number bigint, other bigint, needed bigint, key bigint, indexed boolean"
)
_PAIRS_PER_BATCH = 16_384
_CANDIDATES_PER_BATCH = 100_000
_SEGMENTS_PER_TASK = 1_000_000

# Sized so that the keys of one text chunk, and the working set of one substring step, fit in the CPU cache.
_HASHED_BYTES = 1 << 17
_SUBSTRINGS_PER_STEP = 1 << 15

# A key with more than _PAIRS_PER_KEY candidate pairs is hot: it is searched in tiles instead of enumerating pairs.
# A key with more than _SEGMENTS_PER_KEY segments is treated as hot once over _ALIKE_SHARE of its entries are similar.
_PAIRS_PER_KEY = 2
_SEGMENTS_PER_KEY = 16
_ALIKE_SHARE = 1 / 8

# A bucket emits a line once per hot-key group, so a cell's keys are routed to only a few buckets. More are
# used if the buckets would overflow with all segments concentrated in _FEWEST_CELLS cells.
_BUCKETS_PER_CELL, _FEWEST_CELLS = 8, 4

# Entries are shuffled in passes, each of which frees its shuffle files and its filter. Small inputs need only one.
# The probe hit rate grows with the number of lines, so tripling the line count adds one pass.
_WAVES, _WAVE_LINES = 6, 100_000

# Character histograms cover this many segments after a key. Four bits cannot represent a larger count difference.
_MAX_EXACT_COUNT_DIFF = 7

# The edit threshold at which each length band starts: 4, 5, 7, 11, 16, etc. Lower ones are indexed by exact length.
_BANDS = (4, *(5 * 3**power // 2**power for power in range(52)))

# Parallel arrays describing substrings: line index, join key, cell, start offset, whether the substring is one
# of the line's indexed segments, and the associated character histogram.
_Substrings = tuple[
    np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray
]

# The ``character_bytes`` of a batch of lines, and the offsets of the line boundaries.
_Text = tuple[np.ndarray, np.ndarray]

# Length bands, each as a half-open range of edit thresholds.
_Bands = Sequence[tuple[int, int]]


@dataclass(frozen=True)
class EditThreshold:
    """Allows one edit per ``chars_per_edit`` characters of the shorter line, capped at ``max_edits`` if set."""

    max_edits: int | None = None
    chars_per_edit: int = 16

    def __post_init__(self) -> None:
        if (
            self.max_edits is not None and self.max_edits < 1
        ) or self.chars_per_edit < 2:
            raise ValueError(
                "A tolerance needs at least one edit and two characters per edit"
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the number of edits allowed for each length of the shorter line."""
        edits = lengths // self.chars_per_edit
        return np.minimum(edits, self.max_edits) if self.max_edits else edits

    def edits_sql(self, length: str) -> str:
        """Return the SQL expression equivalent to ``edits``."""
        return f"least({length} DIV {self.chars_per_edit}, {self.max_edits or 'NULL'})"

    def probes(self) -> list[tuple[int, int, int, int]]:
        """Return all exact-length probes as (length difference, edits of the shorter indexed line, segment, shift).

        At least one matching segment has no more edits before it than there are segments before it,
        and likewise after it, so only these shifts need to be probed.
        """
        return [
            (length_diff, edits, segment, shift)
            for edits in range(1, _BANDS[0])
            for length_diff in range(edits + 1)
            for segment in range(edits + 1)
            for shift in range(
                max(-segment, length_diff - edits + segment),
                min(segment, length_diff + edits - segment) + 1,
            )
        ]


class _PolynomialHasher:
    """Computes polynomial substring hashes, caching the powers of the base between calls."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix hashes and the inverse powers that make a substring's hash position-independent."""
        if len(chars) > len(self._powers):
            self._powers = np.cumprod(
                np.full(len(chars) * 9 // 8, arrays.GOLDEN, np.uint64)
            )
            self._inverses = self._powers[::-1] * pow(
                arrays.GOLDEN, -len(self._powers), 1 << 64
            )
        return _prefix_sums(chars * self._powers[: len(chars)]), self._inverses


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values, out=sums[1:])
    return sums


def _prefix_char_histograms(chars: np.ndarray) -> np.ndarray:
    """Return a 16-bin character histogram for every prefix, packed into a uint64 with four bits per bin."""
    counts = np.empty(len(chars) + 1, np.uint64)
    counts[1:] = (chars & 15) * 4
    np.left_shift(np.uint64(1), counts, out=counts)
    counts[0] = 0
    return np.cumsum(counts, out=counts)


def _histogram_distance(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the L1 distance between packed histograms. Exact if no bin differs by more than ``_MAX_EXACT_COUNT_DIFF``."""
    biased_diffs = first - second + 0x8888888888888888
    low, high = (
        np.abs((half & 0x0F0F0F0F0F0F0F0F).view(np.int8) - 8)
        for half in (biased_diffs, biased_diffs >> 4)
    )
    # The multiplication sums all eight bytes into the most significant byte.
    return (((low + high).view(np.uint64) * 0x0101010101010101) >> 56).view(np.int64)


def _passes_histogram_filter(
    first: np.ndarray, second: np.ndarray, edits: np.ndarray
) -> np.ndarray:
    """Return a mask of histogram pairs whose lines could be within ``edits``. An edit changes up to two counts."""
    return _histogram_distance(first, second) <= 2 * np.minimum(
        edits, _MAX_EXACT_COUNT_DIFF
    )


def _length_keys(
    hashed: _PolynomialHasher,
    lines: _Text,
    tolerance: EditThreshold,
    wanted: KeyFilter | None,
) -> _Substrings:
    """Generate exact-length join keys for the segments and for probes that pass the ``wanted`` filter.

    The key already constrains the start offset. Histograms cover the whole line.
    """
    chars, bounds = lines
    prefix_hashes, inverses = hashed(chars)
    probes = np.array(tolerance.probes())
    lengths = np.diff(bounds)
    if not wanted:
        probes = probes[(probes[:, 0] == 0) & (probes[:, 3] == 0)]
    line_idx, probe_idx = np.nonzero(
        tolerance.edits(lengths[:, None] - probes[:, 0]) == probes[:, 1]
    )
    length_diff, edits, segment, shift = probes.T.take(probe_idx, 1)
    length = lengths[line_idx] - length_diff
    origin = bounds[line_idx] + shift
    start = origin + length * segment // (edits + 1)
    end = origin + length * (segment + 1) // (edits + 1)
    cell = length * _BANDS[0] + segment
    keys = arrays.hash_pair(
        arrays.mix64((prefix_hashes[end] - prefix_hashes[start]) * inverses[start]),
        cell.view(np.uint64),
    )
    hits = np.arange(len(keys))
    if wanted:
        hits = np.flatnonzero(
            wanted.may_hold(keys, any_variant=True) & wanted.may_hold(keys)
        )
    histograms = np.diff(_prefix_char_histograms(chars)[bounds])[line_idx[hits]]
    return (
        line_idx[hits],
        keys[hits],
        cell[hits],
        np.zeros_like(hits),
        ((length_diff == 0) & (shift == 0))[hits],
        histograms,
    )


def _segment_width(
    band: np.ndarray | int, tolerance: EditThreshold
) -> np.ndarray | int:
    """Return the largest width that gives every line in a band more segments than allowed edits."""
    return band * tolerance.chars_per_edit // (band + 1)


def _hash_substrings(
    windows: np.ndarray, positions: np.ndarray | slice, width: int, multiplier: int
) -> np.ndarray:
    """Hash fixed-width substrings, given the ``sliding_uint64_view`` of a text."""
    if width < 8:
        return (windows[positions] & arrays.LOW_BYTE_MASKS[width]) * multiplier
    hashes = windows[positions] * multiplier
    for offset in range(8, width, 8):
        hashes += windows[min(offset, width - 8) :][positions]
        hashes *= multiplier
    return hashes


def _prefilter_substrings(
    windows: np.ndarray, width: int, multiplier: int, wanted: KeyFilter
) -> tuple[np.ndarray, ...]:
    """Return the position, hash and filter block of each fixed-width substring that may have a variant in ``wanted``."""
    results = []
    for start in range(0, len(windows) - width + 1, _SUBSTRINGS_PER_STEP):
        aligned = windows[start : start + _SUBSTRINGS_PER_STEP + width - 1].copy()
        keys = _hash_substrings(
            aligned, slice(len(aligned) - width + 1), width, multiplier
        )
        blocks = wanted.blocks_of(keys)
        (hits,) = blocks_might_contain(blocks, keys, any_variant=True).nonzero()
        results.append((hits + start, keys.take(hits), blocks.take(hits)))
    return tuple(map(np.concatenate, zip(*results)))


def _band_keys(
    band: int,
    next_band: int,
    lines: _Text,
    tolerance: EditThreshold,
    wanted: KeyFilter | None,
) -> _Substrings:
    """Generate one band's join keys for the segments and for probes that pass the ``wanted`` filter.

    A key has one variant per cell in a grid of line length by offset from the line's midpoint, in
    half characters. Neither changes by more than the edit threshold, so a probe covers at most four cells.
    Histograms cover the text after the substring, wrapping around at the end of the line. Without
    ``wanted``, only segments are returned and their histograms are zero.
    """
    chars, bounds = lines
    windows = arrays.sliding_uint64_view(chars)
    lengths = np.diff(bounds)
    width = _segment_width(band, tolerance)
    in_band = tolerance.edits(lengths) < next_band
    multiplier = pow(arrays.GOLDEN, -band, 1 << 64)
    if wanted:
        positions, keys, blocks = _prefilter_substrings(
            windows, width, multiplier, wanted
        )
        line_idx = arrays.group_indices(np.searchsorted(positions, bounds))
    else:
        line_idx, segment = arrays.enumerate_groups(lengths // width * in_band)
        positions = bounds.take(line_idx) + segment * width
        keys = _hash_substrings(windows, positions, width, multiplier)
    length, start = lengths.take(line_idx), positions - bounds.take(line_idx)
    offset = 2 * start - length
    length_bin = length // next_band
    base_cell = arrays.pack_pairs(offset // (2 * next_band), length_bin)
    if not wanted:
        return (
            line_idx,
            derive_key_variants(keys, base_cell),
            base_cell,
            start,
            np.ones(len(line_idx), bool),
            np.zeros_like(keys),
        )

    edits = np.minimum(tolerance.edits(lengths), next_band - 1).take(line_idx)
    length_bins = np.stack([length_bin, (length - edits) // next_band])
    offset_bins = np.stack([offset - edits, offset + edits]) // (2 * next_band)
    cells = arrays.pack_pairs(offset_bins, length_bins[:, None]).reshape(4, len(keys))
    probes = derive_key_variants(keys, cells)
    is_hit = blocks_might_contain(blocks, probes) & (start + width <= length)
    is_hit[2:] &= length_bins[0] != length_bins[1]
    is_hit[1::2] &= offset_bins[0] != offset_bins[1]
    hits = np.flatnonzero(is_hit)
    substring_idx = hits - hits // max(len(keys), 1) * len(keys)
    line_idx, positions, start, length, base_cell = (
        x.take(substring_idx) for x in (line_idx, positions, start, length, base_cell)
    )
    indexed = (
        in_band.take(line_idx)
        & (start // width * width == start)
        & ((cell := cells.take(hits)) == base_cell)
    )

    prefix_counts = _prefix_char_histograms(chars)
    span = (min(band, _MAX_EXACT_COUNT_DIFF) + 1) * width
    wraps = start + span > length
    histograms = prefix_counts.take(positions + span - wraps * length) - prefix_counts[
        width:
    ].take(positions)
    histograms += np.diff(prefix_counts.take(bounds)).take(line_idx) * wraps
    return line_idx, probes.take(hits), cell, start, indexed, histograms


def _generate_join_keys(
    lines: pa.RecordBatch,
    tolerance: EditThreshold,
    bands: _Bands,
    wanted: KeyFilter | None = None,
) -> _Substrings:
    """Generate segment keys and ``wanted`` probe keys in the given bands, from rows with ``line`` and ``length``."""
    lengths = lines["length"].to_numpy().astype(np.int64)
    max_edits = tolerance.edits(lengths)
    min_edits = tolerance.edits(lengths - max_edits)
    results = [
        tuple(
            np.empty(0, dtype)
            for dtype in (np.int64, np.uint64, np.int64, np.int64, bool, np.uint64)
        )
    ]
    for band, next_band in bands:
        row_idx = np.flatnonzero((max_edits >= band) & (min_edits < next_band))
        generate_keys = (
            partial(_band_keys, band, next_band)
            if band in _BANDS
            else partial(_length_keys, _PolynomialHasher())
        )
        band_lines = lines["line"].take(row_idx)
        for chunk in chunk_slices(band_lines, _HASHED_BYTES):
            text = character_bytes(band_lines[chunk]), arrays.sizes_to_bounds(
                lengths[row_idx[chunk]]
            )
            line_idx, *rest = generate_keys(text, tolerance, wanted)
            results.append((row_idx[chunk].take(line_idx), *rest))
    return tuple(map(np.concatenate, zip(*results)))


def _entry_dtype(bands: _Bands, tolerance: EditThreshold) -> np.dtype:
    """Return the dtype of a substring entry. ``spot`` is twice the start offset, plus one for an indexed segment."""
    length_limit = np.int64(1 << 15)
    length_type = (
        "<u4"
        if tolerance.edits(length_limit - tolerance.edits(length_limit)) < max(bands)[1]
        else "<u2"
    )
    return np.dtype(
        [
            ("letters", "<u8"),
            ("number", "<i8"),
            ("length", length_type),
            ("spot", length_type),
            ("key", "<u4"),
        ]
    )


def _min_matching_segments(lengths: np.ndarray, tolerance: EditThreshold) -> np.ndarray:
    """Return, for each line length, the minimum number of segments that any match leaves unchanged."""
    edits = tolerance.edits(lengths)
    bands = np.array(_BANDS)
    width = _segment_width(
        bands[np.maximum(np.searchsorted(bands, edits, "right") - 1, 0)], tolerance
    )
    return np.where(edits < bands[0], 1, lengths // width - edits)


def _sort_and_prune_entries(entries: np.ndarray, keep_lone: bool) -> np.ndarray:
    """Sort entries by key and drop nearly all duplicates caused by repeated lines."""
    # A few hash bits between the key and the row index make duplicate entries sort together.
    row_mask = (1 << len(entries).bit_length()) - 1
    hash_bits = (
        (entries["number"] + entries["spot"]).view(np.uint64) * arrays.GOLDEN >> 32
    ).view(np.int64) & ~row_mask
    sort_keys = np.sort(
        arrays.pack_pairs(entries["key"], hash_bits | np.arange(len(entries)))
    )
    if not keep_lone:
        keys = sort_keys >> 32
        same_as_prev = keys == np.roll(keys, 1)
        sort_keys = sort_keys.compress(same_as_prev | np.roll(same_as_prev, -1))
    entries = entries.take(sort_keys & row_mask)
    is_first = np.arange(len(entries)) == 0
    for field in ("key", "number", "spot"):
        is_first[1:] |= entries[field][1:] != entries[field][:-1]
    return entries.compress(is_first)


def _match_bucket(
    tolerance: EditThreshold, most_pairs: int, lots: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate matches among one bucket's entries; see ``_find_candidates``."""

    def make_batch(line_ids: np.ndarray, **overrides: np.ndarray) -> pa.RecordBatch:
        zeros = np.zeros(len(line_ids), np.int64)
        columns = {
            "number": line_ids,
            "other": zeros,
            "needed": zeros,
            "key": zeros,
            "indexed": zeros > 0,
        } | overrides
        return pa.record_batch(
            {name: np.ascontiguousarray(values) for name, values in columns.items()}
        )

    def make_hot_key_batch(
        entries: np.ndarray, group_ids: np.ndarray
    ) -> pa.RecordBatch:
        codes, uniques = pd.factorize(
            arrays.hash_pair(
                group_ids.view(np.uint64), entries["number"].astype(np.uint64)
            )
        )
        unique_idx = np.empty(len(uniques), np.int64)
        unique_idx[codes] = np.arange(len(codes))
        return make_batch(
            entries["number"][unique_idx],
            key=group_ids[unique_idx],
            indexed=np.bincount(codes, entries["spot"] & 1) > 0,
        )

    def get_min_line_ids(
        entries: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bounds = arrays.run_bounds(entries["key"])
        return (
            entries["key"][bounds[:-1]],
            np.minimum.reduceat(entries["number"], bounds[:-1]),
            np.diff(bounds),
        )

    buffered, group_id_by_key = (), {}
    for entries, next_entries in pairwise(chain(lots, [None])):
        buffered = np.concatenate([buffered, entries]) if len(buffered) else entries
        # Most keys have a single entry, and after the last chunk no more can arrive.
        buffered = _sort_and_prune_entries(
            buffered, keep_lone=next_entries is not None or bool(group_id_by_key)
        )
        bounds, histograms = (
            arrays.run_bounds(buffered["key"]),
            buffered["letters"].copy(),
        )
        keys = buffered["key"][bounds[:-1]]
        sizes = np.diff(bounds)
        segments = np.diff(arrays.sizes_to_bounds(buffered["spot"] & 1)[bounds])
        similar = _passes_histogram_filter(
            histograms,
            np.roll(histograms, 1),
            tolerance.edits(buffered["length"].astype(np.int64)),
        )
        is_hot = (segments > _SEGMENTS_PER_KEY) & (
            np.diff(arrays.sizes_to_bounds(similar)[bounds]) > _ALIKE_SHARE * sizes
        )
        is_hot |= sizes * np.maximum(segments, 1) > most_pairs
        if (
            flush_mask := np.repeat(is_hot | np.isin(keys, [*group_id_by_key]), sizes)
        ).any():
            hot_entries = buffered.compress(flush_mask)
            buffered = buffered.compress(~flush_mask)
            keys, min_ids, sizes = get_min_line_ids(hot_entries)
            # A key keeps the group ID assigned in the chunk where it first became hot.
            yield make_hot_key_batch(
                hot_entries,
                np.repeat(
                    [*map(group_id_by_key.setdefault, keys.tolist(), min_ids.tolist())],
                    sizes,
                ),
            )

    bounds = (
        arrays.run_bounds(buffered["key"]) if len(buffered) else np.zeros(1, np.int64)
    )
    pair_counts = np.diff(bounds) * np.diff(
        arrays.sizes_to_bounds(buffered["spot"] & 1)[bounds]
    )
    for first, last in pairwise(
        arrays.run_bounds(
            arrays.sizes_to_bounds(pair_counts)[:-1] // _CANDIDATES_PER_BATCH
        )
    ):
        entries, key_bounds = (
            buffered[bounds[first] : bounds[last]],
            bounds[first : last + 1] - bounds[first],
        )
        line_ids, length, packed_pos = (
            entries[field].astype(np.int64) for field in ("number", "length", "spot")
        )
        key_idx, sizes, start, segments = (
            arrays.group_indices(key_bounds),
            np.diff(key_bounds),
            packed_pos >> 1,
            np.flatnonzero(packed_pos & 1 > 0),
        )
        # Range join: pair each segment with same-key entries, from its own line length up to the longest possible match.
        sort_keys, edits = arrays.pack_pairs(key_idx, length), tolerance.edits(length)
        order = np.argsort(sort_keys)
        low, high = (
            np.searchsorted(sort_keys[order], sort_keys[segments] + delta)
            for delta in (0, edits[segments] + 1)
        )
        segment_idx, offset = arrays.enumerate_groups(high - low)
        left = segments[segment_idx]
        right = order[low[segment_idx] + offset]
        length_diff = length[right] - length[left]
        shift = start[right] - start[left]
        in_range = np.flatnonzero(
            (np.abs(shift) + np.abs(length_diff - shift) <= edits[left])
            & (left != right)
        )
        left = left[in_range]
        right = right[in_range]
        length_diff = length_diff[in_range]
        histograms = entries["letters"].copy()
        similar = _passes_histogram_filter(
            histograms[left], histograms[right], edits[left]
        ) & ((length_diff > 0) | (line_ids[left] < line_ids[right]))
        left = left.compress(similar)
        right = right.compress(similar)
        # Among many entries, a few pairs are similar by chance. Emitted as pairs, most then fail the minimum segment count.
        is_hot = (
            np.bincount(key_idx[left], minlength=len(sizes))
            > np.maximum(_ALIKE_SHARE * sizes, _PAIRS_PER_KEY)
        )[key_idx]
        if len(
            paired := entries.compress(
                is_hot
                & (np.bincount(np.append(left, right), minlength=len(key_idx)) > 0)
            )
        ):
            yield make_hot_key_batch(paired, np.repeat(*get_min_line_ids(paired)[1:]))
        left, right = left[~is_hot[left]], right[~is_hot[left]]
        yield make_batch(
            line_ids[left],
            other=line_ids[right],
            needed=_min_matching_segments(length[left], tolerance),
        )


def _plan_passes(
    lines: DataFrame, line_count: int, tolerance: EditThreshold
) -> list[tuple[_Bands, float]]:
    """Balance the non-empty bands across passes, returning each pass's bands and estimated segment count."""
    agg_exprs = named(segments=f"sum(length / {tolerance.chars_per_edit}D + 2)")
    lines = coalesce_scan(lines.select("length"), line_count / LINES_PER_TASK)
    by_edits = (
        lines.groupBy(*named(edits=tolerance.edits_sql("length")))
        .agg(*agg_exprs)
        .where("edits > 0")
        .toArrow()
    )
    segments = np.bincount(
        np.searchsorted(_BANDS, by_edits["edits"], "right"), by_edits["segments"]
    )
    min_passes = min(round(math.log(line_count / _WAVE_LINES + 1, 3)) + 1, _WAVES)
    num_passes = max(min_passes, math.ceil(segments.sum() / MAX_FILTER_KEYS))
    all_bands = [*pairwise((1, *_BANDS))]
    passes = [[] for _ in range(num_passes)]
    loads = np.zeros(num_passes)
    for band in np.argsort(-segments)[: np.count_nonzero(segments)]:
        passes[least_loaded := loads.argmin()].append(all_bands[band])
        loads[least_loaded] += segments[band]
    return [(bands, load) for bands, load in zip(passes, loads.tolist()) if bands]


def _band_length_predicate(
    band: int, next_band: int, tolerance: EditThreshold, probing: bool
) -> str:
    """Build a ``length`` predicate for lines in a band, or ``probing`` it, that can be pushed down to skip pages."""
    chars = tolerance.chars_per_edit
    if tolerance.max_edits and tolerance.max_edits < next_band:
        return f"length >= {band * chars}"
    max_length = (
        next_band * chars * chars // (chars - 1) if probing else next_band * chars - 1
    )
    return f"length >= {band * chars} AND length <= {max_length}"


def _find_candidates(
    lines: DataFrame,
    bands: _Bands,
    segments: float,
    tolerance: EditThreshold,
    tile_lines: int,
) -> DataFrame:
    """Join probes to the segments of the given bands and materialize the candidates. No text is shuffled.

    Each row records that a segment of line ``number`` occurs in line ``other`` at a feasible position, and how
    many such segments are ``needed``. A hot key produces no pairs. Its lines are emitted with ``needed = 0`` and
    their minimum ``number`` as ``key``, which merges most keys of near-duplicates without losing any pair.
    """

    def scan(probing: bool) -> DataFrame:
        band_lines = lines.where(
            " OR ".join(
                _band_length_predicate(*band, tolerance, probing) for band in bands
            )
        )
        return coalesce_scan(
            band_lines.select("line", "number", "length"), segments / _SEGMENTS_PER_TASK
        )

    def deduplicate_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        deduplicated = (
            batch.filter(~pd.Series(batch["number"].to_numpy()).duplicated().to_numpy())
            for batch in batches
        )
        return batch_chunks(deduplicated, "line")

    def generate_segment_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        return (
            _generate_join_keys(chunk, tolerance, bands)[1]
            for chunk in deduplicate_and_chunk(batches)
        )

    def scatter(
        filter_uri: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        key_filter = KeyFilter(filter_uri)
        for chunk in deduplicate_and_chunk(batches):
            line_idx, keys, cell, start, indexed, histograms = _generate_join_keys(
                chunk, tolerance, bands, key_filter
            )
            if len(keys := arrays.mix64(keys)):
                fields = {
                    name: chunk[name].to_numpy().take(line_idx)
                    for name in ("number", "length")
                }
                bucket_hashes = arrays.hash_pair(
                    cell.view(np.uint64),
                    arrays.hash_to_range(keys, buckets_per_cell).view(np.uint64),
                )
                yield make_records(
                    entry_dtype,
                    key=keys,
                    spot=2 * start + indexed,
                    letters=histograms,
                    **fields,
                ), bucket_hashes

    entry_dtype = _entry_dtype(bands, tolerance)
    buckets_per_cell = max(
        _BUCKETS_PER_CELL, math.ceil(segments / _BUCKET_ENTRIES / _FEWEST_CELLS)
    )
    gather = partial(_match_bucket, tolerance, max(tile_lines**2 // 8, 1))
    shuffle_options = {
        "dtype": entry_dtype,
        "expected": segments,
        "per_bucket": _BUCKET_ENTRIES,
    }
    with shared_filter(scan(probing=False), generate_segment_keys, segments) as uri:
        candidates = shuffle_records(
            scan(probing=True),
            partial(scatter, uri),
            gather,
            _CANDIDATE_SCHEMA,
            **shuffle_options,
        )
        return materialize(candidates, "line-meetings")


def _get_candidate_lines(lines: DataFrame, met: DataFrame) -> DataFrame:
    """Return each distinct candidate line with its earliest ``place``. Almost no other lines are shuffled."""

    def select_and_deduplicate(df: DataFrame, line_ids: DataFrame) -> DataFrame:
        selected = df.join(line_ids, "number", "left_semi")
        return materialize(
            selected.groupBy("number", "line").agg(*named(place="min(place)")),
            "suspect-lines",
        )

    def to_filter_keys(line_ids: pa.Array) -> np.ndarray:
        return line_ids.to_numpy().view(np.uint64)

    candidate_ids = met.selectExpr(
        "explode(IF(needed = 0, array(number), array(number, other))) AS number"
    ).distinct()
    if (count := 2 * met.count()) > BROADCAST_ROWS:
        candidate_ids, count = materialize_with_count(candidate_ids, "suspect-lines")
    if count <= BROADCAST_ROWS:
        return select_and_deduplicate(lines, F.broadcast(candidate_ids))
    with shared_filter(
        candidate_ids,
        lambda batches: (to_filter_keys(batch["number"]) for batch in batches),
        count,
    ) as uri:

        def might_contain(line_ids: pa.Array) -> pa.Array:
            return pa.array(KeyFilter(uri).may_hold(to_filter_keys(line_ids)))

        # Mark the UDF nondeterministic so the optimizer does not copy the predicate to the other side of the join.
        return select_and_deduplicate(
            lines.where(
                F.arrow_udf(might_contain, "boolean").asNondeterministic()("number")
            ),
            candidate_ids,
        )


def _pair_tiles(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Build one tile per candidate pair, in which the later line is compared against the earlier one."""
    member_expr = "struct(place, line, true AS indexed, true AS seeks, true AS sought)"
    joined = pairs.join(lines.selectExpr("number", f"{member_expr} AS one"), "number")
    joined = joined.repartition(task_count(lines.sparkSession), "other")
    joined = joined.join(
        lines.selectExpr("number AS other", f"{member_expr} AS two"), "other"
    )
    return joined.selectExpr("sort_array(array(one, two)) AS members")


def _crowd_entries(
    members: DataFrame,
    lines: DataFrame,
    tolerance: EditThreshold,
    crowd: int,
    count: int,
) -> DataFrame:
    """Build entries for the ``count`` members of hot keys; see ``split_crowds``.

    Near-duplicates still share several keys, because none of them contains all of the group's segments.
    They do agree on their minimum key, so keys whose lines have the same range of minimum keys are merged
    and near-duplicates are compared about once. Keys of unrelated common phrases stay separate.
    """
    with_min_key = members.withColumns(
        exprs_to_columns(home="min(key) OVER (PARTITION BY number)")
    )
    agg_exprs = named(merged="xxhash64(min(home), max(home))", n_rows="count(*)")
    rekeyed = join_key_stats(
        members, with_min_key.groupBy("key").agg(*agg_exprs), "key", count
    )
    merged = (
        rekeyed.repartition("number")
        .groupBy("merged", "number")
        .agg(*named(indexed="any(indexed)"))
    )
    line_stats = lines.select(
        "number",
        *named(bytes="octet_length(line)", edits=tolerance.edits_sql("length(line)")),
    )
    entries, count = materialize_with_count(
        merged.withColumnRenamed("merged", "key").join(line_stats, "number"),
        "line-keys",
    )
    return split_crowds(entries, lines, crowd, count)


def _verify_candidates(tiles: pa.ListArray, tolerance: EditThreshold) -> pa.RecordBatch:
    """Find the first earlier match in its tile for each member with ``seeks`` set, in vectorized rounds."""
    members = tiles.flatten()
    sizes = tiles.value_lengths().to_numpy()
    indexed, is_query, is_target = (
        members.field(name).to_numpy(False) for name in ("indexed", "seeks", "sought")
    )
    encoded = members.field("line").dictionary_encode()
    line_idx = encoded.indices.to_numpy()
    texts = encoded.dictionary.to_pylist()
    prefilter = LowerBoundFilter(encoded.dictionary)
    edits = tolerance.edits(prefilter.lengths)

    # Each member's unchecked candidates are candidates[cursor:stop].
    candidates = np.flatnonzero(is_target)
    stop = arrays.sizes_to_bounds(is_target)
    cursor = np.repeat(stop[arrays.sizes_to_bounds(sizes)[:-1]], sizes)
    match_idx, distances = np.full((2, len(members)), -1)
    # A near-duplicate usually matches an early candidate, so start with one candidate and double each round.
    active, stride = np.flatnonzero(is_query), 1
    while len(
        active := active[(cursor[active] < stop[active]) & (match_idx[active] < 0)]
    ):
        stride = min(stride, _PAIRS_PER_BATCH // len(active) + 1)
        num_checks = np.minimum(stop[active] - cursor[active], stride)
        stride = 2 * stride
        active_idx, offset = arrays.enumerate_groups(num_checks)
        later = active[active_idx]
        earlier = candidates[cursor[later] + offset]
        cursor[active] += num_checks
        eligible = (indexed[later] | indexed[earlier]) & (
            line_idx[later] != line_idx[earlier]
        )
        later = later[eligible]
        earlier = earlier[eligible]
        limits = np.minimum(edits[line_idx[later]], edits[line_idx[earlier]])
        passed = prefilter.passing(line_idx[later], line_idx[earlier], limits)
        later = later[passed]
        earlier = earlier[passed]
        limits = limits[passed]
        lower_bounds = prefilter.byte_distances(
            line_idx[later], line_idx[earlier], limits
        )
        exact_mask = (
            prefilter.one_byte[line_idx[later]] & prefilter.one_byte[line_idx[earlier]]
        )
        remaining_pairs = np.column_stack(
            [later, earlier, limits, lower_bounds, exact_mask]
        )[lower_bounds <= limits]
        for query, target, limit, distance, is_exact in remaining_pairs.tolist():
            if match_idx[query] < 0:
                if (
                    is_exact
                    or (
                        distance := bounded_distance(
                            texts[line_idx[query]], texts[line_idx[target]], limit
                        )
                    )
                    <= limit
                ):
                    match_idx[query], distances[query] = target, distance
    matched = np.flatnonzero(match_idx >= 0)
    positions = members.field("place")
    columns = [
        members.field("line").take(matched),
        positions.take(match_idx[matched]),
        distances[matched],
    ]
    return pa.record_batch(columns, ["line", "neighbour", "distance"])


def materialize_lines(lines: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the rows, adding the hash ID (``number``) and ``length`` of each ``line`` for the join."""
    hashed = lines.withColumns(
        exprs_to_columns(number="xxhash64(line)", length="length(line)")
    )
    return materialize_with_count(hashed, "hashed-lines", sorted_by="length")


def find_earliest_matches(
    lines: DataFrame,
    line_count: int,
    tolerance: EditThreshold = EditThreshold(),
    tile_lines: int = TILE_LINES,
    stored: bool = False,
) -> DataFrame:
    """Find the earliest match for each distinct ``line`` that matches a different line at an earlier ``place``.

    ``lines`` must have a valid UTF-8 ``line`` and a ``place`` of any sortable type; duplicate lines use
    their earliest place. Returns ``line``, the place of its match as ``neighbour`` and their edit ``distance``
    in characters. ``line_count`` (the approximate row count) and ``tile_lines`` only affect performance.
    Text is shuffled only for lines that share enough segments, and each yields at most one match per tile.
    Lines from the same template that differ by just over the edit threshold cannot be partitioned further.
    Each stops at its first match; a line with no match is checked against all earlier ones by the prefilter.
    The input is scanned several times, so it goes through ``materialize_lines``; set ``stored`` if it already has.
    """
    hashed = lines if stored else materialize_lines(lines.select("line", "place"))[0]
    pass_results = [
        _find_candidates(hashed, *plan, tolerance, tile_lines)
        for plan in _plan_passes(hashed, line_count, tolerance)
    ]
    segment_matches = reduce(
        DataFrame.union,
        pass_results or [lines.sparkSession.createDataFrame([], _CANDIDATE_SCHEMA)],
    )
    agg_exprs = named(indexed="any(indexed)", count="count(*)")
    match_counts = segment_matches.groupBy("number", "other", "needed", "key").agg(
        *agg_exprs
    )
    candidates, hot_row_count = materialize_with_count(
        match_counts.where("count >= needed"), "line-meetings", "needed = 0"
    )
    drop_materialized(*pass_results)
    candidate_lines = _get_candidate_lines(hashed, candidates)
    if not stored:
        drop_materialized(hashed)
    schema = f"line string, neighbour {lines.schema['place'].dataType.simpleString()}, distance bigint"

    def verify(tiles: DataFrame) -> DataFrame:
        return tiles.mapInArrow(
            lambda batches: (
                _verify_candidates(batch["members"], tolerance) for batch in batches
            ),
            schema,
        )

    match_dfs = [
        verify(
            _pair_tiles(
                candidates.where("needed > 0").select("number", "other"),
                candidate_lines,
            )
        )
    ]
    if hot_row_count:
        entries = _crowd_entries(
            candidates.where("needed = 0"),
            candidate_lines,
            tolerance,
            crowd=tile_lines // 8,
            count=hot_row_count,
        )
        match_dfs += search_tiles(entries, candidate_lines, tile_lines, verify)
    matches = reduce(DataFrame.union, match_dfs)
    return (
        matches.groupBy("line")
        .agg(*named(link="min(struct(neighbour, distance))"))
        .select("line", "link.*")
    )
