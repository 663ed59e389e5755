"""Exact substring deduplication: finding and removing passages that repeat across documents.

The suffixes of the corpus are partitioned by anchor (``segments``), and every bucket builds its
own enhanced suffix array and scans it for maximal repeats (``interval_tree``). Bytes are
compared exactly; hashes are used only for partitioning.

To avoid skew, hot anchors (those whose segments exceed a bucket's capacity) are split across buckets.
Their segments are compared within each text chunk in an arbitrary bucket, and only the chunk's
earliest occurrence of each window is also shuffled to a bucket keyed by a hash of the full window.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach.functions.sql import named
from blockreach.llm import arrays
from blockreach.llm.exchange import shuffle_records
from blockreach.llm.frames import (
    DOC_KEY,
    unpack_documents,
    total_bytes,
    join_doc_results,
)
from blockreach.llm.interval_tree import Repeats, find_maximal_repeats
from blockreach.llm.segments import (
    Segmenter,
    earliest_occurrences,
    group_identical_segments,
    hash_substrings,
)
from blockreach.llm.words import batch_chunks, text_bytes
from blockreach.scratch import materialize

MIN_LENGTH = 50
WAVES = 3
BUCKET_SEGMENTS = 100_000

_CHUNK_BYTES = 1 << 20
_MAX_HOT_ANCHORS = 500_000

# Expected sample count of an anchor that fills a bucket. Sets the sampling rate for hot anchor detection.
_HOT_ANCHOR_SAMPLE_HITS = 64

_ReportFn = Callable[[np.ndarray, Iterator[Repeats]], Iterator[pa.RecordBatch]]


def _split_into_chunks(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into binary chunks that overlap so that every window is contained in exactly one chunk."""
    return (
        docs.where(f"doc_id IS NOT NULL AND octet_length(text) >= {window}")
        .selectExpr(f"{DOC_KEY} AS doc_key", "CAST(text AS binary) AS bytes")
        .selectExpr(
            "*",
            f"explode(sequence(0, length(bytes) - {window}, {_CHUNK_BYTES})) AS start",
        )
        .selectExpr(
            "doc_key.*",
            "start",
            f"substring(bytes, start + 1, {_CHUNK_BYTES + window - 1}) AS piece",
        )
    )


def _find_hot_anchors(
    chunks: DataFrame, segmenter: Segmenter, capacity: int
) -> np.ndarray:
    """Return hashes of anchors that would fill a bucket. Sampling suffices, as they only affect load balancing."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batch_chunks(batches, "piece"):
            yield pa.record_batch({"anchor": segmenter.cut(chunk)[1].view(np.int64)})

    fraction = min(_HOT_ANCHOR_SAMPLE_HITS / capacity, 1.0)
    counts = (
        chunks.sample(fraction, seed=0)
        .mapInArrow(extract_anchors, "anchor bigint")
        .groupBy("anchor")
        .count()
    )
    hot_anchors = (
        counts.where(F.col("count") >= capacity * fraction)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_ANCHORS)
    )
    return np.sort(hot_anchors.toArrow()["anchor"].to_numpy().view(np.uint64))


def _is_duplicated(anchors: np.ndarray) -> np.ndarray:
    return pd.Series(anchors).duplicated(keep=False).to_numpy()


def _scan(
    segments: np.ndarray, window: int, report: _ReportFn
) -> Iterator[pa.RecordBatch]:
    """Report the repeats in one bucket. Segments are deduplicated for the suffix array and expanded afterwards."""
    segments, bounds = group_identical_segments(
        segments.compress(_is_duplicated(segments["anchor"]))
    )
    copy_counts = np.diff(bounds)
    pairs = arrays.pack_pairs(segments["anchor"], arrays.group_indices(bounds))
    anchors, distinct_idx = arrays.unpack_pairs(arrays.sorted_distinct(pairs))
    shares_anchor = np.zeros(len(copy_counts), bool)
    shares_anchor[distinct_idx[_is_duplicated(anchors)]] = True

    def expand_duplicates(repeats: Repeats) -> Repeats:
        member_idx, copy_idx = arrays.enumerate_groups(copy_counts[repeats.segment])
        segment_idx = bounds[repeats.segment][member_idx] + copy_idx
        return Repeats(
            repeats.length,
            repeats.group[member_idx],
            segment_idx,
            repeats.offset[member_idx],
        )

    maximal_repeats = find_maximal_repeats(
        segments["content"][bounds[:-1]], copy_counts > 1, shares_anchor, window
    )
    return report(segments, map(expand_duplicates, maximal_repeats))


def _find_repeats(
    docs: DataFrame,
    window: int,
    waves: int,
    capacity: int,
    report: _ReportFn,
    schema: str,
) -> DataFrame:
    """Run ``report`` on the repeats in every bucket, materializing each wave of anchors before starting the next."""
    segmenter = Segmenter(window)
    chunks = _split_into_chunks(docs, window)
    expected_segments = 2 * total_bytes(chunks, "piece") / (segmenter.max_windows + 1)
    hot_anchors = _find_hot_anchors(chunks, segmenter, capacity)

    def emit_segments(
        wave: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in batch_chunks(batches, "piece"):
            segments, hashes = segmenter.cut(chunk, wave, waves)
            is_hot, _ = arrays.find_sorted(hot_anchors, hashes)
            if is_hot.any():
                yield segmenter.single_windows(
                    earliest_occurrences(segments.compress(is_hot))
                )
                # Salt hot anchors. Any key works if it is constant within a chunk and differs between chunks.
                source_keys = (
                    segments["doc_id"] + segments["digest"] + segments["start"]
                ).view(np.uint64)
                hashes[is_hot] = arrays.mix64(source_keys).sum()
            yield segments, hashes

    def scan_bucket(batches: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty(0, segmenter.dtype)
        for segments in batches:
            buffer = (
                np.concatenate([earliest_occurrences(buffer), segments])
                if len(buffer)
                else segments
            )
            yield from _scan(buffer, window, report)

    def run_wave(wave: int) -> DataFrame:
        options = {
            "dtype": segmenter.dtype,
            "expected": expected_segments / waves,
            "per_bucket": capacity,
        }
        return materialize(
            shuffle_records(
                chunks, partial(emit_segments, wave), scan_bucket, schema, **options
            ),
            "repeats",
        )

    return reduce(DataFrame.union, map(run_wave, range(waves)))


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    waves: int = WAVES,
    bucket_segments: int = BUCKET_SEGMENTS,
) -> DataFrame:
    """Return the occurrences of every maximal repeat of at least ``min_length`` bytes shared across documents.

    Each row has the ``repeat_id`` (a hash of the repeated bytes), the repeat's ``length``, the
    ``doc_id`` and the byte offset ``start``. Repeats are maximal within segments, so a long passage
    appears as a chain of overlapping groups. Repeats whose anchor exceeds ``bucket_segments``
    may be reported as individual windows. Documents with a null id are ignored.
    """

    def emit_occurrences(
        segments: np.ndarray, found: Iterator[Repeats]
    ) -> Iterator[pa.RecordBatch]:
        for length, group, segment_idx, offset in found:
            ids = segments["doc_id"][segment_idx]
            group_starts = arrays.run_bounds(group)[:-1]
            hashes = hash_substrings(
                segments.take(segment_idx[group_starts]), offset[group_starts], length
            ).view(np.int64)
            columns = [
                hashes[group],
                np.full(len(ids), length),
                ids,
                segments["start"][segment_idx] + offset,
            ]
            is_cross_doc = np.minimum.reduceat(ids, group_starts) < np.maximum.reduceat(
                ids, group_starts
            )
            yield pa.record_batch(
                columns, ["repeat_id", "length", "doc_id", "start"]
            ).filter(is_cross_doc[group])

    schema = "repeat_id bigint, length bigint, doc_id bigint, start bigint"
    return _find_repeats(
        docs, min_length, waves, bucket_segments, emit_occurrences, schema
    ).distinct()


def _merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group. The input must be sorted by group and start."""
    max_ends = np.maximum.accumulate(arrays.pack_pairs(groups, ends))
    is_boundary = np.ones(len(groups) + 1, bool)
    is_boundary[1:-1] = arrays.pack_pairs(groups, starts)[1:] > max_ends[:-1]
    bounds = np.flatnonzero(is_boundary)
    groups, ends = arrays.unpack_pairs(max_ends[bounds[1:] - 1])
    return groups, starts[bounds[:-1]], ends


def _duplicate_spans(
    max_windows: int, segments: np.ndarray, found: Iterator[Repeats]
) -> Iterator[pa.RecordBatch]:
    """Yield packed (start, end) spans for all occurrences outside the earliest document of their repeat group."""
    max_lengths = np.zeros((len(segments), max_windows), np.int16)
    doc_ids = segments["doc_id"].copy()
    for length, group, segment_idx, offset in found:
        ids = doc_ids[segment_idx]
        is_duplicate = (
            ids > np.minimum.reduceat(ids, arrays.run_bounds(group)[:-1])[group]
        )
        max_lengths[segment_idx[is_duplicate], offset[is_duplicate]] = length
    segment_idx, offset = np.nonzero(max_lengths)
    segment_idx, start, end = _merge_spans(
        segment_idx, offset, offset + max_lengths[segment_idx, offset]
    )
    segment_start = segments["start"][segment_idx]
    spans = arrays.pack_pairs(segment_start + start, segment_start + end)
    yield pa.record_batch(
        {
            "doc_id": doc_ids[segment_idx],
            "digest": segments["digest"][segment_idx],
            "span": spans,
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    starts, ends = arrays.unpack_pairs(spans.flatten().to_numpy())
    text_idx, starts, ends = _merge_spans(
        spans.value_parent_indices().to_numpy(), starts, ends
    )
    contents = text_bytes(texts)
    bounds = arrays.run_bounds(text_idx).tolist()
    for low, high in zip(bounds, bounds[1:]):
        original, gaps = contents[text_idx[low]], zip(
            [0, *ends[low:high]], [*starts[low:high], None]
        )
        contents[text_idx[low]] = b"".join(original[start:end] for start, end in gaps)
    removed_spans = arrays.lists(
        arrays.make_struct_array(start=starts, end=ends), text_idx, len(texts)
    )
    return arrays.make_struct_array(
        kept=pa.array(contents, pa.binary()), removed=removed_spans
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    waves: int = WAVES,
    bucket_segments: int = BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that also occurs in a document with a smaller id.

    Adds ``kept``, the remaining UTF-8 bytes, and ``removed``, the merged removed spans as byte offsets
    with exclusive ends. A removal may split a multi-byte character; use ``make_valid_utf8`` to repair
    it. Repeats are detected on the original input. Rows with the same id are not deduplicated against
    each other, and rows with a null id are excluded from matching and left unchanged.

    Segments are several times the size of the text, so they are shuffled in ``waves`` passes, with only
    one on disk at a time. Neither ``waves`` nor ``bucket_segments`` affects the result.
    """
    report = partial(_duplicate_spans, Segmenter(min_length).max_windows)
    spans = _find_repeats(
        docs,
        min_length,
        waves,
        bucket_segments,
        report,
        "doc_id bigint, digest bigint, span bigint",
    )
    spans = spans.groupBy(*named(doc_key="struct(doc_id, digest)")).agg(
        *named(spans="sort_array(collect_list(span))")
    )
    result = F.arrow_udf(
        _remove_spans, "kept binary, removed array<struct<start: int, end: int>>"
    )("document.text", "spans")
    return unpack_documents(
        join_doc_results(docs, spans), kept=result["kept"], removed=result["removed"]
    )
