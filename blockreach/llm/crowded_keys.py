"""Skew handling for edit-distance joins: split hot join keys without losing any matching pair.

An edit affects at most two characters. If the alphabet is partitioned into ``2 * edits + 1`` classes,
matching lines have identical subsequences for at least one class, so a key can be split once per class.
This separates lines that share a template if they differ by about four or more characters per edit.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blockreach.functions.sql import exprs_to_columns, named
from blockreach.llm import arrays
from blockreach.llm.frames import join_key_stats
from blockreach.llm.words import batch_chunks, code_points
from blockreach.scratch import materialize, materialize_with_count, materialize_lookup

# Code points are reduced modulo this size.
_ALPHABET_SIZE = 4096

# Keys that allow more edits are not split: the classes would outnumber the common letters, so all lines would agree on one.
_SPLIT_EDITS = 8


def _rank_chars_by_frequency(lines: DataFrame) -> np.ndarray:
    """Return the alphabet sorted by descending character frequency in ``lines``."""

    def count_chars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batch_chunks(batches, "line"):
            counts = np.bincount(code_points(chunk["line"])[0] % _ALPHABET_SIZE)
            yield pa.record_batch(
                {"point": np.flatnonzero(counts), "uses": counts[counts > 0]}
            )

    counts = (
        lines.select("line")
        .mapInArrow(count_chars, "point bigint, uses bigint")
        .groupBy("point")
        .sum("uses")
        .toArrow()
    )
    return np.argsort(-np.bincount(counts[0], counts[1], _ALPHABET_SIZE), kind="stable")


def _assign_balanced_classes(
    ranked_chars: np.ndarray, num_classes: int, seed: int
) -> np.ndarray:
    """Assign each character a random class, keeping class frequencies roughly balanced."""
    assignments = np.random.default_rng(seed).permuted(
        np.tile(np.arange(num_classes), (_ALPHABET_SIZE // num_classes + 1, 1)), axis=1
    )
    return assignments.ravel()[np.argsort(ranked_chars)]


def _hash_projections(class_of: np.ndarray, lines: pa.Array) -> pa.Array:
    """For each line and class, hash the subsequence of characters in that class."""
    points, bounds = code_points(lines)
    char_classes = class_of[points % _ALPHABET_SIZE]
    hashes = []
    for class_id in range(class_of.max() + 1):
        positions = np.flatnonzero(char_classes == class_id)
        hashes.append(
            arrays.hash_sequences(
                points[positions].astype(np.uint64), np.searchsorted(positions, bounds)
            )
        )
    hashes_by_line = np.column_stack(hashes).ravel().view(np.int64)
    return pa.ListArray.from_arrays(
        np.arange(len(lines) + 1) * len(hashes), hashes_by_line
    )


def _compute_line_projections(
    hot_entries: DataFrame, lines: DataFrame, seed: int
) -> DataFrame:
    """Compute ``projections`` for each distinct line ``number`` and ``edits`` limit in ``hot_entries``."""
    ranked_chars = _rank_chars_by_frequency(lines)

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batch_chunks(batches, "line"):
            for edits in np.unique(chunk["edits"]).tolist():
                rows = chunk.filter(chunk["edits"].to_numpy() == edits)
                projections = _hash_projections(
                    _assign_balanced_classes(ranked_chars, 2 * edits + 1, seed),
                    rows["line"],
                )
                yield rows.select(["number", "edits"]).append_column(
                    "projections", projections
                )

    lines_to_project = (
        hot_entries.select("number", "edits")
        .distinct()
        .join(lines.select("number", "line"), "number")
    )
    return lines_to_project.mapInArrow(
        project_batches, "number bigint, edits bigint, projections array<bigint>"
    )


def split_crowds(
    entries: DataFrame, lines: DataFrame, crowd: int, entry_count: int
) -> DataFrame:
    """Split hot keys and return the entries that share a key, with each key's ``n_rows`` and ``key_bytes``.

    Each of the ``entry_count`` entries has a join ``key``, the ``number``, ``bytes`` and ``edits`` of a row in
    ``lines``, and whether that line is ``indexed`` under the key. Keys with more than ``crowd`` entries are
    split repeatedly, as long as each split halves their candidate pairs.
    """
    key_aggs = named(
        n_rows="count(*)",
        key_bytes="sum(bytes)",
        probed="any(indexed)",
        key_edits="max(edits)",
    )
    finished = []
    is_splittable = f"n_rows > {crowd} AND key_edits <= {_SPLIT_EDITS}"
    for seed in count():
        key_stats = (
            entries.groupBy("key").agg(*key_aggs).filter("n_rows > 1 AND probed")
        )
        shared_entries = join_key_stats(entries, key_stats, "key", entry_count)
        shared_entries, hot_entry_count = materialize_with_count(
            shared_entries, "line-keys", is_splittable
        )
        if not hot_entry_count:
            return reduce(DataFrame.unionByName, finished, shared_entries)
        hot_entries = shared_entries.filter(is_splittable).withColumns(
            exprs_to_columns(edits="key_edits")
        )
        lines = materialize(
            lines.join(hot_entries, "number", "left_semi"), "crowded-lines"
        )
        split_entries = hot_entries.join(
            _compute_line_projections(hot_entries, lines, seed), ["number", "edits"]
        )
        split_entries = split_entries.selectExpr("*", "posexplode(projections)")
        split_entries = materialize(
            split_entries.selectExpr(
                *shared_entries.columns, "xxhash64(key, pos, col) AS part"
            ),
            "line-keys",
        )

        subkey_shares = split_entries.groupBy("key", "part").agg(
            *named(share="count(*) / max(n_rows)")
        )
        pair_ratios = subkey_shares.groupBy("key").agg(
            *named(pairs="sum(share * share)")
        )
        keys_to_split = materialize_lookup(
            pair_ratios.filter("pairs < 0.5").select("key"), "split-keys"
        )
        finished.append(shared_entries.join(keys_to_split, "key", "left_anti"))
        entries = split_entries.join(keys_to_split, "key").selectExpr(
            "part AS key", "number", "bytes", "edits", "indexed"
        )
        entry_count = hot_entry_count * (2 * _SPLIT_EDITS + 1)
