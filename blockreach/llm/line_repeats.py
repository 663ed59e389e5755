"""Find every occurrence of a line after the first, in one shuffle that carries no text."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from blockreach.functions.sql import named
from blockreach.llm import arrays
from blockreach.llm.exchange import shuffle_records, make_records

# A line is identified by two hashes. Positions are ordered lexicographically by their fields.
_LINE_FIELDS = {"number": "<i8", "checksum": "<i8"}
_POSITION_FIELDS = {
    "unnumbered": "?",
    "doc_id": "<i8",
    "digest": "<i8",
    "line_no": "<i4",
}
_OCCURRENCE_DTYPE = np.dtype(
    [*_LINE_FIELDS.items(), *_POSITION_FIELDS.items(), ("repeats", "?")]
)

_BUCKET_OCCURRENCES = 250_000


def _group_start_mask(records: np.ndarray, fields: Iterable[str]) -> np.ndarray:
    """Return a mask of the first record and every record that differs from the previous one in any of ``fields``."""
    is_group_start = np.arange(len(records)) == 0
    for name in fields:
        is_group_start[1:] |= records[name][1:] != records[name][:-1]
    return is_group_start


def _split_first_and_duplicates(
    occurrences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Split occurrences into the first of each line and the duplicates (at a later position or already flagged)."""
    is_flagged = occurrences["repeats"]
    shares_hash = (
        pd.Series(occurrences["number"].copy()).duplicated(keep=False).to_numpy()
        & ~is_flagged
    )
    candidates = occurrences.compress(shares_hash)
    candidates = candidates.take(
        np.lexsort(
            [
                candidates[name].copy()
                for name in reversed(_LINE_FIELDS | _POSITION_FIELDS)
            ]
        )
    )
    is_first = _group_start_mask(candidates, _LINE_FIELDS)
    candidates["repeats"] = _group_start_mask(candidates, _POSITION_FIELDS) & ~is_first
    return (
        np.concatenate(
            [
                occurrences.compress(~shares_hash & ~is_flagged),
                candidates.compress(is_first),
            ]
        ),
        np.concatenate(
            [
                occurrences.compress(is_flagged),
                candidates.compress(candidates["repeats"]),
            ]
        ),
    )


def _partition_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Flag duplicates within each batch and partition them by position, so frequent lines do not skew a bucket."""
    for batch in batches:
        fields = {
            name: batch[name].to_numpy(False)
            for name in _LINE_FIELDS | _POSITION_FIELDS
        }
        first_occurrences, duplicates = _split_first_and_duplicates(
            make_records(_OCCURRENCE_DTYPE, **fields, repeats=False)
        )
        position_hashes = arrays.mix64(
            (duplicates["doc_id"] + duplicates["digest"] + duplicates["line_no"]).view(
                np.uint64
            )
        )
        yield np.concatenate([first_occurrences, duplicates]), np.concatenate(
            [first_occurrences["number"].astype(np.uint64), position_hashes]
        )


def _gather(lots: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    first_occurrences = np.empty(0, _OCCURRENCE_DTYPE)
    for records in lots:
        first_occurrences, duplicates = _split_first_and_duplicates(
            np.concatenate([first_occurrences, records])
        )
        yield pa.record_batch(
            {name: duplicates[name].copy() for name in _POSITION_FIELDS}
        )


def find_duplicate_occurrences(occurrences: DataFrame, line_count: int) -> DataFrame:
    """For each ``doc_key``, return as ``removed`` the numbers of its lines that also occur at an earlier position.

    An occurrence has its line's hashes, ``number`` and ``checksum``, and a ``place`` struct of ``unnumbered``,
    ``doc_key`` and ``line_no``. Occurrences at the same position are kept or removed together.
    ``line_count`` is only used to size the shuffle.
    """
    flattened = occurrences.selectExpr(
        *_LINE_FIELDS,
        "place.unnumbered",
        "nvl(place.doc_key.doc_id, 0) AS doc_id",
        "place.doc_key.digest",
        "place.line_no",
    )
    schema = "unnumbered boolean, doc_id bigint, digest bigint, line_no int"
    shuffle_options = {
        "dtype": _OCCURRENCE_DTYPE,
        "expected": line_count,
        "per_bucket": _BUCKET_OCCURRENCES,
    }
    duplicates = shuffle_records(
        flattened, _partition_occurrences, _gather, schema, **shuffle_options
    )
    # Top-level columns sort much faster than a struct of the same fields.
    doc_columns = ("digest", "doc_id", "unnumbered")
    grouped = (
        duplicates.repartition(*doc_columns)
        .groupBy(*doc_columns)
        .agg(*named(removed="sort_array(collect_set(line_no))"))
    )
    return grouped.selectExpr(
        "struct(IF(unnumbered, NULL, doc_id) AS doc_id, digest) AS doc_key", "removed"
    )
