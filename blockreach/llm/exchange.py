"""Shuffle for small fixed-size records, typically about one per word.

The overhead of one Spark row per record would exceed the cost of processing it. Instead, the records that
a text chunk sends to a bucket are packed into a single binary value, and Spark groups those by bucket.
"""

import gc
import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blockreach.llm import arrays
from blockreach.sizing import task_count

Scatter = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]]
Gather = Callable[[Iterator[np.ndarray]], Iterator[pa.RecordBatch]]

# Using several buckets per task keeps hash partitioning balanced.
_BUCKETS_PER_TASK = 4


@cache
def _freeze_worker_gc() -> None:
    """Exclude the Python worker's existing objects from garbage collection, once per worker. Call from a task.

    Workers run a collection after every task, and traversing the loaded modules takes longer than a small task.
    """
    gc.collect()
    gc.freeze()


def bucket_count(spark: SparkSession, num_records: float, per_bucket: int) -> int:
    """Return the number of buckets needed to stay within ``per_bucket`` records each and keep all tasks busy."""
    return max(
        math.ceil(num_records / per_bucket), _BUCKETS_PER_TASK * task_count(spark)
    )


def make_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from the given fields. The first field must be an array."""
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def shuffle_records(
    rows: DataFrame,
    scatter: Scatter,
    gather: Gather,
    schema: str,
    *,
    dtype: np.dtype,
    expected: float,
    per_bucket: int
) -> DataFrame:
    """Hash-partition records into buckets of about ``per_bucket`` records, given the ``expected`` total.

    ``scatter`` maps a partition to records and their hashes. ``gather`` receives one bucket's records
    and returns rows matching ``schema``. The records arrive as a single chunk unless the bucket overflows.
    """
    num_buckets = bucket_count(rows.sparkSession, expected, per_bucket)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_worker_gc()
        for records, hashes in scatter(batches):
            # In NumPy, division by a constant is several times faster than modulo.
            bucket_ids = (hashes - hashes // num_buckets * num_buckets).astype(
                np.min_scalar_type(num_buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            bounds = arrays.run_bounds(bucket_ids[order])
            packed = arrays.packed(records.take(order), bounds)
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[bounds[:-1]]].astype(np.int64),
                    "records": packed,
                }
            )

    def iter_record_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        buffer = bytearray()
        for packed in (
            packed for batch in batches for packed in batch["records"].to_numpy(False)
        ):
            if len(buffer) > 2 * per_bucket * dtype.itemsize:
                yield np.frombuffer(buffer, dtype)
                buffer = bytearray()
            buffer += packed
        yield np.frombuffer(buffer, dtype)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_worker_gc()
        yield from gather(iter_record_chunks(batches))

    return (
        rows.mapInArrow(pack, "bucket bigint, records binary")
        .groupBy("bucket")
        .applyInArrow(unpack, schema)
    )
