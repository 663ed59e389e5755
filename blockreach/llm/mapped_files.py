"""Read-only arrays shared between tasks through a memory-mapped file.

Unlike a broadcast variable, which each Python worker would unpickle separately, a file is mapped
once per machine and stays off-heap.
"""

import posixpath
from collections.abc import Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from blockreach.filesystem import (
    is_mounted,
    resolve_filesystem,
    open_output,
    publish_bytes,
    publishing,
    read_bytes,
)
from blockreach.scratch import drop_materialized, materialize
from blockreach.sinks.files import (
    assemble_files,
    add_file_uris,
    range_partition_by_file,
)

PART_SCHEMA = "position bigint, uri string"


def share_file(chunks: DataFrame, shared_dir: str) -> str:
    """Concatenate the chunks' ``data`` in ``position`` order into a file in ``shared_dir``, and return its URI.

    A file on a mounted filesystem is mapped in place. On any other store, it is copied to each executor.
    """
    spark = chunks.sparkSession
    file_name = uuid4().hex

    def encode(batch: pa.RecordBatch) -> tuple[bytes, None]:
        return b"".join(batch["data"].to_pylist()), None

    def concatenate_parts(_name: str, uri: str, parts: Sequence[dict]) -> None:
        with open_output(uri) as output:
            for part in parts:
                output.write(read_bytes(part["uri"]))

    chunks = chunks.selectExpr(f"'{file_name}' AS file_path", "position", "data")
    file_df = add_file_uris(
        shared_dir, spark.createDataFrame(pa.table({"file_path": [file_name]}))
    )
    uri = (
        assemble_files(
            range_partition_by_file(chunks),
            file_df,
            encode,
            concatenate_parts,
            file_count=1,
        )
        .first()
        .uri
    )
    if not is_mounted(uri):
        spark.sparkContext.addFile(uri)
    return uri


def write_part(shared_dir: str, position: int, data: bytes) -> pa.RecordBatch:
    """Write a part file to ``shared_dir`` from within a task, and return its ``PART_SCHEMA`` row."""
    publish_bytes(uri := f"{shared_dir}/{position}", data)
    return pa.record_batch({"position": [position], "uri": [uri]})


def share_parts(parts: DataFrame, shared_dir: str) -> str:
    """Like ``share_file``, but for parts already written by ``write_part``. Shuffles their URIs, not their data."""
    uri = f"{shared_dir}/{uuid4().hex}"

    def concatenate_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with publishing(uri) as staging_uri, open_output(staging_uri) as output:
            for part_uri in (
                part_uri for batch in batches for part_uri in batch["uri"].to_pylist()
            ):
                output.write(read_bytes(part_uri))
        yield pa.record_batch({"uri": [uri]})

    sorted_parts = parts.repartition(1).sortWithinPartitions("position")
    drop_materialized(
        materialize(sorted_parts.mapInArrow(concatenate_parts, "uri string"), "written")
    )
    if not is_mounted(uri):
        parts.sparkSession.sparkContext.addFile(uri)
    return uri


def map_file(uri: str) -> np.ndarray:
    """Memory-map a file from ``share_file`` as a read-only uint64 array. Call from within a task."""
    path = (
        resolve_filesystem(uri)[1]
        if is_mounted(uri)
        else SparkFiles.get(posixpath.basename(uri))
    )
    return np.asarray(np.memmap(path, np.uint64, "r"))
