"""Write named files from the executors.

Each file is published atomically under its final name and overwrites any existing file, so tasks
can safely fail or be retried.
"""

from collections.abc import Callable, Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach.filesystem import (
    safe_join,
    make_folder,
    open_output,
    publish_bytes,
    publishing,
    qualify_path,
)
from blockreach.scratch import materialize, temporary_folder
from blockreach.sizing import distribute_work
from blockreach.sources.files import flat_map_rows

# Encodes a batch of one file's rows as a part. Returns its bytes and optional metadata (``note``) for the merger.
PartEncoder = Callable[[pa.RecordBatch], tuple[bytes, str | None]]
# Merges parts into one file, given its path, the output URI, and the ``uri`` and ``note`` of each part in order.
PartMerger = Callable[[str, str, Sequence[dict]], None]

_SORT_COLUMNS = ("file_path", "position")


def write_files(files: DataFrame, content_column: str, folder: str) -> None:
    """Write each row's binary or string ``content_column`` to its ``file_path`` under ``folder``."""
    folder = qualify_path(files.sparkSession, folder)
    make_folder(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, data in zip(*batch.columns):
                publish_bytes(safe_join(folder, file_path.as_py()), data.as_py())
            yield batch.select(["file_path"])

    contents_df = files.select("file_path", F.col(content_column).cast("binary"))
    contents_df.mapInArrow(write_partition, "file_path string").write.format(
        "noop"
    ).mode("append").save()


def _write_parts(
    rows: DataFrame, encode_part: PartEncoder, parts_folder: str
) -> DataFrame:
    """Write one part file per ``file_path`` in each Arrow batch and return one row per part."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["file_path"]).run_ends.to_pylist()
            for start, end in zip([0, *run_ends], run_ends):
                data, metadata = encode_part(batch[start:end])
                uri = f"{parts_folder}/{uuid4().hex}"
                with open_output(uri) as part_file:
                    part_file.write(data)
                sort_key = {name: batch[name].slice(start, 1) for name in _SORT_COLUMNS}
                yield pa.record_batch(
                    sort_key
                    | {
                        "uri": [uri],
                        "note": pa.array([metadata], "string"),
                        "rows": [end - start],
                    }
                )

    position_type = rows.schema["position"].dataType.simpleString()
    schema = f"file_path string, position {position_type}, uri string, note string, rows bigint"
    return rows.sortWithinPartitions(*_SORT_COLUMNS).mapInArrow(write_partition, schema)


def range_partition_by_file(rows: DataFrame) -> DataFrame:
    """Range-partition rows by ``file_path`` and ``position``.

    Spark makes an extra pass over the input to sample the range boundaries, so it should be materialized.
    """
    return rows.repartitionByRange(*_SORT_COLUMNS)


def assemble_files(
    rows: DataFrame,
    files: DataFrame,
    encode_part: PartEncoder,
    merge_parts: PartMerger,
    skip_empty: bool = False,
    file_count: int | None = None,
) -> DataFrame:
    """Write one file per ``file_path`` and ``uri`` in ``files`` from the rows with a matching ``file_path``.

    Single-file formats cannot be written by multiple tasks. Rows are therefore encoded without a
    shuffle into part files in the checkpoint folder, and one task per file only has to stream and
    merge its parts. Range-partitioned rows are written in ``position`` order. If given,
    ``file_count`` limits the number of merge tasks.

    Returns the written ``files`` with a ``features`` count, which may be 0 unless ``skip_empty`` is set.
    """

    def publish_file(file: dict) -> Iterator[dict[str, list]]:
        parts = file["parts"] or []
        with publishing(file["uri"]) as staging_uri:
            merge_parts(file["file_path"], staging_uri, parts)
        yield {"features": [sum(part["rows"] for part in parts)]}

    with temporary_folder(rows.sparkSession, "parts") as parts_folder:
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("position", "uri", "note", "rows"))
        )
        parts_df = (
            _write_parts(rows, encode_part, parts_folder)
            .groupBy("file_path")
            .agg(sorted_parts.alias("parts"))
        )
        manifest_df = files.join(
            parts_df, "file_path", "inner" if skip_empty else "left"
        )
        manifest_df = (
            manifest_df.repartition(file_count, "uri")
            if file_count
            else distribute_work(manifest_df, "uri")
        )
        return materialize(
            flat_map_rows(manifest_df, publish_file, "features bigint").drop("parts"),
            "written",
        )


def add_file_uris(folder: str, file_paths: DataFrame) -> DataFrame:
    """Create ``folder`` and add a ``uri`` column that resolves each ``file_path`` against it."""
    folder = qualify_path(file_paths.sparkSession, folder)
    make_folder(folder)
    return file_paths.withColumn("uri", F.concat(F.lit(f"{folder}/"), "file_path"))
