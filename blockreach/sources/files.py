"""File listing and reading on the executors.

A *listing* is a DataFrame with each file's ``file_path`` for reports, its full ``uri`` and its
``size_bytes``. Readers take listings, so that jobs can select files with ordinary filters and joins.
"""

import lzma
import posixpath
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blockreach.filesystem import exists, list_folder, resolve_filesystem, qualify_path
from blockreach.scratch import materialize, materialize_with_count

# Exceptions that indicate corrupt content. Filesystem errors are excluded: they fail the task and
# Spark retries it, so an outage is never recorded as a corrupt file.
CORRUPT_FILE_ERRORS = (
    ValueError,
    EOFError,
    NotImplementedError,
    RecursionError,
    struct.error,
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
)

# Takes one row as a dict and yields columnar batches, each mapping column names to lists of values.
Reader = Callable[[dict], Iterable[dict[str, Sequence]]]


def flat_map_rows(work: DataFrame, read: Reader, columns: str) -> DataFrame:
    """Apply ``read`` to each input row and emit one row per result, keeping the input columns.

    Results are streamed in batches, so a task never holds a whole file in memory. Result columns
    missing from a batch are null.
    """
    schema = StructType([*work.schema, *StructType.fromDDL(columns)]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            for results in read(row):
                num_rows = len(next(iter(results.values())))
                arrays = [
                    (
                        pa.array(results[column.name], column.type)
                        if column.name in results
                        else pa.repeat(
                            pa.scalar(row.get(column.name), column.type), num_rows
                        )
                    )
                    for column in arrow_schema
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    return work.mapInArrow(read_partition, schema)


class ScanResult(NamedTuple):
    """The ``rows`` of all valid files, and in ``damaged`` one row per corrupt file with its ``problem``."""

    rows: DataFrame
    damaged: DataFrame


def scan_all_or_nothing(work: DataFrame, read: Reader, columns: str) -> ScanResult:
    """Like ``flat_map_rows``, but drop all rows of a ``uri`` if any part of the file is corrupt.

    The files are read once and materialized, which also lets downstream stages process the rows of
    a single large file in parallel.
    """

    def read_or_report_error(row: dict) -> Iterator[dict[str, Sequence]]:
        try:
            yield from read(row)
        except CORRUPT_FILE_ERRORS as error:
            yield {"problem": [f"{type(error).__name__}: {error}"]}

    results_df = flat_map_rows(work, read_or_report_error, f"{columns}, problem string")
    scanned_df, error_count = materialize_with_count(
        results_df, "scan", "problem IS NOT NULL"
    )
    corrupt_df = (
        scanned_df.where("problem IS NOT NULL")
        .select(*work.columns, "problem")
        .dropDuplicates(["uri"])
    )
    if not error_count:
        return ScanResult(scanned_df.drop("problem"), corrupt_df.where("false"))
    corrupt_df = materialize(corrupt_df, "damaged")
    return ScanResult(
        scanned_df.drop("problem").join(corrupt_df, "uri", "left_anti"), corrupt_df
    )


def _walk(entry: dict) -> Iterator[dict[str, list]]:
    """Recursively list the files under a root, yielding one batch per folder."""
    filesystem, path = resolve_filesystem(entry["root_uri"])
    file_infos, pending_folders = [filesystem.get_file_info(path)], []
    while True:
        pending_folders += [
            info.path for info in file_infos if info.type == fs.FileType.Directory
        ]
        if sizes := {
            info.path.removeprefix(path): info.size
            for info in file_infos
            if info.is_file
        }:
            yield {
                "file_path": [
                    entry["root_path"] + relative_path for relative_path in sizes
                ],
                "uri": [entry["root_uri"] + relative_path for relative_path in sizes],
                "size_bytes": list(sizes.values()),
            }
        if not pending_folders:
            return
        file_infos = filesystem.get_file_info(fs.FileSelector(pending_folders.pop()))


def resolve_roots(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Return the name (``root_path``) and ``root_uri`` of each root. Roots must exist and have unique names."""
    uris = sorted({qualify_path(spark, root) for root in roots})
    names = [posixpath.basename(uri) for uri in uris]
    if len(set(names)) < len(names):
        raise ValueError("Folders that are read together must have different names")
    if missing := [uri for uri in uris if not exists(uri)]:
        raise FileNotFoundError(f"No such folder: {', '.join(missing)}")
    columns = {
        "root_path": pa.array(names, pa.string()),
        "root_uri": pa.array(uris, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def list_files(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Recursively list the files under ``roots``; each ``file_path`` starts with its root's name.

    Spark's built-in listing skips empty files, but zero-byte downloads must be reported.
    """
    roots_df = resolve_roots(spark, roots)
    return flat_map_rows(
        roots_df, _walk, "file_path string, uri string, size_bytes bigint"
    ).drop(*roots_df.columns)


def list_folder_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the URIs of a folder's direct children, such as the base folders of a data lake."""
    if not exists(folder := qualify_path(spark, folder)):
        raise FileNotFoundError(f"No such folder: {folder}")
    return [f"{folder}/{entry.base_name}" for entry in list_folder(folder)]


def input_file_uri() -> Column:
    """Return the source file ``uri`` of a row read by one of Spark's built-in file sources."""
    # Spark reports paths percent-encoded. Escape plus signs so they are not decoded as spaces.
    path = "_metadata.file_path"
    return F.expr(
        f"if(contains({path}, '%'), url_decode(replace({path}, '+', '%2B')), {path})"
    )
