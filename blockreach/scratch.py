"""Materialize intermediate results in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the
optimizer accurate size statistics for file reader output, which prevents accidental broadcasts.
"""

import logging
import math
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blockreach.filesystem import (
    escape_glob,
    exists,
    is_mounted,
    resolve_filesystem,
    make_folder,
    qualify_path,
)
from blockreach.session import setting
from blockreach.sizing import is_single_machine

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MOUNT_SETTING = "spark.blockreach.mount.dir"

# Makes Spark delete a query's shuffle files when it ends instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small row groups let multiple tasks read a single file in parallel.
_ROW_GROUP_BYTES = 16 << 20

# Sorted tables are large and read often. zstd decompresses quickly, and dictionary encoding would be wasted work.
_SORTED_OPTIONS = {
    "parquet.page.row.count.limit": 1000,
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}

# The folder of each materialized table, and the folders to delete when the innermost
# ``discarding_intermediates`` context exits.
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_pending_cleanup: ContextVar[list[str]] = ContextVar("to_discard")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="blockreach-"))
        folder = sc.getCheckpointDir()
    return qualify_path(spark, folder)


def new_folder(spark: SparkSession, purpose: str, within: str | None = None) -> str:
    """Return a unique path, by default in the checkpoint folder, grouped by application ID for easy cleanup."""
    return f"{within or get_checkpoint_folder(spark)}/blockreach-{spark.sparkContext.applicationId}/{purpose}-{uuid4().hex}"


def intermediate_folder(spark: SparkSession, purpose: str) -> str:
    """Return a ``new_folder`` path registered for cleanup by ``discarding_intermediates``."""
    folder = new_folder(spark, purpose)
    _pending_cleanup.get([]).append(folder)
    return folder


def _remove_folder(folder: str) -> None:
    """Delete a folder created by this run. Cleanup errors are logged and do not fail the job."""
    try:
        if exists(folder):
            filesystem, path = resolve_filesystem(folder)
            filesystem.delete_dir(path)
    except (OSError, ValueError) as error:
        log.warning("Could not remove %s: %s", folder, error)


@contextmanager
def temporary_folder(
    spark: SparkSession, purpose: str, within: str | None = None
) -> Iterator[str]:
    """Create a folder at a ``new_folder`` path and delete it when the context exits."""
    folder = new_folder(spark, purpose, within)
    make_folder(folder)
    try:
        yield folder
    finally:
        _remove_folder(folder)


def mounted_folder(
    spark: SparkSession, purpose: str
) -> AbstractContextManager[str | None]:
    """Return a ``temporary_folder`` mounted on all executors, for formats that need local file access.

    It is created under ``MOUNT_SETTING`` if set, otherwise under the checkpoint folder if that is mounted.
    The context yields None if no mount is available.
    """
    mount_dir = spark.conf.get(MOUNT_SETTING, None)
    base_uri = (
        qualify_path(spark, f"file:{mount_dir.removeprefix('file:')}")
        if mount_dir
        else get_checkpoint_folder(spark)
    )
    return (
        temporary_folder(spark, purpose, base_uri)
        if is_mounted(base_uri)
        else nullcontext()
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of a small result. Faster than ``materialize``, but provides no size statistics."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize(
    rows: DataFrame, purpose: str, sorted_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet in the checkpoint folder and read it back, so it is computed only once.

    With ``sorted_by``, files are sorted by that column and use small pages, so filters on it can skip most data.
    """
    spark = rows.sparkSession
    path = intermediate_folder(spark, purpose)
    writer = rows.write
    if sorted_by:
        writer = rows.sortWithinPartitions(sorted_by).write.options(**_SORTED_OPTIONS)
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(escape_glob(path))
    _materialized_folders[materialized_df] = path
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if df in _materialized_folders:
            _remove_folder(_materialized_folders.pop(df))


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """On exit, delete the intermediate results created in this context. Other threads' results are unaffected."""
    token = _pending_cleanup.set(folders := [])
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for folder in folders:
            _remove_folder(folder)


def materialize_with_count(
    rows: DataFrame, purpose: str, condition: str = "true", sorted_by: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows matching a SQL condition in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.expr(f"count_if({condition}) AS rows")),
        purpose,
        sorted_by,
    )
    return materialized_df, observation.get["rows"]


def materialize_lookup(
    rows: DataFrame, purpose: str, max_broadcast_rows: int = 200_000
) -> DataFrame:
    """Materialize the lookup side of a join whose other side may be skewed, with a broadcast hint if small.

    A larger lookup uses a shuffle join. Because it is a table scan rather than an aggregate, adaptive
    query execution can then split the skewed partitions.
    """
    materialized_df, row_count = materialize_with_count(rows, purpose)
    lookup_df = (
        F.broadcast(materialized_df)
        if row_count <= max_broadcast_rows
        else materialized_df
    )
    _materialized_folders[lookup_df] = _materialized_folders[materialized_df]
    return lookup_df


def materialize_sliced(
    rows: DataFrame, purpose: str, sort_columns: Sequence[str], rows_per_slice: int
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame with a ``slice`` column that numbers range partitions of roughly equal size.

    ``sort_columns`` must uniquely identify each row, so that a slice fits in one task even if the leading
    columns are skewed. Returns the DataFrame and the number of slices, which is 0 for empty input.
    """
    materialized_df, row_count = materialize_with_count(rows, purpose)
    slice_count = math.ceil(row_count / rows_per_slice)
    if slice_count <= 1:
        return materialized_df.withColumn("slice", F.lit(0)), slice_count
    partitioned_df = materialized_df.repartitionByRange(
        slice_count, *sort_columns
    ).withColumn("slice", F.spark_partition_id())
    sliced_df = materialize(partitioned_df, purpose)
    drop_materialized(materialized_df)
    return sliced_df, slice_count
