"""Streaming ingestion of availability files."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach.filesystem import escape_glob, qualify_path
from blockreach.functions.sql import exprs_to_columns, literal
from blockreach.jobs.offers import IngestResult, parse_availability_files
from blockreach.model import DEFAULT_RULES, ServiceRules
from blockreach.scratch import temporary_folder
from blockreach.sinks.files import write_files
from blockreach.sinks.tables import AppendTable
from blockreach.sizing import repartition_small_scan
from blockreach.sources.csv_files import inspect_files
from blockreach.sources.deliveries import (
    AVAILABILITY,
    IS_ARCHIVE,
    STATE_FOLDER,
    classify,
    is_kind,
)
from blockreach.sources.files import list_folder_entries, list_files
from blockreach.states import US_STATES, State
from blockreach.streaming.runner import RunningJob, start


def _stream_file_listing(
    spark: SparkSession, lake_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Return a streaming listing of the files under ``lake_dir``, the parent of the base folders.

    Only paths and sizes are read. Copied files keep their original modification times, so the file
    age limit is effectively disabled.
    """
    lake_dir = qualify_path(spark, lake_dir)
    files = spark.readStream.load(
        escape_glob(lake_dir),
        "binaryFile",
        "path string, modificationTime timestamp, length bigint, content binary",
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )
    file_path = F.substr("path", F.lit(len(lake_dir) + 2))
    return files.select(file_path, "path", "length").toDF(
        "file_path", "uri", "size_bytes"
    )


def _stage_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``file_bytes`` under ``folder`` and return a listing of the staged files."""
    write_files(repartition_small_scan(files, "file_path"), "file_bytes", folder)
    listing_columns = exprs_to_columns(
        uri=f"{literal(folder)} || '/' || file_path",
        size_bytes="bigint(length(file_bytes))",
    )
    return files.withColumns(listing_columns).select(
        "file_path", "uri", "size_bytes", *STATE_FOLDER
    )


def _start_ingestion(
    stream_df: DataFrame,
    build_listing: Callable[[DataFrame, str], DataFrame],
    output_dir: str,
    rules: ServiceRules,
    trigger_interval: str | None,
) -> RunningJob:
    """Start the streaming ingestion job.

    ``build_listing`` returns the files to read for a micro-batch and may stage them in the folder it is given.
    """
    spark = stream_df.sparkSession
    offers, quarantine, bad_archives = (
        AppendTable(spark, f"{output_dir}/{name}") for name in IngestResult._fields
    )

    def process_batch(files: DataFrame, batch_id: int) -> None:
        with temporary_folder(spark, "arrivals") as folder:
            result = parse_availability_files(
                inspect_files(
                    build_listing(files, f"{folder}/files"), f"{folder}/inflated"
                ),
                rules,
            )
        bad_archives.append(result.bad_archives, batch_id)
        quarantine.append(result.quarantine, batch_id)
        offers.append(result.offers, batch_id)

    return start(stream_df, process_batch, offers, output_dir, trigger_interval)


def ingest_arrivals(
    stream_df: DataFrame,
    output_dir: str,
    known_states: Sequence[State] = US_STATES,
    rules: ServiceRules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> RunningJob:
    """Ingest each incoming availability file exactly once into ``offers``, ``quarantine`` and ``bad_archives``.

    ``stream_df`` is a streaming DataFrame with ``file_path`` and ``file_bytes`` columns.
    """
    availability_files = classify(stream_df, known_states, rules).filter(
        is_kind(AVAILABILITY)
    )
    return _start_ingestion(
        availability_files, _stage_files, output_dir, rules, trigger_interval
    )


def ingest_folder(
    spark: SparkSession,
    lake_dir: str,
    output_dir: str,
    known_states: Sequence[State] = US_STATES,
    rules: ServiceRules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> RunningJob:
    """Ingest new files from the base folders in ``lake_dir`` into the same tables as ``ingest_arrivals``.

    Files must be added atomically, for example by a rename.

    Spark triggers a micro-batch for an empty file but emits no row for it, so each batch also picks up
    any empty archives that have not been reported yet.
    """
    bad_archives = AppendTable(spark, f"{output_dir}/bad_archives")

    def filter_availability_files(listing_df: DataFrame) -> DataFrame:
        return classify(listing_df, known_states, rules).filter(is_kind(AVAILABILITY))

    def add_empty_archives(files: DataFrame, _folder: str) -> DataFrame:
        all_files = list_files(files.sparkSession, list_folder_entries(spark, lake_dir))
        empty_archives = filter_availability_files(
            all_files.filter(f"size_bytes = 0 AND {IS_ARCHIVE}")
        )
        return files.unionByName(
            empty_archives.join(bad_archives.read(), "file_path", "left_anti")
            if bad_archives.exists()
            else empty_archives
        )

    return _start_ingestion(
        filter_availability_files(_stream_file_listing(spark, lake_dir)),
        add_empty_archives,
        output_dir,
        rules,
        trigger_interval,
    )
