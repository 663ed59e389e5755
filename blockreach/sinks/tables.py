"""Parquet table sinks for full overwrites and incremental writes.

Plain Parquet cannot be updated in place, so a mutable table is a folder of immutable *segments* and
numbered commit files, the latest of which lists the active segments. A write becomes visible only
once its commit file exists, so an interrupted job leaves the table unchanged. Files are never
deleted, and a table supports only one writer at a time.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blockreach.filesystem import (
    safe_join,
    escape_glob,
    list_folder,
    move_folder,
    publish_bytes,
    qualify_path,
    read_bytes,
    replacing_folder,
)

log = logging.getLogger(__name__)

# Spark's partition folder name for a null or empty value.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str], rebalance: bool = True
) -> None:
    if partition_by and rebalance:
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        rows = rows.hint("rebalance", *partition_by)
    rows.write.partitionBy(*partition_by).parquet(path)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back.

    If the rows are already clustered by partition, disable ``rebalance`` to avoid a shuffle.
    """
    path = qualify_path(rows.sparkSession, path)
    with replacing_folder(path) as target:
        _write_parquet(rows, target, partition_by, rebalance)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
    return stored_df.select(*[f"`{name}`" for name in rows.columns])


def write_folders(rows: DataFrame, path: str, name: str) -> DataFrame:
    """Like ``write_table``, but partition by column ``name``, using its plain values as subfolder names."""
    path = qualify_path(rows.sparkSession, path)
    with replacing_folder(path) as target:
        _write_parquet(
            rows.withColumn("subfolder", F.col(name)),
            target,
            ["subfolder"],
            rebalance=False,
        )
        for entry in list_folder(target):
            if not entry.is_file:
                move_folder(
                    f"{target}/{entry.base_name}",
                    safe_join(target, unquote(entry.base_name.partition("=")[2])),
                )
    return rows.sparkSession.read.schema(rows.schema).parquet(
        escape_glob(path), recursiveFileLookup=True
    )


def write_report(rows: DataFrame, path: str, description: str) -> DataFrame:
    """Write rows that need review with ``write_table``, and log a warning if there are any."""
    observation = Observation()
    stored_df = write_table(rows.observe(observation, F.count("*").alias("rows")), path)
    if observation.get["rows"]:
        log.warning(
            "%d %s are listed in %s", observation.get["rows"], description, path
        )
    return stored_df


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    batch_id: int | None = None
    schema: dict | None = None
    segments: list[str] = field(default_factory=list)
    segment_of_state: dict[str, str] = field(default_factory=dict)

    def covers(self, batch_id: int | None) -> bool:
        return None not in (batch_id, self.batch_id) and batch_id <= self.batch_id


class _SegmentedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = qualify_path(spark, path)

    def _head(self) -> _Commit:
        commit_files = [
            entry.base_name
            for entry in list_folder(f"{self.path}/_commits")
            if entry.extension == "json"
        ]
        return (
            _Commit(
                **json.loads(read_bytes(f"{self.path}/_commits/{commit_files[-1]}"))
            )
            if commit_files
            else _Commit()
        )

    def _write_segment(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        segment = f"segment-{uuid4().hex}"
        _write_parquet(rows, f"{self.path}/{segment}", partition_by)
        return segment

    def _commit(self, head: _Commit, schema: StructType, **changes) -> None:
        commit = replace(
            head, number=head.number + 1, schema=schema.jsonValue(), **changes
        )
        publish_bytes(
            f"{self.path}/_commits/{commit.number:012d}.json",
            json.dumps(asdict(commit)).encode(),
        )

    def _scan(self, head: _Commit, folders: Sequence[str]) -> DataFrame:
        if head.schema is None:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}")
        schema = StructType.fromJson(head.schema)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(
            *[escape_glob(f"{self.path}/{name}") for name in folders]
        )

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._head().number > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, e.g. when it is replayed after a restart."""
        return self._head().covers(batch_id)


class AppendTable(_SegmentedTable):
    """An append-only table with exactly-once writes from a single stream."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it is already committed."""
        head = self._head()
        if not head.covers(batch_id):
            segments = [*head.segments, self._write_segment(rows)]
            self._commit(head, rows.schema, segments=segments, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        head = self._head()
        return self._scan(head, head.segments)


class KeyedTable(_SegmentedTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads deduplicate by key, keeping the row with the highest ``version`` values and breaking ties
    by latest commit. The table is compacted after ``max_segments`` upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        max_segments: int = 16,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.version = list(version)
        self.max_segments = max_segments

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows, which must be unique by key. A micro-batch that is already committed is skipped."""
        head = self._head()
        if not head.covers(batch_id):
            self._add(
                rows,
                head,
                head.segments,
                head.batch_id if batch_id is None else batch_id,
            )
            if len(head.segments) >= self.max_segments:
                self.replace(self.read())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with a single segment, so reads need no shuffle. Rows must be unique by key."""
        head = self._head()
        self._add(rows, head, [], head.batch_id)

    def _add(
        self, rows: DataFrame, head: _Commit, kept: list[str], batch_id: int
    ) -> None:
        versioned_df = rows.withColumn("commit_no", F.lit(head.number + 1))
        self._commit(
            head,
            versioned_df.schema,
            segments=[*kept, self._write_segment(versioned_df)],
            batch_id=batch_id,
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``only`` on the key columns it contains."""
        head = self._head()
        rows = self._scan(head, head.segments)
        columns = rows.drop("commit_no").columns
        if only is not None:
            rows = rows.join(
                only, [key for key in self.keys if key in only.columns], "left_semi"
            )
        if len(head.segments) > 1:
            values = F.struct(
                *[column for column in columns if column not in self.keys]
            )
            latest_values = F.max_by(
                values, F.struct(*self.version, "commit_no")
            ).alias("standing")
            rows = (
                rows.groupBy(*self.keys)
                .agg(latest_values)
                .select(*self.keys, "standing.*")
            )
        return rows.select(*columns)


@dataclass(frozen=True)
class StagedStates:
    """A segment that has been written for some states but not yet published."""

    segment: str
    schema: StructType
    states: Sequence[str]


class StateTable(_SegmentedTable):
    """A table partitioned by ``state_fips``, in which whole states are published atomically."""

    def stage(self, rows: DataFrame, states: Sequence[str]) -> StagedStates:
        """Write the rows of the given states to an uncommitted segment, invisible to readers."""
        states_df = rows.filter(F.col("state_fips").isin(*states)).withColumn(
            "state", F.col("state_fips")
        )
        return StagedStates(
            self._write_segment(states_df, ["state"]), rows.schema, states
        )

    def publish(self, staged: StagedStates) -> None:
        """Commit the staged rows, fully replacing their state partitions. Other states' files are untouched."""
        head = self._head()
        state_segments = head.segment_of_state | dict.fromkeys(
            staged.states, staged.segment
        )
        self._commit(
            head,
            staged.schema,
            segment_of_state=state_segments,
            segments=sorted(set(state_segments.values())),
        )

    def published_states(self) -> set[str]:
        """Return the FIPS codes of the published states."""
        return set(self._head().segment_of_state)

    def read(self, states: Sequence[str] | None = None) -> DataFrame:
        """Read the published rows of the given states, or of all states by default."""
        head = self._head()
        active_partitions = {
            (segment, f"state={state or _DEFAULT_PARTITION}")
            for state, segment in head.segment_of_state.items()
            if states is None or state in states
        }
        folders = [
            f"{segment}/{entry.base_name}"
            for segment in head.segments
            for entry in list_folder(f"{self.path}/{segment}")
            if (segment, unquote(entry.base_name)) in active_partitions
        ]
        return self._scan(head, folders)
