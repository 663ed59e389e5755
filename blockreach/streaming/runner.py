"""Helpers for running streaming queries that write to a table.

A job stores its checkpoint and tables in the same output directory. When restarted with that
directory, it resumes from the checkpoint. The tables record their committed batch IDs, so replaying
a batch is idempotent.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blockreach.scratch import discarding_intermediates
from blockreach.sinks.tables import AppendTable, KeyedTable

_BEFORE_FIRST_BATCH = -1


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key in a stream, regardless of how late its duplicates arrive.

    Unlike an aggregation, Spark's streaming deduplication has no map-side partial step. Duplicates within
    each Arrow batch are therefore dropped before the shuffle, so that a hot key does not overload one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row_no", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row_no", "min")]
            )
            yield batch.take(first_rows["row_no_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


@dataclass(frozen=True)
class RunningJob:
    """A streaming query and its main output table."""

    query: StreamingQuery
    table: AppendTable | KeyedTable
    create_empty: Callable[[], None]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the table, which is empty if no data has ever arrived."""
        self.query.awaitTermination()
        if not self.table.exists():
            self.create_empty()
        return self.table.read()


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: AppendTable | KeyedTable,
    output_dir: str,
    trigger_interval: str | None,
) -> RunningJob:
    """Start a streaming query that passes each micro-batch to ``process_batch``.

    ``process_batch`` must commit the batch to ``table`` as its last step. ``trigger_interval`` is a
    duration such as ``"5 minutes"``. If it is None, the job processes the available data and stops.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The replayed batch must still be evaluated for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            with discarding_intermediates():
                process_batch(batch_df, batch_id)

    def create_empty() -> None:
        process_batch(
            stream_df.sparkSession.createDataFrame([], stream_df.schema),
            _BEFORE_FIRST_BATCH,
        )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch_once).trigger(**trigger)
    return RunningJob(
        writer.start(checkpointLocation=f"{output_dir}/checkpoint"), table, create_empty
    )
