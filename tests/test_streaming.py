"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from blockreach.operators.changes import prepare_changes
from blockreach.operators.offers import prepare_offers
from blockreach.sinks import tables as stored
from blockreach.sinks.tables import AppendTable
from blockreach.sources.warehouse import Warehouse
from blockreach.streaming.changes import (
    alert_on_service_loss,
    count_daily_changes,
    track_latest_changes,
)
from blockreach.streaming.coverage import merge_arriving_summaries, track_block_coverage
from blockreach.streaming.files import ingest_arrivals, ingest_folder
from tests.builders import (
    BLOCK,
    blocks_of,
    make_census_block,
    make_csv,
    make_offer,
    make_table_df,
    write_tree,
    make_zip,
)
from tests.compare import assert_same_rows

CHANGES_TABLE = "availability_changes"

# Job name -> (source table, side output tables, start function taking a stream, static tables and an output path).
JOBS = {
    "coverage": (
        "availability",
        [],
        lambda df, tables, out: track_block_coverage(
            prepare_offers(df), tables.blocks(), out
        ),
    ),
    "tiers": (
        "stored_summaries",
        [],
        lambda df, tables, out: merge_arriving_summaries(df, out),
    ),
    "latest": (
        CHANGES_TABLE,
        [],
        lambda df, tables, out: track_latest_changes(prepare_changes(df), out),
    ),
    "daily": (
        CHANGES_TABLE,
        ["late"],
        lambda df, tables, out: count_daily_changes(prepare_changes(df), out),
    ),
    "alerts": (
        CHANGES_TABLE,
        [],
        lambda df, tables, out: alert_on_service_loss(
            prepare_changes(df), tables.offers(), out
        ),
    ),
    "offers": (
        "lake_files",
        ["quarantine", "bad_archives"],
        lambda df, tables, out: ingest_arrivals(df, out, tables.states),
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_output_is_unaffected_by_batching_and_crash_after_commit(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    source, side_tables, start_job = JOBS[job]
    static_tables = Warehouse(spark, awkward_dir)
    landing_tables = Warehouse(spark, str(tmp_path))
    rows = pq.read_table(f"{awkward_dir}/{source}.parquet")
    (tmp_path / f"{source}.parquet").mkdir()

    def write_batch_and_run(part: int):
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))),
            tmp_path / f"{source}.parquet/{part}.parquet",
        )
        return start_job(
            landing_tables.stream(source), static_tables, f"{tmp_path}/in-steps"
        ).result()

    def commit_and_crash(
        uri: str, content: bytes, publish=stored.publish_bytes
    ) -> None:
        publish(uri, content)
        raise RuntimeError("stopped before the checkpoint")

    write_batch_and_run(0)
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="before the checkpoint"
    ):
        patcher.setattr(stored, "publish_bytes", commit_and_crash)
        write_batch_and_run(1)
    assert_same_rows(
        write_batch_and_run(2),
        start_job(
            static_tables.stream(source), static_tables, f"{tmp_path}/at-once"
        ).result(),
    )
    for name in side_tables:
        incremental_df, single_run_df = (
            AppendTable(spark, f"{tmp_path}/{run}/{name}").read()
            for run in ("in-steps", "at-once")
        )
        assert not single_run_df.isEmpty()
        assert_same_rows(incremental_df, single_run_df)


def test_ingest_folder_processes_each_file_exactly_once(spark, tmp_path: Path):
    lake_dir = tmp_path / "the lake"
    path_stem = "base/USA_FCC-bdc/44_RI_Rhode_Island/bdc_44_Cable_fixed_broadband"
    file_batches = [
        {
            f"{path_stem}.csv": make_csv([make_offer("1")]),
            f"{path_stem}.csv.bak": make_csv([make_offer("9")]),
        },
        {
            f"{path_stem}.zip": make_zip(
                {"rows.csv": make_csv([make_offer("1"), make_offer("2")])}
            )
        },
    ]
    lake_dir.mkdir()
    assert ingest_folder(spark, str(lake_dir), f"{tmp_path}/out").result().isEmpty()
    empty_zip_path = f"{path_stem.replace('Cable', 'Copper')}.zip"
    for files in [{empty_zip_path: b""}, *file_batches]:
        offers_df = ingest_folder(
            spark, write_tree(lake_dir, files), f"{tmp_path}/out"
        ).result()
        bad_archives_df = AppendTable(spark, f"{tmp_path}/out/bad_archives").read()
        assert_same_rows(
            bad_archives_df.select("file_path", "status"),
            [(empty_zip_path, "unreadable")],
        )
    expected = [
        (f"{path_stem}.csv", "1"),
        (f"{path_stem}.zip", "1"),
        (f"{path_stem}.zip", "2"),
    ]
    assert_same_rows(offers_df.select("file_path", "location_id"), expected)


def test_coverage_handles_skewed_block_and_resumes_from_checkpoint(spark, tmp_path):
    def append_offers(speed: tuple, num_locations: int) -> None:
        template_df = make_table_df(spark, "availability", [make_offer(speed=speed)])
        batch_df = template_df.withColumn(
            "location_id",
            F.expr(f"explode(transform(sequence(1, {num_locations}), n -> string(n)))"),
        )
        batch_df.write.mode("append").parquet(f"{tmp_path}/availability.parquet")

    def run_job():
        offers_df = prepare_offers(
            Warehouse(spark, str(tmp_path)).stream("availability")
        )
        job = track_block_coverage(
            offers_df,
            blocks_of(spark, [make_census_block(housing=50_000)]),
            f"{tmp_path}/out",
        )
        rows = job.result().collect()
        return rows, sum(progress.numInputRows for progress in job.query.recentProgress)

    append_offers((25, 3), 40_000)
    assert run_job() == ([(BLOCK, 50_000, 0, 40_000, 10_000)], 40_000)
    append_offers((100, 20), 15_000)
    append_offers((1, 1), 45_000)
    assert run_job() == ([(BLOCK, 50_000, 15_000, 25_000, 10_000)], 60_000)
