"""Tests for table updates: state partition overwrites, resumed builds and out-of-order correction merges."""

from pathlib import Path

import pytest

from blockreach.jobs.corrections import (
    OfferTable,
    read_block_statistics,
    refresh_block_statistics,
    write_block_statistics,
)
from blockreach.jobs.coverage import StatePublisher, rebuild_states, resume_build
from blockreach.operators.changes import prepare_changes, validity_periods
from blockreach.plans import changes_sql
from blockreach.sinks.tables import AppendTable, KeyedTable
from blockreach.sources.warehouse import Warehouse
from tests.builders import (
    BLOCK,
    blocks_of,
    make_census_block,
    make_change,
    make_offer,
    make_offers_df,
    make_table_df,
)
from tests.compare import assert_same_rows, run_sql

ALABAMA = "010010001001000"
VERMONT = "500010001001000"


def _get_data_file_mtimes(table_dir: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in table_dir.rglob("*.parquet")}


def _make_changes_df(spark, *rows: dict):
    return prepare_changes(make_table_df(spark, "availability_changes", rows))


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    for batch_id in (0, 1, 1):
        AppendTable(spark, str(tmp_path)).append(
            spark.range(batch_id, batch_id + 1), batch_id
        )
    assert_same_rows(AppendTable(spark, str(tmp_path)).read(), [(0,), (1,)])


def test_upsert_keeps_highest_version_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"], max_segments=2)
    with pytest.raises(FileNotFoundError):
        table.read()
    for row in [
        ("a", 2, "new"),
        ("b", 1, "first"),
        ("b", 1, "again"),
        ("a", 1, "late"),
    ]:
        table.upsert(
            spark.createDataFrame([row], "key string, version int, value string")
        )
    assert_same_rows(table.read(), [("a", 2, "new"), ("b", 1, "again")])
    assert_same_rows(
        table.read(only=spark.createDataFrame([("b",)], "key string")),
        [("b", 1, "again")],
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_rebuild_fully_overwrites_only_selected_state_partitions(spark, tmp_path):
    removed_block = "440010001001001"
    census_rows = [
        make_census_block(geoid) for geoid in (ALABAMA, BLOCK, removed_block, VERMONT)
    ]
    rebuild_states(
        make_table_df(spark, "availability", []),
        blocks_of(spark, census_rows),
        str(tmp_path),
        "prior",
    )
    initial_mtimes = _get_data_file_mtimes(tmp_path)

    offers_df = make_table_df(
        spark, "availability", [make_offer(block=block) for block in (ALABAMA, BLOCK)]
    )
    for _ in range(2):
        table = rebuild_states(
            offers_df,
            blocks_of(spark, census_rows[:2]),
            str(tmp_path),
            "current",
            ["RI..VT"],
        )
        stored_df = table.read().select("block_geoid", "built_from", "total_served")
        assert_same_rows(stored_df, [(ALABAMA, "prior", 0), (BLOCK, "current", 1)])
    assert initial_mtimes.items() <= _get_data_file_mtimes(tmp_path).items()
    assert all("state=44" in file for file in table.read(["44"]).inputFiles())


def test_resume_ignores_uncommitted_output_and_skips_published_states(spark, tmp_path):
    blocks_df = blocks_of(
        spark, [make_census_block(geoid) for geoid in (ALABAMA, BLOCK, VERMONT)]
    )
    offers_df = make_table_df(spark, "availability", [make_offer()])
    interrupted_publisher = StatePublisher(
        offers_df, blocks_df, str(tmp_path), {"run_no": 1}
    )
    interrupted_publisher.publish(["01"])
    interrupted_publisher.stage(["44"])
    assert_same_rows(interrupted_publisher.table.read().select("state_fips"), [("01",)])

    table = resume_build(
        offers_df, blocks_df, str(tmp_path), run_no=2, states_per_step=1
    )
    expected = [("01", 1, 0), ("44", 2, 1), ("50", 2, 0)]
    assert_same_rows(
        table.read().select("state_fips", "run_no", "total_served"), expected
    )
    assert len(list(tmp_path.glob("*/state=01"))) == 1
    published_mtimes = _get_data_file_mtimes(tmp_path)
    resume_build(offers_df, blocks_df, str(tmp_path), run_no=3)
    assert _get_data_file_mtimes(tmp_path) == published_mtimes


def test_late_and_replayed_batches_do_not_overwrite_newer_changes(spark, tmp_path):
    release_rows = [
        make_offer("1"),
        make_offer("1", (50, 5)),
        make_offer("2"),
        make_offer("3"),
        make_offer("3", (50, 5)),
    ]
    table = OfferTable.create(make_offers_df(spark, release_rows), str(tmp_path))
    assert table.read().filter("change_id IS NULL").count() == 5
    upgrade = make_change(1, "upsert", 9, location="1", speed=(900, 90))
    newer_df = _make_changes_df(
        spark, upgrade, make_change(2, "withdraw", 9, location="2")
    )
    older_df = _make_changes_df(
        spark,
        make_change(3, "withdraw", 1, location="1"),
        make_change(4, "upsert", 1, location="2"),
    )
    for batch_df in (newer_df, older_df, newer_df, older_df):
        OfferTable(spark, str(tmp_path)).merge(batch_df)
    expected = [("1", 900, 1), ("3", 100, None), ("3", 50, None)]
    assert_same_rows(
        table.read().select("location_id", "download", "change_id"), expected
    )


@pytest.mark.parametrize("speed", [(100, 20), (1, 1)])
def test_incremental_refresh_handles_offer_changing_block_twice(spark, tmp_path, speed):
    unchanged_block = "440010001001001"
    offers_df = make_offers_df(
        spark, [make_offer(), make_offer("2", block=unchanged_block)]
    )
    table = write_block_statistics(offers_df, str(tmp_path))
    changes = [
        make_change(1, "upsert", 1, block=ALABAMA, speed=speed),
        make_change(2, "upsert", 2, block=VERMONT, speed=(25, 3)),
    ]
    refresh_block_statistics(table, offers_df, _make_changes_df(spark, changes[0]))
    refresh_block_statistics(table, offers_df, _make_changes_df(spark, *changes))
    expected = [
        (BLOCK, 1, 0, 0, 0),
        (unchanged_block, 1, 0, 1, 0),
        (VERMONT, 0, 0, 0, 1),
    ]
    assert_same_rows(read_block_statistics(table), expected)
    assert (
        spark.read.parquet(f"{tmp_path}/segment-*")
        .filter(f"block_geoid = '{unchanged_block}'")
        .count()
        == 1
    )


def test_validity_periods_match_sql_when_hot_key_spans_tasks(spark, awkward_dir):
    changes_df = prepare_changes(
        Warehouse(spark, awkward_dir).table("availability_changes")
    )
    assert_same_rows(
        validity_periods(changes_df, changes_per_task=25),
        run_sql(awkward_dir, changes_sql.OFFER_HISTORY),
    )
