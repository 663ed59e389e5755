"""Test output paths, overwrite behavior on reruns, and cleanup of intermediate tables."""

import inspect
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from blockreach import scratch
from blockreach.__main__ import main, get_builtin_queries
from blockreach.jobs.offers import extract_states
from blockreach.sinks.tables import write_table
from tests.builders import make_offer, make_table_df, write_tree
from tests.compare import assert_same_rows


def test_write_table_overwrites_only_on_success_and_keeps_backup(spark, tmp_path):
    path = f"{tmp_path}/table"
    write_table(spark.range(1), path)
    with pytest.raises(SparkRuntimeException):
        write_table(
            spark.range(1).selectExpr(
                "bigint(raise_error('the job is stopped')) AS id"
            ),
            path,
        )
    assert_same_rows(
        write_table(spark.read.parquet(path).selectExpr("id + 1 AS id"), path), [(1,)]
    )
    [backup_path] = (tmp_path / "_replaced").iterdir()
    assert_same_rows(spark.read.parquet(str(backup_path)), [(0,)])


def test_write_table_overwrites_partial_output_but_not_unrelated_folder(
    spark, tmp_path
):
    write_tree(tmp_path, {"half/_temporary/0/part": b"", "foreign/notes.txt": b"mine"})
    assert write_table(spark.range(2), f"{tmp_path}/half").count() == 2
    with pytest.raises(FileExistsError):
        write_table(spark.range(2), f"{tmp_path}/foreign")
    assert (tmp_path / "foreign/notes.txt").read_bytes() == b"mine"


def test_extracts_are_partitioned_by_state_and_overwritten_on_rerun(spark, tmp_path):
    offers_df = make_table_df(
        spark, "availability", [make_offer(), make_offer(block="500010001001000")]
    )
    extract_states(offers_df, f"{tmp_path}/out", ["RI", "VT"])
    extract_df, _ = extract_states(offers_df, f"{tmp_path}/out", ["RI"])
    assert_same_rows(extract_df.select("state_folder"), [("44_RI_Rhode_Island",)])
    assert {file.parent for file in (tmp_path / "out").rglob("*.parquet")} == {
        tmp_path / "out/44_RI_Rhode_Island"
    }


def test_queries_that_write_accept_output_parameter():
    for query in get_builtin_queries().values():
        assert ("new_folder" in inspect.getsource(query)) == (
            "output" in inspect.signature(query).parameters
        )


@pytest.mark.parametrize(
    "name, written",
    [
        ("export_geojson", "*/*_BB.geojson"),
        ("stream_latest_changes", "latest/segment-*"),
    ],
)
def test_cli_writes_to_output_folder_and_is_idempotent(
    spark, awkward_dir, tmp_path, name, written
):
    def run_cli() -> tuple:
        assert main(["query", name, awkward_dir, "--output", str(tmp_path)]) == 0
        return (
            sorted(tmp_path.glob(written)),
            spark.read.parquet(f"{tmp_path}/_query/result").count(),
        )

    first_result = run_cli()
    assert all(first_result) and run_cli() == first_result


def test_cleanup_drops_only_intermediate_tables(spark, tmp_path):
    def get_table_path(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    existing_df = scratch.materialize(spark.range(1), "earlier")
    output_df = write_table(spark.range(1), f"{tmp_path}/table")
    with scratch.discarding_intermediates():
        superseded_df, latest_df = (
            scratch.materialize(spark.range(1), "step") for _ in range(2)
        )
        paths = [
            *map(get_table_path, (existing_df, output_df, superseded_df, latest_df))
        ]
        scratch.drop_materialized(superseded_df, output_df)
        assert [path.exists() for path in paths] == [True, True, False, True]
    assert [path.exists() for path in paths] == [True, True, False, False]
