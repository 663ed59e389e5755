"""End-to-end build tests on the local filesystem, with output verified using the json and sqlite3 modules."""

import json
import sqlite3
import struct
from contextlib import closing
from pathlib import Path

import pytest
from pyspark import TaskContext

from blockreach.__main__ import main
from blockreach.jobs.build import IncompleteInputError, build_layers
from blockreach.operators.layers import as_typed_records
from blockreach.operators.offers import InvalidOfferError
from blockreach.sources.files import list_files
from blockreach.sources.geojson import read_geojson
from blockreach.sources.geopackage import read_geopackage
from tests.builders import (
    BLOCK,
    make_census_block,
    make_csv,
    make_offer,
    polygon,
    provider_list,
    make_shapefile,
    square,
    tier,
    write_tree,
    make_zip,
)
from tests.compare import assert_same_rows

EMPTY_BLOCK = "440010001001001"
RINGS = [square(-71.5, 41.123456789012345, 0.5), square(-71.25, 41.25, 0.125)[::-1]]
FIBER_FILE = (
    "USA_FCC-bdc/44_RI_Rhode_Island/bdc_44_FibertothePremises_fixed_broadband.csv"
)
LAYER = "44_RI_Rhode_Island/44_RI_BB"


def _write_delivery(folder: Path) -> str:
    """Write test inputs: Rhode Island is complete with one invalid row; Vermont has a deliberately corrupt archive."""
    rows = [
        make_offer("1"),
        make_offer("2", (25, 3), category="B"),
        make_offer("3", ("fast", 3)),
    ]
    blocks = [
        (make_census_block(EMPTY_BLOCK, None), []),
        (make_census_block(housing=5, ur20="U"), RINGS),
    ]
    files = {
        "USA_FCC-bdc/resources/bdc_us_provider_list_J24_30nov2024.csv": provider_list(
            ("100", "Acme, Inc.")
        ),
        "USA_FCC-bdc/resources/bdc_us_provider_list_D24_04feb2025.csv": provider_list(
            ("100", "Buyer")
        ),
        FIBER_FILE: make_csv(rows),
        **make_shapefile(blocks, "USA_Census/44_RI_Rhode_Island/tl_44_tabblock20"),
        "USA_FCC-bdc/50_VT_Vermont/bdc_50_Cable_fixed_broadband.zip": b"PK cut off",
        "USA_Census/50_VT_Vermont/tl_50_tabblock20.zip": make_zip(
            make_shapefile(blocks, "blocks")
        ),
    }
    return write_tree(folder / "base", files)


def _read_features(layer_path: Path) -> list[dict]:
    return json.loads(layer_path.with_suffix(".geojson").read_text())["features"]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("build")
    output_dir = folder / "no parent yet" / "out"
    (folder / "hollow").mkdir()
    base_dirs = [_write_delivery(folder), str(folder / "hollow")]
    return (
        build_layers(spark, base_dirs, ["RI", "VT", "ME"], str(output_dir)),
        output_dir / "base" / LAYER,
    )


def test_incomplete_states_and_invalid_rows_are_reported(built):
    build, layer_path = built
    reasons = [
        ("ME", "missing_availability"),
        ("ME", "missing_blocks"),
        ("VT", "bad_archive_unreadable"),
    ]
    all_missing = [
        (state, f"missing_{kind}")
        for state in ("RI", "VT", "ME")
        for kind in ("availability", "blocks")
    ]
    expected = {
        "base": reasons,
        "hollow": [*all_missing, ("ALL", "missing_provider_list")],
    }
    assert_same_rows(
        build.skipped.drop("file_path"),
        [(base, *row) for base, rows in expected.items() for row in rows],
    )
    [rejected] = build.quarantine.collect()
    assert (rejected.file_path, rejected.reasons, rejected.copies) == (
        f"base/{FIBER_FILE}",
        "download",
        1,
    )
    assert ",fast,3," in rejected.raw_text
    output_files = sorted(
        path.name for path in layer_path.parent.parent.rglob("*") if path.is_file()
    )
    assert output_files == ["44_RI_BB.geojson", "44_RI_BB.gpkg"]


def test_geojson_is_single_collection_with_published_schema(built):
    collection = json.loads(built[1].with_suffix(".geojson").read_text())
    assert collection["crs"]["properties"]["name"] == "urn:ogc:def:crs:EPSG::4269"
    served, empty = collection["features"]
    assert served["geometry"] == {
        "type": "Polygon",
        "coordinates": [list(map(list, ring)) for ring in RINGS],
    }
    empty_stats = {"2": [], "1": [], "0": [], "Served": 0, "Underserved": 0}
    entry = {
        "Holding_Company": "Acme, Inc.",
        "R": [tier(100, 20, 1, "1")],
        "B": [tier(25, 3, 1, "2")],
        "X": [],
    }
    assert served["properties"] == {
        "block_geoid": BLOCK,
        **dict.fromkeys(
            [
                "Copper",
                "Cable",
                "GeoSat",
                "NGeoSt",
                "UnlFWA",
                "LicFWA",
                "LBRFWA",
                "Other",
            ]
        ),
        "Fiber": {"Acme": entry},
        "TotalServed": 1,
        "TotalUnderserved": 1,
        "TotalUnserved": 3,
        "stats": {
            "Total BSLs": 5,
            "Total Residential BLSs": 1,
            "R": empty_stats | {"2": ["1"], "Served": 1},
            "B": empty_stats | {"1": ["2"], "Underserved": 1},
            "X": empty_stats,
        },
        "GEOID20": BLOCK,
        "UR20": "U",
        "HOUSING20": 5,
        "POP20": None,
    }
    assert (empty["id"], empty["geometry"], empty["properties"]["TotalUnserved"]) == (
        EMPTY_BLOCK,
        None,
        None,
    )


def test_geopackage_is_valid_and_matches_geojson(built):
    with closing(sqlite3.connect(built[1].with_suffix(".gpkg"))) as conn:

        def fetch_one(sql: str) -> tuple:
            return conn.execute(sql).fetchone()

        assert fetch_one("PRAGMA application_id") == struct.unpack(">i", b"GPKG")
        assert (
            fetch_one("PRAGMA integrity_check"),
            fetch_one("PRAGMA foreign_key_check"),
        ) == (("ok",), None)
        assert fetch_one("SELECT * FROM gpkg_geometry_columns") == (
            "44_RI_BB",
            "geom",
            "GEOMETRY",
            4269,
            0,
            0,
        )
        (west, south), (east, north) = RINGS[0][0], RINGS[0][2]
        assert fetch_one(
            "SELECT min_x, min_y, max_x, max_y, srs_id FROM gpkg_contents"
        ) == (west, south, east, north, 4269)
        conn.row_factory = sqlite3.Row
        rows = conn.execute('SELECT * FROM "44_RI_BB" ORDER BY fid').fetchall()

    header = b"GP\0\3" + struct.pack("<i4d", 4269, west, east, south, north)
    assert [row["geom"] for row in rows] == [header + polygon(*RINGS), None]
    for row, feature in zip(rows, _read_features(built[1]), strict=True):
        for name, value in feature["properties"].items():
            assert (
                json.loads(row[name]) if isinstance(value, dict) else row[name]
            ) == value


def test_both_formats_read_back_as_identical_typed_records(spark, built):
    files = list_files(spark, [str(built[1].parent)])
    layers = read_geojson(files.filter("uri LIKE '%.geojson'")).rows, read_geopackage(
        files.filter("uri LIKE '%.gpkg'")
    )
    columns = ("block_geoid", "fiber", "cable", "stats", "total_unserved")
    from_geojson, from_geopackage = (
        sorted(as_typed_records(layer).select(*columns).collect()) for layer in layers
    )
    assert from_geojson == from_geopackage
    assert from_geojson[0].fiber["Acme"].R == [(100, 20, True, ["1"])]
    assert from_geojson[0].stats.B.underserved_ids == ["2"]


def test_cli_rerun_overwrites_layers_in_input_directory(spark, tmp_path):
    base_dir = _write_delivery(tmp_path)
    layer_path = Path(base_dir) / "USA_FCC-bdc" / LAYER
    assert main(["build", base_dir, "--states", "PA..RI"]) == 0
    write_tree(
        Path(base_dir),
        {FIBER_FILE: make_csv(make_offer(location) for location in "789")},
    )
    assert (
        main(
            [
                "build",
                base_dir,
                "--states",
                "RI",
                "--list-ordering",
                "date",
                "--joined-ids",
                "--strict",
            ]
        )
        == 0
    )

    properties = _read_features(layer_path)[0]["properties"]
    assert (
        properties["Fiber"]["Acme"]["Holding_Company"],
        properties["stats"]["R"]["2"],
    ) == ("Buyer", "7,8,9")
    with closing(sqlite3.connect(layer_path.with_suffix(".gpkg"))) as conn:
        assert conn.execute('SELECT TotalServed FROM "44_RI_BB"').fetchall() == [
            (3,),
            (0,),
        ]
    assert len(list(layer_path.parent.iterdir())) == 3


@pytest.mark.parametrize(
    ("state", "complaint"),
    [("AB", "No such folder"), ("RI", "No known"), ("TH..AB", "range")],
)
def test_cli_logs_error_and_fails_on_invalid_arguments(
    spark, awkward_dir, tmp_path, caplog, state, complaint
):
    assert (
        main(
            [
                "build",
                f"{tmp_path}/mistyped",
                "--states",
                state,
                "--code-lists",
                awkward_dir,
            ]
        )
        == 1
    )
    assert complaint in caplog.messages[-1]


def test_task_retries_are_idempotent(spark, built, tmp_path, monkeypatch):
    map_in_arrow = type(spark.range(1)).mapInArrow

    def map_and_fail_first_attempt(df, func, schema):
        def process_then_fail(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is lost")

        return map_in_arrow(df, process_then_fail, schema)

    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", map_and_fail_first_attempt)
    build_layers(spark, [_write_delivery(tmp_path)], ["RI"], str(tmp_path / "out"))
    layer_path = tmp_path / "out/base" / LAYER
    assert _read_features(layer_path) == _read_features(built[1])
    assert sorted(path.suffix for path in layer_path.parent.iterdir()) == [
        ".geojson",
        ".gpkg",
    ]


@pytest.mark.parametrize(
    ("states", "error"),
    [(["RI", "VT"], IncompleteInputError), (["RI"], InvalidOfferError)],
)
def test_strict_build_fails_before_writing_any_layer(spark, tmp_path, states, error):
    with pytest.raises(error):
        build_layers(spark, [_write_delivery(tmp_path)], states, strict=True)
    assert not list(tmp_path.rglob("*_BB.*"))


def test_flat_layout_writes_state_folders_to_output_root(spark, tmp_path):
    base_dir = _write_delivery(tmp_path)
    assert (
        main(
            [
                "build",
                base_dir,
                "--states",
                "RI",
                "--output",
                f"{tmp_path}/out",
                "--flat",
            ]
        )
        == 0
    )
    assert len(_read_features(tmp_path / "out" / LAYER)) == 2
    with pytest.raises(ValueError, match="only one base folder"):
        build_layers(spark, [base_dir, f"{tmp_path}/out"], flat=True)
