"""Tests that readers and writers produce the same result regardless of how a file is partitioned across tasks."""

import json
import sqlite3
import struct
import tracemalloc
from contextlib import closing

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from blockreach.filesystem import open_output, publishing, qualify_path
from blockreach.formats import geopackage
from blockreach.jobs.layers import convert_layers
from blockreach.plans.layers import geojson_to_geopackage
from blockreach.sinks.files import add_file_uris, range_partition_by_file, write_files
from blockreach.sinks.geojson import write_geojson
from blockreach.sinks.geopackage import write_geopackage
from blockreach.sources import shapefiles
from blockreach.sources.files import list_files
from blockreach.sources.geojson import read_exported_geojson
from blockreach.sources.geopackage import read_geopackage
from blockreach.sources.shapefiles import read_blocks
from tests.builders import (
    make_census_block,
    polygon,
    make_shapefile,
    square,
    write_tree,
    make_zip,
)
from tests.compare import assert_same_rows

FEATURE_SCHEMA = "file_path string, position int, feature_id string, properties string, geometry_wkb binary"


def test_split_shapefile_reads_are_all_or_nothing(spark, tmp_path):
    records = [
        (make_census_block(f"4400100010010{n:02d}", n), [square(n, 0)])
        for n in range(11)
    ]
    # Simulate corruption by truncating only the last record of this copy.
    truncated = make_shapefile(records, "cut") | {
        "cut.shp": make_shapefile(records, "cut")["cut.shp"][:-8]
    }
    files = (
        make_shapefile(records, "plain")
        | make_shapefile([], "none")
        | {"packed.zip": make_zip(make_shapefile(records, "in/x"))}
    )
    files_df = list_files(
        spark, [write_tree(tmp_path / "in", files | truncated)]
    ).filter("uri RLIKE '(shp|zip)$'")
    blocks_df, corrupt_df = read_blocks(files_df, records_per_task=4)
    expected = [
        (f"in/{name}", n, polygon(square(n, 0)))
        for name in ("plain.shp", "packed.zip")
        for n in range(11)
    ]
    assert_same_rows(
        blocks_df.select("file_path", "housing20", "geometry_wkb"), expected
    )
    assert_same_rows(corrupt_df.select("file_path"), [("in/cut.shp",)])


def test_zipped_shapefile_is_decompressed_once(spark, tmp_path, monkeypatch):
    records = [
        (make_census_block(f"4400100010010{n:02d}", n), [square(n, 0)])
        for n in range(9)
    ]
    files_df = list_files(
        spark,
        [write_tree(tmp_path, {"blocks.zip": make_zip(make_shapefile(records, "x"))})],
    )

    def truncate_archive_then_scan(*args, scan=shapefiles.scan_all_or_nothing):
        (tmp_path / "blocks.zip").write_bytes(b"")
        return scan(*args)

    monkeypatch.setattr(shapefiles, "scan_all_or_nothing", truncate_archive_then_scan)
    assert read_blocks(files_df, records_per_task=2).rows.count() == 9


@pytest.fixture
def scattered_features(spark, settings):
    """Create features with varied properties and sizes, using enough tasks and batches to force multipart writes."""
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
            "spark.sql.adaptive.enabled": False,
        }
    )
    properties = [
        {"n": index, "mixed": index, "bulk": "x" * (index % 7 * 3000)}
        for index in range(38)
    ]
    properties += [
        None,
        {
            "mixed": 0.5,
            "N": "twin",
            "fid": 7,
            'odd "name"': {"a": [1, "é"]},
            "flag": True,
        },
    ]
    rows = [
        (
            "big",
            index,
            f'"{index}"',
            props and json.dumps(props, indent=1),
            polygon(square(index, 1e-7)),
        )
        for index, props in enumerate(properties)
    ]
    return spark.createDataFrame(rows[::-1], FEATURE_SCHEMA), properties


def _write(writer, features_df, output_dir, extension: str):
    path_col = F.concat("file_path", F.lit(extension))
    files_df = features_df.sparkSession.createDataFrame(
        [("big",), ("none",)], "file_path string"
    )
    partitioned_df = range_partition_by_file(
        features_df.withColumn("file_path", path_col)
    )
    manifest_df = writer(
        partitioned_df,
        add_file_uris(output_dir, files_df.withColumn("file_path", path_col)),
    )
    assert_same_rows(
        manifest_df.select("file_path", "features"),
        [(f"big{extension}", 40), (f"none{extension}", 0)],
    )
    return manifest_df


def test_geojson_parts_are_concatenated_in_order(spark, tmp_path, scattered_features):
    features_df, properties = scattered_features
    _write(write_geojson, features_df, tmp_path, ".geojson")
    features = json.loads((tmp_path / "big.geojson").read_text())["features"]
    assert [(f["id"], f["properties"]) for f in features] == [
        (f'"{n}"', p) for n, p in enumerate(properties)
    ]
    assert features[3]["geometry"]["coordinates"] == [list(map(list, square(3, 1e-7)))]
    assert json.loads((tmp_path / "none.geojson").read_text())["features"] == []
    assert (
        read_exported_geojson(spark, str(tmp_path))
        .filter("file_path = 'big.geojson'")
        .count()
        == 40
    )


def test_geopackage_parts_are_merged_with_all_columns(tmp_path, scattered_features):
    manifest_df = _write(write_geopackage, scattered_features[0], tmp_path, ".gpkg")
    with closing(sqlite3.connect(tmp_path / "big.gpkg")) as conn:
        column_types = dict(
            conn.execute("SELECT name, type FROM pragma_table_info('big')")
        )
        rows = conn.execute(
            'SELECT fid, n, mixed, N_, fid_, "odd ""name""", flag FROM big'
        ).fetchall()
        bbox_query = "SELECT id FROM rtree_big_geom WHERE maxx > 20.5 AND minx < 22.5 AND maxy > 0.5 ORDER BY id"
        assert conn.execute(bbox_query).fetchall() == [(21,), (22,), (23,)]
        conn.execute("DELETE FROM big WHERE fid = 22")
        assert conn.execute(bbox_query).fetchall() == [(21,), (23,)]
        conn.rollback()
    assert [column_types[name] for name in ("n", "mixed", "N_", "flag")] == [
        "INTEGER",
        "REAL",
        "TEXT",
        "BOOLEAN",
    ]
    assert [row[:2] for row in rows[:38]] == [(index + 1, index) for index in range(38)]
    assert rows[-1] == (40, None, 0.5, "twin", 7, '{"a":[1,"é"]}', 1)
    round_trip_df = read_geopackage(manifest_df, rows_per_task=7).select(
        "fid", "geometry_wkb"
    )
    assert_same_rows(
        round_trip_df,
        [(index + 1, polygon(square(index, 1e-7))) for index in range(40)],
    )


def test_large_feature_round_trips_through_both_formats(spark, tmp_path):
    properties_expr = "to_json(struct(repeat('1,', 11000000 + int(id)) AS ids))"
    features_df = spark.range(1).selectExpr(
        "'a.geojson'", "0", "'id'", properties_expr, "binary(NULL)"
    )
    features_df = features_df.toDF(
        "file_path", "position", "feature_id", "properties", "geometry_wkb"
    )
    write_geojson(
        features_df, add_file_uris(tmp_path / "in", features_df.select("file_path"))
    )
    manifest_df, _ = convert_layers(
        list_files(spark, [tmp_path / "in"]), f"{tmp_path}/out", f"{tmp_path}/reports"
    )
    assert (
        read_geopackage(manifest_df).selectExpr("length(property_texts.ids)").first()[0]
        == 22_000_000
    )


def test_database_on_unmounted_storage_is_staged_and_streamed(
    spark, tmp_path, monkeypatch
):
    uri = qualify_path(spark, tmp_path / "store/layer.gpkg")
    staging_dir = qualify_path(spark, tmp_path)
    monkeypatch.setattr(geopackage, "is_mounted", lambda path: path != uri)
    tracemalloc.start()
    with geopackage.new_database(uri, staging_dir) as conn:
        geopackage.create_layer(conn, "layer", {}, None)
        conn.executemany(
            "INSERT INTO layer (geom) VALUES (zeroblob(?))", [[1 << 20]] * 40
        )
    staged_uri = geopackage.ensure_mounted(uri, staging_dir)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert staged_uri != uri and peak_bytes < 4 << 20
    with geopackage.open_database(staged_uri) as conn:
        assert conn.execute("SELECT sum(length(geom)) FROM layer").fetchall() == [
            (40 << 20,)
        ]
    with pytest.raises(RuntimeError, match="all executors mount"):
        geopackage.ensure_mounted(uri, None)


def test_conversion_preserves_z_coordinates_and_geometry_types(spark, tmp_path):
    ring = square(1, 2)
    point_wkb = struct.pack("<BI2d", 1, 1, -7, 9.5)
    polygon_2d = {"type": "Polygon", "coordinates": [ring]}
    point = {"type": "Point", "coordinates": [-7, 9.5]}
    ring_3d = [(x, y, 100) for x, y in ring]
    geometries = [
        (
            {"type": "Polygon", "coordinates": [ring_3d]},
            struct.pack("<B3I15d", 1, 1003, 1, 5, *sum(ring_3d, ())),
        ),
        (point, point_wkb),
        (
            {"type": "GeometryCollection", "geometries": [polygon_2d, point]},
            b"\1\7\0\0\0\2\0\0\0" + polygon(ring) + point_wkb,
        ),
        (
            {"type": "LineString", "coordinates": [[0, 0], [8, 1]]},
            struct.pack("<B2I4d", 1, 2, 2, 0, 0, 8, 1),
        ),
        ({"type": "MultiPoint", "coordinates": []}, struct.pack("<B2I", 1, 4, 0)),
        (None, None),
    ]
    text = json.dumps(
        {
            "features": [
                {"type": "Feature", "geometry": geometry} for geometry, _ in geometries
            ]
        }
    )
    pq.write_table(
        pa.table({"file_path": ["a.geojson"], "file_text": [text]}),
        tmp_path / "layer_files.parquet",
    )
    report_df = geojson_to_geopackage(spark, str(tmp_path), f"{tmp_path}/out")
    assert report_df.collect() == [
        ("a.geojson", "converted", "a.gpkg", 6, 1, 0, -7, 0, 8, 9.5)
    ]
    with closing(sqlite3.connect(tmp_path / "out/a.gpkg")) as conn:
        stored_wkb = [
            geopackage.blob_to_wkb(blob)
            for (blob,) in conn.execute("SELECT geom FROM a ORDER BY fid")
        ]
        assert conn.execute("SELECT z FROM gpkg_geometry_columns").fetchall() == [(2,)]
    assert stored_wkb == [wkb for _, wkb in geometries]


def test_failed_write_preserves_existing_file_and_removes_temp_file(spark, tmp_path):
    write_tree(tmp_path, {"layer": b"old"})
    with pytest.raises(RuntimeError), publishing(
        qualify_path(spark, tmp_path / "layer")
    ) as temp_uri:
        with open_output(temp_uri) as stream:
            stream.write(b"half")
        raise RuntimeError("the executor is lost")
    assert [(path.name, path.read_bytes()) for path in tmp_path.iterdir()] == [
        ("layer", b"old")
    ]


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("../outside", "text")], "file_path string, content string"
    )
    with pytest.raises(PythonException, match="not a plain path"):
        write_files(files_df, "content", str(tmp_path / "out"))
    assert not (tmp_path / "outside").exists()


def test_list_files_rejects_duplicate_folder_names(spark, tmp_path):
    with pytest.raises(ValueError, match="different names"):
        list_files(spark, [f"{tmp_path}/a/base", f"{tmp_path}/b/base"])
