"""Tests for vector tile output, using an independent decoder based on the Mapbox Vector Tile specification."""

import io
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, islice

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blockreach.jobs.layers import publish_tiles
from blockreach.operators.tiles import build_tile_pyramid
from tests.builders import polygon, square
from tests.plain import ring_area

SCHEMA = "block_geoid string, geometry_wkb binary, total_served long, total_underserved long, total_unserved long"


def _read_varints(stream: io.BytesIO) -> Iterator[int]:
    value = shift = 0
    while byte := stream.read(1):
        value = value | (byte[0] & 127) << shift
        shift = shift + 7
        if byte[0] < 128:
            yield value
            value = shift = 0


def _decode_zigzag(encoded: int) -> int:
    return encoded // 2 if encoded % 2 == 0 else -(encoded + 1) // 2


def _decode_message(data: bytes) -> dict[int, list]:
    stream = io.BytesIO(data)
    fields = defaultdict(list)
    for tag, value in batched(_read_varints(stream), 2):
        fields[tag // 8].append(stream.read(value) if tag % 8 == 2 else value)
    return fields


def _decode_rings(commands: bytes) -> list[list]:
    varints = _read_varints(io.BytesIO(commands))
    rings = []
    x = 0
    y = 0
    for count, command in (divmod(varint, 8) for varint in varints):
        if command == 7:
            rings[-1].append(rings[-1][0])
            continue
        if command == 1:
            rings.append([])
        for dx, dy in batched(islice(varints, 2 * count), 2):
            x = x + _decode_zigzag(dx)
            y = y + _decode_zigzag(dy)
            rings[-1].append((x, y))
    return rings


def _decode_features(tile: bytes) -> list[tuple[dict, list]]:
    [layer] = map(_decode_message, _decode_message(tile)[3])
    assert (layer[15], layer[1], layer[5]) == ([2], [b"coverage"], [4096])
    values = [
        value[1][0].decode() if 1 in value else _decode_zigzag(value[6][0])
        for value in map(_decode_message, layer[4])
    ]
    return [
        (
            {
                layer[3][key].decode(): values[value]
                for key, value in batched(_read_varints(io.BytesIO(feature[2][0])), 2)
            },
            _decode_rings(feature[4][0]),
        )
        for feature in map(_decode_message, layer[2])
    ]


def test_clips_large_block_to_tiles_and_aggregates_small_blocks_by_cell(
    spark, tmp_path
):
    rows = [
        ("large", polygon(square(-45, -45, 90), square(10, 10, 10)[::-1]), 1, 2, None),
        ("small", polygon(square(-100.01, 40, 0.001)), 10, 0, 5),
        ("twin", polygon(square(-100.02, 40, 0.001)), 20, 0, 5),
        ("nowhere", None, 7, 7, 7),
    ]
    tiles_df = publish_tiles(
        spark.createDataFrame(rows, SCHEMA), str(tmp_path), max_zoom=1
    )
    assert tiles_df.groupBy("zoom").sum("features", "blocks").orderBy(
        "zoom"
    ).collect() == [(0, 2, 3), (1, 6, 3)]

    (cell_attrs, [cell_ring]), (block_attrs, [outer_ring, hole]) = _decode_features(
        (tmp_path / "tiles/0/0/0.pbf").read_bytes()
    )
    assert cell_attrs == {
        "blocks": 2,
        "total_served": 30,
        "total_underserved": 0,
        "total_unserved": 10,
    }
    assert block_attrs == {
        "block_geoid": "large",
        "blocks": 1,
        "total_served": 1,
        "total_underserved": 2,
    }
    assert (min(cell_ring), ring_area(cell_ring)) == ((896, 1536), 32 * 32)
    assert min(outer_ring) == pytest.approx((1536, 1473), abs=4)
    assert ring_area(outer_ring) > 0 > ring_area(hole)

    [(_, [northeast_ring, _])] = _decode_features(
        (tmp_path / "tiles/1/1/0.pbf").read_bytes()
    )
    assert (min(northeast_ring)[0], max(northeast_ring)) == (-64, (1024, 4096 + 64))


def test_dense_tile_is_written_as_one_file_with_all_blocks(spark, tmp_path):
    geometries = F.array(
        F.lit(polygon(square(1, 1, 30))), F.lit(polygon(square(1, 1, 1e-6)))
    )
    blocks_df = spark.range(60_000).select(
        F.expr("string(id)"), F.get(geometries, F.expr("int(id % 2)")), *[F.lit(1)] * 3
    )
    tiles_df = publish_tiles(
        blocks_df.toDF(*StructType.fromDDL(SCHEMA).names), str(tmp_path), max_zoom=0
    )
    assert tiles_df.select("zoom", "tile_x", "tile_y", "features").collect() == [
        (0, 0, 0, 60_000)
    ]
    [tile_path] = tmp_path.rglob("*.pbf")
    block_ids = [
        int(attrs["block_geoid"])
        for attrs, _ in _decode_features(tile_path.read_bytes())
    ]
    assert sorted(block_ids) == list(range(60_000))


def test_ring_simplification_removes_collinear_vertices_and_spikes(spark):
    vertices = [
        *((0, y / 9) for y in range(361)),
        (40, 40),
        (40, 20),
        (60, 20),
        (40, 20),
        (40, 0),
        (0, 0),
    ]
    [tile] = build_tile_pyramid(
        spark.createDataFrame([("a", polygon(vertices), 0, 0, 0)], SCHEMA), max_zoom=0
    ).collect()
    [(_, [ring])] = _decode_features(tile.tile)
    assert (
        len(ring) <= 6
        and {x for x, _ in ring} == {2048, 2504}
        and ring_area(ring) == 456 * 496
    )


def test_rerun_removes_stale_tiles(spark, tmp_path):
    for max_zoom in (1, 0):
        publish_tiles(
            spark.createDataFrame([("a", polygon(square(1, 1)), 0, 0, 0)], SCHEMA),
            str(tmp_path),
            max_zoom,
        )
    assert list((tmp_path / "tiles").rglob("*.pbf")) == [tmp_path / "tiles/0/0/0.pbf"]
