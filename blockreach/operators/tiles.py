"""A vector tile pyramid of block coverage, in the Web Mercator ``zoom/x/y`` scheme.

The maximum zoom renders every block. At lower zooms a block gets its own feature only if it spans a
*cell*, 1/128 of a tile's width; smaller blocks are aggregated into one square per cell. The zoom 0
tile thus covers the nation without storing every block, and metrics sum to the same totals at every zoom.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach.formats.vector_tile import EXTENT, encode_tile
from blockreach.functions import tile_geometry
from blockreach.functions.geometry import shape_from_wkb, wkb_bounds
from blockreach.functions.sql import exprs_to_columns, named
from blockreach.functions.tile_geometry import PIXEL, grid_cell_rings, world_x, world_y
from blockreach.operators.coverage import TOTALS
from blockreach.scratch import materialize
from blockreach.sizing import distribute_work

LAYER = "coverage"
TILE_KEY = ("zoom", "tile_x", "tile_y")
METRICS = ("blocks", *TOTALS)

_CELLS_PER_SIDE = 128
_ATTRIBUTES = ("block_geoid", *METRICS)


def _encode_tiles(tiles: pa.Array) -> pa.Array:
    return pa.array(
        [encode_tile(LAYER, _ATTRIBUTES, features.as_py()) for features in tiles],
        pa.binary(),
    )


def _apply_steps(df: DataFrame, steps: list[str]) -> DataFrame:
    for step in steps:
        df = df.withColumns(exprs_to_columns(polygons=step))
    return df


def _block_features(blocks: DataFrame) -> DataFrame:
    """Build a feature for every tile a block is visible in; ``counted`` marks the tile containing its center.

    Blocks are clipped to tile columns first, so each tile clips only its column's part of a large block.
    """
    tile_columns = blocks.selectExpr(
        "*", "explode(sequence(int(west * tiles), int(east * tiles))) AS tile_x"
    )
    tile_columns = _apply_steps(
        distribute_work(tile_columns, "block_geoid", "zoom", "tile_x"),
        tile_geometry.clipping_steps("x"),
    )
    tiles = tile_columns.selectExpr(
        "*", "explode(sequence(int(north * tiles), int(south * tiles))) AS tile_y"
    )
    # A sliver thinner than a pixel is rendered as a single pixel in the tile where it is counted.
    fallback_rings = grid_cell_rings(
        *(f"floor({axis} * tiles * {EXTENT // PIXEL})" for axis in "xy"), PIXEL
    )
    return (
        _apply_steps(
            tiles,
            tile_geometry.clipping_steps("y") + tile_geometry.simplification_steps(),
        )
        # Use explode so the rings are evaluated only once, even though the filter below also references them.
        .selectExpr("*", f"explode(array({tile_geometry.visible_rings()})) AS rings")
        .withColumns(
            exprs_to_columns(
                blocks="1L",
                counted="int(x * tiles) = tile_x AND int(y * tiles) = tile_y",
            )
        )
        .filter("counted OR size(rings) > 0")
        .selectExpr(
            *TILE_KEY,
            *_ATTRIBUTES,
            "counted",
            f"IF(size(rings) > 0, rings, {fallback_rings}) AS rings",
        )
    )


def _cell_features(small_blocks: DataFrame) -> DataFrame:
    """Build one square feature per cell, summing the metrics of the blocks centered in it."""
    cell_keys = named(
        cell_x=f"int(x * tiles * {_CELLS_PER_SIDE})",
        cell_y=f"int(y * tiles * {_CELLS_PER_SIDE})",
    )
    aggregates = named(
        blocks="count(*)", **{total: f"sum({total})" for total in TOTALS}
    )
    feature_columns = named(
        tile_x=f"int(cell_x DIV {_CELLS_PER_SIDE})",
        tile_y=f"int(cell_y DIV {_CELLS_PER_SIDE})",
        counted="true",
        rings=grid_cell_rings("cell_x", "cell_y", EXTENT // _CELLS_PER_SIDE),
    )
    return (
        small_blocks.groupBy("zoom", *cell_keys)
        .agg(*aggregates)
        .select("zoom", *METRICS, *feature_columns)
    )


def build_tile_pyramid(coverage: DataFrame, max_zoom: int = 12) -> DataFrame:
    """Build one encoded ``tile`` per ``TILE_KEY`` from zoom 0 up, with its ``features`` count and ``METRICS``.

    Takes blocks with geometry and totals; blocks with missing or unparseable geometry are dropped.
    """
    if not 0 <= max_zoom <= 22:
        raise ValueError("max_zoom must lie between 0 and 22")
    bbox = named(
        west=world_x("min_lon"),
        east=world_x("max_lon"),
        north=world_y("max_lat"),
        south=world_y("min_lat"),
    )
    projected_blocks = (
        coverage.withColumn("polygons", shape_from_wkb("geometry_wkb")["polygons"])
        .select("*", wkb_bounds("geometry_wkb"))
        .filter("min_lon IS NOT NULL")
        .select(
            "block_geoid",
            *TOTALS,
            *bbox,
            *named(polygons=tile_geometry.project_polygons()),
        )
    )
    blocks_by_zoom = (
        materialize(projected_blocks, "mapped-blocks")
        .selectExpr("*", f"explode(sequence(0, {max_zoom})) AS zoom")
        .withColumns(
            exprs_to_columns(
                tiles="shiftleft(1, zoom)",
                x="(west + east) / 2",
                y="(north + south) / 2",
            )
        )
    )
    has_own_feature = f"zoom = {max_zoom} OR greatest(east - west, south - north) * tiles * {_CELLS_PER_SIDE} >= 1"
    features = _block_features(blocks_by_zoom.filter(has_own_feature)).unionByName(
        _cell_features(blocks_by_zoom.filter(f"NOT ({has_own_feature})")),
        allowMissingColumns=True,
    )
    aggregates = named(
        features="count(*)",
        **{
            metric: f"coalesce(sum({metric}) FILTER (WHERE counted), 0)"
            for metric in METRICS
        },
        tile=f"sort_array(collect_list(struct({', '.join(_ATTRIBUTES)}, commands)))",
    )
    return (
        features.withColumns(
            exprs_to_columns(commands=tile_geometry.encode_geometry_commands("rings"))
        )
        .groupBy(*TILE_KEY)
        .agg(*aggregates)
        .withColumn("tile", F.arrow_udf(_encode_tiles, "binary")("tile"))
    )
