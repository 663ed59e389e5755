"""Coverage map layers: bounding-box block extracts and blocks dissolved into tracts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach.formats.rings import polygons_from_segments
from blockreach.formats.wkb import Shape, encode_wkb
from blockreach.functions.geoid import TRACT
from blockreach.functions.geometry import SEGMENT_COLUMNS, segment_length, wkb_bounds
from blockreach.functions.sql import named
from blockreach.operators.borders import ring_segments
from blockreach.operators.coverage import with_totals
from blockreach.scratch import materialize


class MapWindow(NamedTuple):
    """A longitude/latitude bounding box."""

    west: float
    south: float
    east: float
    north: float


def window_extract(
    blocks: DataFrame, offers: DataFrame, window: MapWindow
) -> DataFrame:
    """Return blocks whose bounding box overlaps or touches the window, unclipped, with bounds and totals.

    Blocks are filtered first so that only their offers are aggregated.
    """
    intersects = (
        (F.col("max_lon") >= window.west)
        & (F.col("min_lon") <= window.east)
        & (F.col("max_lat") >= window.south)
        & (F.col("min_lat") <= window.north)
    )
    window_blocks = materialize(
        blocks.select("*", wkb_bounds("geometry_wkb")).filter(intersects), "window"
    )
    return with_totals(
        window_blocks, offers.join(window_blocks, "block_geoid", "left_semi")
    )


def _encode_outlines(outlines: pa.Array) -> pa.Array:
    multipolygons = (
        polygons_from_segments(np.asarray(outline.values).reshape(-1, 4))
        for outline in outlines
    )
    return pa.array(
        [polygons and encode_wkb(Shape(True, polygons)) for polygons in multipolygons],
        pa.binary(),
    )


def dissolve_tracts(blocks: DataFrame) -> DataFrame:
    """Return each tract outline's segment count, length and MultiPolygon (null if it does not close).

    Interior borders occur twice and are removed by a native aggregation, so only the outline
    segments are collected and assembled into rings.
    """
    outlines = (
        ring_segments(blocks)
        .groupBy(*named(tract_geoid=TRACT), *SEGMENT_COLUMNS)
        .count()
        .filter("count = 1")
        .groupBy("tract_geoid")
        .agg(
            F.count("*").alias("outline_segments"),
            F.sum(segment_length()).alias("outline_length"),
            F.flatten(F.sort_array(F.collect_list(F.array(*SEGMENT_COLUMNS)))).alias(
                "outline"
            ),
        )
    )
    return outlines.withColumn(
        "geometry_wkb", F.arrow_udf(_encode_outlines, "binary")("outline")
    ).drop("outline")


def tract_layer(blocks: DataFrame, offers: DataFrame) -> DataFrame:
    """Return one row per tract with its block count, served and underserved totals and dissolved outline."""
    tract_aggs = named(
        blocks="count(*)",
        total_served="sum(total_served)",
        total_underserved="sum(total_underserved)",
    )
    tracts = (
        with_totals(blocks, offers).groupBy(*named(tract_geoid=TRACT)).agg(*tract_aggs)
    )
    return tracts.join(dissolve_tracts(blocks), "tract_geoid", "left").fillna(0)
