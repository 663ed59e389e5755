"""Coverage gaps and their distance from existing fiber."""

from pyspark.sql import DataFrame

from blockreach.functions.service import IS_FIBER, IS_SERVED
from blockreach.functions.sql import named
from blockreach.operators.borders import Borders
from blockreach.operators.coverage import with_internal_point
from blockreach.operators.graph import (
    EDGES_PER_TASK,
    connected_components,
    nearest_sources,
)
from blockreach.operators.nearest import nearest_within
from blockreach.scratch import materialize, materialize_lookup


def blocks_with_offers(offers: DataFrame, condition: str) -> DataFrame:
    """Return the distinct ``block_geoid`` values of offers matching a SQL condition."""
    return offers.filter(condition).select("block_geoid").distinct()


def nearest_fiber(
    blocks: DataFrame, offers: DataFrame, radius_km: float = 10.0
) -> DataFrame:
    """Find the nearest ``fiber_block`` within the radius, if any, for each inhabited block without fiber.

    Distances are measured between internal points; blocks without valid coordinates are excluded.
    """
    fiber_blocks = materialize(
        blocks_with_offers(offers, IS_FIBER).toDF("id"), "fiber-blocks"
    )
    points = (
        with_internal_point(blocks)
        .dropna(subset=["lat", "lon"])
        .withColumnRenamed("block_geoid", "id")
    )
    non_fiber_blocks = points.filter("housing20 > 0").join(
        fiber_blocks, "id", "left_anti"
    )
    matches = nearest_within(
        non_fiber_blocks, points.join(fiber_blocks, "id", "left_semi"), radius_km
    )
    return non_fiber_blocks.join(matches, "id", "left").selectExpr(
        "id AS block_geoid", "housing20", "site_id AS fiber_block", "distance_km"
    )


def hops_to_fiber(
    blocks: DataFrame, offers: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute the minimum border crossings (``hops``) from each block to a ``source_block`` with fiber."""
    block_ids = blocks.select("block_geoid")
    sources = block_ids.join(
        blocks_with_offers(offers, IS_FIBER), "block_geoid", "left_semi"
    ).toDF("node")
    distances = nearest_sources(
        materialize(sources, "fiber-blocks"), Borders(blocks).steps(), edges_per_task
    )
    return block_ids.join(
        distances.toDF("block_geoid", "hops", "source_block"), "block_geoid", "left"
    )


def contiguous_gaps(
    blocks: DataFrame, offers: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Group inhabited blocks with no served location into contiguous areas, returning one row per block."""
    served_blocks = blocks_with_offers(offers, f"eligible AND {IS_SERVED}")
    gaps = blocks.filter("housing20 > 0").join(
        served_blocks, "block_geoid", "left_anti"
    )
    gaps = materialize(gaps.select("block_geoid", "housing20", "geometry_wkb"), "gaps")
    nodes = gaps.selectExpr("block_geoid AS node", "housing20")
    components = connected_components(nodes, Borders(gaps).links(), edges_per_task)
    area_sizes = components.groupBy("component").agg(
        *named(area_blocks="count(*)", area_housing="sum(housing20)")
    )
    return components.join(
        materialize_lookup(area_sizes, "areas"), "component"
    ).selectExpr(
        "node AS block_geoid", "component AS area_id", "area_blocks", "area_housing"
    )
