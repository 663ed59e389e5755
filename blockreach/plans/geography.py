"""Spatial queries on census block geometries."""

from pyspark.sql import DataFrame, SparkSession

from blockreach.functions.geometry import BOUNDS_COLUMNS
from blockreach.jobs.layers import publish_tiles
from blockreach.operators import gaps, maps
from blockreach.operators.borders import Borders
from blockreach.operators.coverage import TOTALS, with_totals
from blockreach.operators.projects import assign_project_areas
from blockreach.scratch import new_folder
from blockreach.sinks.tables import write_table
from blockreach.sources.warehouse import Warehouse


def map_window_extract(
    spark: SparkSession,
    data_dir: str,
    window: maps.MapWindow = maps.MapWindow(-93.07, 25.005, -84.5, 29.1),
    output: str | None = None,
) -> DataFrame:
    """Write the blocks in a bounding box with their geometry and return their bounds and coverage totals."""
    output = output or new_folder(spark, "extract")
    warehouse = Warehouse(spark, data_dir)
    extract_df = maps.window_extract(warehouse.blocks(), warehouse.offers(), window)
    return write_table(extract_df, output).select(
        "block_geoid", *BOUNDS_COLUMNS, *TOTALS
    )


def tract_coverage_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return tract boundaries with coverage totals for overview maps."""
    output = output or new_folder(spark, "tracts")
    warehouse = Warehouse(spark, data_dir)
    return write_table(maps.tract_layer(warehouse.blocks(), warehouse.offers()), output)


def coverage_map_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish block coverage as vector tiles for zoom levels 0 to 12 and return each tile with its totals."""
    output = output or new_folder(spark, "tiles")
    warehouse = Warehouse(spark, data_dir)
    return publish_tiles(with_totals(warehouse.blocks(), warehouse.offers()), output)


def block_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of adjacent census blocks with the length of their shared border."""
    return Borders(Warehouse(spark, data_dir).blocks()).neighbors()


def nearest_fiber_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest fiber block within 10 km of each inhabited block without fiber."""
    warehouse = Warehouse(spark, data_dir)
    return gaps.nearest_fiber(warehouse.blocks(), warehouse.offers())


def fiber_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block's hop distance to existing fiber in the block adjacency graph."""
    warehouse = Warehouse(spark, data_dir)
    return gaps.hops_to_fiber(warehouse.blocks(), warehouse.offers())


def unserved_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group inhabited blocks with no served locations into contiguous areas and compute each area's size."""
    warehouse = Warehouse(spark, data_dir)
    return gaps.contiguous_gaps(warehouse.blocks(), warehouse.offers())


def funding_project_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign blocks that lack service to compact, contiguous project areas of about 250 housing units."""
    warehouse = Warehouse(spark, data_dir)
    return assign_project_areas(warehouse.blocks(), warehouse.offers())
