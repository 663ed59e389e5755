"""Queries that fit a model and return its predictions for each block or tract."""

from pyspark.sql import DataFrame, SparkSession

from blockreach.operators import models
from blockreach.sources.warehouse import Warehouse


def fiber_presence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each block's fiber probability to identify blocks that resemble fiber markets but have no fiber."""
    warehouse = Warehouse(spark, data_dir)
    return models.predict_fiber_presence(warehouse.blocks(), warehouse.offers())


def served_share_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each block's share of served locations and compute the shortfall in actual coverage."""
    warehouse = Warehouse(spark, data_dir)
    return models.served_share(warehouse.blocks(), warehouse.offers())


def housing_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return housing unit counts for every block, imputing values missing from the census."""
    warehouse = Warehouse(spark, data_dir)
    return models.estimate_housing_units(warehouse.blocks(), warehouse.offers())


def tract_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster census tracts into five market segments by technology mix."""
    return models.market_segments(Warehouse(spark, data_dir).offers())
