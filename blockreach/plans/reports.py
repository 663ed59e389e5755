"""Queries that report coverage by area, by location and by technology."""

from pyspark.sql import DataFrame, SparkSession

from blockreach.operators import areas, locations, technologies
from blockreach.sources.warehouse import Warehouse


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up coverage totals by block group, tract, county, state and nation."""
    warehouse = Warehouse(spark, data_dir)
    return areas.roll_up(warehouse.blocks(), warehouse.offers())


def top_unserved_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 blocks with the most unserved housing units in each state."""
    warehouse = Warehouse(spark, data_dir)
    return areas.most_unserved(warehouse.blocks(), warehouse.offers())


def service_rule_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's coverage under alternative speed thresholds and technology eligibility rules."""
    return areas.rule_scenarios(Warehouse(spark, data_dir).offers())


def urban_rural_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and estimate the population without served-level broadband, by state and urban/rural type."""
    warehouse = Warehouse(spark, data_dir)
    return areas.urban_rural_coverage(warehouse.blocks(), warehouse.offers())


def hex_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count locations by service level per H3 cell, for heat maps that do not depend on block size."""
    return areas.coverage_by_map_cell(Warehouse(spark, data_dir).offers())


def residential_service_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the locations in each county that qualify as served only through business offers."""
    return areas.residential_gap(Warehouse(spark, data_dir).offers())


def locations_lacking_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """List underserved and unserved locations as funding candidates, with the service currently available."""
    return locations.lacking_service(Warehouse(spark, data_dir).offers())


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of up to 50 locations per state and service status for field audits."""
    return locations.stratified_sample(Warehouse(spark, data_dir).offers())


def technology_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute location counts and speed statistics by state and technology."""
    warehouse = Warehouse(spark, data_dir)
    return technologies.reach(warehouse.offers(), warehouse.rules)


def technology_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each state's locations by combination of eligible technologies, revealing copper-only locations."""
    warehouse = Warehouse(spark, data_dir)
    return technologies.combinations(warehouse.offers(), warehouse.rules)


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the maximum download speed per location, by state and nationally."""
    return technologies.speed_percentiles(Warehouse(spark, data_dir).offers())
