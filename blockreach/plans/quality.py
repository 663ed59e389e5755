"""Data quality checks on provider filings."""

from pyspark.sql import DataFrame, SparkSession

from blockreach.operators import quality
from blockreach.sources.warehouse import Warehouse


def census_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks where offers and census data are inconsistent, including offers omitted from all coverage layers."""
    warehouse = Warehouse(spark, data_dir)
    return quality.census_discrepancies(warehouse.blocks(), warehouse.offers())


def location_block_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location IDs filed under multiple blocks, which are double-counted in block statistics."""
    return quality.block_conflicts(Warehouse(spark, data_dir).offers())


def ambiguous_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brands with multiple spellings or providers, which split or conflate entries in block summaries."""
    warehouse = Warehouse(spark, data_dir)
    return quality.brand_ambiguities(warehouse.offers(), warehouse.companies())


def speed_claim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find advertised download speeds over 50 times their technology's median, e.g. those filed in the wrong unit."""
    return quality.speed_outliers(Warehouse(spark, data_dir).offers())
