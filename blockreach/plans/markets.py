"""Queries on providers, their ownership and market competition."""

from pyspark.sql import DataFrame, SparkSession

from blockreach.operators import families, footprints, markets, upgrades
from blockreach.operators.providers import ownership_periods
from blockreach.scratch import new_folder
from blockreach.sinks.tables import write_table
from blockreach.sources.warehouse import Warehouse


def holding_company_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each holding company's national footprint across its providers and brands."""
    warehouse = Warehouse(spark, data_dir)
    return markets.company_footprints(warehouse.offers(), warehouse.companies())


def county_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's market concentration and location counts by number of serving companies."""
    warehouse = Warehouse(spark, data_dir)
    return markets.competition(warehouse.offers(), warehouse.companies())


def provider_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the locations served by both providers in each pair, and those a merger would leave without competition."""
    return markets.service_overlap(Warehouse(spark, data_dir).offers())


def provider_exit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the locations whose service level would drop if a provider exited, by state and provider."""
    return markets.exit_impact(Warehouse(spark, data_dir).offers())


def upgrade_partner_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten providers per state whose upgrades would cover the most locations not yet served."""
    return upgrades.pick_partners(Warehouse(spark, data_dir).offers())


def provider_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers into corporate families by shared registration numbers and holding companies."""
    warehouse = Warehouse(spark, data_dir)
    availability_df = warehouse.table("availability")
    return families.with_family_sizes(
        families.find_families(availability_df, warehouse.table("provider_lists")),
        availability_df,
    )


def ownership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each provider's holding company history (SCD Type 2) from successive provider list snapshots."""
    return ownership_periods(Warehouse(spark, data_dir).table("provider_lists"))


def approx_location_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch per provider and county, then roll up approximate location counts to the national level."""
    output = output or new_folder(spark, "sketches")
    sketches_df = footprints.county_sketches(Warehouse(spark, data_dir).offers())
    return footprints.estimate_locations(write_table(sketches_df, output))


def similar_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider pairs that report mostly the same blocks, which may indicate resale or duplicate filings."""
    return footprints.similar_providers(Warehouse(spark, data_dir).offers())
