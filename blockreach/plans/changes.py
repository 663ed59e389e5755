"""Queries for changes over time: differences between releases and provider corrections."""

from pyspark.sql import DataFrame, SparkSession

from blockreach.jobs import corrections
from blockreach.operators import releases
from blockreach.operators.changes import prepare_changes, validity_periods
from blockreach.scratch import new_folder
from blockreach.sources.warehouse import Warehouse


def _load_release_offers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    return warehouse.offers("availability_prior"), warehouse.offers()


def release_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each county's locations by service level transition from the prior release to the current one."""
    return releases.status_changes(*_load_release_offers(spark, data_dir))


def release_offer_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers added, removed, upgraded and downgraded between releases, per provider and technology."""
    return releases.offer_differences(*_load_release_offers(spark, data_dir))


def fiber_buildout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each provider's new fiber locations by prior service, separating new coverage from overbuild."""
    return releases.new_fiber(*_load_release_offers(spark, data_dir))


def apply_offer_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the release to an offer table, merge the corrections in monthly batches and return the offers."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_folder(spark, "corrected")
    table = corrections.OfferTable.create(warehouse.offers(), f"{output}/offers")
    corrections.merge_by_month(
        table,
        warehouse.table("availability_changes"),
        f"{output}/quarantine",
        warehouse.rules,
    )
    return table.read()


def refresh_changed_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the release's block statistics, then recompute only the blocks affected by corrections."""
    output = output or new_folder(spark, "block-statistics")
    warehouse = Warehouse(spark, data_dir)
    offers = warehouse.offers()
    changes = prepare_changes(warehouse.table("availability_changes"), warehouse.rules)
    table = corrections.write_block_statistics(offers, output)
    corrections.refresh_block_statistics(table, offers, changes, warehouse.rules)
    return corrections.read_block_statistics(table)


def offer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period of each corrected offer version (SCD Type 2) for point-in-time lookups."""
    warehouse = Warehouse(spark, data_dir)
    return validity_periods(
        prepare_changes(warehouse.table("availability_changes"), warehouse.rules)
    )
