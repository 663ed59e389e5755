"""Offer-level queries: validation, enrichment, speed tiers and the best offer per location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach.functions.sql import named, is_in
from blockreach.functions.summary_json import technology_json
from blockreach.functions.text import join_ids
from blockreach.jobs.offers import extract_states, validate_offers
from blockreach.model import CATEGORIES, LOCATION_KEY, TIER_KEY
from blockreach.operators import summaries
from blockreach.operators.providers import with_holding_company
from blockreach.operators.statistics import best_offers
from blockreach.scratch import new_folder
from blockreach.sources.warehouse import Warehouse

_SPEED_TIER = ("download", "upload", "low_latency")


def quarantine_offers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the release into valid and quarantined rows; return the quarantined rows with rejection reasons."""
    output = output or new_folder(spark, "validated")
    warehouse = Warehouse(spark, data_dir)
    _, quarantined_df = validate_offers(
        warehouse.table("availability"), output, warehouse.rules
    )
    return quarantined_df


def enrich_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized offers enriched with holding company, technology name, eligibility and score."""
    warehouse = Warehouse(spark, data_dir)
    provider_columns = ("provider_id", "brand_name", "holding_company")
    return with_holding_company(warehouse.offers(), warehouse.companies()).select(
        *LOCATION_KEY,
        *provider_columns,
        "tech_name",
        "eligible",
        "category",
        *_SPEED_TIER,
        "score"
    )


def select_state_offers(
    spark: SparkSession,
    data_dir: str,
    states: tuple[str, ...] = ("AB..AD", "TH", "AY", "OI", "XX"),
    output: str | None = None,
) -> DataFrame:
    """Write each selected state's offers to its own folder; return offer, block and provider counts per state."""
    output = output or new_folder(spark, "extract")
    warehouse = Warehouse(spark, data_dir)
    extract_df, selection = extract_states(
        warehouse.table("availability"),
        output,
        states,
        warehouse.states,
        warehouse.rules,
    )
    offer_counts_df = extract_df.groupBy(
        "state_folder", "block_geoid", "provider_id"
    ).count()
    state_counts_df = offer_counts_df.groupBy("state_folder").agg(
        F.sum("count").alias("offers"),
        F.count_distinct("block_geoid").alias("blocks"),
        F.count_distinct("provider_id").alias("providers"),
    )
    states_df = warehouse.table("state_codes").filter(
        is_in("state_fips", selection.fips_codes)
    )
    states_df = states_df.withColumn(
        "state_folder", F.concat_ws("_", *states_df.columns)
    ).drop("state_name")
    return (
        states_df.join(state_counts_df, "state_folder", "left")
        .select(*states_df.columns, *state_counts_df.columns[1:])
        .fillna(0)
    )


def tier_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location IDs and count for each speed tier, by block, technology, brand and category."""
    tiers_df = summaries.collect_tiers(
        Warehouse(spark, data_dir).offers(), ["block_geoid"]
    )
    location_columns = named(
        location_ids=join_ids("locations"), locations="bigint(size(locations))"
    )
    return tiers_df.select("block_geoid", *TIER_KEY, *location_columns)


def brand_offerings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per block, technology and brand with its holding company and a JSON summary of its tiers."""
    warehouse = Warehouse(spark, data_dir)
    brand_map = F.create_map("brand_name", F.struct("holding_company", *CATEGORIES))
    return summaries.brand_offerings(warehouse.offers(), warehouse.companies()).select(
        "block_geoid",
        "tech_name",
        "brand_name",
        "holding_company",
        technology_json(brand_map).alias("summary_json"),
    )


def best_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best eligible offer for each location."""
    return best_offers(Warehouse(spark, data_dir).offers()).select(
        *LOCATION_KEY, "score", *TIER_KEY
    )


def best_offer_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best eligible offer of every location for residential, business and mixed service."""
    best_offers_df = best_offers(Warehouse(spark, data_dir).offers(), per_category=True)
    return best_offers_df.select(
        *LOCATION_KEY, "category", "score", "tech_name", "brand_name", *_SPEED_TIER
    )
