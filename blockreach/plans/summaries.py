"""Queries on stored summary chunks, whose technology columns hold JSON strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach.functions import tiers
from blockreach.functions.sql import named
from blockreach.functions.summary_json import parse_technology, technology_json
from blockreach.functions.text import join_ids
from blockreach.jobs.summaries import write_merged_summaries, write_typed_values
from blockreach.model import DEFAULT_RULES, TIER_KEY, Speed
from blockreach.operators import summaries
from blockreach.operators.columns import convert_columns
from blockreach.operators.coverage import TOTALS, score_summaries
from blockreach.scratch import new_folder
from blockreach.sizing import repartition_small_scan
from blockreach.sources.warehouse import Warehouse

_CHUNK_KEY = ("summary_id", "block_geoid")


def _read_chunks(warehouse: Warehouse) -> DataFrame:
    return repartition_small_scan(warehouse.table("stored_summaries"), "summary_id")


def _read_typed_chunks(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return convert_columns(
        _read_chunks(Warehouse(spark, data_dir)), columns, parse_technology
    )


def merge_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge overlapping chunks into one stored summary per block and return the summaries as JSON."""
    output = output or new_folder(spark, "merged")
    merged_df, _ = write_merged_summaries(
        _read_chunks(Warehouse(spark, data_dir)), output
    )
    return summaries.summaries_as_json(merged_df.drop("summary_id"))


def flatten_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each chunk into distinct offers, one row per technology, brand, category, tier and location."""
    warehouse = Warehouse(spark, data_dir)
    offers = summaries.flatten(_read_chunks(warehouse), warehouse.rules.technologies)
    return offers.select(
        "summary_id", *TIER_KEY, "location_id", "block_geoid", "holding_company"
    ).distinct()


def score_stored_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute block service statistics from the chunks without reading their source files."""
    warehouse = Warehouse(spark, data_dir)
    scored_df = score_summaries(_read_chunks(warehouse), warehouse.rules)
    return scored_df.select("block_geoid", "total_bsls", "residential_bsls", *TOTALS)


def normalize_summary_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store parsed, normalized technology values, flag malformed ones and return the rest as canonical JSON."""
    output = output or new_folder(spark, "typed-values")
    warehouse = Warehouse(spark, data_dir)
    typed_df = write_typed_values(_read_chunks(warehouse), output, warehouse.rules)
    value = F.col("value")
    return typed_df.select(
        "summary_id",
        "tech_name",
        "status",
        F.size(F.coalesce(F.map_keys(value), F.array())).cast("bigint").alias("brands"),
        F.size(tiers.flatten_tiers(value)).cast("bigint").alias("tiers"),
        technology_json(value).alias("summary_json"),
    )


def technology_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct locations per technology in each chunk."""
    chunks = _read_chunks(Warehouse(spark, data_dir)).select(
        *_CHUNK_KEY, *DEFAULT_RULES.columns
    )
    return convert_columns(
        chunks,
        DEFAULT_RULES.columns,
        lambda text: tiers.count_distinct(tiers.locations(parse_technology(text))),
    )


def locations_meeting_threshold(
    spark: SparkSession,
    data_dir: str,
    column: str = "licfwa",
    speed: Speed = Speed(100, 20),
) -> DataFrame:
    """Count the locations per chunk where a technology meets the speed threshold with low latency."""
    qualifying_ids = tiers.locations(column, tiers.meets_threshold(speed))
    chunks = _read_typed_chunks(spark, data_dir, [column])
    return chunks.select(
        *_CHUNK_KEY, tiers.count_distinct(qualifying_ids).alias("locations")
    )


def locations_below_threshold(
    spark: SparkSession,
    data_dir: str,
    column: str = "cable",
    speed: Speed = Speed(400, 100),
) -> DataFrame:
    """Count the locations per chunk with a below-threshold or high-latency tier of a technology.

    A location is counted even if it also has a tier that meets the threshold.
    """
    below_threshold_ids = tiers.locations(column, tiers.below_threshold(speed))
    chunks = _read_typed_chunks(spark, data_dir, [column])
    return chunks.select(
        *_CHUNK_KEY, tiers.count_distinct(below_threshold_ids).alias("locations")
    )


def below_threshold_location_list(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("cable", "copper"),
    speed: Speed = Speed(400, 100),
) -> DataFrame:
    """List the locations per chunk in below-threshold or high-latency tiers of the given technologies.

    Duplicate location IDs are preserved.
    """
    below_threshold_ids = F.concat(
        *[tiers.locations(column, tiers.below_threshold(speed)) for column in columns]
    )
    chunks = _read_typed_chunks(spark, data_dir, columns).withColumn(
        "ids", F.sort_array(below_threshold_ids)
    )
    return chunks.select(
        *_CHUNK_KEY, *named(location_ids=join_ids("ids"), entries="bigint(size(ids))")
    )


def multi_technology_location_count(
    spark: SparkSession, data_dir: str, speed: Speed = Speed(400, 100)
) -> DataFrame:
    """Count the locations per chunk with a wired tier that meets the speed threshold.

    Returns one count for each of two sets of per-technology latency filters.
    """
    latency_filters = {
        "mixed_latency_locations": {"cable": True, "copper": False, "fiber": False},
        "low_latency_locations": {"cable": True, "copper": True, "fiber": True},
    }
    count_exprs = [
        tiers.count_distinct(
            *[
                tiers.locations(column, tiers.meets_threshold(speed, low_latency))
                for column, low_latency in filters.items()
            ]
        ).alias(name)
        for name, filters in latency_filters.items()
    ]
    return _read_typed_chunks(spark, data_dir, ["cable", "copper", "fiber"]).select(
        *_CHUNK_KEY, *count_exprs
    )
