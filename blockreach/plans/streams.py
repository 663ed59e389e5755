"""Queries that run a streaming job over all available input and return its result table."""

from pyspark.sql import DataFrame, SparkSession

from blockreach.functions.sql import named
from blockreach.functions.text import join_ids
from blockreach.model import LOCATION_KEY, TIER_KEY
from blockreach.operators.changes import prepare_changes
from blockreach.operators.offers import prepare_offers, score
from blockreach.scratch import new_folder
from blockreach.sources.deliveries import STATE_FOLDER
from blockreach.sources.warehouse import Warehouse
from blockreach.streaming.changes import (
    alert_on_service_loss,
    count_daily_changes,
    track_latest_changes,
)
from blockreach.streaming.coverage import merge_arriving_summaries, track_block_coverage
from blockreach.streaming.files import ingest_arrivals


def _read_change_stream(warehouse: Warehouse) -> DataFrame:
    return prepare_changes(warehouse.stream("availability_changes"), warehouse.rules)


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest availability files incrementally and return counts per state folder and technology."""
    output = output or new_folder(spark, "ingest")
    warehouse = Warehouse(spark, data_dir)
    file_stream = warehouse.stream("lake_files")
    offers = ingest_arrivals(
        file_stream, output, warehouse.states, warehouse.rules
    ).result()
    count_exprs = named(
        files="count(DISTINCT file_path)",
        offers="count(*)",
        blocks="count(DISTINCT block_geoid)",
        locations=f"count(DISTINCT {', '.join(LOCATION_KEY)})",
    )
    return (
        score(offers, warehouse.rules)
        .groupBy(*STATE_FOLDER, "tech_name")
        .agg(*count_exprs)
    )


def stream_block_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain served, underserved and unserved counts per census block from the offer stream."""
    output = output or new_folder(spark, "live-coverage")
    warehouse = Warehouse(spark, data_dir)
    offers = prepare_offers(warehouse.stream("availability"), warehouse.rules)
    return track_block_coverage(offers, warehouse.blocks(), output).result()


def stream_summary_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge summary chunks into a stored table of tiers."""
    output = output or new_folder(spark, "tiers")
    warehouse = Warehouse(spark, data_dir)
    job = merge_arriving_summaries(
        warehouse.stream("stored_summaries"), output, warehouse.rules
    )
    location_columns = named(
        location_ids=join_ids("locations"), locations="bigint(size(locations))"
    )
    return job.result().select(
        "block_geoid",
        *TIER_KEY,
        *location_columns,
        "first_summary_id",
        "last_summary_id",
    )


def stream_latest_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the latest correction for each offer in the change feed."""
    output = output or new_folder(spark, "latest-changes")
    changes = _read_change_stream(Warehouse(spark, data_dir))
    return track_latest_changes(changes, output).result()


def stream_daily_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count deduplicated corrections per day and technology, reporting those over a week late separately."""
    output = output or new_folder(spark, "daily-changes")
    changes = _read_change_stream(Warehouse(spark, data_dir))
    return count_daily_changes(changes, output).result()


def stream_service_loss_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on each correction that withdraws or downgrades a location's only served-level offer."""
    output = output or new_folder(spark, "alerts")
    warehouse = Warehouse(spark, data_dir)
    return alert_on_service_loss(
        _read_change_stream(warehouse), warehouse.offers(), output
    ).result()
