"""Streaming jobs that update block coverage and summaries as offers and summary chunks arrive."""

from pyspark.sql import DataFrame

from blockreach.functions.service import unserved_count
from blockreach.functions.sql import exprs_to_columns, named
from blockreach.model import DEFAULT_RULES, LOCATION_KEY, TIER_KEY, ServiceRules
from blockreach.operators.coverage import TOTALS
from blockreach.operators.statistics import block_totals, location_levels
from blockreach.operators.summaries import (
    unpivot_technologies,
    explode_tiers,
    merge_tiers,
)
from blockreach.scratch import materialize, materialize_lookup
from blockreach.sinks.tables import KeyedTable
from blockreach.sizing import repartition_small_scan
from blockreach.streaming.runner import RunningJob, start


def track_block_coverage(
    offers: DataFrame,
    blocks: DataFrame,
    output: str,
    trigger_interval: str | None = None,
) -> RunningJob:
    """Upsert the totals of each census block affected by a batch of offers into ``<output>/coverage``.

    Each batch is pre-aggregated to the highest level per location before the shuffle.
    ``<output>/locations`` stores each location's all-time maximum, from which the affected blocks are
    recomputed. The stream is therefore stateless and needs no watermark, so late offers are never dropped.
    """
    levels_table = KeyedTable(
        offers.sparkSession, f"{output}/locations", LOCATION_KEY, version=["level"]
    )
    coverage_table = KeyedTable(
        offers.sparkSession, f"{output}/coverage", ["block_geoid"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_levels = materialize(location_levels(batch_df), "arrived-locations")
        levels_table.upsert(batch_levels, batch_id)
        changed_blocks = materialize_lookup(
            batch_levels.select("block_geoid").distinct(), "changed-blocks"
        )
        counts = block_totals(levels_table.read(only=changed_blocks)).join(
            blocks, "block_geoid"
        )
        totals = counts.withColumns(
            exprs_to_columns(total_unserved=unserved_count("housing20"))
        )
        coverage_table.upsert(
            totals.select("block_geoid", "housing20", *TOTALS), batch_id
        )

    return start(
        offers.select(*LOCATION_KEY, "level"),
        process_batch,
        coverage_table,
        output,
        trigger_interval,
    )


def merge_arriving_summaries(
    chunks: DataFrame,
    output: str,
    rules: ServiceRules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> RunningJob:
    """Merge summary chunks into ``<output>/tiers``, upserting only the tiers affected by each batch.

    Each tier row has its sorted ``locations`` and the first and last ``summary_id`` that listed a location.
    """
    table = KeyedTable(
        chunks.sparkSession, f"{output}/tiers", ["block_geoid", *TIER_KEY]
    )
    summary_id_columns = named(
        first_summary_id="summary_id", last_summary_id="summary_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tiers = explode_tiers(
            unpivot_technologies(
                repartition_small_scan(batch_df, "summary_id"), rules.technologies
            )
        )
        tiers = tiers.filter("size(locations) > 0").select(
            *table.keys, "locations", *summary_id_columns
        )
        if table.exists():
            tiers = materialize(tiers, "arrived-tiers")
            tiers = tiers.unionByName(table.read(only=tiers))
        summary_id_aggs = {
            "first_summary_id": "min(first_summary_id)",
            "last_summary_id": "max(last_summary_id)",
        }
        table.upsert(merge_tiers(tiers, ["block_geoid"], **summary_id_aggs), batch_id)

    return start(chunks, process_batch, table, output, trigger_interval)
