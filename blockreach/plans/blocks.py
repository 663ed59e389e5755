"""Block-level queries: the summary, statistics and coverage record of each census block."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach.jobs.coverage import (
    StatePublisher,
    rebuild_states,
    resume_build,
    write_coverage,
)
from blockreach.jobs.summaries import write_summaries
from blockreach.operators import statistics
from blockreach.operators.coverage import TOTALS, with_totals
from blockreach.operators.summaries import summaries_as_json, technology_count
from blockreach.scratch import new_folder
from blockreach.sources.warehouse import Warehouse


def block_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each census block's served and underserved locations and remaining unserved housing units."""
    warehouse = Warehouse(spark, data_dir)
    return with_totals(warehouse.blocks(), warehouse.offers()).select(
        "block_geoid", "housing20", *TOTALS
    )


def block_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each block's offers nested by technology, brand, category and tier; return them as JSON."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_folder(spark, "summaries")
    summaries = write_summaries(
        warehouse.table("availability"), warehouse.companies(), output, warehouse.rules
    )
    return summaries_as_json(summaries, warehouse.rules)


def block_service_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each block's served, underserved and unserved locations, with a breakdown by best offer category."""
    return statistics.service_counts(Warehouse(spark, data_dir).offers())


def per_category_service_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute block statistics, scoring a location once per category in which it has an offer."""
    warehouse = Warehouse(spark, data_dir)
    return statistics.per_category_counts(warehouse.offers(), warehouse.blocks())


def category_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each block's location ids by service level, under the category of their best offer."""
    return statistics.bucket_lists(
        statistics.best_offer_levels(Warehouse(spark, data_dir).offers())
    )


def per_category_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each block's location ids by service level, for every category in which they have an offer."""
    return statistics.bucket_lists(
        statistics.category_levels(Warehouse(spark, data_dir).offers())
    )


def coverage_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full coverage record of every census block, partitioned by state; return the key metrics."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_folder(spark, "coverage")
    coverage = write_coverage(
        warehouse.table("availability"),
        warehouse.blocks(),
        warehouse.companies(),
        output,
        warehouse.rules,
    )
    tech_count = technology_count(warehouse.rules).alias("technologies")
    return coverage.select(
        "block_geoid",
        "state_fips",
        tech_count,
        "stats.total_bsls",
        "stats.residential_bsls",
        *TOTALS
    )


def rebuild_selected_states(
    spark: SparkSession,
    data_dir: str,
    states: tuple[str, ...] = ("AB..AD", "TH"),
    output: str | None = None,
) -> DataFrame:
    """Publish all states from the prior release, then rebuild the selected states from the current release."""
    output = output or new_folder(spark, "coverage")
    warehouse = Warehouse(spark, data_dir)
    blocks = warehouse.blocks()
    rebuild_states(
        warehouse.table("availability_prior"),
        blocks,
        output,
        "prior",
        rules=warehouse.rules,
    )
    table = rebuild_states(
        warehouse.table("availability"),
        blocks,
        output,
        "current",
        states,
        warehouse.states,
        warehouse.rules,
    )
    return table.read().select("block_geoid", "state_fips", "built_from", *TOTALS)


def resume_coverage_build(
    spark: SparkSession, data_dir: str, stop_at: str = "20", output: str | None = None
) -> DataFrame:
    """Simulate a build interrupted partway through a state, resume it in a second run and return state totals."""
    output = output or new_folder(spark, "coverage")
    warehouse = Warehouse(spark, data_dir)
    release = warehouse.table("availability")
    blocks = warehouse.blocks()
    first_run = StatePublisher(release, blocks, output, {"run_no": 1}, warehouse.rules)
    first_run.publish([state for state in first_run.census_states if state < stop_at])
    first_run.stage(first_run.pending_states()[:1])
    published = (
        resume_build(release, blocks, output, run_no=2, rules=warehouse.rules)
        .read()
        .fillna(0, TOTALS)
    )
    return published.groupBy("state_fips", "run_no").agg(
        F.count("*").alias("blocks"), *[F.sum(total).alias(total) for total in TOTALS]
    )
