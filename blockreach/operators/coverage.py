"""Block-level coverage, computed by left-joining census blocks to offers.

Every census block is retained, and offers with no matching block are dropped. A block's
``total_unserved`` is the *housing units* left after subtracting served and underserved *locations*.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach.functions.service import unserved_count
from blockreach.functions.sql import exprs_to_columns
from blockreach.functions.text import parse_degrees
from blockreach.model import CATEGORIES, DEFAULT_RULES, UNSERVED, ServiceRules
from blockreach.operators.statistics import block_totals, service_counts, summary_stats
from blockreach.operators.summaries import eligible_offers_in, with_summaries

TOTALS = ("total_served", "total_underserved", "total_unserved")


def prepare_blocks(census: DataFrame) -> DataFrame:
    """Add the ``block_geoid`` join key and drop ``name20``, leaving other census columns unchanged."""
    return census.select(F.col("geoid20").alias("block_geoid"), "*").drop("name20")


def with_internal_point(blocks: DataFrame) -> DataFrame:
    """Add the ``lat`` and ``lon`` of each block's internal point; invalid coordinates become null."""
    coordinates = exprs_to_columns(
        lat=parse_degrees("intptlat20", 90), lon=parse_degrees("intptlon20", 180)
    )
    return blocks.withColumns(coordinates)


def with_location_counts(blocks: DataFrame, offers: DataFrame) -> DataFrame:
    """Add ``locations``, ``total_served`` and ``total_underserved``, using 0 for blocks without offers."""
    joined = blocks.join(block_totals(offers), "block_geoid", "left")
    return joined.fillna(0, ["locations", "total_served", "total_underserved"])


def with_totals(blocks: DataFrame, offers: DataFrame) -> DataFrame:
    """Add the ``TOTALS`` columns, filtering out ineligible and unserved-level offers before the shuffle."""
    blocks_with_counts = with_location_counts(
        blocks, offers.filter(f"eligible AND score > {UNSERVED}")
    )
    return blocks_with_counts.drop("locations").withColumns(
        exprs_to_columns(total_unserved=unserved_count("housing20"))
    )


def score_summaries(
    summaries: DataFrame, rules: ServiceRules = DEFAULT_RULES, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute ``service_counts`` per block from typed or JSON summaries alone. A block may have several."""
    join_keys = [*scope, "block_geoid"]
    counts = service_counts(
        eligible_offers_in(summaries.select(*join_keys, *rules.columns), rules), scope
    )
    return (
        summaries.select(*join_keys)
        .distinct()
        .join(counts, join_keys, "left")
        .fillna(0)
    )


def coverage_records(
    blocks: DataFrame,
    offers: DataFrame,
    companies: DataFrame,
    rules: ServiceRules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build each block's full coverage record: census columns, summary, ``stats`` and ``TOTALS``.

    The ``scope`` columns are additional join keys between offers and blocks. Offers are scanned once,
    since statistics are derived from the summary in the same row, and geometry is shuffled once.
    """
    total_exprs = {
        f"total_{level}": " + ".join(
            f"stats.{category}.{level}" for category in CATEGORIES
        )
        for level in ("served", "underserved")
    }
    return (
        with_summaries(blocks, offers, companies, rules, scope)
        .withColumn("stats", summary_stats(rules, total_bsls="housing20"))
        .withColumns(exprs_to_columns(**total_exprs))
        .withColumns(exprs_to_columns(total_unserved=unserved_count("housing20")))
    )
