"""Expressions for querying the locations in a typed technology value.

These drive map styles and labels. They operate on one row at a time, cover every brand and
category, and ignore technology eligibility. A null value has no locations.
A *predicate* is any SQL condition on ``tier``, such as ``"tier.upload >= 50"``.

    fast_fiber = tiers.locations("fiber", tiers.meets_threshold(Speed(100, 20)))
    coverage.select("block_geoid", tiers.count_distinct(fast_fiber))
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blockreach.functions.sql import apply_lambda
from blockreach.model import CATEGORIES, Speed


def meets_threshold(speed: Speed, low_latency: bool = True) -> str:
    """Build a predicate for tiers that meet both speeds and explicitly report the given latency flag."""
    meets_speed = f"tier.download >= {speed.download} AND tier.upload >= {speed.upload}"
    return f"({meets_speed} AND tier.low_latency = {low_latency})"


def below_threshold(speed: Speed) -> str:
    """Build a predicate for tiers that fall below either speed or explicitly report high latency."""
    return f"(tier.download < {speed.download} OR tier.upload < {speed.upload} OR NOT tier.low_latency)"


def flatten_tiers(value: Column | str) -> Column:
    """Flatten the tiers of every brand and category into one array."""
    concat_tiers = (
        f"brand -> concat({', '.join(f'brand.{category}' for category in CATEGORIES)})"
    )
    return apply_lambda(
        f"brands -> coalesce(flatten(transform(map_values(brands), {concat_tiers})), array())",
        value,
    )


def locations(value: Column | str, predicate: str = "true") -> Column:
    """Return the location ids of tiers matching the predicate, including duplicates."""
    return apply_lambda(
        f"tiers -> flatten(filter(tiers, tier -> {predicate}).locations)",
        flatten_tiers(value),
    )


def count_distinct(*location_lists: Column) -> Column:
    """Count the distinct ids across all the lists."""
    return F.size(F.array_distinct(F.concat(*location_lists))).cast("bigint")
