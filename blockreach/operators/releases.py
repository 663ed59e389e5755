"""Detect changes between two releases.

The releases are unioned and grouped once, which takes one shuffle where a join would take three.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach.functions.geoid import COUNTY, STATE
from blockreach.functions.service import IS_FIBER, IS_SERVED, status_name
from blockreach.functions.sql import named
from blockreach.model import LOCATION_KEY, OFFER_KEY


def _union_releases(prior: DataFrame, current: DataFrame) -> DataFrame:
    return prior.withColumn("is_prior", F.lit(True)).unionByName(
        current.withColumn("is_prior", F.lit(False))
    )


def _before_after_aggregates(aggregate: str) -> dict[str, str]:
    return {
        "before": f"{aggregate} FILTER (WHERE is_prior)",
        "after": f"{aggregate} FILTER (WHERE NOT is_prior)",
    }


def status_changes(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Count each county's locations by prior and current status; ``absent`` means no offer in that release."""
    transition_keys = named(
        county_fips=COUNTY,
        prior_status=status_name("before"),
        current_status=status_name("after"),
    )
    return (
        _union_releases(prior, current)
        .groupBy(*LOCATION_KEY)
        .agg(*named(**_before_after_aggregates("max(level)")))
        .groupBy(*transition_keys)
        .agg(*named(locations="count(*)"))
    )


def offer_differences(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Count added, removed, upgraded, downgraded and unchanged offers per provider and technology.

    Offers are compared by maximum download speed, then by the maximum upload at that download speed.
    """
    change_aggs = named(
        added="count_if(before IS NULL)",
        removed="count_if(after IS NULL)",
        upgraded="count_if(after > before)",
        downgraded="count_if(after < before)",
        unchanged="count_if(after = before)",
    )
    return (
        _union_releases(prior, current)
        .groupBy(*OFFER_KEY, "tech_name")
        .agg(*named(**_before_after_aggregates("max(struct(download, upload))")))
        .groupBy("provider_id", "tech_name")
        .agg(*change_aggs)
    )


def new_fiber(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Count new fiber locations per state and provider, by the best prior service from any provider."""
    location_aggs = named(
        **_before_after_aggregates(f"collect_set(if({IS_FIBER}, provider_id, NULL))"),
        level="max(level) FILTER (WHERE is_prior)",
    )
    prior_status_sql = f"""CASE WHEN size(before) > 0 THEN 'had_fiber'
                       WHEN {IS_SERVED} THEN 'was_served'
                       WHEN level IS NOT NULL THEN 'was_not_served'
                       ELSE 'was_absent' END"""
    statuses = ("had_fiber", "was_served", "was_not_served", "was_absent")
    return (
        _union_releases(prior, current.filter(IS_FIBER))
        .groupBy(*LOCATION_KEY)
        .agg(*location_aggs)
        .select(
            *named(
                state_fips=STATE,
                earlier=prior_status_sql,
                newcomers="array_except(after, before)",
            )
        )
        .selectExpr("state_fips", "earlier", "explode(newcomers) AS provider_id")
        .groupBy("state_fips", "provider_id")
        .agg(
            *named(
                new_locations="count(*)",
                **{status: f"count_if(earlier = '{status}')" for status in statuses},
            )
        )
    )
