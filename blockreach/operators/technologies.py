"""Technology coverage, technology mix and speed statistics by area."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from blockreach.functions.geoid import NATIONAL_AREA_ID, STATE, TRACT
from blockreach.functions.service import IS_SERVED
from blockreach.functions.sql import (
    exprs_to_columns,
    literal,
    sql_literals,
    named,
    is_in,
)
from blockreach.model import (
    CABLE,
    COPPER,
    DEFAULT_RULES,
    FIBER,
    FIXED_WIRELESS,
    LOCATION_KEY,
    SERVED,
    ServiceRules,
)
from blockreach.operators.medians import median_download
from blockreach.operators.statistics import location_levels

MARKET_SHARES = {
    "copper_share": (COPPER,),
    "cable_share": (CABLE,),
    "fiber_share": (FIBER,),
    "wireless_share": FIXED_WIRELESS,
}


def _speeds_by_technology(offers: DataFrame, rules: ServiceRules) -> DataFrame:
    """Compute location-based metrics per state and technology in a single pass over the locations."""
    tech_structs = ", ".join(
        f"""struct({literal(tech.name)} AS tech_name,
                   max(download) FILTER (WHERE technology = {tech.code}) AS download,
                   bool_or(technology = {tech.code} AND score = {SERVED}) AS fast)"""
        for tech in rules.technologies
    )
    # Also count every location under a null technology to get the state total.
    total_struct = "struct(string(NULL) AS tech_name, 0L AS download, false AS fast)"
    histogram = (
        offers.groupBy(*LOCATION_KEY)
        .agg(*named(best=f"array({tech_structs}, {total_struct})"))
        .selectExpr(f"{STATE} AS state_fips", "inline_outer(best)")
        .filter("download IS NOT NULL")
        .groupBy("state_fips", "tech_name", "download")
        .agg(*named(at_speed="count(*)", fast="count_if(fast)"))
    )
    metrics = median_download(
        histogram,
        ["state_fips", "tech_name"],
        "at_speed",
        locations="sum(at_speed)",
        fast_locations="sum(fast)",
    )
    share = exprs_to_columns(
        location_share="locations / max(locations) OVER (PARTITION BY state_fips)"
    )
    return metrics.withColumns(share).filter("tech_name IS NOT NULL")


def reach(offers: DataFrame, rules: ServiceRules = DEFAULT_RULES) -> DataFrame:
    """Compute provider, block and location counts, location share and median download per state and technology."""
    join_keys = ["state_fips", "tech_name"]
    counts = (
        offers.select("block_geoid", "tech_name", "provider_id")
        .distinct()
        .groupBy(*named(state_fips=STATE), "tech_name")
        .agg(
            *named(
                providers="count(DISTINCT provider_id)",
                blocks="count(DISTINCT block_geoid)",
            )
        )
    )
    return counts.join(_speeds_by_technology(offers, rules), join_keys).select(
        *counts.columns,
        "locations",
        "fast_locations",
        "location_share",
        "median_download",
    )


def combinations(offers: DataFrame, rules: ServiceRules = DEFAULT_RULES) -> DataFrame:
    """Count each state's locations by their exact mix of eligible technologies, such as ``Copper+Fiber``."""
    name_exprs = ", ".join(
        f"CASE WHEN getbit(mix, {tech_order}) = 1 THEN {literal(technology.name)} END"
        for tech_order, technology in enumerate(rules.technologies, 1)
    )
    return (
        location_levels(
            offers, mix="bit_or(if(eligible, shiftleft(1L, tech_order), 0L))"
        )
        .groupBy(*named(state_fips=STATE), "mix")
        .agg(*named(locations="count(*)", served=f"count_if({IS_SERVED})"))
        .withColumns(
            exprs_to_columns(mix=f"if(mix = 0, 'none', concat_ws('+', {name_exprs}))")
        )
        .withColumnRenamed("mix", "tech_mix")
    )


def speed_percentiles(
    offers: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute percentiles of each location's fastest eligible download, per state and nationally.

    Percentiles are approximate, using mergeable sketches with a relative rank error of at most 1/10,000.
    """
    fractions = sql_literals(percentile / 100 for percentile in percentiles)
    percentile_exprs = {
        f"p{percentile}": f"speeds[{index}]"
        for index, percentile in enumerate(percentiles)
    }
    return (
        offers.groupBy(*LOCATION_KEY)
        .agg(*named(speed="coalesce(max(download) FILTER (WHERE eligible), 0)"))
        .withColumns(exprs_to_columns(state_fips=STATE))
        .rollup("state_fips")
        .agg(
            *named(
                locations="count(*)",
                speeds=f"percentile_approx(speed, array({fractions}), 10000)",
            )
        )
        .select(
            *named(state_fips=f"coalesce(state_fips, '{NATIONAL_AREA_ID}')"),
            "locations",
            *named(**percentile_exprs),
        )
    )


def tract_shares(offers: DataFrame) -> DataFrame:
    """Compute the share of each tract's locations covered by each technology group in ``MARKET_SHARES``."""
    coverage_flags = {
        name: f"bool_or({is_in('technology', codes)})"
        for name, codes in MARKET_SHARES.items()
    }
    return (
        offers.groupBy(*LOCATION_KEY)
        .agg(*named(**coverage_flags))
        .groupBy(*named(tract_geoid=TRACT))
        .agg(*named(**{name: f"count_if({name}) / count(*)" for name in MARKET_SHARES}))
    )
