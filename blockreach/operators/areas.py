"""Coverage aggregations by county, state, H3 cell and area type."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from blockreach.functions.geoid import (
    COUNTY,
    STATE,
    extract_area_id,
    explode_parent_areas,
)
from blockreach.functions.service import (
    IS_RESIDENTIAL,
    IS_SERVED,
    IS_UNDERSERVED,
    IS_UNSERVED,
    meets_service_threshold,
)
from blockreach.functions.sql import (
    exprs_to_columns,
    literal,
    named,
    is_in,
    named_struct,
)
from blockreach.model import LOCATION_KEY, WIRED, Speed
from blockreach.operators.coverage import TOTALS, with_location_counts, with_totals
from blockreach.operators.statistics import location_levels

SCENARIO_SPEEDS = (Speed(25, 3), Speed(100, 20), Speed(400, 100), Speed(1000, 1000))


def roll_up(blocks: DataFrame, offers: DataFrame) -> DataFrame:
    """Sum block metrics by block group, tract, county, state and nation, treating null housing as 0.

    Pre-aggregates by block group to avoid exploding every block into one row per level.
    """
    total_aggs = {column: f"coalesce(sum({column}), 0)" for column in TOTALS}
    return (
        with_totals(blocks, offers)
        .groupBy(*named(block_group=extract_area_id("block_group")))
        .agg(
            *named(
                blocks="count(*)",
                housing_units="coalesce(sum(housing20), 0)",
                **total_aggs,
            )
        )
        .selectExpr(
            "*",
            explode_parent_areas(
                "block_group", "block_group", "tract", "county", "state"
            ),
        )
        .groupBy("area_level", "area_id")
        .agg(
            *named(
                blocks="sum(blocks)", housing_units="sum(housing_units)", **total_aggs
            )
        )
        .withColumns(
            exprs_to_columns(
                served_share=f"try_divide(total_served, {' + '.join(TOTALS)})"
            )
        )
    )


def most_unserved(blocks: DataFrame, offers: DataFrame, top_n: int = 25) -> DataFrame:
    """Return the ``top_n`` blocks with the most unserved housing units in each state.

    Each task shuffles only its local top N, so a large state is never sent whole to one partition.
    """
    rank_expr = "row_number() OVER (PARTITION BY statefp20 ORDER BY total_unserved DESC, block_geoid)"
    return (
        with_totals(blocks.filter("housing20 > 0"), offers)
        .filter("total_unserved > 0")
        .select(
            *named(state_fips="statefp20", state_rank=rank_expr),
            "block_geoid",
            "housing20",
            *TOTALS,
        )
        .filter(f"state_rank <= {top_n}")
    )


def rule_scenarios(
    offers: DataFrame, speeds: Sequence[Speed] = SCENARIO_SPEEDS
) -> DataFrame:
    """Count covered locations per state, speed threshold and technology scope (wired, eligible or all).

    Scenarios are packed into one bitmask per location, so all are evaluated in a single pass.
    """
    scope_filters = {
        "wired": is_in("technology", WIRED),
        "eligible": "eligible",
        "all": "true",
    }
    scenarios = list(enumerate(product(scope_filters, speeds)))
    if not 0 < len(scenarios) < 64:
        raise ValueError(f"Give between 1 and {63 // len(scope_filters)} speeds")
    bitmask_expr = " | ".join(
        f"if({scope_filters[scope]} AND {meets_service_threshold(speed)}, {1 << bit}L, 0L)"
        for bit, (scope, speed) in scenarios
    )
    scenario_structs = ", ".join(
        named_struct(
            {
                "tech_scope": literal(scope),
                "min_download": literal(speed.download),
                "min_upload": literal(speed.upload),
                "locations": "count(*)",
                "covered": f"sum(getbit(met, {bit}))",
            }
        )
        for bit, (scope, speed) in scenarios
    )
    return (
        offers.groupBy(*LOCATION_KEY)
        .agg(*named(met=f"bit_or({bitmask_expr})"))
        .groupBy(*named(state_fips=STATE))
        .agg(*named(outcomes=f"array({scenario_structs})"))
        .selectExpr("state_fips", "inline_outer(outcomes)")
        .withColumns(exprs_to_columns(covered_share="covered / locations"))
    )


def urban_rural_coverage(blocks: DataFrame, offers: DataFrame) -> DataFrame:
    """Aggregate locations, served locations and population not served by state and ``area_type``.

    A block's population is allocated evenly across its locations. If it has no locations, its
    entire population counts as not served.
    """
    area_type = (
        "CASE ur20 WHEN 'U' THEN 'urban' WHEN 'R' THEN 'rural' ELSE 'unknown' END"
    )
    population_not_served = "coalesce(pop20, 0) * coalesce(try_divide(locations - total_served, locations), 1)"
    metrics = named(
        blocks="count(*)",
        population="coalesce(sum(pop20), 0)",
        locations="sum(locations)",
        served="sum(total_served)",
        served_share="try_divide(sum(total_served), sum(locations))",
        people_not_served=f"sum({population_not_served})",
    )
    blocks_with_counts = with_location_counts(blocks, offers)
    return blocks_with_counts.groupBy(
        *named(state_fips="statefp20", area_type=area_type)
    ).agg(*metrics)


def coverage_by_map_cell(offers: DataFrame) -> DataFrame:
    """Count locations by service level for each H3 cell.

    Each location is assigned the minimum cell id among its offers, or ``unknown`` if all are null.
    """
    counts = named(
        blocks="count(DISTINCT block_geoid)",
        locations="count(*)",
        served=f"count_if({IS_SERVED})",
        underserved=f"count_if({IS_UNDERSERVED})",
        unserved=f"count_if({IS_UNSERVED})",
    )
    locations = location_levels(
        offers, h3_res8_id="coalesce(min(h3_res8_id), 'unknown')"
    )
    return locations.groupBy("h3_res8_id").agg(*counts)


def residential_gap(offers: DataFrame) -> DataFrame:
    """Count the locations in each county that are served only by business offers.

    Such a location also counts as ``overstated`` if it has any residential offer.
    """
    locations = location_levels(
        offers,
        has_homes=f"bool_or({IS_RESIDENTIAL})",
        serves_homes=f"bool_or({IS_RESIDENTIAL} AND {IS_SERVED})",
    )
    counts = named(
        served=f"count_if({IS_SERVED})",
        residential="count_if(has_homes)",
        residential_served="count_if(serves_homes)",
        business_only_served=f"count_if({IS_SERVED} AND NOT serves_homes)",
        overstated=f"count_if({IS_SERVED} AND NOT serves_homes AND has_homes)",
    )
    return locations.groupBy(*named(county_fips=COUNTY)).agg(*counts)
