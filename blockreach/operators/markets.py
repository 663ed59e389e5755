"""Company footprints and competition metrics.

Where needed, a location's competitors are aggregated with ``collect_set``. Set size is bounded by the
provider registry rather than the number of offers, and sets are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame

from blockreach.functions.geoid import COUNTY, STATE
from blockreach.functions.service import IS_FIBER, IS_SERVED, IS_UNSERVED
from blockreach.functions.sql import exprs_to_columns, named
from blockreach.model import LOCATION_KEY, UNKNOWN_COMPANY
from blockreach.operators.providers import with_holding_company
from blockreach.scratch import materialize
from blockreach.sizing import distribute_work


def company_footprints(offers: DataFrame, companies: DataFrame) -> DataFrame:
    """Count each holding company's providers, brands, states, blocks and total, served and fiber locations."""
    provider_brand_counts = (
        with_holding_company(
            offers.select("provider_id", "brand_name").distinct(), companies
        )
        .groupBy("holding_company")
        .agg(
            *named(
                providers="count(DISTINCT provider_id)",
                brands="count(DISTINCT brand_name)",
            )
        )
    )
    state_aggs = {
        "blocks": "count(DISTINCT block_geoid)",
        "locations": "count(*)",
        "served_locations": "count_if(served)",
        "fiber_locations": "count_if(fiber)",
    }
    coverage_counts = (
        with_holding_company(offers, companies)
        .groupBy("holding_company", *LOCATION_KEY)
        .agg(*named(served=f"bool_or({IS_SERVED})", fiber=f"bool_or({IS_FIBER})"))
        .groupBy("holding_company", *named(state_fips=STATE))
        .agg(*named(**state_aggs))
        .groupBy("holding_company")
        .agg(*named(states="count(*)", **{name: f"sum({name})" for name in state_aggs}))
    )
    return provider_brand_counts.join(coverage_counts, "holding_company")


def competition(offers: DataFrame, companies: DataFrame) -> DataFrame:
    """Count each county's locations by number of serving companies and compute its Herfindahl ``concentration``.

    Each location is split equally among the companies that serve it. Providers with unknown ownership
    are not assumed to be related, so each counts as a separate company.
    """
    company_key = f"""if(holding_company = '{UNKNOWN_COMPANY}', 'provider ' || provider_id,
                     'company ' || holding_company)"""
    competitor_buckets = {
        "with_none": "= 0",
        "with_one": "= 1",
        "with_two": "= 2",
        "with_more": "> 2",
    }
    # The explode yields one row per location and company; count only the first to avoid double counting.
    bucket_counts = {
        name: f"count_if(coalesce(pos, 0) = 0 AND rivals {condition})"
        for name, condition in competitor_buckets.items()
    }
    county_aggs = named(
        **{name: f"sum({name})" for name in competitor_buckets},
        companies="count(company)",
        concentration="sum(portion * portion) / pow(sum(portion), 2)",
    )
    return (
        with_holding_company(offers, companies)
        .groupBy(*LOCATION_KEY)
        .agg(*named(serving=f"collect_set({company_key}) FILTER (WHERE {IS_SERVED})"))
        .select("serving", *named(county_fips=COUNTY, rivals="size(serving)"))
        .selectExpr(
            "county_fips", "rivals", "posexplode_outer(serving) AS (pos, company)"
        )
        .groupBy("county_fips", "company")
        .agg(*named(portion="sum(try_divide(1, rivals))", **bucket_counts))
        .groupBy("county_fips")
        .agg(*county_aggs)
    )


def provider_pairs(groups: DataFrame) -> DataFrame:
    """Explode each sorted ``providers`` array into all pairs where ``provider_a`` precedes ``provider_b``.

    Rows are repartitioned before pairing to avoid skew, so no single task expands a whole large group.
    """
    exploded = groups.selectExpr("*", "posexplode(providers) AS (pos, provider_a)")
    sliced = exploded.withColumns(
        exprs_to_columns(providers="slice(providers, pos + 2, size(providers))")
    )
    repartitioned = distribute_work(sliced, "provider_a", "providers")
    return repartitioned.selectExpr("*", "explode(providers) AS provider_b").drop(
        "pos", "providers"
    )


def service_overlap(offers: DataFrame) -> DataFrame:
    """For each provider pair, count the locations both serve and how many of those are duopolies.

    Locations are grouped by provider set first, so pairs are generated once per distinct set.
    """
    markets = materialize(
        offers.filter(f"eligible AND {IS_SERVED}")
        .groupBy(*LOCATION_KEY)
        .agg(*named(providers="sort_array(collect_set(provider_id))"))
        .groupBy("providers")
        .agg(*named(locations="count(*)")),
        "markets",
    )
    footprints = (
        markets.selectExpr("explode(providers)", "locations")
        .groupBy("col")
        .sum("locations")
    )
    overlaps = (
        provider_pairs(
            markets.withColumns(exprs_to_columns(duopoly="size(providers) = 2"))
        )
        .groupBy("provider_a", "provider_b")
        .agg(
            *named(
                shared_locations="sum(locations)",
                only_these_two="sum(if(duopoly, locations, 0))",
            )
        )
    )
    share_columns = named(
        share_of_a="shared_locations / size_a", share_of_b="shared_locations / size_b"
    )
    return (
        overlaps.join(footprints.toDF("provider_a", "size_a"), "provider_a")
        .join(footprints.toDF("provider_b", "size_b"), "provider_b")
        .select(*overlaps.columns, *share_columns)
    )


def _sole_provider(condition: str) -> str:
    """Return aggregate SQL for the only provider with offers matching ``condition``; null if none or several."""
    min_provider, max_provider = (
        f"{func}(provider_id) FILTER (WHERE {condition})" for func in ("min", "max")
    )
    return f"CASE WHEN {min_provider} = {max_provider} THEN {min_provider} END"


def exit_impact(offers: DataFrame) -> DataFrame:
    """Count, per state and provider, the locations whose service level would drop if the provider exited.

    A level drops only when its sole provider exits, so each location needs to be evaluated just once.
    """
    location_aggs = named(
        offering="collect_set(provider_id)",
        serving=_sole_provider(IS_SERVED),
        reaching=_sole_provider(f"NOT {IS_UNSERVED}"),
        served=f"bool_or({IS_SERVED})",
    )
    downgrade_aggs = named(
        locations="count(*)",
        served_to_underserved="count_if(provider_id = serving AND reaching IS NULL)",
        served_to_unserved="count_if(provider_id = reaching AND served)",
        underserved_to_unserved="count_if(provider_id = reaching AND NOT served)",
    )
    return (
        offers.filter("eligible")
        .groupBy(*LOCATION_KEY)
        .agg(*location_aggs)
        .selectExpr("*", "explode(offering) AS provider_id")
        .groupBy(*named(state_fips=STATE), "provider_id")
        .agg(*downgrade_aggs)
    )
