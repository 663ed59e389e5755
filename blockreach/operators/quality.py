"""Data quality checks for filing issues that distort coverage metrics."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach.functions.sql import exprs_to_columns, named
from blockreach.functions.text import join_ids
from blockreach.model import LOCATION_KEY
from blockreach.operators.medians import median_download
from blockreach.operators.providers import with_holding_company
from blockreach.operators.statistics import block_totals
from blockreach.scratch import materialize, materialize_lookup


def census_discrepancies(blocks: DataFrame, offers: DataFrame) -> DataFrame:
    """Return blocks where offers and census data disagree, including those silently dropped from coverage."""
    finding_sql = """CASE WHEN geoid20 IS NULL THEN 'not_in_census'
                      WHEN housing20 IS NULL THEN 'housing_unknown'
                      WHEN locations = 0 THEN if(housing20 > 0, 'no_offers', NULL)
                      WHEN housing20 <= 0 THEN 'no_housing'
                      WHEN locations > housing20 THEN 'locations_exceed_housing' END"""
    return (
        blocks.join(block_totals(offers), "block_geoid", "full")
        .fillna({"locations": 0})
        .select("block_geoid", *named(finding=finding_sql), "locations", "housing20")
        .filter("finding IS NOT NULL")
    )


def block_conflicts(offers: DataFrame) -> DataFrame:
    """Return location ids filed under multiple blocks, with the block reported by the most providers."""
    conflict_aggs = named(
        blocks="count(*)",
        block_geoids=join_ids("sort_array(collect_list(block_geoid))"),
        likely_block="min_by(block_geoid, struct(-providers, block_geoid))",
        likely_providers="max(providers)",
    )
    conflict_flags = offers.groupBy("location_id").agg(
        *named(in_conflict="min(block_geoid) <> max(block_geoid)")
    )
    return (
        offers.join(
            materialize_lookup(conflict_flags.filter("in_conflict"), "conflicts"),
            "location_id",
            "left_semi",
        )
        .groupBy(*LOCATION_KEY)
        .agg(*named(providers="count(DISTINCT provider_id)"))
        .groupBy("location_id")
        .agg(*conflict_aggs)
    )


def brand_ambiguities(offers: DataFrame, companies: DataFrame) -> DataFrame:
    """Return brands that have multiple spellings or are shared by multiple providers.

    Spellings are grouped by a normalized ``brand_key`` that ignores ASCII case and extra spaces.
    """
    lowercase_sql = f"translate(brand_name, '{ascii_uppercase}', '{ascii_lowercase}')"
    brand_key = exprs_to_columns(
        brand_key=f"trim(regexp_replace({lowercase_sql}, ' +', ' '))"
    )
    brand_usage = (
        offers.select("brand_name", "provider_id", "block_geoid")
        .distinct()
        .withColumns(brand_key)
    )
    brand_usage = materialize(brand_usage, "brand-uses")
    spellings = (
        brand_usage.groupBy("brand_key", "brand_name")
        .agg(*named(blocks="count(DISTINCT block_geoid)"))
        .groupBy("brand_key")
        .agg(
            *named(
                spellings="count(*)",
                main_spelling="min_by(brand_name, struct(-blocks, brand_name))",
            )
        )
    )
    count_columns = {
        "providers": "provider_id",
        "holding_companies": "holding_company",
        "blocks": "block_geoid",
    }
    return (
        with_holding_company(brand_usage, companies)
        .groupBy("brand_key")
        .agg(
            *named(
                **{
                    name: f"count(DISTINCT {column})"
                    for name, column in count_columns.items()
                }
            )
        )
        .join(spellings, "brand_key")
        .filter("spellings > 1 OR providers > 1")
        .select("brand_key", "spellings", *count_columns, "main_spelling")
    )


def speed_outliers(offers: DataFrame, factor: int = 50) -> DataFrame:
    """Return speed tiers above ``factor`` times their technology's median download, e.g. those filed in kbps."""
    tier_keys = ["provider_id", "tech_name", "download", "upload"]
    claims = offers.filter("download > 0").select(*LOCATION_KEY, *tier_keys).distinct()
    tiers = materialize(
        claims.groupBy(*tier_keys).agg(*named(claims="count(*)")), "claimed-tiers"
    )
    histogram = tiers.groupBy("tech_name", "download").agg(*named(claims="sum(claims)"))
    technology_medians = F.broadcast(
        median_download(histogram, ["tech_name"], "claims")
    )
    return (
        tiers.join(technology_medians, "tech_name")
        .filter(f"download > try_multiply(median_download, {factor})")
        .select(
            *tier_keys,
            "claims",
            "median_download",
            *named(times_median="download / median_download"),
        )
    )
