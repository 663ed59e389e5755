"""Block summaries: offers nested by technology, brand, category and speed tier.

A summary has one row per block and one typed column per technology, null where the technology is
absent. Building, merging and cleaning summaries all use intermediate *tier rows*, which hold the
``TIER_KEY`` columns and an array of ``locations``.

``scope`` lists additional grouping columns, such as the delivery and state folder.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockreach.functions.sql import (
    exprs_to_columns,
    literal,
    sql_literals,
    lookup,
    named,
)
from blockreach.functions.summary_json import parse_technology, technology_json
from blockreach.model import (
    CATEGORIES,
    DEFAULT_RULES,
    TECHNOLOGIES,
    TIER_KEY,
    ServiceRules,
    Technology,
)
from blockreach.operators.columns import convert_columns
from blockreach.operators.offers import score
from blockreach.operators.providers import with_holding_company

_BRAND_STRUCT = f"struct(brand_name, struct(holding_company, {', '.join(CATEGORIES)}))"
_FIRST_HOLDING_COMPANY = "min_by(holding_company, provider_id)"


def collect_tiers(
    offers: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Aggregate rows with one ``location_id`` each into tier rows with sorted, distinct locations.

    Partial aggregation removes duplicates before the shuffle, and grouping by tier splits up skewed
    blocks. ``extra_aggs`` are additional aggregate expressions.
    """
    aggregates = named(locations="sort_array(collect_set(location_id))", **extra_aggs)
    return offers.groupBy(*keys, *TIER_KEY).agg(*aggregates)


def merge_tiers(tiers: DataFrame, keys: Sequence[str], **extra_aggs: str) -> DataFrame:
    """Merge tier rows with the same key, taking the union of their locations."""
    return collect_tiers(
        tiers.withColumn("location_id", F.explode_outer("locations")),
        keys,
        **extra_aggs,
    )


def _brand_entries(
    tiers: DataFrame, keys: Sequence[str], holding_company_expr: str, **extra_aggs: str
) -> DataFrame:
    """Aggregate to one row per key, technology and brand with its sorted non-empty tiers and any ``extra_aggs``."""
    tier_struct = "struct(download, upload, low_latency, locations)"
    tier_lists = {
        name: f"sort_array(collect_list({tier_struct}) FILTER (WHERE category = '{name}' AND size(locations) > 0))"
        for name in CATEGORIES
    }
    aggregates = named(holding_company=holding_company_expr, **tier_lists, **extra_aggs)
    return tiers.groupBy(*keys, "tech_name", "brand_name").agg(*aggregates)


def _technology_columns(
    entries: DataFrame, keys: Sequence[str], rules: ServiceRules, **extra_aggs: str
) -> DataFrame:
    """Pivot brand entries to one row per key with a column per technology and any ``extra_aggs``."""
    aggregates = named(
        entries=f"sort_array(collect_list(struct(tech_name, {_BRAND_STRUCT} AS brand)))",
        **extra_aggs,
    )
    tech_names = sql_literals(technology.name for technology in rules.technologies)
    brands_by_tech = f"transform(array({tech_names}), name -> filter(entries, entry -> entry.tech_name = name).brand)"
    brand_maps = f"transform({brands_by_tech}, brands -> IF(size(brands) > 0, map_from_entries(brands), NULL))"
    tech_columns = {
        column: f"nested[{index}]" for index, column in enumerate(rules.columns)
    }
    nested = (
        entries.groupBy(*keys)
        .agg(*aggregates)
        .withColumns(exprs_to_columns(nested=brand_maps))
    )
    return nested.select(*keys, *extra_aggs, *named(**tech_columns))


def _tiers_with_holding_company(
    offers: DataFrame, companies: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return with_holding_company(
        collect_tiers(offers, keys, provider_id="min(provider_id)"), companies
    )


def brand_offerings(
    offers: DataFrame, companies: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per block, technology and brand with its holding company and ``R``, ``B``, ``X`` tiers.

    When providers share a brand, the holding company comes from the smallest provider id.
    """
    keys = [*scope, "block_geoid"]
    return _brand_entries(
        _tiers_with_holding_company(offers, companies, keys),
        keys,
        _FIRST_HOLDING_COMPANY,
    )


def offering_sizes(offerings: DataFrame) -> DataFrame:
    """Replace the category arrays of brand entries with counts of ``tiers`` and distinct ``locations``."""
    tiers = f"concat({', '.join(CATEGORIES)})"
    locations = f"array_distinct(flatten({tiers}.locations))"
    sizes = exprs_to_columns(
        tiers=f"bigint(size({tiers}))", locations=f"bigint(size({locations}))"
    )
    return offerings.withColumns(sizes).drop(*CATEGORIES)


def summarize_blocks(
    offers: DataFrame,
    companies: DataFrame,
    rules: ServiceRules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build a summary for every block with offers. Brands, tiers and location ids are all sorted."""
    keys = [*scope, "block_geoid"]
    tiers = _tiers_with_holding_company(offers, companies, keys).repartition(*keys)
    return _technology_columns(
        _brand_entries(tiers, keys, _FIRST_HOLDING_COMPANY), keys, rules
    )


def with_summaries(
    blocks: DataFrame,
    offers: DataFrame,
    companies: DataFrame,
    rules: ServiceRules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add summary columns to ``blocks``. The result is range-partitioned by ``scope`` and block id.

    Blocks are unioned with the tier rows so that one range shuffle serves both aggregations and
    avoids a join. It also keeps each state's rows together for writing.
    """
    keys = [*scope, "block_geoid"]
    tiers = _tiers_with_holding_company(offers, companies, keys)
    combined = tiers.unionByName(
        blocks.selectExpr(*keys, "struct(*) AS block"), allowMissingColumns=True
    )
    entries = _brand_entries(
        combined.repartitionByRange(*keys),
        keys,
        _FIRST_HOLDING_COMPANY,
        blocks="collect_list(block)",
    )
    nested = _technology_columns(
        entries, keys, rules, blocks="flatten(collect_list(blocks))"
    )
    return nested.selectExpr("inline(blocks)", *rules.columns)


def technology_count(rules: ServiceRules = DEFAULT_RULES) -> Column:
    """Count the non-null technology columns in a summary row."""
    return F.expr(" + ".join(f"int({column} IS NOT NULL)" for column in rules.columns))


def summaries_as_json(
    summaries: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Serialize the typed technology columns to their published JSON format."""
    return convert_columns(summaries, rules.columns, technology_json)


def unpivot_technologies(
    summaries: DataFrame, technologies: Sequence[Technology] = TECHNOLOGIES
) -> DataFrame:
    """Unpivot non-null technology columns to rows of ``tech_name`` and typed ``value``, keeping other columns.

    The technology columns may be typed or JSON strings; malformed JSON yields a null value.
    """
    map_args = ", ".join(
        f"{literal(tech.name)}, {tech.column}" for tech in technologies
    )
    tech_rows = summaries.selectExpr(
        "*", f"explode(map({map_args})) AS (tech_name, value)"
    )
    tech_rows = tech_rows.filter("value IS NOT NULL").drop(
        *[tech.column for tech in technologies]
    )
    if dict(tech_rows.dtypes)["value"] == "string":
        return tech_rows.withColumns(
            {"text": F.col("value"), "value": parse_technology("value")}
        )
    return tech_rows


def explode_brands(tech_rows: DataFrame) -> DataFrame:
    """Explode ``unpivot_technologies`` output to ``brand_name``, ``holding_company`` and the category arrays."""
    # A plain explode would add a filter for empty values, which would parse the JSON a second time.
    brands = tech_rows.selectExpr("*", "explode_outer(value) AS (brand_name, brand)")
    return (
        brands.filter("brand_name IS NOT NULL")
        .select("*", "brand.*")
        .drop("text", "value", "brand")
    )


def explode_tiers(tech_rows: DataFrame) -> DataFrame:
    """Explode ``unpivot_technologies`` output to tier rows. A null ``low_latency`` defaults to false.

    A brand without tiers yields one row with null locations to preserve its holding company.
    """
    tier_arrays = ", ".join(
        f"transform({name}, tier -> ('{name}' AS category, tier))"
        for name in CATEGORIES
    )
    tiers = explode_brands(tech_rows).selectExpr(
        "*", f"inline_outer(concat({tier_arrays})) AS (category, tier)"
    )
    return (
        tiers.select("*", "tier.*")
        .drop("tier", *CATEGORIES)
        .fillna({"low_latency": False})
    )


def flatten(
    summaries: DataFrame, technologies: Sequence[Technology] = TECHNOLOGIES
) -> DataFrame:
    """Flatten summaries to one row per occurrence of a ``location_id`` in a tier."""
    tiers = explode_tiers(unpivot_technologies(summaries, technologies))
    return tiers.withColumn("location_id", F.explode("locations")).drop("locations")


def eligible_offers_in(
    summaries: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Extract and score the offers in the eligible technology columns; ineligible columns are never read."""
    codes = {technology.name: technology.code for technology in rules.eligible}
    offers = flatten(summaries, rules.eligible)
    return score(
        offers.withColumns(exprs_to_columns(technology=lookup("tech_name", codes))),
        rules,
    )


def _merged_entries(
    tech_rows: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    tiers = merge_tiers(
        explode_tiers(tech_rows),
        keys,
        claim=f"min(struct({order_by}, holding_company))",
    ).repartition(*keys)
    entries = _brand_entries(tiers, keys, "min(claim).holding_company")
    return entries.filter(" OR ".join(f"size({name}) > 0" for name in CATEGORIES))


def merge_values(tech_rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Merge ``unpivot_technologies`` output into one normalized value per key and technology.

    Duplicate tiers are merged, and entries without locations are dropped. A brand's holding company
    comes from its first row according to ``order_by``.
    """
    aggregates = named(
        value=f"map_from_entries(sort_array(collect_list({_BRAND_STRUCT})))"
    )
    return (
        _merged_entries(tech_rows, keys, order_by)
        .groupBy(*keys, "tech_name")
        .agg(*aggregates)
    )


def merge(
    summaries: DataFrame,
    order_by: str = "summary_id",
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge overlapping summaries, typed or JSON, into one typed summary per block.

    Technology columns are merged additively. Every other column takes its value from the block's
    latest row according to ``order_by``.
    """
    keys = ["block_geoid"]
    other_columns = [
        column for column in summaries.columns if column not in (*keys, *rules.columns)
    ]
    latest = summaries.groupBy(*keys).agg(
        *[F.max_by(column, order_by).alias(column) for column in other_columns]
    )
    entries = _merged_entries(
        unpivot_technologies(summaries, rules.technologies), keys, order_by
    )
    return latest.join(_technology_columns(entries, keys, rules), keys, "left")


def malformed_values(
    summaries: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return the JSON technology values that fail to parse, each with its ``tech_name`` and raw ``text``."""
    return (
        unpivot_technologies(summaries, rules.technologies)
        .filter(F.isnull("value"))
        .drop("value")
    )
