"""Service statistics: the best offer per location and the block-level counts derived from it.

Every aggregation groups by location first and by block second, each with partial aggregation before
the shuffle, so a skewed block with a large share of all offers is distributed across the cluster.

``scope`` lists additional grouping columns, such as the delivery and state folder.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockreach.functions.service import (
    IS_RESIDENTIAL,
    IS_SERVED,
    IS_UNDERSERVED,
    IS_UNSERVED,
    service_score,
    unserved_count,
)
from blockreach.functions.sql import (
    apply_lambda,
    exprs_to_columns,
    sql_literals,
    named,
    named_struct,
)
from blockreach.functions.text import join_ids
from blockreach.model import (
    CATEGORIES,
    DEFAULT_RULES,
    LOCATION_KEY,
    RESIDENTIAL_CATEGORIES,
    SERVED,
    UNDERSERVED,
    UNSERVED,
    ServiceRules,
)

_BUCKETS = {
    "served_ids": SERVED,
    "underserved_ids": UNDERSERVED,
    "unserved_ids": UNSERVED,
}
_LEVEL_CONDITIONS = {"served": IS_SERVED, "underserved": IS_UNDERSERVED}
_LOCATION_COUNTS = {
    "total_bsls": "count(level)",
    "residential_bsls": f"count(level) FILTER (WHERE {IS_RESIDENTIAL})",
}
_LEVEL_COUNTS = {
    f"total_{name}": f"count_if({condition})"
    for name, condition in _LEVEL_CONDITIONS.items()
}


def _offer_sort_keys(score: str = "score", prefix: str = "") -> list[str]:
    """Return ascending sort keys that rank the best offer first; ``prefix`` qualifies the speed tier fields.

    The ordering is total, so the result never depends on row order. The second and third keys are
    half of download + upload and its lowest bit, which unlike the sum cannot overflow. ``~``
    reverses a sort order, also without overflow.
    """
    download = f"{prefix}download"
    upload = f"{prefix}upload"
    return [
        f"-({score})",
        f"~(({download} & {upload}) + shiftright({download} ^ {upload}, 1))",
        f"-(({download} ^ {upload}) & 1)",
        "tech_order",
        "brand_name",
        f"instr('{''.join(CATEGORIES)}', category)",
        f"~{download}",
        f"NOT {prefix}low_latency",
    ]


def location_levels(offers: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate offers to one row per location with its service ``level`` and any ``extra_aggs``."""
    return offers.groupBy(*LOCATION_KEY).agg(*named(**extra_aggs, level="max(level)"))


def block_totals(offers: DataFrame) -> DataFrame:
    """Count ``locations`` with any offer, ``total_served`` and ``total_underserved`` per block."""
    return (
        location_levels(offers)
        .groupBy("block_geoid")
        .agg(*named(locations="count(*)", **_LEVEL_COUNTS))
    )


def _top_offer_per_group(offers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the top-ranked offer per group. Spark applies the window group limit before and after the shuffle."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(_offer_sort_keys())})"
    return (
        offers.withColumns(exprs_to_columns(place=rank_expr))
        .filter("place = 1")
        .drop("place")
    )


def best_offers(offers: DataFrame, per_category: bool = False) -> DataFrame:
    """Return the best eligible offer per location, or per location and category.

    Offers are ranked by score, so 100/20 ranks above 1000/10. Ties are broken by highest download plus
    upload, technology order, brand name, category (R, B, X), highest download and then low latency.
    """
    keys = ["location_id", "block_geoid", *(["category"] if per_category else [])]
    return _top_offer_per_group(offers.filter("eligible"), keys)


def _nullify_ineligible(offers: DataFrame) -> DataFrame:
    """Null out the location and level of ineligible offers, excluding them from counts but retaining their block."""
    masked_columns = exprs_to_columns(
        location_id="if(eligible, location_id, NULL)", level="if(eligible, score, NULL)"
    )
    return offers.withColumns(masked_columns)


def best_offer_levels(offers: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the ``level`` and ``category`` of each location's best eligible offer.

    A block with ineligible offers has one additional row with a null location and level.
    """
    keys = ["location_id", "block_geoid", *scope]
    return _top_offer_per_group(_nullify_ineligible(offers), keys).select(
        *keys, "category", "level"
    )


def category_levels(offers: DataFrame) -> DataFrame:
    """Like ``best_offer_levels``, but with a row for every category in which a location has an offer."""
    return (
        _nullify_ineligible(offers)
        .groupBy(*LOCATION_KEY, "category")
        .agg(*named(level="max(level)"))
    )


def service_counts(offers: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count each block's locations by level, overall and by the category of their best offer.

    Only locations with an eligible offer are counted, so a satellite-only block has all zeros.
    """
    category_counts = {
        f"{category.lower()}_{name}": f"count_if(category = '{category}' AND {condition})"
        for category in CATEGORIES
        for name, condition in _LEVEL_CONDITIONS.items()
    }
    counts = (
        _LOCATION_COUNTS
        | category_counts
        | _LEVEL_COUNTS
        | {"total_unserved": f"count_if({IS_UNSERVED})"}
    )
    return (
        best_offer_levels(offers, scope)
        .groupBy(*scope, "block_geoid")
        .agg(*named(**counts))
    )


def per_category_counts(offers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute block counts, scoring a location once per category in which it has an offer.

    The served and underserved totals can therefore exceed ``locations``. ``total_bsls`` is the
    block's housing unit count, falling back to its location count when the census value is missing.
    """

    def level_count_expr(level: int) -> str:
        return " + ".join(f"count_if({category} = {level})" for category in CATEGORIES)

    level_aggs = {
        category: f"max(level) FILTER (WHERE category = '{category}')"
        for category in CATEGORIES
    }
    counts = named(
        locations="count(location_id)",
        residential_bsls=f"count(coalesce({', '.join(RESIDENTIAL_CATEGORIES)}))",
        total_served=level_count_expr(SERVED),
        total_underserved=level_count_expr(UNDERSERVED),
    )
    total_expr = "coalesce(housing20, locations)"
    return (
        _nullify_ineligible(offers)
        .groupBy(*LOCATION_KEY)
        .agg(*named(**level_aggs))
        .groupBy("block_geoid")
        .agg(*counts)
        .join(blocks, "block_geoid", "left")
        .selectExpr(
            "block_geoid",
            "locations",
            f"{total_expr} AS total_bsls",
            "residential_bsls",
            *_LEVEL_COUNTS,
            f"{unserved_count(total_expr)} AS total_unserved",
        )
    )


def _ranked_tiers(rules: ServiceRules) -> str:
    """Build SQL for a summary row's eligible tiers, best first, with ``level``, ``category`` and ``locations``."""
    score = service_score(rules, "tier.")
    sort_fields = {
        f"rank_{index}": key
        for index, key in enumerate(_offer_sort_keys(score, "tier."))
    }
    tier_struct = named_struct(
        sort_fields
        | {"level": score, "category": "category", "locations": "tier.locations"}
    )
    category_arrays = f"array({sql_literals(CATEGORIES)}), array({', '.join(f'brand.{name}' for name in CATEGORIES)})"
    brand_tiers = f"zip_with({category_arrays}, (category, tiers) -> transform(tiers, tier -> {tier_struct}))"
    tech_tiers = f"zip_with(map_keys(value), map_values(value), (brand_name, brand) -> flatten({brand_tiers}))"
    values = ", ".join(
        f"IF({tech.eligible}, {tech.column}, NULL)" for tech in rules.technologies
    )
    return f"sort_array(flatten(transform(array_compact(array({values})), (value, tech_order) -> flatten({tech_tiers}))))"


def summary_stats(
    rules: ServiceRules = DEFAULT_RULES, total_bsls: str = "bigint(size(winners))"
) -> Column:
    """Build the statistics struct column for a summary row in the ``summarize_blocks`` schema.

    Every location in an eligible tier is paired with the tier's rank. The pairs are sorted and deduplicated
    to keep the best tier per location. ``total_bsls`` is the SQL expression for the field of that name.
    """
    candidate = named_struct(
        {
            "location_id": "id",
            "place": "place",
            "level": "ranked.level",
            "category": "ranked.category",
        }
    )
    tier_to_candidates = (
        f"(ranked, place) -> transform(ranked.locations, id -> {candidate})"
    )
    sorted_candidates = (
        f"sort_array(flatten(transform({_ranked_tiers(rules)}, {tier_to_candidates})))"
    )
    deduplicate = "claims -> filter(claims, (claim, n) -> n = 0 OR claim.location_id <> claims[n - 1].location_id)"

    def category_stats_expr(category: str) -> str:
        ids = f"filter(winners, winner -> winner.category = '{category}' AND winner.level = level).location_id"
        id_lists = {bucket: f"ids[{level}]" for bucket, level in _BUCKETS.items()}
        counts = {
            name: f"bigint(size({id_lists[f'{name}_ids']}))"
            for name in _LEVEL_CONDITIONS
        }
        ids_by_level = (
            f"transform(array({UNSERVED}, {UNDERSERVED}, {SERVED}), level -> {ids})"
        )
        return f"transform(array({ids_by_level}), ids -> {named_struct(id_lists | counts)})[0]"

    residential_count = (
        f"bigint(size(filter(winners.category, category -> {IS_RESIDENTIAL})))"
    )
    totals = {"total_bsls": total_bsls, "residential_bsls": residential_count}
    stats = named_struct(
        totals | {category: category_stats_expr(category) for category in CATEGORIES}
    )
    return apply_lambda(
        f"winners -> {stats}", apply_lambda(deduplicate, F.expr(sorted_candidates))
    )


def bucket_lists(levels: DataFrame) -> DataFrame:
    """Return three rows per block, one per category, with comma-separated location ids for each level.

    Takes the output of ``best_offer_levels`` or ``category_levels``. Each category is aggregated separately.
    """
    bucket_filter = "category = bucket AND level = {}".format
    collect_ids = "sort_array(collect_list(location_id) FILTER (WHERE {}))".format
    id_lists = {
        bucket: join_ids(collect_ids(bucket_filter(level)))
        for bucket, level in _BUCKETS.items()
    }
    counts = {
        name: f"count_if({bucket_filter(_BUCKETS[f'{name}_ids'])})"
        for name in _LEVEL_CONDITIONS
    }
    return (
        levels.withColumns(
            exprs_to_columns(bucket=f"explode(array({sql_literals(CATEGORIES)}))")
        )
        .groupBy("block_geoid", "bucket")
        .agg(*named(**id_lists, **counts))
        .withColumnRenamed("bucket", "category")
    )
