"""Sketch-based provider footprints: approximate distinct location counts and provider similarity."""

import math
from itertools import batched

from pyspark.sql import DataFrame

from blockreach.functions.geoid import COUNTY, explode_parent_areas
from blockreach.functions.sql import named
from blockreach.operators.markets import provider_pairs
from blockreach.scratch import materialize

_HASHES_PER_BAND = 3
_SKETCH_BITS = 13


def county_sketches(offers: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of location ids for each provider and county.

    At the default precision a sketch takes at most 16 KiB, and its standard error is 0.8%.
    """
    # Hash the ids first because the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(location_id), {precision})"
    return offers.groupBy("provider_id", *named(county_fips=COUNTY)).agg(
        *named(sketch=sketch_expr)
    )


def estimate_locations(sketches: DataFrame) -> DataFrame:
    """Estimate each provider's distinct locations per county, state and nation by merging county sketches."""
    return (
        sketches.selectExpr("*", explode_parent_areas("county_fips", "county", "state"))
        .groupBy("provider_id", "area_level", "area_id")
        .agg(*named(locations="hll_sketch_estimate(hll_union_agg(sketch))"))
    )


def _candidate_pairs(signatures: DataFrame, threshold: float) -> DataFrame:
    """Return provider pairs that share a MinHash LSH bucket and have a size ratio of at least ``threshold``."""
    buckets = (
        signatures.selectExpr(
            "struct(provider_id, blocks) AS provider", "explode(buckets) AS bucket"
        )
        .groupBy("bucket")
        .agg(*named(providers="sort_array(collect_set(provider))"))
    )
    block_counts = "provider_a.blocks, provider_b.blocks"
    return (
        provider_pairs(
            buckets.filter("size(providers) > 1").select("providers").distinct()
        )
        .filter(f"least({block_counts}) >= {threshold} * greatest({block_counts})")
        .select(
            *named(
                provider_a="provider_a.provider_id", provider_b="provider_b.provider_id"
            )
        )
        .distinct()
    )


def similar_providers(
    offers: DataFrame, threshold: float = 0.5, false_negative_rate: float = 1e-4
) -> DataFrame:
    """Find provider pairs whose block sets have a Jaccard ``similarity`` of at least ``threshold``.

    A single aggregation computes each footprint's MinHash signature for LSH candidate generation and
    a theta sketch for scoring. Scores are exact when a pair's union has at most 8,192 blocks and have
    a standard error of about 0.01 above that. Candidate generation misses a pair exactly at the
    threshold with probability ``false_negative_rate``, and more similar pairs far less often.
    """
    if not (0 < threshold < 1 and 0 < false_negative_rate < 1):
        raise ValueError("The threshold and the miss rate must lie between 0 and 1")
    num_bands = math.ceil(
        math.log(false_negative_rate, 1 - threshold**_HASHES_PER_BAND)
    )
    minhashes = (
        f"min(xxhash64({salt}, block))" for salt in range(num_bands * _HASHES_PER_BAND)
    )
    buckets = ", ".join(
        f"xxhash64({', '.join(band)})" for band in batched(minhashes, _HASHES_PER_BAND)
    )
    aggs = named(
        blocks="count(*)",
        sketch=f"theta_sketch_agg(block, {_SKETCH_BITS})",
        buckets=f"array({buckets})",
    )
    footprints = (
        offers.select("provider_id", "block_geoid")
        .distinct()
        .selectExpr("*", "xxhash64(block_geoid) block")
    )
    signatures = materialize(footprints.groupBy("provider_id").agg(*aggs), "footprints")

    sketches = signatures.drop("buckets")
    intersection_size = "theta_sketch_estimate(theta_intersection(sketch_a, sketch_b))"
    union_size = (
        f"theta_sketch_estimate(theta_union(sketch_a, sketch_b, {_SKETCH_BITS}))"
    )
    return (
        materialize(_candidate_pairs(signatures, threshold), "candidates")
        .join(sketches.toDF("provider_a", "blocks_a", "sketch_a"), "provider_a")
        .join(sketches.toDF("provider_b", "blocks_b", "sketch_b"), "provider_b")
        .selectExpr(
            "provider_a",
            "provider_b",
            "blocks_a",
            "blocks_b",
            f"least({intersection_size} / {union_size}, 1) AS similarity",
        )
        .filter(f"similarity >= {threshold}")
    )
