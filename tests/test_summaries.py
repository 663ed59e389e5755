"""Tests for nesting, merging, flattening and querying block summaries, and for their JSON serialization."""

import json

import pytest
from pyspark.sql import functions as F

from blockreach.functions import tiers
from blockreach.functions.summary_json import (
    to_compact_json,
    parse_stats,
    parse_technology,
    to_published_stats,
)
from blockreach.model import LOCATION_KEY, TIER_KEY, Speed
from blockreach.operators import summaries
from blockreach.operators.coverage import score_summaries
from blockreach.operators.statistics import (
    bucket_lists,
    service_counts,
    summary_stats,
    best_offer_levels,
)
from blockreach.sources.warehouse import Warehouse
from tests.builders import make_companies_df, make_offer, make_offers_df, tier
from tests.compare import assert_same_rows


@pytest.fixture
def offers(spark, awkward_dir):
    return Warehouse(spark, awkward_dir).offers()


def _summarize_offers(offers_df):
    return summaries.summarize_blocks(
        offers_df, make_companies_df(offers_df.sparkSession, {})
    )


def _make_texts_df(spark, *texts: str | None):
    return spark.createDataFrame([(text,) for text in texts], "text string")


def test_shared_brand_has_one_entry_with_sorted_tiers_and_ids(spark):
    rows = [
        make_offer(location, (1000, 20), provider="9") for location in ("9", "10", "9")
    ]
    rows += [
        make_offer("3", (200, 20), provider="10", latency=0),
        make_offer(brand='A "B"/é', category="X", provider="7"),
    ]
    summary_df = summaries.summarize_blocks(
        make_offers_df(spark, rows),
        make_companies_df(spark, {"9": "Nine", "10": "Ten"}),
    )
    row = summaries.summaries_as_json(summary_df).first()
    expected = {
        'A "B"/é': {
            "Holding_Company": "Unknown",
            "R": [],
            "B": [],
            "X": [tier(100, 20, 1, "1")],
        },
        "Acme": {
            "Holding_Company": "Ten",
            "R": [tier(200, 20, 0, "3"), tier(1000, 20, 1, "10,9")],
            "B": [],
            "X": [],
        },
    }
    assert row.fiber == json.dumps(expected, separators=(",", ":"), ensure_ascii=False)
    assert row.cable is None


def test_summaries_are_unaffected_by_row_order_partitioning_and_duplicates(offers):
    shuffled_df = offers.union(offers).repartition(5).sortWithinPartitions(F.rand(1))
    assert_same_rows(
        *(
            summaries.summaries_as_json(_summarize_offers(df))
            for df in (offers, shuffled_df)
        )
    )


def test_flatten_returns_distinct_offers(offers):
    columns = (*LOCATION_KEY, *TIER_KEY)
    assert_same_rows(
        summaries.flatten(_summarize_offers(offers)).select(*columns),
        offers.select(*columns).distinct(),
    )


def test_merging_overlapping_summaries_matches_full_summary(offers):
    partial_dfs = [
        _summarize_offers(offers.filter(condition)).withColumn(
            "summary_id", F.lit(summary_id)
        )
        for summary_id, condition in enumerate(
            ["provider_id < '805'", "provider_id > '801'"]
        )
    ]
    merged_df = summaries.merge(partial_dfs[0].unionByName(partial_dfs[1])).drop(
        "summary_id"
    )
    assert_same_rows(
        summaries.summaries_as_json(merged_df),
        summaries.summaries_as_json(_summarize_offers(offers)),
    )


def test_summary_scores_match_offer_service_counts(offers):
    assert_same_rows(score_summaries(_summarize_offers(offers)), service_counts(offers))


def test_summary_stats_match_best_offer_buckets(offers):
    actual = [
        (block, category, *map(",".join, stats[category][:3]), *stats[category][3:])
        for block, stats in _summarize_offers(offers)
        .select("block_geoid", summary_stats())
        .collect()
        for category in "RBX"
    ]
    assert_same_rows(actual, bucket_lists(best_offer_levels(offers)))


def test_parse_technology_requires_single_json_object_matching_schema(spark):
    # Synthetic malformed JSON: truncation, trailing text, non-standard syntax and schema mismatches.
    malformed = [
        '{"a": {}',
        "{} x",
        "{}}",
        "{} {}",
        "",
        "null",
        "[]",
        "[{}]",
        "5",
        "{'a': {}}",
        '{"a": {},}',
    ]
    malformed += [
        '{"a": 5}',
        '{"a": []}',
        '{"a": {"R": 5}}',
        '{"a": {"R": {}}}',
        '{"a": {}, "b": {"R": [5]}}',
    ]
    malformed += [
        '{"a": {}},"x":1',
        '{"a": {}},"closed":true} junk',
        '{},"value":{}',
        "{},{}",
        "{}]",
        '{"A":null}',
    ]
    malformed += [
        '{"a": {"R": [null]}}',
        '{"a": {"Holding_Company": {"b": 1}}}',
        '{"a": {"X": [{"low_latency": []}]}}',
    ]
    malformed += [
        '{"a": {"R": [{"Served_Location": ["1","2"]}]}}',
        '{"a": {"B": [{"\\u0053erved_Location": {}}]}}',
    ]
    valid = [
        "{}",
        ' {\n"a": {}} ',
        '{"a": {"R": [{}], "note": [1]}}',
        '{"Holding_Company": {"Holding_Company": null}}',
    ]
    valid += ['{"a": {"Holding_Company": "{b}", "R": [{"Served_Location": "[1,2]"}]}}']
    parsed_df = _make_texts_df(spark, None, *malformed, *valid).filter(
        parse_technology("text").isNotNull()
    )
    assert [row.text for row in parsed_df.collect()] == valid


def test_parse_technology_accepts_tier_with_millions_of_ids(spark):
    ids_expr = "array_join(sequence(3000000001 + id, 3002000000), ',')"
    large_tier_df = spark.range(1).selectExpr(
        f"to_json(map('a', map('R', array(map('Served_Location', {ids_expr}))))) AS text"
    )
    assert (
        large_tier_df.select(F.size(tiers.locations(parse_technology("text")))).first()[
            0
        ]
        == 2_000_000
    )


def test_threshold_predicates_filter_tier_locations(spark):
    location_ids = ",".join(map(str, range(100, 123)))
    cable_summary = {
        "Wide": {"X": [tier(2000, 40, 1, location_ids)]},
        "Fast": {
            "R": [tier(2000, 100, 1, "100,101,999")],
            "B": [tier(400, 100, None, "7,7"), tier(9, 9, 1, "")],
        },
    }
    parsed_df = _make_texts_df(spark, json.dumps(cable_summary), None).select(
        parse_technology("text").alias("cable")
    )
    predicates = [
        "true",
        tiers.meets_threshold(Speed(100, 20)),
        tiers.meets_threshold(Speed(400, 100)),
        tiers.below_threshold(Speed(400, 100)),
    ]
    count_cols = [
        tiers.count_distinct(tiers.locations("cable", predicate))
        for predicate in predicates
    ]
    high_latency_ids = tiers.locations(
        "cable", tiers.meets_threshold(Speed(1, 1), low_latency=False)
    )
    result_df = parsed_df.select(
        *count_cols, F.size(tiers.locations("cable")), high_latency_ids
    )
    assert result_df.collect() == [(25, 24, 3, 23, 28, []), (0, 0, 0, 0, 0, [])]


@pytest.mark.parametrize("joined_ids", [False, True])
def test_stats_round_trip_through_both_json_formats(offers, joined_ids):
    stats_df = _summarize_offers(offers.filter("location_id <> ''")).select(
        summary_stats().alias("stats")
    )
    round_trip_df = stats_df.withColumn(
        "again", parse_stats(to_compact_json(to_published_stats("stats", joined_ids)))
    )
    assert all(row.again == row.stats for row in round_trip_df.collect())
