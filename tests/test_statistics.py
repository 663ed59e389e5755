"""Tests for best offers, block statistics and coverage records against hand-computed results."""

import pytest

from blockreach.operators.coverage import TOTALS, coverage_records, with_totals
from blockreach.operators.statistics import (
    best_offers,
    per_category_counts,
    service_counts,
)
from blockreach.sources.warehouse import Warehouse
from tests.builders import (
    BLOCK,
    blocks_of,
    make_census_block,
    make_companies_df,
    make_offer,
    make_offers_df,
)
from tests.compare import assert_same_rows

MAX_INT64 = 2**63 - 1


@pytest.fixture
def two_rivals(spark):
    """Return offers where one brand serves eight locations and a competitor is faster at three and slower at five."""
    rows = [
        make_offer(location, (2000, 40), 40, "X", brand="Wide")
        for location in "12345678"
    ]
    rows += [
        make_offer(location, (60, 10), 40, "R", brand="Rival") for location in "1248"
    ]
    rows += [
        make_offer(location, (2000, 100), 40, category, brand="Rival")
        for location, category in ("7R", "3B", "6X")
    ]
    return make_offers_df(
        spark, [*rows, make_offer("5", (1000, 50), 40, "R", brand="Rival")]
    )


def test_service_counts_use_best_offer_category(two_rivals):
    row = service_counts(two_rivals).first()
    assert (
        row.total_bsls,
        row.residential_bsls,
        row.r_served,
        row.b_served,
        row.x_served,
    ) == (8, 7, 1, 1, 6)
    assert (row.total_served, row.total_underserved, row.total_unserved) == (8, 0, 0)


def test_per_category_counts_include_location_in_each_category(spark, two_rivals):
    assert_same_rows(
        per_category_counts(two_rivals, blocks_of(spark, [])),
        [(BLOCK, 8, 8, 8, 11, 4, 0)],
    )
    blocks_df = blocks_of(spark, [make_census_block(housing=20)])
    assert_same_rows(
        per_category_counts(two_rivals, blocks_df), [(BLOCK, 8, 20, 8, 11, 4, 5)]
    )


def test_best_offers_applies_tie_breakers_in_order(spark):
    cases = {
        "score": ({"speed": (100, 20)}, {"speed": (1000, 10)}),
        "sum": ({"speed": (200, 201), "technology": 71}, {"speed": (300, 100)}),
        "huge sum": (
            {"speed": (MAX_INT64, MAX_INT64), "technology": 71},
            {"speed": (MAX_INT64, MAX_INT64 - 1)},
        ),
        "negative sum": ({"speed": (-3, 0), "technology": 71}, {"speed": (-1, -3)}),
        "technology": ({"technology": 10, "category": "B", "brand": "Z"}, {}),
        "brand": ({"brand": "Z", "category": "X"}, {"brand": "a"}),
        "R before B": ({"category": "R"}, {"category": "B"}),
        "B before X": ({"category": "B"}, {"category": "X"}),
        "download": ({"speed": (101, 20)}, {"speed": (100, 21)}),
        "latency": ({"speed": (5, 1)}, {"speed": (5, 1), "latency": 0}),
        "eligibility": ({"speed": (1, 1)}, {"technology": 61}),
    }
    rows = [
        make_offer(case, provider=role, **overrides)
        for case, (winner, loser) in cases.items()
        for role, overrides in (("loser", loser), ("winner", winner))
    ]
    best_df = best_offers(make_offers_df(spark, rows)).select(
        "location_id", "provider_id"
    )
    assert_same_rows(best_df, [(case, "winner") for case in cases])


def test_adding_offers_never_lowers_a_score(spark, awkward_dir):
    warehouse = Warehouse(spark, awkward_dir)
    before_df = best_offers(warehouse.offers()).selectExpr(
        "block_geoid", "location_id", "score AS before"
    )
    after_df = best_offers(
        warehouse.offers().union(warehouse.offers("availability_prior"))
    )
    assert (
        before_df.join(after_df, ["block_geoid", "location_id"], "left")
        .filter("(score >= before) IS NOT TRUE")
        .isEmpty()
    )


def test_coverage_records_match_census_blocks_one_to_one(spark):
    empty, satellite, dense, null_housing, unmatched = (
        f"44001000100100{i}" for i in range(5)
    )
    housing_by_block = {empty: 5, satellite: 5, dense: 3, null_housing: None}
    blocks_df = blocks_of(
        spark, [make_census_block(*item) for item in housing_by_block.items()]
    )
    rows = [make_offer(location, block=dense) for location in "12345678"]
    rows += [
        make_offer(block=satellite, technology=60),
        make_offer(block=null_housing, speed=(25, 3)),
        make_offer(block=unmatched),
    ]
    offers_df = make_offers_df(spark, rows)

    records_df = coverage_records(blocks_df, offers_df, make_companies_df(spark, {}))
    expected = [
        (empty, 0, 0, 5),
        (satellite, 0, 0, 5),
        (dense, 8, 0, 0),
        (null_housing, 0, 1, None),
    ]
    assert_same_rows(records_df.select("block_geoid", *TOTALS), expected)
    assert_same_rows(
        with_totals(blocks_df, offers_df).select("block_geoid", *TOTALS), expected
    )

    records_by_block = {row.block_geoid: row for row in records_df.collect()}
    assert "name20" not in records_df.columns
    assert records_by_block[empty].geosat is None and records_by_block[
        empty
    ].stats.R == ([], [], [], 0, 0)
    assert list(records_by_block[satellite].geosat) == ["Acme"]
    assert records_by_block[dense].stats[:2] == (3, 8)
    assert records_by_block[dense].stats.R.served_ids == list("12345678")
