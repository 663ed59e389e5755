"""Test that iterative and approximate queries match brute-force results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest

from blockreach.operators.footprints import similar_providers
from blockreach.plans import markets, reports
from tests.compare import assert_same_rows
from tests.plain import build_adjacency, group_by, bfs_distances, table, view


@pytest.fixture
def offers(data_dir) -> list:
    return view(data_dir, "offers")


def test_upgrade_partner_picks_match_greedy_max_coverage(spark, data_dir, offers):
    served = {
        (offer.block_geoid, offer.location_id) for offer in offers if offer.qualifies
    }
    candidate_offers = [
        o for o in offers if o.eligible and (o.block_geoid, o.location_id) not in served
    ]
    expected = []
    for state, state_offers in group_by(
        candidate_offers, lambda offer: offer.state_fips
    ).items():
        by_provider = group_by(state_offers, lambda offer: offer.provider_id)
        footprints = {
            provider: {(o.block_geoid, o.location_id) for o in rows}
            for provider, rows in by_provider.items()
        }
        targets, covered = set().union(*footprints.values()), set()
        for pick_no in range(1, 11):
            neg_gain, provider = min(
                (-len(locations - covered), provider)
                for provider, locations in footprints.items()
            )
            if neg_gain:
                covered |= footprints[provider]
                expected.append(
                    (state, pick_no, provider, -neg_gain, len(covered), len(targets))
                )
    assert_same_rows(markets.upgrade_partner_picks(spark, data_dir), expected)


def test_provider_families_link_transitively_by_frn_and_holding_company(
    spark, data_dir
):
    availability = table(data_dir, "availability")
    provider_lists = table(data_dir, "provider_lists")
    latest = max(row.list_suffix for row in provider_lists)
    edges = [
        (row.provider_id, ("frn", row.frn)) for row in availability + provider_lists
    ]
    edges += [
        (row.provider_id, ("owner", row.holding_company))
        for row in provider_lists
        if row.list_suffix == latest
    ]
    neighbors = build_adjacency(
        (provider, key) for provider, key in edges if None not in (provider, key[1])
    )
    rows_by_provider = group_by(availability, lambda row: row.provider_id)
    expected = []
    for provider in {provider for provider, _ in edges} - {None}:
        family = [
            node for node in bfs_distances(provider, neighbors) if isinstance(node, str)
        ]
        locations = {
            row.location_id for member in family for row in rows_by_provider[member]
        } - {None}
        expected.append((provider, min(family), len(family), len(locations)))
    assert_same_rows(markets.provider_families(spark, data_dir), expected)


def test_similar_footprints_returns_all_pairs_meeting_jaccard_threshold(
    spark, data_dir, offers
):
    by_provider = group_by(offers, lambda offer: offer.provider_id)
    footprints = sorted(
        (provider, {offer.block_geoid for offer in rows})
        for provider, rows in by_provider.items()
    )
    pairs = [
        (a, b, len(x), len(y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(footprints, 2)
    ]
    assert_same_rows(
        markets.similar_footprints(spark, data_dir),
        [pair for pair in pairs if pair[-1] >= 0.5],
    )


def test_similarity_is_within_tolerance_when_footprints_exceed_sketch_size(spark):
    spans = {
        "giant": (0, 90_000),
        "twin": (20_000, 100_000),
        "part": (0, 30_000),
        "tiny": (5, 9),
    }
    df = spark.createDataFrame(
        [(name, *span) for name, span in spans.items()],
        "provider_id string, a int, b int",
    )
    offers_df = df.selectExpr(
        "provider_id",
        "explode(transform(sequence(a, b - 1), n -> string(n))) AS block_geoid",
    )
    assert similar_providers(offers_df).collect() == [
        ("giant", "twin", 90_000, 80_000, pytest.approx(0.7, abs=0.05))
    ]


def test_approx_location_counts_are_within_tolerance_for_every_area(
    spark, data_dir, offers
):
    exact_locations = defaultdict(set)
    for offer in offers:
        for area in [
            ("county", offer.county_fips),
            ("state", offer.state_fips),
            ("nation", "ALL"),
        ]:
            exact_locations[offer.provider_id, *area].add(offer.location_id)
    rows = markets.approx_location_rollup(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(exact_locations)
    for row in rows:
        assert row.locations == pytest.approx(
            len(exact_locations[row[:3]]), rel=0.03, abs=1
        )


def test_approx_speed_percentiles_are_within_rank_error(spark, data_dir, offers):
    speeds = defaultdict(list)
    for (block, _), location_offers in group_by(
        offers, lambda offer: (offer.block_geoid, offer.location_id)
    ).items():
        for area in (block[:2], "ALL"):
            speeds[area].append(
                max(
                    (offer.download for offer in location_offers if offer.eligible),
                    default=0,
                )
            )
    rows = reports.approx_speed_percentiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(area, len(values)) for area, values in speeds.items()],
    )
    for row in rows:
        values = sorted(speeds[row.state_fips])
        for quantile, speed in zip((0.1, 0.5, 0.9, 0.99), row[2:]):
            assert speed in values
            assert bisect_left(values, speed) / len(values) - 0.001 <= quantile
            assert bisect_right(values, speed) / len(values) + 0.001 >= quantile
