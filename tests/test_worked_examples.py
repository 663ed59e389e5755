"""Tests for predefined queries on a small dataset against hand-computed results."""

import json

import pytest

from blockreach.model import DEFAULT_RULES
from blockreach.plans import (
    blocks,
    changes,
    markets,
    offers,
    quality,
    reports,
    summaries,
)
from tests.builders import BLOCK, make_census_block, make_offer, make_table_df, tier
from tests.compare import assert_same_rows

OTHER_BLOCK = "440010001001001"

OFFERS = [
    # Location 1: 100/20 qualifies as served, so it outranks 1000/10; the business offer is only underserved.
    make_offer("1", (100, 20), 40, "R", brand="Cable Co", provider="1"),
    make_offer("1", (1000, 10), 50, "R", brand="Fiber Co", provider="2"),
    make_offer("1", (25, 3), 10, "B", brand="Phone Co", provider="3"),
    # Location 10: the speed sums are equal, so technology order breaks the tie and selects a business offer.
    make_offer("10", (200, 100), 50, "R", brand="Fiber Co", provider="2"),
    make_offer("10", (250, 50), 40, "B", brand="Cable Co", provider="1"),
    make_offer("10", (200, 100), 40, "B", brand="Able Cable", provider="1"),
    # Location 2: unserved because the wireless offer has high latency and satellite is ineligible.
    make_offer("2", (500, 500), 71, "X", latency=0, brand="Air Co", provider="3"),
    make_offer("2", (500, 500), 61, "X", brand="Sky Co", provider="4"),
    make_offer(
        "2", (500, 500), 61, "X", brand="Sky Co", provider="4", block=OTHER_BLOCK
    ),
]


def _make_summary_json(company: str | None, **categories: list) -> str:
    return json.dumps(
        {"Acme": ({"Holding_Company": company} if company else {}) | categories}
    )


CHUNKS = [
    {
        "summary_id": 2,
        "source_file": "middle",
        "cable": _make_summary_json(
            "Later Owner", R=[tier(400, 100, 1, "9,10"), tier(399, 100, 1, "9,,3")]
        ),
        "copper": _make_summary_json(None, B=[tier(400, 100, 0, "3,4")]),
        "fiber": _make_summary_json(
            "Glass", X=[tier(400, 100, 1, "5,6,9"), tier(400, 100, None, "7")]
        ),
    },
    {
        "summary_id": 1,
        "source_file": "first",
        "cable": _make_summary_json("First Owner", R=[tier(400, 100, 1, "8,9")]),
    },
    # Synthetic malformed JSON: trailing text after the object.
    {
        "summary_id": 3,
        "source_file": "last",
        "cable": _make_summary_json("Nobody", R=[tier(1, 1, 1, "1")]) + ',"x":1',
    },
]

STATE = "base/USA_FCC-bdc/44_RI_Rhode_Island"
FILES = {
    f"{STATE}/bdc_44_Cable_fixed_broadband.csv": (
        "availability",
        "RI",
        "Cable",
        None,
        True,
    ),
    f"{STATE}/bdc_44_Cable_fixed_broadband.csv.bak": ("other", None, None, None, False),
    "base/USA_Census/44_RI_Rhode_Island/tl_44_tabblock20.shp": (
        "blocks",
        "RI",
        None,
        None,
        True,
    ),
    "base/USA_Census/44_RI_Rhode_Island/tl_44_tabblock20.zip": (
        "blocks",
        "RI",
        None,
        None,
        False,
    ),
    "base/USA_FCC-bdc/resources/bdc_us_provider_list_J24_30nov24.csv": (
        "provider_list",
        None,
        None,
        "30nov24",
        True,
    ),
    "base/USA_FCC-bdc/resources/bdc_us_provider_list_D24_04feb25.csv": (
        "provider_list",
        None,
        None,
        "04feb25",
        False,
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("examples")
    technologies = enumerate(DEFAULT_RULES.technologies, 1)
    tables = {
        "availability": OFFERS,
        "availability_prior": [
            make_offer("1", (50, 5), 40, "R", provider="1"),
            make_offer("7", provider="2"),
        ],
        "census_blocks": [make_census_block()],
        "provider_lists": [],
        "state_codes": [("44", "RI", "Rhode_Island")],
        "technology_codes": [
            (tech.code, tech.name, tech.eligible, order, tech.file_token)
            for order, tech in technologies
        ],
        "stored_summaries": [{"block_geoid": BLOCK} | chunk for chunk in CHUNKS],
        "lake_files": [
            {"file_path": file_path, "file_bytes": b"abc"} for file_path in FILES
        ],
    }
    for name, rows in tables.items():
        make_table_df(spark, name, rows).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_selects_best_offer_per_location_and_category(spark, folder):
    expected = [
        (BLOCK, "1", "R", 2, "Cable", "Cable Co", 100, 20, True),
        (BLOCK, "1", "B", 1, "Copper", "Phone Co", 25, 3, True),
        (BLOCK, "10", "R", 2, "Fiber", "Fiber Co", 200, 100, True),
        (BLOCK, "10", "B", 2, "Cable", "Able Cable", 200, 100, True),
        (BLOCK, "2", "X", 0, "LicFWA", "Air Co", 500, 500, False),
    ]
    assert_same_rows(offers.best_offer_per_category(spark, folder), expected)


@pytest.mark.parametrize(
    "query, residential, business",
    [
        (blocks.category_buckets, ("1", "", "", 1, 0), ("10", "", "", 1, 0)),
        (blocks.per_category_buckets, ("1,10", "", "", 2, 0), ("10", "1", "", 1, 1)),
    ],
)
def test_buckets_list_location_under_best_offer_category_or_each_category(
    spark, folder, query, residential, business
):
    expected = [
        (BLOCK, "R", *residential),
        (BLOCK, "B", *business),
        (BLOCK, "X", "", "", "2", 0, 0),
    ]
    expected += [(OTHER_BLOCK, category, "", "", "", 0, 0) for category in "RBX"]
    assert_same_rows(query(spark, folder), expected)


def test_below_threshold_location_list_keeps_duplicates(spark, folder):
    expected = [(1, BLOCK, "", 0), (2, BLOCK, "3,3,4,9", 4), (3, BLOCK, "", 0)]
    assert_same_rows(summaries.below_threshold_location_list(spark, folder), expected)


def test_counts_fast_wired_locations_for_both_latency_filters(spark, folder):
    # Mixed latency: 9 and 10 by cable, 3 and 4 by copper. Low latency only: 9 and 10 by cable, 5, 6 and 9 by fiber.
    expected = [(1, BLOCK, 2, 2), (2, BLOCK, 4, 4), (3, BLOCK, 0, 0)]
    assert_same_rows(summaries.multi_technology_location_count(spark, folder), expected)


def test_merge_keeps_first_company_and_last_file_and_reports_malformed_json(
    spark, folder, tmp_path
):
    [merged] = summaries.merge_summaries(spark, folder, str(tmp_path)).collect()
    expected_cable = {
        "Holding_Company": "First Owner",
        "R": [tier(399, 100, 1, "3,9"), tier(400, 100, 1, "10,8,9")],
    }
    assert json.loads(merged.cable) == {"Acme": expected_cable | {"B": [], "X": []}}
    assert json.loads(merged.copper)["Acme"]["Holding_Company"] is None
    assert (merged.source_file, merged.licfwa) == ("last", None)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/malformed").select("summary_id", "tech_name"),
        [(3, "Cable")],
    )


# Provider 1 serves locations 1 and 10, and provider 2 only 10. In the prior release, 1 was underserved and 7 had fiber.
EXPECTED_REPORTS = {
    quality.location_block_conflicts: [("2", 2, f"{BLOCK},{OTHER_BLOCK}", BLOCK, 2)],
    quality.census_reconciliation: [(OTHER_BLOCK, "not_in_census", 1, None)],
    markets.provider_overlap: [("1", "2", 1, 1, 0.5, 1.0)],
    markets.provider_exit_impact: [
        ("44", "1", 2, 1, 0, 0),
        ("44", "2", 2, 0, 0, 0),
        ("44", "3", 2, 0, 0, 0),
    ],
    markets.county_competition: [("44001", 2, 1, 1, 0, 2, 0.75**2 + 0.25**2)],
    markets.upgrade_partner_picks: [("44", 1, "3", 1, 1, 1)],
    changes.fiber_buildout: [("44", "2", 2, 0, 0, 1, 1)],
    changes.release_status_changes: [
        ("44001", "underserved", "served", 1),
        ("44001", "absent", "served", 1),
        ("44001", "absent", "unserved", 2),
        ("44001", "served", "absent", 1),
    ],
    changes.release_offer_diff: [
        ("1", "Cable", 1, 0, 1, 0, 0),
        ("2", "Fiber", 2, 1, 0, 0, 0),
        ("3", "Copper", 1, 0, 0, 0, 0),
        ("3", "LicFWA", 1, 0, 0, 0, 0),
        ("4", "NGeoSt", 1, 0, 0, 0, 0),
    ],
    reports.residential_service_gap: [("44001", 2, 4, 2, 0, 0)],
    reports.locations_lacking_service: [
        (BLOCK, "2", "unserved", 1, 500, 500, True, True),
        (OTHER_BLOCK, "2", "unserved", 0, None, None, True, True),
    ],
    reports.technology_combinations: [
        ("44", "Copper+Cable+Fiber", 1, 1),
        ("44", "Cable+Fiber", 1, 1),
        ("44", "LicFWA", 1, 0),
        ("44", "none", 1, 0),
    ],
    reports.technology_reach: [
        ("44", "Copper", 1, 1, 1, 0, 0.25, 25),
        ("44", "Cable", 1, 1, 2, 2, 0.5, 100),
        ("44", "Fiber", 1, 1, 2, 1, 0.5, 200),
        ("44", "LicFWA", 1, 1, 1, 0, 0.25, 500),
        ("44", "NGeoSt", 1, 2, 2, 2, 0.5, 500),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_REPORTS, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(spark, folder, query):
    assert_same_rows(query(spark, folder), EXPECTED_REPORTS[query])
