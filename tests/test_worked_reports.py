"""Tests for geographic, ownership and data quality reports on a small dataset against hand-computed results."""

from datetime import date
from hashlib import sha256

import pytest

from blockreach.model import DEFAULT_RULES
from blockreach.plans import markets, quality, reports
from tests.builders import make_census_block, make_offer, make_table_df
from tests.compare import assert_same_rows

TOWN = "440010001001000"
FARM = "440010001002000"
LAKE = "440030002001000"

OFFERS = [
    # TOWN block: locations 1 and 2 are served (2 has its speed reported in the wrong unit), and 3 is underserved.
    *[make_offer("1", (100, 20), 50, block=TOWN, provider="1", brand="Acme Net")] * 2,
    make_offer("2", (100_000, 1000), 50, block=TOWN, provider="2", brand=" ACME  net"),
    make_offer("3", (25, 3), 71, block=TOWN, provider="3", brand="Air Co"),
    # FARM block: location 4 has high-latency fiber, and location 5 has only satellite and a null H3 cell ID.
    make_offer(
        "4", (200, 200), 50, latency=0, block=FARM, provider="1", brand="Acme Net"
    ),
    make_offer("5", (400, 100), 61, block=FARM, provider="4", brand="Sky Co")
    | {"h3_res8_id": None},
]
BLOCKS = [
    make_census_block(TOWN, 4, ur20="U", pop20=9),
    make_census_block(FARM, 6, ur20="R", pop20=10),
    make_census_block(LAKE, None, ur20="r", pop20=2),
]

# (list suffix, provider, company) in file order. The May list is the latest and has two rows for provider 2.
PROVIDER_LISTS = [
    ("01jan2024", "1", "Old Owner"),
    ("01jan2024", "3", "Air Group"),
    ("02feb2024", "1", "Old Owner"),
    ("00xxx2024", "1", "Undated"),
    ("20may2024", "1", "Acme Group"),
    ("20may2024", "2", "Superseded"),
    ("20may2024", "2", "Acme Group"),
    ("20may2024", "4", None),
]

THRESHOLDS = [(25, 3), (100, 20), (400, 100), (1000, 1000)]
COVERED_COUNTS = {"wired": [2, 2, 1, 1], "eligible": [3, 2, 1, 1], "all": [4, 3, 2, 1]}
STRATA = {"served": (TOWN, "12"), "underserved": (TOWN, "3"), "unserved": (FARM, "45")}

EXPECTED = {
    reports.coverage_rollup: [
        ("block_group", TOWN[:12], 1, 4, 2, 1, 1, 0.5),
        ("block_group", FARM[:12], 1, 6, 0, 0, 6, 0.0),
        ("block_group", LAKE[:12], 1, 0, 0, 0, 0, None),
        ("tract", TOWN[:11], 2, 10, 2, 1, 7, 0.2),
        ("tract", LAKE[:11], 1, 0, 0, 0, 0, None),
        ("county", "44001", 2, 10, 2, 1, 7, 0.2),
        ("county", "44003", 1, 0, 0, 0, 0, None),
        ("state", "44", 3, 10, 2, 1, 7, 0.2),
        ("nation", "ALL", 3, 10, 2, 1, 7, 0.2),
    ],
    reports.top_unserved_blocks: [
        ("44", 1, FARM, 6, 0, 0, 6),
        ("44", 2, TOWN, 4, 2, 1, 1),
    ],
    reports.service_rule_scenarios: [
        ("44", scope, *speeds, 5, covered, covered / 5)
        for scope, counts in COVERED_COUNTS.items()
        for speeds, covered in zip(THRESHOLDS, counts)
    ],
    reports.urban_rural_gap: [
        ("44", "urban", 1, 9, 3, 2, 2 / 3, 3.0),
        ("44", "rural", 1, 10, 2, 0, 0.0, 10.0),
        ("44", "unknown", 1, 2, 0, 0, None, 2.0),
    ],
    reports.hex_coverage: [("cell", 2, 4, 2, 1, 1), ("unknown", 1, 1, 0, 0, 1)],
    reports.audit_sample: [
        (block, location, "44", status, rank, len(locations), 1.0)
        for status, (block, locations) in STRATA.items()
        for rank, location in enumerate(
            sorted(
                locations, key=lambda loc: sha256(f"{block}:{loc}".encode()).digest()
            ),
            1,
        )
    ],
    markets.holding_company_footprint: [
        ("Acme Group", 2, 2, 1, 2, 3, 2, 3),
        ("Unknown", 2, 2, 1, 2, 2, 0, 0),
    ],
    markets.ownership_history: [
        ("1", date(2024, 1, 1), date(2024, 5, 20), "Old Owner", None),
        ("1", date(2024, 5, 20), None, "Acme Group", "Old Owner"),
        ("2", date(2024, 5, 20), None, "Acme Group", None),
        ("3", date(2024, 1, 1), None, "Air Group", None),
        ("4", date(2024, 5, 20), None, "Unknown", None),
    ],
    quality.ambiguous_brands: [("acme net", 2, 2, 1, 2, "Acme Net")],
    quality.speed_claim_outliers: [("2", "Fiber", 100_000, 1000, 1, 200, 500.0)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("reports")
    technologies = enumerate(DEFAULT_RULES.technologies, 1)
    provider_columns = ("row_id", "list_suffix", "provider_id", "holding_company")
    tables = {
        "availability": OFFERS,
        "census_blocks": BLOCKS,
        "provider_lists": [
            dict(zip(provider_columns, (row_id, *row)))
            for row_id, row in enumerate(PROVIDER_LISTS)
        ],
        "technology_codes": [
            (tech.code, tech.name, tech.eligible, order, tech.file_token)
            for order, tech in technologies
        ],
    }
    for name, rows in tables.items():
        make_table_df(spark, name, rows).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(spark, folder, query):
    assert_same_rows(query(spark, folder), EXPECTED[query])
