"""Test the queries that read and write map layers against pure-Python reference implementations."""

import json

from blockreach.jobs.layers import export_states, query_layers
from blockreach.model import TECHNOLOGIES
from blockreach.operators.coverage import coverage_records
from blockreach.operators.questions import LocationQuery
from blockreach.plans import layers
from tests.builders import (
    BLOCK,
    blocks_of,
    make_census_block,
    make_companies_df,
    make_offer,
    make_offers_df,
    tier,
    write_tree,
)
from tests.compare import assert_same_rows
from tests.plain import (
    parse_features,
    geojson_rings,
    group_by,
    parse_polygons,
    parse_rings,
    table,
    view,
)


def _exported_blocks(data_dir: str):
    """Yield (GEOID, layer path, geometry, offers, totals) for each block in a known state."""
    paths = {
        s.state_fips: f"{s.state_fips}_{s.state_abbr}_{s.state_name}/{s.state_fips}_{s.state_abbr}_BB"
        for s in table(data_dir, "state_codes")
    }
    geometry = {
        block.geoid20: block.geometry_wkb for block in table(data_dir, "census_blocks")
    }
    offers = group_by(view(data_dir, "offers"), lambda offer: offer.block_geoid)
    for row in view(data_dir, "coverage"):
        if row.state_fips in paths:
            wkb = (
                geometry[row.block_geoid]
                if parse_polygons(geometry[row.block_geoid])
                else None
            )
            totals = (row.total_served, row.total_underserved, row.total_unserved)
            yield row.block_geoid, paths[row.state_fips], wkb, offers[
                row.block_geoid
            ], totals


def test_geojson_export_includes_all_blocks_in_known_states(spark, data_dir):
    def summarize_geometry(wkb: bytes | None) -> tuple:
        return (
            (
                "MultiPolygon" if 6 in wkb[1:5] else "Polygon",
                sum(map(len, parse_rings(wkb))),
            )
            if wkb
            else (None, None)
        )

    expected = [
        (
            block,
            f"{path}.geojson",
            *summarize_geometry(wkb),
            len({offer.technology for offer in offers}),
            *totals,
        )
        for block, path, wkb, offers, totals in _exported_blocks(data_dir)
    ]
    assert_same_rows(layers.export_geojson(spark, data_dir), expected)


def test_geopackage_export_preserves_geometry_bytes(spark, data_dir):
    expected = [
        (
            block,
            f"{path}.gpkg",
            4269,
            wkb,
            len({o.brand_name for o in offers if o.technology == 50}),
            *totals,
        )
        for block, path, wkb, offers, totals in _exported_blocks(data_dir)
    ]
    assert_same_rows(layers.export_geopackage(spark, data_dir), expected)


def test_scan_returns_all_features_from_well_formed_layers(spark, data_dir):
    def summarize_feature(feature: dict) -> tuple:
        brand_counts = [
            len(feature["properties"].get(technology.name) or {})
            for technology in TECHNOLOGIES
        ]
        rings = geojson_rings(feature["geometry"])
        points = sum(rings, [])
        shape = (
            (
                feature["geometry"]["type"],
                len(rings),
                len(points),
                *map(min, zip(*points)),
            )
            if rings
            else [None] * 5
        )
        return (
            feature["id"],
            feature["properties"].get("HOUSING20"),
            sum(map(bool, brand_counts)),
            sum(brand_counts),
            *shape,
        )

    expected = [
        (file.file_path, feature_no, *summarize_feature(feature))
        for file in table(data_dir, "layer_files")
        for feature_no, feature in enumerate(parse_features(file.file_text) or [], 1)
    ]
    assert_same_rows(layers.scan_geojson_layers(spark, data_dir), expected)


def test_layers_without_statistics_are_scored_per_block(spark, data_dir):
    def iter_ranked_locations(feature: dict):
        """Yield (location ID, rank) pairs, where a location's best tier has the lowest rank."""
        for tech_idx, technology in enumerate(
            tech for tech in TECHNOLOGIES if tech.eligible
        ):
            for brand, entry in (
                feature["properties"].get(technology.name) or {}
            ).items():
                for category_idx, tier in (
                    (i, tier)
                    for i, name in enumerate("RBX")
                    for tier in entry.get(name, [])
                ):
                    raw_speeds = tier.get("max_Adv_DL_speed", ""), tier.get(
                        "max_Adv_UL_speed", ""
                    )
                    down, up = (
                        int(text) if text.isdigit() else 0 for text in raw_speeds
                    )
                    score = (tier.get("low_latency") == "1") * (
                        (down >= 25 and up >= 3) + (down >= 100 and up >= 20)
                    )
                    for location in filter(
                        None, tier.get("Served_Location", "").split(",")
                    ):
                        yield location, (
                            -score,
                            -down - up,
                            tech_idx,
                            brand,
                            category_idx,
                        )

    expected = []
    for file in table(data_dir, "layer_files"):
        for block, features in group_by(
            parse_features(file.file_text) or [], lambda feature: feature["id"]
        ).items():
            best = dict(
                sorted(
                    (pair for f in features for pair in iter_ranked_locations(f)),
                    reverse=True,
                )
            ).values()
            by_score = [sum(rank[0] == -score for rank in best) for score in (2, 1, 0)]
            expected.append(
                (
                    file.file_path,
                    block,
                    len(best),
                    sum("RBX"[rank[-1]] != "B" for rank in best),
                    *by_score,
                )
            )
    assert_same_rows(layers.score_geojson_layers(spark, data_dir), expected)


def test_location_queries_are_evaluated_for_every_feature(spark, data_dir):
    def find_ids(
        feature: dict, tech: str, min_speed=None, latency=None, slow=False
    ) -> list[str]:
        location_ids = []
        for entry in (feature["properties"].get(tech) or {}).values():
            for speed_tier in (
                speed_tier
                for category in "RBX"
                for speed_tier in entry.get(category, [])
            ):
                raw_speeds = speed_tier.get("max_Adv_DL_speed", ""), speed_tier.get(
                    "max_Adv_UL_speed", ""
                )
                fast = min_speed and all(
                    s.isdigit() and int(s) >= minimum
                    for s, minimum in zip(raw_speeds, min_speed)
                )
                low_latency = speed_tier.get("low_latency")
                if not min_speed or (
                    (not fast or low_latency == "0")
                    if slow
                    else (fast and low_latency == latency)
                ):
                    location_ids += filter(
                        None, speed_tier.get("Served_Location", "").split(",")
                    )
        return location_ids

    def evaluate_queries(feature: dict) -> tuple:
        cable, copper = (
            find_ids(feature, tech, (400, 100), slow=True)
            for tech in ("Cable", "Copper")
        )
        matches = (
            find_ids(feature, "Cable"),
            find_ids(feature, "LicFWA"),
            find_ids(feature, "LicFWA", (100, 20), "1"),
            cable,
        )
        wired = [
            zip(("Cable", "Copper", "Fiber"), latencies) for latencies in ("111", "100")
        ]
        fast = [
            {
                loc
                for tech, flag in filters
                for loc in find_ids(feature, tech, (400, 100), flag)
            }
            for filters in wired
        ]
        return (
            feature["id"],
            *(len(set(ids)) for ids in matches),
            ",".join(sorted(cable + copper)),
            *map(len, fast),
        )

    expected = [
        (file.file_path, feature_no, *evaluate_queries(feature))
        for file in table(data_dir, "layer_files")
        for feature_no, feature in enumerate(parse_features(file.file_text) or [], 1)
    ]
    assert_same_rows(layers.query_published_layers(spark, data_dir), expected)


def test_custom_queries_run_on_exported_layer_and_report_malformed_input(
    spark, tmp_path
):
    offers_df = make_offers_df(
        spark, [make_offer("1", (900, 900)), make_offer("2", (900, 10))]
    )
    coverage_df = coverage_records(
        blocks_of(spark, [make_census_block()]), offers_df, make_companies_df(spark, {})
    )
    export_states(coverage_df, str(tmp_path), "geojson")
    # Synthetic malformed input: a truncated file, and location IDs stored as an array.
    malformed = {
        "id": "odd",
        "properties": {
            "Fiber": {
                "Acme": {"R": [tier(900, 900, 1, None) | {"Served_Location": [1]}]}
            }
        },
    }
    write_tree(
        tmp_path,
        {
            "cut.geojson": b'{"features": [',
            "odd.geojson": json.dumps({"features": [malformed]}).encode(),
        },
    )
    queries = {
        "symmetric": LocationQuery(
            {"fiber": "tier.upload = tier.download"}, listed=True
        )
    }
    result_df = query_layers(spark, str(tmp_path), f"{tmp_path}/reports", queries)
    assert_same_rows(
        result_df,
        [
            ("44_RI_Rhode_Island/44_RI_BB.geojson", 1, BLOCK, "1"),
            ("odd.geojson", 1, "odd", ""),
        ],
    )
    assert (
        spark.read.parquet(f"{tmp_path}/reports/malformed").first().file_path
        == "cut.geojson"
    )
    malformed_values_df = spark.read.parquet(f"{tmp_path}/reports/malformed_values")
    assert_same_rows(
        malformed_values_df.select("block_geoid", "tech_name"), [("odd", "Fiber")]
    )


def test_conversion_reports_every_file(spark, data_dir):
    def build_report(path: str, features: list | None) -> tuple:
        if features is None:
            return (path, "malformed", *[None] * 8)
        axes = list(
            zip(
                *(
                    point
                    for f in features
                    for ring in geojson_rings(f["geometry"])
                    for point in ring
                )
            )
        )
        return (
            path,
            "converted",
            path.removesuffix(".geojson") + ".gpkg",
            len(features),
            sum(feature["geometry"] is None for feature in features),
            sum(feature["properties"].get("HOUSING20") or 0 for feature in features),
            *([*map(min, axes), *map(max, axes)] or [None] * 4),
        )

    expected = [
        build_report(file.file_path, parse_features(file.file_text))
        for file in table(data_dir, "layer_files")
    ]
    assert_same_rows(layers.geojson_to_geopackage(spark, data_dir), expected)
