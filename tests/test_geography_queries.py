"""Test the geospatial block queries against brute-force reference implementations."""

import math
import re
from collections import Counter

import pytest

from blockreach.operators.projects import assign_project_areas
from blockreach.plans import geography
from tests.builders import blocks_of, make_census_block, make_offers_df, polygon, square
from tests.compare import assert_same_rows
from tests.plain import (
    build_adjacency,
    great_circle_km,
    group_by,
    bfs_distances,
    parse_polygons,
    ring_area,
    parse_rings,
    parse_segments,
    shared_segments,
    table,
    view,
)


@pytest.fixture
def census(data_dir) -> list:
    return table(data_dir, "census_blocks")


def _fiber_blocks(data_dir: str) -> set[str]:
    return {
        offer.block_geoid
        for offer in view(data_dir, "offers")
        if offer.technology == 50
    }


def _total_length(segments) -> float:
    return float(sum(math.dist(*segment) for segment in segments))


def test_neighbors_share_segments(spark, data_dir, census):
    expected = [
        (*pair, len(segments), _total_length(segments))
        for pair, segments in shared_segments(census).items()
    ]
    assert_same_rows(geography.block_neighbors(spark, data_dir), expected)


def test_map_window_keeps_blocks_with_intersecting_bounding_box(
    spark, data_dir, census
):
    coverage = {row.block_geoid: row for row in view(data_dir, "coverage")}
    expected = []
    for block in (block for block in census if parse_rings(block.geometry_wkb)):
        lons, lats = zip(*sum(parse_rings(block.geometry_wkb), []))
        if (
            max(lons) >= -93.07
            and min(lons) <= -84.5
            and max(lats) >= 25.005
            and min(lats) <= 29.1
        ):
            row = coverage[block.geoid20]
            totals = (row.total_served, row.total_underserved, row.total_unserved)
            expected.append(
                (block.geoid20, min(lons), min(lats), max(lons), max(lats), *totals)
            )
    assert 0 < len(expected) < len(census)
    assert_same_rows(geography.map_window_extract(spark, data_dir), expected)


def test_nearest_fiber_block_matches_brute_force(spark, data_dir, census):
    points = {
        block.geoid20: (float(block.intptlat20), float(block.intptlon20))
        for block in census
        if all(
            re.fullmatch(r"[+-]\d+\.\d+", text or "")
            for text in (block.intptlat20, block.intptlon20)
        )
        and abs(float(block.intptlat20)) <= 90
    }
    fiber_blocks = _fiber_blocks(data_dir) & points.keys()
    expected = []
    for block in census:
        if block.geoid20 in points.keys() - fiber_blocks and (block.housing20 or 0) > 0:
            km, site = min(
                (great_circle_km(points[block.geoid20], points[site]), site)
                for site in fiber_blocks
            )
            expected.append(
                (
                    block.geoid20,
                    block.housing20,
                    *((site, km) if km <= 10 else (None, None)),
                )
            )
    assert_same_rows(geography.nearest_fiber_block(spark, data_dir), expected)


def test_fiber_hop_distance_matches_bfs(spark, data_dir, census):
    neighbors = build_adjacency(shared_segments(census))
    fiber_blocks = _fiber_blocks(data_dir)

    def find_nearest_fiber(block: str) -> tuple:
        candidates = [
            (hops, other)
            for other, hops in bfs_distances(block, neighbors).items()
            if other in fiber_blocks
        ]
        return min(candidates, default=(None, None))

    expected = [(block.geoid20, *find_nearest_fiber(block.geoid20)) for block in census]
    assert_same_rows(geography.fiber_hop_distance(spark, data_dir), expected)


def test_unserved_areas_are_connected_components(spark, data_dir, census):
    neighbors = build_adjacency(shared_segments(census))
    coverage = view(data_dir, "coverage")
    unserved = {
        row.block_geoid: row.housing20
        for row in coverage
        if (row.housing20 or 0) > 0 and not row.total_served
    }
    areas = {block: bfs_distances(block, neighbors, unserved) for block in unserved}
    expected = [
        (block, min(area), len(area), sum(map(unserved.get, area)))
        for block, area in areas.items()
    ]
    assert_same_rows(geography.unserved_areas(spark, data_dir), expected)


def test_tract_outlines_match_unshared_segments(spark, data_dir, census):
    layer = {
        row.tract_geoid: row
        for row in geography.tract_coverage_layer(spark, data_dir).collect()
    }
    coverage = group_by(view(data_dir, "coverage"), lambda row: row.block_geoid[:11])
    assert layer.keys() == coverage.keys()
    for tract, blocks in group_by(census, lambda block: block.geoid20[:11]).items():
        row = layer[tract]
        segment_counts = Counter(
            segment
            for block in blocks
            for segment in parse_segments(block.geometry_wkb)
        )
        outline = [segment for segment, count in segment_counts.items() if count == 1]
        assert (row.blocks, row.outline_segments) == (len(blocks), len(outline))
        assert row.outline_length == pytest.approx(_total_length(outline))
        assert row.total_served == sum(block.total_served for block in coverage[tract])
        assert row.total_underserved == sum(
            block.total_underserved for block in coverage[tract]
        )
        is_closed = all(
            count % 2 == 0
            for count in Counter(
                point for segment in outline for point in segment
            ).values()
        )
        assert Counter(parse_segments(row.geometry_wkb)) == Counter(
            outline if is_closed else []
        )
        assert (row.geometry_wkb is None) == (not outline or not is_closed)
        for outer, *holes in parse_polygons(row.geometry_wkb) or []:
            assert all(ring[0] == ring[-1] for ring in (outer, *holes))
            assert ring_area(outer) < 0 and all(ring_area(hole) > 0 for hole in holes)


def test_projects_are_contiguous_and_cover_all_blocks_lacking_service(
    spark, data_dir, census
):
    rows = geography.funding_project_areas(spark, data_dir).collect()
    homes_lacking = {
        row.block_geoid: row.total_underserved + (row.total_unserved or 0)
        for row in view(data_dir, "coverage")
    }
    assert_same_rows(
        [(row.block_geoid, row.homes_lacking) for row in rows],
        [kv for kv in homes_lacking.items() if kv[1]],
    )
    neighbors = build_adjacency(shared_segments(census))
    for project, members in group_by(rows, lambda row: row.project_id).items():
        blocks = {row.block_geoid for row in members}
        homes = sum(map(homes_lacking.get, blocks))
        assert bfs_distances(project, neighbors, blocks).keys() == blocks
        for row in members:
            assert (row.state_fips, row.project_blocks, row.project_homes) == (
                project[:2],
                len(blocks),
                homes,
            )
        assert homes <= 1.5 * 250 or len(blocks) == 1


def test_large_area_split_is_independent_of_task_size(spark):
    coords = {
        f"44001000100{x:02d}{y:02d}": (x, y) for x in range(24) for y in range(12)
    }
    rows = [
        make_census_block(geoid, 7, polygon(square(x / 8, y / 8, 1 / 8)))
        for geoid, (x, y) in coords.items()
    ]
    blocks_df = blocks_of(spark, rows)
    offers_df = make_offers_df(spark, [])
    projects = assign_project_areas(blocks_df, offers_df).collect()
    assert_same_rows(
        assign_project_areas(blocks_df, offers_df, edges_per_task=150), projects
    )
    for members in group_by(projects, lambda row: row.project_id).values():
        assert (
            len(members) == 36
            and len({tuple(c // 6 for c in coords[row.block_geoid]) for row in members})
            == 1
        )


def test_tile_totals_match_national_totals_at_every_zoom(spark, data_dir, census):
    blocks_with_geometry = {
        block.geoid20 for block in census if parse_rings(block.geometry_wkb)
    }
    coverage = [
        row
        for row in view(data_dir, "coverage")
        if row.block_geoid in blocks_with_geometry
    ]
    total_cols = ("total_served", "total_underserved", "total_unserved")
    national_totals = (
        len(coverage),
        *(sum(getattr(row, column) or 0 for row in coverage) for column in total_cols),
    )
    zoom_totals_df = (
        geography.coverage_map_tiles(spark, data_dir)
        .groupBy("zoom")
        .sum("blocks", *total_cols)
    )
    assert_same_rows(zoom_totals_df, [(zoom, *national_totals) for zoom in range(13)])
