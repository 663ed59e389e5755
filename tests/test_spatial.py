"""Test the graph, nearest-neighbor and project area algorithms on inputs that span many tasks and levels."""

import random
from itertools import pairwise

from blockreach.operators.graph import (
    symmetrize_edges,
    connected_components,
    nearest_sources,
)
from blockreach.operators.nearest import nearest_within
from blockreach.operators.projects import assign_project_areas
from tests.builders import blocks_of, make_census_block, make_offers_df, polygon, square
from tests.compare import assert_same_rows
from tests.plain import build_adjacency, great_circle_km, group_by, bfs_distances


def _make_nodes_df(spark, nodes):
    return spark.createDataFrame([(node,) for node in nodes], "node string")


def test_connected_components_handles_long_chains_and_hub_across_partitions(spark):
    nodes = [f"{i:04d}" for i in range(900)]
    permuted = random.Random(1).sample(nodes[300:600], 300)
    edges = [
        *pairwise(nodes[:300]),
        *pairwise(permuted),
        *(("hub", node) for node in nodes[600:890]),
        ("0895",) * 2,
    ]
    result_df = connected_components(
        _make_nodes_df(spark, nodes),
        spark.createDataFrame(edges, ["src", "dst"]),
        edges_per_task=100,
    )
    neighbors = build_adjacency(edges)
    assert_same_rows(
        result_df, [(node, min(bfs_distances(node, neighbors))) for node in nodes]
    )


def test_nearest_sources_resolves_distances_and_ties_across_partitions(spark):
    nodes = [f"{i:03d}" for i in range(400)]
    edges = [
        *pairwise(nodes[:390]),
        *pairwise(nodes[390:]),
        ("005", "380"),
        ("150", "300"),
    ]
    sources = ["000", "200", "alone"]
    edges_df = symmetrize_edges(
        spark.createDataFrame(edges, ["src", "dst"])
    ).selectExpr("*", "1 AS cost")
    candidates = [
        (node, hops, source)
        for source in sources
        for node, hops in bfs_distances(source, build_adjacency(edges)).items()
    ]
    expected = [
        min(labels) for labels in group_by(candidates, lambda label: label[0]).values()
    ]
    assert_same_rows(
        nearest_sources(_make_nodes_df(spark, sources), edges_df, edges_per_task=150),
        expected,
    )


def test_nearest_within_handles_dense_cluster_antimeridian_and_pole(spark):
    rng = random.Random(2)

    def make_points(
        count: int, lat: float, lon: float, lat_spread: float, lon_spread: float
    ) -> list:
        return [
            (
                lat + rng.uniform(-1, 1) * lat_spread,
                (lon + rng.uniform(-1, 1) * lon_spread + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    sites = (
        make_points(1500, 40, -100, 0.004, 0.004)
        + make_points(9, 52, 180, 0.1, 0.1)
        + make_points(9, 89.95, 0, 0.05, 180)
    )
    points = (
        make_points(99, 40, -100, 0.005, 0.005)
        + make_points(99, 40, -100, 0.1, 0.15)
        + sites[:3]
    )
    points += make_points(30, 52, 180, 0.2, 0.2) + make_points(30, 89.9, 0, 0.1, 180)
    sites += sites[:500]

    def make_points_df(coords: list):
        return spark.createDataFrame(
            [(i, *coord) for i, coord in enumerate(coords)], ["id", "lat", "lon"]
        )

    nearest = [
        min(
            (great_circle_km(point, site), site_id)
            for site_id, site in enumerate(sites)
        )
        for point in points
    ]
    expected = [
        (point_id, site_id, km)
        for point_id, (km, site_id) in enumerate(nearest)
        if km <= 10
    ]
    assert 150 < len(expected) < len(points)
    assert_same_rows(
        nearest_within(
            make_points_df(points), make_points_df(sites), 10, sites_per_cell=40
        ),
        expected,
    )


def test_projects_on_regular_grid_are_balanced_and_compact(spark):
    coords = {f"44001{x:06d}{y:04d}": (x, y) for x in range(40) for y in range(30)}
    rng = random.Random(3)
    shapes = {
        block: polygon(square(x / 64, y / 64, 1 / 64))
        for block, (x, y) in coords.items()
    }
    census = [
        make_census_block(block, rng.randint(1, 9), shape)
        for block, shape in shapes.items()
    ]
    rows = assign_project_areas(
        blocks_of(spark, census), make_offers_df(spark, []), 200
    ).collect()
    assert sorted(row.block_geoid for row in rows) == sorted(coords)
    for members in group_by(rows, lambda row: row.project_id).values():
        xs, ys = zip(*(coords[row.block_geoid] for row in members))
        assert 170 <= members[0].project_homes <= 230
        assert max(len(set(xs)), len(set(ys))) ** 2 <= 4 * len(members)
