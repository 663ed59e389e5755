"""Group blocks into contiguous, compact, similarly sized project areas for build-out bids.

Funding is granted by state, so no project crosses a state line. Each connected component is recursively
bisected across its longer side until it reaches the target size. A straight split can leave small
fragments, which are merged into a neighbour with spare capacity. Every step is an aggregation or a join
over all components at once, so there is no limit on the size of a single component.
"""

from functools import reduce

from pyspark.sql import DataFrame

from blockreach.functions.geometry import wkb_bounds
from blockreach.functions.sql import exprs_to_columns, named
from blockreach.operators.borders import Borders
from blockreach.operators.coverage import with_totals
from blockreach.operators.graph import (
    EDGES_PER_TASK,
    symmetrize_edges,
    connected_components,
)
from blockreach.scratch import drop_materialized, materialize, materialize_lookup

# Number of equal-width buckets per component; each split falls on a bucket boundary.
_STRIPS = 1024


def _with_endpoint_labels(
    edges: DataFrame, nodes: DataFrame, label_column: str
) -> DataFrame:
    """Add each edge's endpoint labels from ``label_column`` as ``src_label`` and ``dst_label``."""
    labels = nodes.select("node", label_column)
    return edges.join(labels.toDF("src", "src_label"), "src").join(
        labels.toDF("dst", "dst_label"), "dst"
    )


def _intra_group_edges(
    edges: DataFrame, nodes: DataFrame, label_column: str
) -> DataFrame:
    return (
        _with_endpoint_labels(edges, nodes, label_column)
        .filter("src_label = dst_label")
        .select("src", "dst")
    )


def _label_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int
) -> DataFrame:
    """Set each block's ``piece`` to the smallest block id in its connected component."""
    components = connected_components(nodes.drop("piece"), edges, edges_per_task)
    return materialize(components.withColumnRenamed("component", "piece"), "pieces")


def _bisect_components(nodes: DataFrame, target_homes: int) -> DataFrame:
    """Repeatedly bisect each component until it is the size of one project or a single block."""
    component_aggs = named(
        projects=f"least(bigint(round(sum(homes_lacking) / {target_homes})), count(*))",
        low="array(min(place[0]), min(place[1]), min(place[2]))",
        high="array(max(place[0]), max(place[1]), max(place[2]))",
    )
    # The third axis is a hash, which separates blocks with identical coordinates.
    axis_sql = """CASE WHEN (high[0] - low[0]) * abs(cos(radians(low[1]))) > high[1] - low[1] THEN 0
                   WHEN high[1] > low[1] THEN 1 ELSE 2 END"""
    cumulative_midpoint = (
        "sum(homes) OVER (PARTITION BY piece ORDER BY strip) - homes / 2"
    )
    split_threshold = (
        "sum(homes) OVER (PARTITION BY piece) / projects * (projects DIV 2)"
    )
    side_sql = f"int(strip > {_STRIPS} OR strip > 1 AND {cumulative_midpoint} > {split_threshold})"

    finished, columns = [], nodes.columns
    while True:
        oversized = (
            nodes.groupBy("piece")
            .agg(*component_aggs)
            .filter("projects > 1 AND low <> high")
        )
        oversized = materialize_lookup(
            oversized.withColumns(exprs_to_columns(axis=axis_sql)), "large-pieces"
        )
        finished.append(nodes.join(oversized, "piece", "left_anti"))
        if oversized.isEmpty():
            return materialize(reduce(DataFrame.unionByName, finished), "pieces")
        bucket_sql = f"width_bucket(place[axis], low[axis], high[axis], {_STRIPS})"
        bucketed = nodes.join(oversized, "piece").withColumns(
            exprs_to_columns(strip=bucket_sql)
        )
        histogram = bucketed.groupBy("piece", "strip", "projects").agg(
            *named(homes="sum(homes_lacking)")
        )
        bucket_sides = materialize_lookup(
            histogram.select("piece", "strip", *named(side=side_sql)), "cuts"
        )
        bisected = bucketed.join(bucket_sides, ["piece", "strip"]).withColumns(
            exprs_to_columns(piece="piece || '/' || side")
        )
        nodes = materialize(bisected.select(*columns), "pieces")
        drop_materialized(bucket_sides)


def _merge_components_into_projects(
    nodes: DataFrame, edges: DataFrame, target_homes: int
) -> DataFrame:
    """Map each ``piece`` to a ``project``, merging those under half the target into their smallest larger neighbour.

    Candidates are merged smallest first, and no merge takes a project above 1.5 times the target.
    """
    component_edges = (
        _with_endpoint_labels(edges, nodes, "piece")
        .select(*named(src="src_label", dst="dst_label"))
        .filter("src <> dst")
    )
    component_edges = materialize(
        symmetrize_edges(component_edges).distinct(), "piece-links"
    )
    components = nodes.groupBy("piece").agg(*named(homes="sum(homes_lacking)"))
    components = materialize(
        components.selectExpr("piece AS node", "homes", "piece AS project"), "projects"
    )
    merged_homes_sql = (
        "host.homes + sum(guest.homes) OVER (PARTITION BY host ORDER BY guest)"
    )
    while True:
        project_sizes = components.selectExpr(
            "node",
            "struct(sum(homes) OVER (PARTITION BY project) AS homes, project) AS size",
        )
        merge_candidates = (
            _with_endpoint_labels(component_edges, project_sizes, "size")
            .filter(f"src_label < dst_label AND 2 * src_label.homes < {target_homes}")
            .groupBy(*named(guest="src_label"))
            .agg(*named(host="min(dst_label)"))
            .withColumns(exprs_to_columns(host_homes=merged_homes_sql))
            .filter(f"2 * host_homes <= {3 * target_homes}")
        )
        merge_candidates = materialize(
            merge_candidates.selectExpr("guest.project", "host.project AS host"),
            "mergers",
        )
        if merge_candidates.isEmpty():
            return components.selectExpr("node AS piece", "project")
        accepted_merges = merge_candidates.join(
            merge_candidates.selectExpr("project AS host"), "host", "left_anti"
        )
        merged = components.join(accepted_merges, "project", "left").selectExpr(
            "node", "homes", "nvl(host, project) AS project"
        )
        previous_components = components
        components = materialize(merged, "projects")
        drop_materialized(previous_components, merge_candidates)


def assign_project_areas(
    blocks: DataFrame,
    offers: DataFrame,
    target_homes: int = 250,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Assign every block that lacks service to a project of about ``target_homes`` homes.

    ``homes_lacking`` is the sum of a block's underserved locations and unserved housing units. A
    project's id is its smallest block id. Projects stay below the target where too few such blocks
    are adjacent, and a block is never split, regardless of its home count. ``edges_per_task`` only
    controls task size.
    """
    block_columns = named(
        state_fips="statefp20",
        homes_lacking="total_underserved + coalesce(total_unserved, 0)",
    )
    coordinates_sql = "array(nvl(min_lon / 2 + max_lon / 2, 0), nvl(min_lat / 2 + max_lat / 2, 0), xxhash64(block_geoid))"
    gap_blocks = (
        with_totals(blocks, offers)
        .select("block_geoid", "geometry_wkb", *block_columns)
        .filter("homes_lacking > 0")
    )
    gap_blocks = materialize(
        gap_blocks.select("*", wkb_bounds("geometry_wkb")), "lacking"
    )
    nodes = gap_blocks.selectExpr(
        "block_geoid AS node",
        "state_fips",
        "homes_lacking",
        f"{coordinates_sql} AS place",
    )
    edges = materialize(
        _intra_group_edges(Borders(gap_blocks).links(), nodes, "state_fips"), "links"
    )

    bisected = _bisect_components(
        _label_components(nodes, edges, edges_per_task), target_homes
    )
    components = _label_components(
        bisected, _intra_group_edges(edges, bisected, "piece"), edges_per_task
    )
    # Every block has at least one home, so the limit on a project's homes also bounds its window partition.
    project_aggs = {
        "project_id": "min(node)",
        "project_blocks": "count(*)",
        "project_homes": "sum(homes_lacking)",
    }
    return components.join(
        _merge_components_into_projects(components, edges, target_homes), "piece"
    ).selectExpr(
        "node AS block_geoid",
        "state_fips",
        "homes_lacking",
        *(
            f"{aggregate} OVER (PARTITION BY project) AS {name}"
            for name, aggregate in project_aggs.items()
        ),
    )
