"""Connected components and shortest paths over edge DataFrames.

A path can span thousands of census blocks, too many to traverse with one Spark job per hop. Instead,
edges are range-partitioned by node into slices of bounded size, which preserves locality. Each task
solves its slice in memory, so iterations only need to propagate results across slice boundaries.
High-degree nodes are split across slices. Each iteration is materialized to shared scratch storage.
"""

import heapq
from collections import defaultdict
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from blockreach.functions.sql import exprs_to_columns, named
from blockreach.scratch import (
    drop_materialized,
    materialize,
    materialize_lookup,
    materialize_sliced,
)

EDGES_PER_TASK = 200_000

# Sentinel slice id for distances from a previous iteration. It sorts first, so it wins ties.
_EARLIER = "-1"


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each (``src``, ``dst``) edge in both directions."""
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest in which each tree is rooted at its minimum node index."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _local_roots(edges: pd.DataFrame) -> pd.DataFrame:
    """Find each node's ``root`` within one slice: the member of its component with the lowest ``rank``."""
    endpoints, nodes = pd.factorize(np.concatenate([edges["src"], edges["dst"]]))
    salt = f"{edges['pass_no'].iat[0]:016d}"
    ranks = pd.util.hash_array(nodes, hash_key=salt, categorize=False).view(np.int64)
    rank_order = np.argsort(ranks)
    nodes = nodes[rank_order]
    ranks = ranks[rank_order]
    src, dst = np.argsort(rank_order)[endpoints].reshape(2, -1)
    roots = merge_roots(np.arange(len(nodes)), src, dst)
    return pd.DataFrame({"node": nodes, "root": nodes[roots], "rank": ranks[roots]})


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in a column with their roots, leaving unmatched nodes unchanged."""
    joined = df.join(
        roots.select(*named(**{column: "node"}, replacement="root")), column, "left"
    )
    return joined.withColumns(
        exprs_to_columns(**{column: f"coalesce(replacement, {column})"})
    ).drop("replacement")


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``: the minimum id in ``nodes`` that it is connected to.

    Edges (``src``, ``dst``) are undirected and may pass through nodes absent from ``nodes``. Each
    iteration contracts the components found within slices. Roots are chosen by a newly salted hash
    each time, which shrinks any graph by a constant factor per iteration (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    contractions, stale_dfs = [], []
    for iteration in count():
        directed_edges = symmetrize_edges(edges.where("src <> dst")).distinct()
        directed_edges, num_slices = materialize_sliced(
            directed_edges, "edges", ["src", "dst"], edges_per_task
        )
        drop_materialized(*stale_dfs)
        stale_dfs = [directed_edges]
        by_slice = directed_edges.withColumns(
            exprs_to_columns(pass_no=str(iteration))
        ).groupBy("slice")
        local_roots = by_slice.applyInPandas(
            _local_roots, "node string, root string, rank bigint"
        )
        roots = materialize(
            local_roots.groupBy("node").agg(
                *named(root="min(struct(rank, root)).root")
            ),
            "roots",
        )
        contractions.append(roots)
        if num_slices <= 1:
            break
        edges = _replace_with_roots(
            _replace_with_roots(directed_edges.where("src < dst"), "src", roots),
            "dst",
            roots,
        )

    final_roots = contractions.pop()
    while contractions:
        previous_roots = contractions.pop()
        next_roots = final_roots
        final_roots = materialize(
            _replace_with_roots(previous_roots, "root", next_roots), "roots"
        )
        drop_materialized(previous_roots, next_roots)
    node_roots = _replace_with_roots(
        nodes.withColumns(exprs_to_columns(root="node")), "root", final_roots
    )
    component_ids = materialize_lookup(
        node_roots.groupBy("root").agg(*named(component="min(node)")), "components"
    )
    return node_roots.join(component_ids, "root").drop("root")


def _local_distances(steps: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra's algorithm within one slice, seeded with the nodes that have a non-null ``distance``."""
    adjacency = defaultdict(list)
    for src, dst, cost in zip(steps["src"], steps["dst"], steps["cost"]):
        adjacency[src].append((dst, cost))
    seeds = steps.dropna(subset="distance").drop_duplicates("src")
    queue = sorted(zip(seeds["distance"].astype(int), seeds["source"], seeds["src"]))
    settled = {}
    while queue:
        distance, source, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = (node, distance, source)
            for dst, cost in adjacency[node]:
                if dst not in settled:
                    heapq.heappush(queue, (distance + cost, source, dst))
    distances = pd.DataFrame(settled.values(), columns=["node", "distance", "source"])
    return distances.assign(found_in=steps["slice"].iat[0])


def _best_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.groupBy("node")
        .agg(*named(label="min(struct(distance, source, found_in))"))
        .select("node", "label.*")
    )


def nearest_sources(
    sources: DataFrame, steps: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute each reachable node's ``distance`` from its nearest ``source``, with no distance limit.

    ``sources`` has a ``node`` column, and ``steps`` holds directed edges (``src``, ``dst``) with a
    non-negative integer ``cost``. Ties go to the smallest source id. Each iteration processes only
    slices containing a node just improved by another slice, and retains only the improved labels.
    """
    steps, num_slices = materialize_sliced(
        steps, "steps", ["src", "dst"], edges_per_task
    )
    frontier = sources.selectExpr(
        "node", "0 AS distance", "node AS source", f"{_EARLIER} AS found_in"
    )
    history = [frontier]
    active_slices = steps.select("slice").distinct()
    while True:
        candidates = (
            steps.join(active_slices, "slice", "left_semi")
            .join(frontier.withColumnRenamed("node", "src"), "src", "left")
            .groupBy("slice")
            .applyInPandas(
                _local_distances,
                "node string, distance int, source string, found_in int",
            )
        )
        candidates = materialize(candidates, "distances")
        previous_labels = reduce(DataFrame.union, history)
        existing = previous_labels.join(candidates, "node", "left_semi").withColumns(
            exprs_to_columns(found_in=_EARLIER)
        )
        frontier = materialize(
            _best_labels(existing.union(candidates)).where(f"found_in <> {_EARLIER}"),
            "distances",
        )
        history.append(frontier)
        drop_materialized(candidates, active_slices)
        outgoing_edges = steps.join(frontier.withColumnRenamed("node", "src"), "src")
        active_slices = (
            outgoing_edges.where("slice <> found_in").select("slice").distinct()
        )
        if (
            num_slices <= 1
            or (active_slices := materialize(active_slices, "active-slices")).isEmpty()
        ):
            return _best_labels(previous_labels.union(frontier)).drop("found_in")
