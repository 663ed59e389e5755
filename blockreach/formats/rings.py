"""Assemble a shape's unordered rings or segments into polygons."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from blockreach.formats.wkb import Polygon


def signed_area(ring: np.ndarray) -> float:
    """Return the signed area of a closed ring, negative if clockwise with the y-axis pointing up."""
    x, y = (ring - ring[:1]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def _encloses_origin(starts: np.ndarray, ends: np.ndarray) -> bool:
    """Return whether a ray cast east from the origin crosses an odd number of segments (even-odd rule)."""
    (x0, y0), (x1, y1) = starts.T, ends.T
    crosses = ((y0 > 0) != (y1 > 0)) & ((x0 * y1 - x1 * y0) * (y1 - y0) > 0)
    return bool(crosses.sum() % 2)


def _contains(outer: np.ndarray, inner: np.ndarray) -> bool:
    """Return whether ``outer`` contains ``inner``. The rings may touch but must not cross."""
    if (inner < outer.min(axis=0)).any() or (inner > outer.max(axis=0)).any():
        return False
    for point in np.concatenate([inner, (inner[:-1] + inner[1:]) / 2]):
        starts = outer[:-1] - point
        ends = outer[1:] - point
        is_collinear = starts[:, 0] * ends[:, 1] == starts[:, 1] * ends[:, 0]
        if not (is_collinear & ((starts * ends).sum(axis=1) <= 0)).any():
            return _encloses_origin(starts, ends)
    return True


def attach_holes(
    shells: Sequence[np.ndarray], holes: Sequence[np.ndarray]
) -> list[Polygon]:
    """Assign each hole to the smallest shell (outer ring) containing it, falling back to the largest shell."""
    if len(shells) == 1:
        return [[shells[0], *holes]]
    polygons = [[shell] for shell in shells]
    by_area = sorted(polygons, key=lambda polygon: abs(signed_area(polygon[0])))
    for hole in holes:
        next(
            (polygon for polygon in by_area if _contains(polygon[0], hole)), by_area[-1]
        ).append(hole)
    return polygons


def _match_endpoints(endpoints: np.ndarray) -> dict[int, int] | None:
    """Pair each segment endpoint with that of the adjoining segment, or return None if any is dangling.

    Segment ``i`` has endpoints ``2i`` and ``2i + 1``. Where several rings share a vertex, the two
    endpoints bounding the same interior angle are paired so that rings never cross.
    """
    endpoints_by_vertex = defaultdict(list)
    for index, vertex in enumerate(map(tuple, endpoints.tolist())):
        endpoints_by_vertex[vertex].append(index)
    endpoint_pairs = {}
    for vertex, incident in endpoints_by_vertex.items():
        if len(incident) % 2:
            return None
        if len(incident) > 2:
            centered = endpoints - vertex
            angles = {
                index: math.atan2(*centered[index ^ 1][::-1]) % math.tau or math.tau
                for index in incident
            }
            incident.sort(key=angles.get)
            if _encloses_origin(centered[0::2], centered[1::2]):
                incident.append(incident.pop(0))
        for first, second in zip(incident[0::2], incident[1::2]):
            endpoint_pairs[first], endpoint_pairs[second] = second, first
    return endpoint_pairs


def _trace_rings(
    endpoints: np.ndarray, endpoint_pairs: dict[int, int]
) -> Iterator[np.ndarray]:
    """Traverse connected segments and yield a closed ring whenever the path revisits a vertex."""
    points = list(map(tuple, endpoints.tolist()))
    visited_segments = set()
    for index in range(0, len(points), 2):
        path = {points[index]: None}
        while index // 2 not in visited_segments:
            visited_segments.add(index // 2)
            next_vertex = points[index ^ 1]
            if next_vertex in path:
                ring = [next_vertex]
                while next_vertex in path:
                    ring.append(path.popitem()[0])
                yield np.array(ring)
            path[next_vertex] = None
            index = endpoint_pairs[index ^ 1]


def polygons_from_segments(segments: np.ndarray) -> list[Polygon] | None:
    """Polygonize ``(x0, y0, x1, y1)`` segments with clockwise outer rings. Return None unless all rings close."""
    endpoints = segments.reshape(-1, 2)
    endpoint_pairs = _match_endpoints(endpoints)
    if not endpoint_pairs:
        return None
    rings = list(_trace_rings(endpoints, endpoint_pairs))
    bbox_min = np.array([ring.min(axis=0) for ring in rings])
    bbox_max = np.array([ring.max(axis=0) for ring in rings])
    shells, holes = [], []
    for index, ring in enumerate(rings):
        candidates = np.flatnonzero(
            ((bbox_min <= bbox_min[index]) & (bbox_max >= bbox_max[index])).all(axis=1)
        )
        is_hole = (
            sum(
                other != index and _contains(rings[other], ring) for other in candidates
            )
            % 2
            == 1
        )
        (holes if is_hole else shells).append(
            ring if (signed_area(ring) > 0) == is_hole else ring[::-1]
        )
    return attach_holes(shells, holes) if shells else [[ring[::-1]] for ring in holes]
