"""Exact nearest-neighbour join by great-circle distance.

Points are indexed in a 3D Cartesian grid, which avoids special cases at the poles and the antimeridian.
Each search starts in the eight cells its radius touches. Only dense cells are subdivided, and child
cells that cannot contain the nearest site are pruned, so search cost does not grow with site density.
"""

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame

from blockreach.functions.sql import exprs_to_columns, named
from blockreach.scratch import materialize, materialize_lookup

EARTH_RADIUS_KM = 6371

_AXES = ("x", "y", "z")
# Each level splits a cell in four along every axis; the finest cells are a few ten-millionths of the radius.
_MAX_LEVEL = 12
# Prevents rounding errors from pruning a cell that contains a tie or lies exactly at the radius.
_TOLERANCE_KM = 1e-6

_GREAT_CIRCLE_KM = f"""2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt(
    pow(sin(radians(site_lat - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(site_lat)) * pow(sin(radians(site_lon - lon) / 2), 2))))"""


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    coordinates = exprs_to_columns(
        x=f"{EARTH_RADIUS_KM} * cos(radians(lat)) * cos(radians(lon))",
        y=f"{EARTH_RADIUS_KM} * cos(radians(lat)) * sin(radians(lon))",
        z=f"{EARTH_RADIUS_KM} * sin(radians(lat))",
    )
    return points.withColumns(coordinates)


def _grid_cell_sql(
    level: int | str, radius_km: float, offsets: tuple[int, ...] = (0, 0, 0)
) -> str:
    """Return SQL for the cell of a point shifted by ``offsets`` radii; level 0 cells are over two radii wide."""
    min_cell_km = 2.01 * radius_km / 4**_MAX_LEVEL
    indexes = (
        f"shiftright(floor(({axis} + {offset * radius_km}D) / {min_cell_km}D), 2 * ({_MAX_LEVEL} - {level}))"
        for axis, offset in zip(_AXES, offsets)
    )
    return f"array({', '.join(indexes)})"


def _refine_search_cells(
    search_cells: DataFrame, sites: DataFrame, level: int, radius_km: float
) -> DataFrame:
    """Replace each point's search cells with the child cells that may contain its nearest site."""
    min_aggs = {f"low_{a}": f"min({a})" for a in _AXES}
    max_aggs = {f"high_{a}": f"max({a})" for a in _AXES}
    cell_keys = named(
        cell=_grid_cell_sql(level, radius_km),
        finer=_grid_cell_sql(level + 1, radius_km),
    )
    bounding_boxes = sites.groupBy(*cell_keys).agg(*named(**min_aggs, **max_aggs))
    min_dist_sq = " + ".join(
        f"pow(greatest(low_{a} - {a}, {a} - high_{a}, 0), 2)" for a in _AXES
    )
    max_dist_sq = " + ".join(
        f"pow(greatest({a} - low_{a}, high_{a} - {a}), 2)" for a in _AXES
    )
    return (
        search_cells.join(bounding_boxes, "cell")
        .withColumns(
            exprs_to_columns(
                cell="finer",
                nearest=f"sqrt({min_dist_sq})",
                farthest=f"sqrt({max_dist_sq})",
            )
        )
        .filter(f"nearest <= {radius_km}D")
        .withColumns(exprs_to_columns(assured="min(farthest) OVER (PARTITION BY id)"))
        .filter(f"nearest <= assured + {_TOLERANCE_KM}D")
        .select(*search_cells.columns)
    )


def nearest_within(
    points: DataFrame, sites: DataFrame, radius_km: float, sites_per_cell: int = 128
) -> DataFrame:
    """Return the nearest ``site_id`` within the radius, and its ``distance_km``, for each point ``id``.

    Both inputs have ``id``, ``lat`` and ``lon``. Ties are broken by the smallest site id, and points
    with no site within the radius are omitted.
    """
    search_radius_km = radius_km + _TOLERANCE_KM
    sites = materialize(
        _with_cartesian_coordinates(
            sites.groupBy("lat", "lon").agg(*named(site_id="min(id)"))
        ),
        "sites",
    )
    corner_cells_sql = ", ".join(
        _grid_cell_sql(0, search_radius_km, corner)
        for corner in product((-1, 1), repeat=3)
    )
    search_cells = _with_cartesian_coordinates(
        points.select("id", "lat", "lon")
    ).selectExpr("*", f"explode(array({corner_cells_sql})) AS cell")
    candidates = []
    for level in range(_MAX_LEVEL + 1):
        sites = sites.withColumns(
            exprs_to_columns(cell=_grid_cell_sql(level, search_radius_km))
        )
        dense_cells = (
            sites.groupBy("cell")
            .count()
            .filter(f"count > {sites_per_cell} AND {level} < {_MAX_LEVEL}")
        )
        dense_cells = materialize_lookup(dense_cells, "dense-cells")
        site_cells = sites.select(
            "cell", "site_id", *named(site_lat="lat", site_lon="lon")
        )
        candidates.append(
            search_cells.join(site_cells.join(dense_cells, "cell", "left_anti"), "cell")
        )
        if dense_cells.isEmpty():
            break
        sites = materialize(sites.join(dense_cells, "cell", "left_semi"), "sites")
        search_cells = materialize(
            _refine_search_cells(
                search_cells, sites.drop("cell"), level, search_radius_km
            ),
            "searches",
        )
    return (
        reduce(DataFrame.union, candidates)
        .withColumns(exprs_to_columns(distance_km=_GREAT_CIRCLE_KM))
        .filter(f"distance_km <= {radius_km}D")
        .groupBy("id")
        .agg(*named(best="min(struct(distance_km, site_id))"))
        .select("id", "best.site_id", "best.distance_km")
    )
