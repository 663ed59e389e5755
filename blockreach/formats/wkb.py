"""Well-known binary (WKB) encoding and decoding, following OGC Simple Features."""

import json
import struct
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Geometry types indexed by WKB type code. Add 1000 to the code for Z, 2000 for M and 3000 for ZM.
GEOMETRY_TYPES = (
    None,
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
    "GeometryCollection",
)
POINT = 1
LINE = 2
POLYGON = 3
MULTIPOLYGON = 6
COLLECTION = 7

# A ring is an array of (x, y) rows. A polygon is its outer ring followed by its holes.
Polygon = Sequence[np.ndarray]


class Shape(NamedTuple):
    """A Polygon, or a MultiPolygon if ``multi`` is set."""

    multi: bool
    polygons: Sequence[Polygon]


class GeometryBatch(NamedTuple):
    """A batch of geometries stored as flat arrays, in input order.

    ``kinds`` holds the type codes, with 0 for null or malformed geometries. A *part* is a polygon,
    line or point, and a *path* is a ring, line or point. ``points`` holds the x and y of all paths.
    """

    kinds: np.ndarray
    has_heights: bool
    part_owners: np.ndarray
    part_sizes: np.ndarray
    path_owners: np.ndarray
    path_sizes: np.ndarray
    points: np.ndarray

    def boxes(self) -> np.ndarray:
        """Return each geometry's bounding box as (min x, min y, max x, max y), or NaNs if it has no points."""
        non_empty, starts = np.unique(
            np.repeat(self.path_owners, self.path_sizes), return_index=True
        )
        bboxes = np.full((len(self.kinds), 4), np.nan)
        bboxes[non_empty] = np.hstack(
            [
                np.minimum.reduceat(self.points, starts),
                np.maximum.reduceat(self.points, starts),
            ]
        )
        return bboxes


def _read_numbers(
    data: bytes, dtype: str, offsets: np.ndarray, is_little_endian: np.ndarray
) -> np.ndarray:
    values = np.ndarray(len(data) - 7, f"<{dtype}", data, strides=(1,))[offsets]
    return np.where(is_little_endian, values, values.byteswap())


def _parse_layout(
    data: bytes, offsets: np.ndarray, polygons_only: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parse the WKB structure one header or path at a time, vectorized across all geometries.

    Returns the type codes, the parts as columns of (geometry index, path count), and the paths as
    columns of (geometry index, byte offset, point count, dimensions, byte order).
    """
    cursor, ends = offsets[:-1].copy(), offsets[1:]
    root_type, part_type, dims, byte_order, pending_paths = np.zeros(
        (5, len(ends)), np.int64
    )
    pending_headers = np.ones(len(ends), np.int64)
    is_valid = ends > cursor
    parts = [np.zeros((2, 0), np.int64)]
    paths = [np.zeros((5, 0), np.int64)]
    active = np.flatnonzero(is_valid)
    while len(active):
        rows = active[pending_paths[active] == 0]
        byte_order[rows] = np.frombuffer(data, np.uint8)[cursor[rows]]
        zm_flag, base_type = np.divmod(
            _read_numbers(data, "u4", cursor[rows] + 1, byte_order[rows]).astype(
                np.int64
            ),
            1000,
        )
        count = np.where(
            base_type >= POLYGON,
            _read_numbers(data, "u4", cursor[rows] + 5, byte_order[rows]).astype(
                np.int64
            ),
            1,
        )
        is_supported = (
            np.isin(base_type + 1000 * zm_flag, (POLYGON, MULTIPOLYGON))
            if polygons_only
            else (base_type > 0) & (zm_flag <= 3)
        )
        matches_root = (
            (root_type[rows] == 0)
            | (root_type[rows] == COLLECTION)
            | (root_type[rows] == base_type + POLYGON)
        )
        is_valid[rows] = (
            is_supported
            & matches_root
            & (base_type <= COLLECTION)
            & (byte_order[rows] <= 1)
        )
        root_type[rows], part_type[rows], dims[rows] = (
            np.where(root_type[rows], root_type[rows], base_type),
            base_type,
            2 + (zm_flag + 1) // 2,
        )
        pending_headers[rows] += np.where(base_type > POLYGON, count, 0) - 1
        pending_paths[rows] = np.where(base_type > POLYGON, 0, count)
        cursor[rows] += np.where(base_type >= POLYGON, 9, 5)
        parts.append(np.stack([rows, count])[:, base_type <= POLYGON])

        rows = active[is_valid[active] & (pending_paths[active] > 0)]
        is_point = part_type[rows] == POINT
        sizes = np.where(
            is_point,
            1,
            _read_numbers(data, "u4", cursor[rows], byte_order[rows]).astype(np.int64),
        )
        is_empty = is_point & np.isnan(
            _read_numbers(data, "f8", cursor[rows], byte_order[rows])
        )
        paths.append(
            np.stack(
                [
                    rows,
                    cursor[rows] + 4 * ~is_point,
                    sizes * ~is_empty,
                    dims[rows],
                    byte_order[rows],
                ]
            )
        )
        cursor[rows] += 4 * ~is_point + 8 * dims[rows] * sizes
        pending_paths[rows] -= 1

        is_valid[active] &= cursor[active] <= ends[active]
        active = active[
            is_valid[active] & (pending_headers[active] + pending_paths[active] > 0)
        ]
    return root_type * (is_valid & (cursor == ends)), np.hstack(parts), np.hstack(paths)


def read_wkb(values: pa.Array, polygons_only: bool = True) -> GeometryBatch:
    """Decode a WKB batch. With ``polygons_only``, treat anything but 2D polygons and multipolygons as malformed."""
    values = pa.concat_arrays(
        [
            values.cast(pa.large_binary()).fill_null(b""),
            pa.array([bytes(24)], pa.large_binary()),
        ]
    )
    _, offsets_buffer, data_buffer = values.buffers()
    data = data_buffer.to_pybytes()
    type_codes, *layout = _parse_layout(
        data, np.frombuffer(offsets_buffer, np.int64, len(values)), polygons_only
    )
    parts, paths = (
        columns[:, np.argsort(columns[0], kind="stable")] for columns in layout
    )
    parts = parts[:, type_codes[parts[0]] > 0]
    paths = paths[:, type_codes[paths[0]] > 0]

    rows, path_offsets, _, dims, byte_order = np.repeat(paths, paths[2], axis=1)
    point_offsets = path_offsets + 8 * dims * (
        np.arange(len(rows)) - np.repeat(np.cumsum(paths[2]) - paths[2], paths[2])
    )
    points = np.column_stack(
        [
            _read_numbers(data, "f8", point_offsets + offset, byte_order)
            for offset in (0, 8)
        ]
    )
    type_codes[rows[~np.isfinite(points).all(axis=1)]] = 0
    parts = parts[:, type_codes[parts[0]] > 0]
    paths = paths[:, type_codes[paths[0]] > 0]
    return GeometryBatch(
        type_codes,
        bool((paths[3] > 2).any()),
        *parts,
        paths[0],
        paths[2],
        points[type_codes[rows] > 0],
    )


def _encode_geometry(type_code: int, members: Sequence, dims: int) -> bytes:
    """Encode a geometry as WKB. ``members`` holds its paths or, for a collection, (type code, members) pairs."""
    chunks = [struct.pack("<BI", 1, type_code + {2: 0, 3: 1000, 4: 3000}[dims])]
    if type_code >= POLYGON:
        chunks.append(struct.pack("<I", len(members)))
    for member in members:
        if type_code > POLYGON:
            chunks.append(_encode_geometry(*member, dims))
        else:
            padded = np.zeros((len(member), dims), "<f8")
            padded[:, : np.shape(member)[1]] = member
            chunks += [
                b"" if type_code == POINT else struct.pack("<I", len(member)),
                padded.tobytes(),
            ]
    return b"".join(chunks)


def encode_wkb(shape: Shape) -> bytes:
    """Encode a shape as little-endian WKB."""
    members = [(POLYGON, polygon) for polygon in shape.polygons]
    return (
        _encode_geometry(MULTIPOLYGON, members, 2)
        if shape.multi
        else _encode_geometry(*members[0], 2)
    )


def geojson_to_wkb(text: str | None) -> bytes | None:
    """Convert any GeoJSON geometry to WKB, preserving Z values. Return None for null or malformed input."""
    path_dims = [2]

    def parse_path(positions: list) -> np.ndarray:
        lengths = set(map(len, positions)) or {2}
        path_dims.append(min(max(lengths), 4))
        if lengths != {path_dims[-1]}:
            positions = [[*position, 0, 0][: path_dims[-1]] for position in positions]
        coords = np.array(positions, float).reshape(len(positions), path_dims[-1])
        if min(lengths) < 2 or not np.isfinite(coords).all():
            raise ValueError("not a position")
        return coords

    def parse_coords(type_code: int, coords: list) -> list:
        if type_code > POLYGON:
            return [
                (type_code - POLYGON, parse_coords(type_code - POLYGON, member))
                for member in coords
            ]
        if type_code == POINT:
            return [np.full((1, 2), np.nan) if coords == [] else parse_path([coords])]
        return [parse_path(coords)] if type_code == LINE else [*map(parse_path, coords)]

    def parse_geometry(geometry: dict) -> tuple[int, list]:
        type_code = GEOMETRY_TYPES.index(geometry["type"], POINT)
        return type_code, (
            [*map(parse_geometry, geometry["geometries"])]
            if type_code == COLLECTION
            else parse_coords(type_code, geometry["coordinates"])
        )

    try:
        return _encode_geometry(*parse_geometry(json.loads(text)), max(path_dims))
    except (LookupError, OverflowError, TypeError, ValueError):
        return None
