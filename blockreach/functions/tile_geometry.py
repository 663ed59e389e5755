"""SQL expressions that convert polygons to Mapbox Vector Tile geometry commands.

Each step transforms a ``polygons`` column, nested as polygon, ring and ``struct<x, y>``, whose rings
do not repeat their first point. *World* coordinates run from 0 to 1 in Web Mercator with y pointing
down. ``tile_x`` and ``tile_y`` identify the row's tile, and ``tiles`` is the number of tiles per axis.
"""

import math

from blockreach.formats.vector_tile import EXTENT

# One pixel of a tile rendered 512 pixels wide. Adjacent polygons snap to the same grid, which avoids gaps.
PIXEL = EXTENT // 512

# Polygons extend this fraction past a tile's edge, so that outlines do not show tile seams.
_BUFFER = 64 / EXTENT
_MAX_LATITUDE = 85.0511
_MOVE_TO, _LINE_TO, _CLOSE_PATH = 1, 2, 7

_NEXT_VERTICES = "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))"


def world_x(lon: str) -> str:
    """Project a longitude to a world x coordinate."""
    return f"greatest(0, least(({lon} + 180) / 360, {math.nextafter(1, 0)}D))"


def world_y(lat: str) -> str:
    """Project a latitude to a world y coordinate."""
    return f"0.5 - asinh(tan(radians(greatest(-{_MAX_LATITUDE}, least({lat}, {_MAX_LATITUDE}))))) / (2 * pi())"


def _point(x: str, y: str) -> str:
    return f"named_struct('x', {x}, 'y', {y})"


def _transform_rings(rewritten: str) -> str:
    return f"transform(polygons, polygon -> transform(polygon, (ring, ring_no) -> {rewritten}))"


def project_polygons() -> str:
    """Project ``polygons`` to world coordinates, dropping each ring's closing point."""
    open_ring = "slice(ring, 1, greatest(size(ring) - 1, 0))"
    return _transform_rings(
        f"transform({open_ring}, here -> {_point(world_x('here[0]'), world_y('here[1]'))})"
    )


def clipping_steps(axis: str) -> list[str]:
    """Return steps that clip rings to the tile's two buffered edges on an axis (Sutherland and Hodgman, 1974)."""

    def clip_to_edge(comparison: str, offset: float) -> str:
        edge = f"(tile_{axis} + {offset}D) / tiles"
        inside = f"({{}}.{axis} {comparison} {edge})".format
        fraction = f"({edge} - here.{axis}) / (there.{axis} - here.{axis})"
        intersection = _point(
            *(
                f"here.{coord} + {fraction} * (there.{coord} - here.{coord})"
                for coord in "xy"
            )
        )
        vertices = f"IF({inside('here')}, here, NULL), IF({inside('here')} <> {inside('there')}, {intersection}, NULL)"
        clipped = f"array_compact(flatten(zip_with(ring, {_NEXT_VERTICES}, (here, there) -> array({vertices}))))"
        return _transform_rings(
            f"IF(forall(ring, here -> {inside('here')}), ring, {clipped})"
        )

    return [clip_to_edge(">=", -_BUFFER), clip_to_edge("<=", 1 + _BUFFER)]


def simplification_steps() -> list[str]:
    """Return steps that snap to pixels, drop redundant vertices and fix winding order; zero-area rings become null."""
    snapped = _point(
        *(
            f"int(rint((here.{a} * tiles - tile_{a}) * {EXTENT // PIXEL})) * {PIXEL}"
            for a in "xy"
        )
    )
    prev_pt = "ring[pmod(n - 1, size(ring))]"
    next_pt = "ring[(n + 1) % size(ring)]"
    deduplicated = f"filter(ring, (here, n) -> here <> {next_pt})"
    collinear = f"(here.x - {prev_pt}.x) * ({next_pt}.y - here.y) = ({next_pt}.x - here.x) * (here.y - {prev_pt}.y)"
    cross_products = f"zip_with(ring, {_NEXT_VERTICES}, (here, there) -> here.x * there.y - there.x * here.y)"
    winding = "area -> CASE int(sign(IF(ring_no = 0, area, -area))) WHEN 1 THEN ring WHEN -1 THEN reverse(ring) END"
    steps = [
        f"transform(ring, here -> {snapped})",
        deduplicated,
        f"filter(ring, (here, n) -> NOT {collinear})",
        deduplicated,
        f"aggregate({cross_products}, 0L, (area, part) -> area + part, {winding})",
    ]
    return [*map(_transform_rings, steps)]


def visible_rings() -> str:
    """Return the rings left after simplification, excluding holes whose exterior ring collapsed."""
    return "array_compact(flatten(filter(polygons, polygon -> get(polygon, 0) IS NOT NULL)))"


def grid_cell_rings(column: str, row: str, cell_size: int) -> str:
    """Return the rings of a square cell in a global grid, in tile coordinates."""
    grid_size = EXTENT // cell_size
    corners = (
        _point(
            f"int({column} % {grid_size} + {dx}) * {cell_size}",
            f"int({row} % {grid_size} + {dy}) * {cell_size}",
        )
        for dx, dy in ((0, 0), (1, 0), (1, 1), (0, 1))
    )
    return f"array(array({', '.join(corners)}))"


def _varint_hex(number: str, max_bytes: int = 4) -> str:
    last_byte = f"lpad(hex({number}), 2, '0')"
    if max_bytes == 1:
        return last_byte
    remaining_bytes = _varint_hex(f"shiftright({number}, 7)", max_bytes - 1)
    return f"IF({number} < 128, {last_byte}, hex({number} & 127 | 128) || {remaining_bytes})"


def encode_geometry_commands(rings: str) -> str:
    """Encode a column of rings as varint geometry commands with zigzag-encoded deltas between vertices."""
    cursor = f"coalesce(get(ring, n - 1), try_element_at(get({rings}, ring_no - 1), -1), {_point('0', '0')})"
    deltas = f"transform(array(here.x - {cursor}.x, here.y - {cursor}.y), move -> (2 * move) ^ shiftright(move, 31))"
    line_to = f"{_LINE_TO} | shiftleft(size(ring) - 1, 3)"
    command = f"CASE n WHEN 0 THEN array({_MOVE_TO | 1 << 3}) WHEN 1 THEN array({line_to}) ELSE array() END"
    encoded_ring = f"flatten(transform(ring, (here, n) -> {command} || {deltas})) || array({_CLOSE_PATH | 1 << 3})"
    integers = f"flatten(transform({rings}, (ring, ring_no) -> {encoded_ring}))"
    return f"unhex(array_join(transform({integers}, number -> {_varint_hex('number')}), ''))"
