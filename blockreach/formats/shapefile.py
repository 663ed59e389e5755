"""Polygon shapefile reader, following the ESRI Shapefile Technical Description."""

import struct
from typing import IO, NamedTuple

import numpy as np

from blockreach.formats.rings import attach_holes, signed_area
from blockreach.formats.wkb import Shape

_HEADER_BYTES = 100
_FILE_CODE = 9994
_NULL_SHAPE = 0
# Polygon, PolygonZ and PolygonM. The Z and M values stored after the points are ignored.
_POLYGON_SHAPES = (5, 15, 25)


class Field(NamedTuple):
    """A DBF field's lowercase name, Spark type and byte range within a record."""

    name: str
    data_type: str
    span: slice


class DbfHeader(NamedTuple):
    """Parsed header of a ``.dbf`` file."""

    records: int
    header_bytes: int
    record_bytes: int
    fields: list[Field]


def _read_exactly(stream: IO[bytes], size: int) -> bytes:
    data = stream.read(size)
    if len(data) != size:
        raise EOFError("the file is cut off")
    return data


def read_table_header(dbf: IO[bytes]) -> DbfHeader:
    """Read the schema and record layout of the attribute table."""
    num_records, header_bytes, record_bytes = struct.unpack(
        "<4xIHH20x", _read_exactly(dbf, 32)
    )
    descriptors = _read_exactly(dbf, max(header_bytes // 32 - 1, 0) * 32)
    fields, offset = [], 1
    for name, dbf_type, width, decimals in struct.iter_unpack(
        "<11sc4xBB14x", descriptors
    ):
        if name.startswith(b"\r"):
            break
        data_type = (
            "string" if dbf_type not in b"NF" else "double" if decimals else "bigint"
        )
        fields.append(
            Field(
                name.partition(b"\0")[0].decode().lower(),
                data_type,
                slice(offset, offset + width),
            )
        )
        offset += width
    if offset > record_bytes:
        raise ValueError("the attributes are wider than their records")
    return DbfHeader(num_records, header_bytes, record_bytes, fields)


def _text(padded: bytes) -> str | None:
    value = padded.strip(b" \0")
    try:
        return value.decode() or None
    except UnicodeDecodeError:
        return value.decode("latin-1")


def read_attributes(
    dbf: IO[bytes], header: DbfHeader, record_range: range
) -> list[dict | None]:
    """Read the attributes of a range of records as trimmed strings. Records marked deleted become None."""
    dbf.seek(header.header_bytes + record_range.start * header.record_bytes)
    rows = (_read_exactly(dbf, header.record_bytes) for _ in record_range)
    return [
        (
            None
            if row.startswith(b"*")
            else {field.name: _text(row[field.span]) for field in header.fields}
        )
        for row in rows
    ]


def count_shapes(shx: IO[bytes], shp: IO[bytes]) -> int:
    """Validate the magic number of both files and return the record count from the index."""
    (shx_code, shx_words), (shp_code, _) = (
        struct.unpack_from(">i20xI", _read_exactly(stream, _HEADER_BYTES))
        for stream in (shx, shp)
    )
    if not shx_code == shp_code == _FILE_CODE:
        raise ValueError("not a shapefile")
    return (2 * shx_words - _HEADER_BYTES) // 8


def _parse_rings(content: bytes) -> list[np.ndarray]:
    (shape_type,) = struct.unpack_from("<i", content)
    if shape_type == _NULL_SHAPE:
        return []
    if shape_type not in _POLYGON_SHAPES:
        raise ValueError(f"shape type {shape_type} is not a polygon")
    num_parts, num_points = struct.unpack_from("<II", content, 36)
    starts = struct.unpack_from(f"<{num_parts}I", content, 44)
    coordinates = np.frombuffer(
        content, "<f8", 2 * num_points, 44 + 4 * num_parts
    ).reshape(-1, 2)
    return [
        coordinates[start:end] for start, end in zip(starts, (*starts[1:], num_points))
    ]


def read_rings(
    shx: IO[bytes], shp: IO[bytes], record_range: range
) -> list[list[np.ndarray]]:
    """Read the rings of a range of records in file order. Null shapes become empty lists."""
    shx.seek(_HEADER_BYTES + 8 * record_range.start)
    shapes = []
    for offset_words, content_words in struct.iter_unpack(
        ">II", _read_exactly(shx, 8 * len(record_range))
    ):
        shp.seek(2 * offset_words)
        shapes.append(_parse_rings(_read_exactly(shp, 8 + 2 * content_words)[8:]))
    return shapes


def assemble_shape(rings: list[np.ndarray]) -> tuple[Shape | None, int]:
    """Build a shape from a record's rings and return it with the number of clockwise rings.

    Clockwise rings are shells (outer rings) and the rest are holes. If no ring is clockwise, each
    becomes its own polygon to avoid dropping geometry.
    """
    shells, holes = [], []
    for ring in rings:
        (shells if signed_area(ring) < 0 else holes).append(ring)
    polygons = attach_holes(shells, holes) if shells else [[ring] for ring in holes]
    return Shape(len(polygons) > 1, polygons) if polygons else None, len(shells)
