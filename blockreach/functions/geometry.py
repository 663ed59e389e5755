"""Column functions for geometry.

Tables store geometry as WKB. For processing it is decoded into a *shape*, a struct of ``type`` and
``polygons``, the latter nested as polygon, ring, point and ``[longitude, latitude]``. Python UDFs
only handle encoding and decoding; everything else uses native array expressions.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from blockreach.formats.wkb import GEOMETRY_TYPES, POLYGON, geojson_to_wkb, read_wkb

BOUNDS_COLUMNS = ("min_lon", "min_lat", "max_lon", "max_lat")
SEGMENT_COLUMNS = ("x0", "y0", "x1", "y1")

_POLYGONS_TYPE = "array<array<array<array<double>>>>"


def _to_list_array(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype("int32"), values
    )


def _decode_batch(geometries: pa.Array) -> pa.Array:
    batch = read_wkb(geometries)
    coords = _to_list_array(
        pa.array(batch.points.ravel()), np.full(len(batch.points), 2)
    )
    for sizes in (
        batch.path_sizes,
        batch.part_sizes,
        np.bincount(batch.part_owners, minlength=len(geometries)),
    ):
        coords = _to_list_array(coords, sizes)
    fields = [pa.array(GEOMETRY_TYPES).take(batch.kinds), coords]
    return pa.StructArray.from_arrays(
        fields, ["type", "polygons"], mask=pa.array(batch.kinds == 0)
    )


def shape_from_wkb(geometry: Column | str) -> Column:
    """Decode WKB into a shape struct, or null if the geometry is null or malformed."""
    return F.arrow_udf(_decode_batch, f"type string, polygons {_POLYGONS_TYPE}")(
        geometry
    )


def _encode_batch(texts: pa.Array) -> pa.Array:
    return pa.array(map(geojson_to_wkb, texts.to_pylist()), pa.binary())


def wkb_from_geojson(geojson: Column | str) -> Column:
    """Convert any GeoJSON geometry to WKB, preserving Z values. Malformed input becomes null."""
    return F.arrow_udf(_encode_batch, "binary")(geojson)


def _bounds_batch(geometries: pa.Array, polygons_only: bool) -> pa.Array:
    bboxes = read_wkb(geometries, polygons_only).boxes()
    return pa.StructArray.from_arrays(
        bboxes.T, BOUNDS_COLUMNS, mask=pa.array(np.isnan(bboxes[:, 0]))
    )


def wkb_bounds(geometry: Column | str, polygons_only: bool = True) -> Column:
    """Compute the bounding box of WKB as the four ``BOUNDS_COLUMNS``, all null for null or malformed geometry.

    Uses the ``inline`` generator so the UDF is evaluated only once, even if a downstream filter
    references the columns.
    """
    bbox_schema = ", ".join(f"{name} double" for name in BOUNDS_COLUMNS)
    bbox = F.arrow_udf(
        lambda geometries: _bounds_batch(geometries, polygons_only), bbox_schema
    )(geometry)
    return F.inline(F.array(bbox))


def shape_from_geojson(geometry: Column) -> Column:
    """Parse a ``struct<type, coordinates>`` with JSON string coordinates into a shape, or null if not polygonal."""
    geom_type = geometry["type"]
    coords = geometry["coordinates"]
    polygons_json = F.when(
        geom_type == "Polygon", F.concat(F.lit("["), coords, F.lit("]"))
    ).otherwise(coords)
    shape = F.struct(
        geom_type.alias("type"),
        F.from_json(polygons_json, _POLYGONS_TYPE).alias("polygons"),
    )
    return F.when(geom_type.isin("Polygon", "MultiPolygon"), shape)


def wkb_batch_to_geojson(geometries: pa.Array) -> pa.Array:
    """Convert a WKB batch to GeoJSON strings. Null or malformed geometries become the JSON literal ``null``."""
    batch = read_wkb(geometries)
    coords = pa.array(batch.points.ravel()).cast("string")
    for sizes in (np.full(len(batch.points), 2), batch.path_sizes, batch.part_sizes):
        coords = pc.binary_join_element_wise(
            "[", pc.binary_join(_to_list_array(coords, sizes), ","), "]", ""
        )
    polygons = pc.binary_join(
        _to_list_array(
            coords, np.bincount(batch.part_owners, minlength=len(geometries))
        ),
        ",",
    )
    polygon_json = pc.binary_join_element_wise(
        '{"type":"Polygon","coordinates":', polygons, "}", ""
    )
    multipolygon_json = pc.binary_join_element_wise(
        '{"type":"MultiPolygon","coordinates":[', polygons, "]}", ""
    )
    return pc.if_else(
        batch.kinds == 0,
        "null",
        pc.if_else(batch.kinds == POLYGON, polygon_json, multipolygon_json),
    )


def rings(shape: Column) -> Column:
    """Return all rings of a shape, including holes."""
    return F.flatten(shape["polygons"])


def points(shape: Column) -> Column:
    """Return all vertices of a shape, including each ring's closing vertex."""
    return F.flatten(rings(shape))


def min_coordinate(shape: Column, axis: int) -> Column:
    """Return the minimum longitude (axis 0) or latitude (axis 1) of a shape."""
    return F.array_min(F.transform(points(shape), lambda point: F.get(point, axis)))


def _segments_batch(geometries: pa.Array) -> pa.Array:
    batch = read_wkb(geometries)
    # View points as complex numbers to compare by x, then y. Adding zero normalizes -0.0 to 0.0.
    vertices = (batch.points + 0.0).view(complex).ravel()
    ring_ids = np.repeat(np.arange(len(batch.path_sizes)), batch.path_sizes)
    starts = vertices[:-1]
    ends = vertices[1:]
    geometry_indices = batch.path_owners[ring_ids[1:]]
    is_segment = (starts != ends) & (ring_ids[:-1] == ring_ids[1:])
    low = np.minimum(starts, ends)[is_segment]
    high = np.maximum(starts, ends)[is_segment]
    segments = pa.StructArray.from_arrays(
        [low.real, low.imag, high.real, high.imag], SEGMENT_COLUMNS
    )
    return _to_list_array(
        segments, np.bincount(geometry_indices[is_segment], minlength=len(geometries))
    )


def wkb_segments(geometry: Column | str) -> Column:
    """Return a geometry's ring segments as ``SEGMENT_COLUMNS`` structs, excluding zero-length segments.

    Endpoints are sorted by x, then y, so rings that share a border produce identical segments
    regardless of winding order.
    """
    segment_schema = (
        "struct<" + ", ".join(f"{name}: double" for name in SEGMENT_COLUMNS) + ">"
    )
    return F.arrow_udf(_segments_batch, f"array<{segment_schema}>")(geometry)


def segment_length() -> Column:
    """Return the planar length, in degrees, of the segment defined by ``SEGMENT_COLUMNS``."""
    return F.hypot(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"))
