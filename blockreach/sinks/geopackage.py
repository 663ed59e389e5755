"""Write GeoPackages with one spatially indexed feature layer in EPSG:4269.

Parts are small SQLite databases built in parallel. One task per output file then copies their rows
within SQLite, so the serial merge that the format requires processes no rows in Python and holds at
most one part in memory.
"""

import json
import math
import posixpath
import sqlite3
from collections.abc import Iterable, Sequence
from contextlib import closing
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from blockreach.filesystem import read_bytes
from blockreach.formats import geopackage
from blockreach.formats.geopackage import FID, GEOMETRY, Bounds, quoted
from blockreach.formats.wkb import read_wkb
from blockreach.scratch import mounted_folder
from blockreach.sinks.files import assemble_files

# Column types from narrowest to widest. A column is promoted to the widest type among its values.
_COLUMN_TYPES = {bool: "BOOLEAN", int: "INTEGER", float: "REAL", str: "TEXT"}


def _widest_type(column_types: Iterable[str | None]) -> str | None:
    return max(
        set(column_types) - {None}, key=list(_COLUMN_TYPES.values()).index, default=None
    )


def _union_bounds(bboxes: Iterable[Bounds | None]) -> Bounds | None:
    coords = list(zip(*filter(None, bboxes)))
    return (
        (min(coords[0]), min(coords[1]), max(coords[2]), max(coords[3]))
        if coords
        else None
    )


def _to_sqlite_value(value: object) -> object:
    """Convert a JSON value for SQLite, which rejects nested values, oversized integers and lone surrogates."""
    if isinstance(value, (dict, list)) or (
        isinstance(value, int) and value.bit_length() > 63
    ):
        value = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    if isinstance(value, str) and not value.isascii():
        return value.encode(errors="backslashreplace").decode()
    return value


def _extract_struct_columns(
    properties: pa.StructArray,
) -> tuple[dict[str, list], dict[str, str | None]]:
    """Return the values and SQLite column type of each struct field."""
    columns = dict(zip(properties.type.names, properties.flatten()))
    checks = {
        "BOOLEAN": pa.types.is_boolean,
        "INTEGER": pa.types.is_integer,
        "REAL": pa.types.is_floating,
    }
    types = {
        name: next(
            (dtype for dtype in checks if checks[dtype](columns[name].type)), "TEXT"
        )
        for name in columns
    }
    cast_columns = {
        name: values.cast("string") if types[name] == "TEXT" else values
        for name, values in columns.items()
    }
    return {name: values.to_pylist() for name, values in cast_columns.items()}, types


def _parse_json_columns(
    properties: pa.Array,
) -> tuple[dict[str, list], dict[str, str | None]]:
    """Parse JSON objects and return the values and inferred column type of every key found in any of them."""
    records = [
        json.loads(text) if text and text.startswith("{") else {}
        for text in properties.to_pylist()
    ]
    names = dict.fromkeys(name for record in records for name in record)
    columns = {
        _to_sqlite_value(name): [
            _to_sqlite_value(record.get(name)) for record in records
        ]
        for name in names
    }
    return columns, {
        name: _widest_type(_COLUMN_TYPES.get(type(value)) for value in columns[name])
        for name in columns
    }


def _insert_rows(
    conn: sqlite3.Connection, table: str, column_count: int, rows: Iterable[Sequence]
) -> None:
    conn.execute(
        f"CREATE TABLE {table} ({', '.join(f'c{index}' for index in range(column_count))})"
    )
    conn.executemany(
        f"INSERT INTO {table} VALUES ({', '.join('?' * column_count)})", rows
    )
    conn.commit()


def _encode_part(polygons_only: bool, rows: pa.RecordBatch) -> tuple[bytes, str]:
    """Encode a batch as a SQLite database with ``features`` and ``envelopes`` tables.

    Returns the serialized database and JSON metadata with its column types, bounds and Z coordinate flag.
    """
    properties = rows["properties"]
    parsed_wkb = read_wkb(rows["geometry_wkb"], polygons_only)
    columns, types = (
        _extract_struct_columns(properties)
        if pa.types.is_struct(properties.type)
        else _parse_json_columns(properties)
    )
    bboxes = [
        None if math.isnan(bbox[0]) else bbox for bbox in parsed_wkb.boxes().tolist()
    ]
    geometries = zip(parsed_wkb.kinds, rows["geometry_wkb"].to_pylist(), bboxes)
    blobs = [
        geopackage.wkb_to_blob(wkb, bbox) if geometry_type else None
        for geometry_type, wkb, bbox in geometries
    ]
    metadata = {
        "columns": types,
        "bounds": _union_bounds(bboxes),
        "heights": parsed_wkb.has_heights,
    }
    with closing(sqlite3.connect(":memory:")) as conn:
        _insert_rows(
            conn,
            "features",
            2 + len(columns),
            zip(blobs, rows["feature_id"].to_pylist(), *columns.values()),
        )
        _insert_rows(
            conn,
            "envelopes",
            5,
            ((row_id, *bbox) for row_id, bbox in enumerate(bboxes, 1) if bbox),
        )
        return conn.serialize(), json.dumps(metadata)


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Append underscores to names that collide with an earlier or reserved column, ignoring case as SQLite does."""
    seen, unique_names = {FID, GEOMETRY}, []
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def _append_part(
    conn: sqlite3.Connection, layer: str, part_uri: str, columns: Sequence[str]
) -> None:
    """Append a part's features to the given columns of a layer, and their envelopes to its spatial index."""
    [(fid_offset,)] = conn.execute(
        f"SELECT coalesce(max({FID}), 0) FROM main.{quoted(layer)}"
    )
    conn.commit()
    conn.execute("ATTACH ':memory:' AS part")
    conn.deserialize(read_bytes(part_uri), name="part")
    columns_sql = ", ".join(map(quoted, columns))
    index_table = quoted(geopackage.index_table_name(layer))
    conn.execute(
        f"INSERT INTO main.{quoted(layer)} ({columns_sql}) SELECT * FROM part.features ORDER BY rowid"
    )
    conn.execute(
        f"INSERT INTO main.{index_table} SELECT c0 + ?, c1, c3, c2, c4 FROM part.envelopes",
        [fid_offset],
    )
    conn.commit()
    # Detaching also invalidates the cached statements, which reference this part's pages.
    conn.execute("DETACH part")


def _merge_parts(
    staging: str | None, file_path: str, uri: str, parts: Sequence[dict]
) -> None:
    part_metadata = [json.loads(part["note"]) for part in parts]
    properties = list(
        dict.fromkeys(name for meta in part_metadata for name in meta["columns"])
    )
    *column_names, id_column = _deduplicate_column_names([*properties, "id"])
    column_map = dict(zip(properties, column_names))
    types = {
        column_map[name]: _widest_type(
            meta["columns"].get(name) for meta in part_metadata
        )
        or "TEXT"
        for name in properties
    }
    layer = posixpath.basename(file_path).removesuffix(".gpkg")
    bounds = _union_bounds(meta["bounds"] for meta in part_metadata)
    with geopackage.new_database(uri, staging) as conn:
        has_z = any(meta["heights"] for meta in part_metadata)
        geopackage.create_layer(conn, layer, {id_column: "TEXT"} | types, bounds, has_z)
        for part, meta in zip(parts, part_metadata):
            _append_part(
                conn,
                layer,
                part["uri"],
                [GEOMETRY, id_column, *map(column_map.get, meta["columns"])],
            )
        geopackage.add_index_triggers(conn, layer)


def write_geopackage(
    features: DataFrame,
    files: DataFrame,
    skip_empty: bool = False,
    polygons_only: bool = True,
) -> DataFrame:
    """Write one GeoPackage per ``file_path`` and ``uri`` in ``files`` and return the feature counts.

    ``features`` must have ``file_path``, ``position`` (order within the file), ``feature_id``,
    ``geometry_wkb`` and ``properties`` columns. ``properties`` is a struct of typed columns or, if the
    schema varies between files, a JSON string whose keys become columns. Unparseable geometry is written
    as null. With ``polygons_only``, so is anything other than a 2D polygon or multipolygon.
    """
    rows = features.select(
        "file_path", "position", "feature_id", "properties", "geometry_wkb"
    )
    with mounted_folder(rows.sparkSession, "geopackages") as staging:
        return assemble_files(
            rows,
            files,
            partial(_encode_part, polygons_only),
            partial(_merge_parts, staging),
            skip_empty,
        )
