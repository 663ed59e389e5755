"""Schema and I/O helpers for single-layer GeoPackages, following OGC GeoPackage 1.3."""

import sqlite3
import struct
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote
from uuid import uuid4

from blockreach.filesystem import copy_file, is_mounted, resolve_filesystem
from blockreach.scratch import MOUNT_SETTING

NAD83 = 4269
FID, GEOMETRY = "fid", "geom"

_LITTLE_ENDIAN = 0b1
_XY_ENVELOPE = 0b10
_EMPTY = 0b10000
_ENVELOPE_BYTES = (0, 32, 48, 48, 64)
_PROHIBITED, _OPTIONAL = 0, 2

_DEGREES = 'PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433]'
_WGS84_DATUM = 'DATUM["WGS_1984",SPHEROID["WGS 84",6378137,298.257223563]]'
_NAD83_DATUM = (
    'DATUM["North_American_Datum_1983",SPHEROID["GRS 1980",6378137,298.257222101]]'
)

# The three spatial reference systems required by the spec, plus NAD83 for census data.
_COORDINATE_SYSTEMS = (
    ("Undefined Cartesian SRS", -1, "NONE", -1, "undefined"),
    ("Undefined geographic SRS", 0, "NONE", 0, "undefined"),
    (
        "WGS 84",
        4326,
        "EPSG",
        4326,
        f'GEOGCS["WGS 84",{_WGS84_DATUM},{_DEGREES},AUTHORITY["EPSG","4326"]]',
    ),
    (
        "NAD83",
        NAD83,
        "EPSG",
        NAD83,
        f'GEOGCS["NAD83",{_NAD83_DATUM},{_DEGREES},AUTHORITY["EPSG","4269"]]',
    ),
)

# The application ID is "GPKG" in ASCII. The metadata tables are defined by the spec.
_CATALOG_DDL = """
PRAGMA application_id = 1196444487;
PRAGMA user_version = 10300;
CREATE TABLE gpkg_spatial_ref_sys (
    srs_name TEXT NOT NULL, srs_id INTEGER NOT NULL PRIMARY KEY, organization TEXT NOT NULL,
    organization_coordsys_id INTEGER NOT NULL, definition TEXT NOT NULL, description TEXT);
CREATE TABLE gpkg_contents (
    table_name TEXT NOT NULL PRIMARY KEY, data_type TEXT NOT NULL, identifier TEXT UNIQUE,
    description TEXT DEFAULT '',
    last_change DATETIME NOT NULL DEFAULT (strftime('%Y-%m-%dT%H:%M:%fZ','now')),
    min_x DOUBLE, min_y DOUBLE, max_x DOUBLE, max_y DOUBLE,
    srs_id INTEGER REFERENCES gpkg_spatial_ref_sys (srs_id));
CREATE TABLE gpkg_geometry_columns (
    table_name TEXT NOT NULL UNIQUE REFERENCES gpkg_contents (table_name), column_name TEXT NOT NULL,
    geometry_type_name TEXT NOT NULL, srs_id INTEGER NOT NULL REFERENCES gpkg_spatial_ref_sys (srs_id),
    z TINYINT NOT NULL, m TINYINT NOT NULL, PRIMARY KEY (table_name, column_name));
CREATE TABLE gpkg_extensions (
    table_name TEXT, column_name TEXT, extension_name TEXT NOT NULL, definition TEXT NOT NULL,
    scope TEXT NOT NULL, UNIQUE (table_name, column_name, extension_name));
"""

_RTREE_EXTENSION = (
    "gpkg_rtree_index",
    "http://www.geopackage.org/spec120/#extension_rtree",
    "write-only",
)

Bounds = tuple[float, float, float, float]


def quoted(name: str) -> str:
    """Quote a table or column name as a SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def index_table_name(layer: str) -> str:
    """Return the name of a layer's R-tree spatial index table."""
    return f"rtree_{layer}_{GEOMETRY}"


def wkb_to_blob(wkb: bytes, bounds: Bounds | None) -> bytes:
    """Prepend the GeoPackage binary header (SRS ID and envelope) to unmodified WKB."""
    if bounds is None:
        return struct.pack("<2sBBi", b"GP", 0, _LITTLE_ENDIAN | _EMPTY, NAD83) + wkb
    west, south, east, north = bounds
    return (
        struct.pack(
            "<2sBBi4d",
            b"GP",
            0,
            _LITTLE_ENDIAN | _XY_ENVELOPE,
            NAD83,
            west,
            east,
            south,
            north,
        )
        + wkb
    )


def blob_to_wkb(blob: bytes | None) -> bytes | None:
    """Extract the WKB from a GeoPackage geometry blob."""
    return blob and blob[8 + _ENVELOPE_BYTES[blob[3] >> 1 & 0b111] :]


def create_layer(
    database: sqlite3.Connection,
    name: str,
    columns: dict[str, str],
    bounds: Bounds | None,
    heights: bool = False,
) -> None:
    """Initialize an empty database as a GeoPackage with one empty layer and its spatial index.

    Set ``heights`` to allow Z and M coordinates.
    """
    database.executescript(_CATALOG_DDL)
    database.executemany(
        "INSERT INTO gpkg_spatial_ref_sys VALUES (?, ?, ?, ?, ?, NULL)",
        _COORDINATE_SYSTEMS,
    )
    database.execute(
        "INSERT INTO gpkg_contents (table_name, data_type, identifier, min_x, min_y, max_x, max_y, srs_id)"
        " VALUES (?, 'features', ?, ?, ?, ?, ?, ?)",
        (name, name, *(bounds or [None] * 4), NAD83),
    )
    geometry_metadata = (
        name,
        GEOMETRY,
        NAD83,
        *[_OPTIONAL if heights else _PROHIBITED] * 2,
    )
    database.execute(
        "INSERT INTO gpkg_geometry_columns VALUES (?, ?, 'GEOMETRY', ?, ?, ?)",
        geometry_metadata,
    )
    required_columns = [
        f"{FID} INTEGER PRIMARY KEY AUTOINCREMENT NOT NULL",
        f"{GEOMETRY} GEOMETRY",
    ]
    attribute_columns = [
        f"{quoted(column)} {sql_type}" for column, sql_type in columns.items()
    ]
    database.execute(
        f"CREATE TABLE {quoted(name)} ({', '.join(required_columns + attribute_columns)})"
    )
    database.execute(
        "INSERT INTO gpkg_extensions VALUES (?, ?, ?, ?, ?)",
        (name, GEOMETRY, *_RTREE_EXTENSION),
    )
    database.execute(
        f"CREATE VIRTUAL TABLE {quoted(index_table_name(name))} USING rtree(id, minx, maxx, miny, maxy)"
    )


def add_index_triggers(database: sqlite3.Connection, layer: str) -> None:
    """Add triggers that keep the spatial index in sync with edits made in GIS tools.

    The triggers call ``ST_*`` functions that those tools provide but plain SQLite does not.
    """
    index_table = quoted(index_table_name(layer))
    envelope = ", ".join(
        f"ST_{bound}(NEW.{GEOMETRY})" for bound in ("MinX", "MaxX", "MinY", "MaxY")
    )
    upsert_sql = f"INSERT OR REPLACE INTO {index_table} VALUES (NEW.{FID}, {envelope});"
    delete_sql = f"DELETE FROM {index_table} WHERE id = OLD.{FID};"
    has_geometry = f"(NEW.{GEOMETRY} NOT NULL AND NOT ST_IsEmpty(NEW.{GEOMETRY}))"
    same_id = f"OLD.{FID} = NEW.{FID}"
    triggers = {
        "insert": ("INSERT", has_geometry, upsert_sql),
        "update1": (
            f"UPDATE OF {GEOMETRY}",
            f"{same_id} AND {has_geometry}",
            upsert_sql,
        ),
        "update2": (
            f"UPDATE OF {GEOMETRY}",
            f"{same_id} AND NOT {has_geometry}",
            delete_sql,
        ),
        "update3": (
            "UPDATE",
            f"NOT {same_id} AND {has_geometry}",
            delete_sql + upsert_sql,
        ),
        "update4": ("UPDATE", f"NOT {same_id} AND NOT {has_geometry}", delete_sql),
        "delete": ("DELETE", f"OLD.{GEOMETRY} NOT NULL", delete_sql),
    }
    for suffix, (event, condition, action) in triggers.items():
        name = quoted(f"{index_table_name(layer)}_{suffix}")
        database.execute(
            f"CREATE TRIGGER {name} AFTER {event} ON {quoted(layer)} WHEN {condition} BEGIN {action} END"
        )


def _new_staging_uri(uri: str, staging: str | None) -> str:
    if staging is None:
        raise RuntimeError(
            f"SQLite cannot open {uri}; set {MOUNT_SETTING} to a folder that all executors mount"
        )
    return f"{staging}/{uuid4().hex}.gpkg"


@contextmanager
def new_database(uri: str, staging: str | None) -> Iterator[sqlite3.Connection]:
    """Yield a connection to a new database that is written to the temporary file at ``uri``.

    Journaling is disabled because the file is discarded on failure. SQLite needs a mounted
    filesystem, so for remote storage the database is built in the mounted ``staging`` folder and
    then copied to ``uri``.
    """
    mounted_uri = uri if is_mounted(uri) else _new_staging_uri(uri, staging)
    with closing(sqlite3.connect(resolve_filesystem(mounted_uri)[1])) as database:
        database.executescript("PRAGMA journal_mode = OFF; PRAGMA synchronous = OFF")
        yield database
        database.commit()
    if mounted_uri != uri:
        copy_file(mounted_uri, uri)


def ensure_mounted(uri: str, staging: str | None) -> str:
    """Return a URI that SQLite can open, copying the file to ``staging`` if it is on remote storage."""
    if is_mounted(uri):
        return uri
    copy_file(uri, staged_uri := _new_staging_uri(uri, staging))
    return staged_uri


def open_database(mounted: str) -> closing[sqlite3.Connection]:
    """Open a read-only connection to a database on a mounted filesystem."""
    return closing(
        sqlite3.connect(
            f"file:{quote(resolve_filesystem(mounted)[1])}?mode=ro&immutable=1",
            uri=True,
        )
    )
