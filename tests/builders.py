"""Builders for synthetic test rows and files, independent of the library's own writers."""

import csv
import io
import struct
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from blockreach.model import AVAILABILITY_COLUMNS
from blockreach.operators.coverage import prepare_blocks
from blockreach.operators.offers import prepare_offers
from blockreach.sources.warehouse import SCHEMAS

BLOCK = "440010001001000"
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
CENSUS_SCHEMA = (
    "geoid20 string, statefp20 string, countyfp20 string, tractce20 string, blockce20 string, name20 string,"
    " ur20 string, aland20 bigint, awater20 bigint, intptlat20 string, intptlon20 string, housing20 bigint,"
    " pop20 bigint, geometry_wkb binary"
)

Ring = Sequence[tuple[float, float]]


def make_offer(
    location="1",
    speed=(100, 20),
    technology=50,
    category="R",
    latency=1,
    block=BLOCK,
    provider="100",
    brand="Acme",
) -> dict:
    values = (
        "0000000001",
        provider,
        brand,
        location,
        technology,
        *speed,
        latency,
        category,
        "RI",
        block,
        "cell",
    )
    return dict(zip(AVAILABILITY_COLUMNS, values))


def make_change(
    change_id: int,
    change_type: str,
    filed_day: float,
    days_late: float = 0,
    **offer_fields,
) -> dict:
    filed_at = NEW_YEAR + timedelta(days=filed_day)
    timestamps = {
        "filed_at": filed_at,
        "received_at": filed_at + timedelta(days=days_late),
    }
    return (
        {"change_id": change_id, "change_type": change_type}
        | timestamps
        | make_offer(**offer_fields)
    )


def make_census_block(
    geoid: str = BLOCK, housing: int | None = 5, geometry: bytes | None = None, **others
) -> dict:
    geoid_parts = {
        "statefp20": geoid[:2],
        "countyfp20": geoid[2:5],
        "tractce20": geoid[5:11],
        "blockce20": geoid[11:],
    }
    return {
        "geoid20": geoid,
        **geoid_parts,
        "name20": "Block",
        "housing20": housing,
        "geometry_wkb": geometry,
    } | others


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(list(rows), SCHEMAS.get(table_name, CENSUS_SCHEMA))


def make_offers_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return prepare_offers(make_table_df(spark, "availability", rows))


def blocks_of(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return prepare_blocks(make_table_df(spark, "census_blocks", rows))


def make_companies_df(
    spark: SparkSession, company_by_provider: Mapping[str, str]
) -> DataFrame:
    return spark.createDataFrame(
        list(company_by_provider.items()), "provider_id string, holding_company string"
    )


def square(x: float, y: float, side: float = 1) -> list[tuple[float, float]]:
    """Return a square as a closed clockwise ring."""
    return [(x, y), (x, y + side), (x + side, y + side), (x + side, y), (x, y)]


def _pack_points(ring: Ring, order: str = "<") -> bytes:
    return b"".join(struct.pack(f"{order}2d", *point) for point in ring)


def polygon(*rings: Ring, order: str = "<") -> bytes:
    header = struct.pack(f"{order}BII", order == "<", 3, len(rings))
    return header + b"".join(
        struct.pack(f"{order}I", len(ring)) + _pack_points(ring, order)
        for ring in rings
    )


def multipolygon(*polygons: bytes) -> bytes:
    return struct.pack("<BII", 1, 6, len(polygons)) + b"".join(polygons)


def make_csv(
    rows: Iterable[dict],
    columns: Sequence[str] = tuple(AVAILABILITY_COLUMNS),
    newline="\n",
) -> bytes:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, columns, lineterminator=newline, extrasaction="ignore"
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().encode()


def provider_list(*entries: tuple[str, str]) -> bytes:
    rows = [
        {"provider_id": provider, "holding_company": company}
        for provider, company in entries
    ]
    return make_csv(rows, ["holding_company", "frn", "provider_id"])


def make_zip(members: Mapping[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


_DBF_FIELDS = (
    ("GEOID20", "C", 15),
    ("NAME20", "C", 10),
    ("UR20", "C", 1),
    ("HOUSING20", "N", 10),
    ("POP20", "N", 10),
)


def make_shapefile(
    records: Sequence[tuple[dict, Sequence[Ring]]], stem: str
) -> dict[str, bytes]:
    """Return the .shp, .shx and .dbf contents of a polygon shapefile, keyed by file name.

    A record without rings is written as a null shape.
    """
    shp_body, shx_body, dbf_body = b"", b"", b""
    for record_number, (values, rings) in enumerate(records, 1):
        offsets = [
            sum(map(len, rings[:ring_index])) for ring_index in range(len(rings) + 1)
        ]
        content = (
            struct.pack(
                f"<i32x2i{len(rings)}i", 5, len(rings), offsets[-1], *offsets[:-1]
            )
            if rings
            else bytes(4)
        )
        content += b"".join(map(_pack_points, rings))
        shx_body += struct.pack(">2i", 50 + len(shp_body) // 2, len(content) // 2)
        shp_body += struct.pack(">2i", record_number, len(content) // 2) + content
        dbf_body += b" "
        for name, field_type, width in _DBF_FIELDS:
            text = "" if values.get(name.lower()) is None else str(values[name.lower()])
            dbf_body += (
                text.ljust(width) if field_type == "C" else text.rjust(width)
            ).encode()

    def add_header(body: bytes) -> bytes:
        return (
            struct.pack(">i20xi", 9994, 50 + len(body) // 2)
            + struct.pack("<2i64x", 1000, 5)
            + body
        )

    field_descriptors = b"".join(
        struct.pack("<11sc4xB15x", name.encode(), field_type.encode(), w)
        for name, field_type, w in _DBF_FIELDS
    )
    dbf_header = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + len(field_descriptors),
        1 + sum(f[2] for f in _DBF_FIELDS),
    )
    return {
        f"{stem}.shp": add_header(shp_body),
        f"{stem}.shx": add_header(shx_body),
        f"{stem}.dbf": dbf_header + field_descriptors + b"\r" + dbf_body + b"\x1a",
    }


def write_tree(root: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def tier(
    download: object, upload: object, latency: object, locations: str | None
) -> dict:
    """Build a speed tier in the published format, omitting fields that are None."""
    names = ("max_Adv_DL_speed", "max_Adv_UL_speed", "low_latency", "Served_Location")
    values = (download, upload, latency, locations)
    return {name: str(value) for name, value in zip(names, values) if value is not None}
