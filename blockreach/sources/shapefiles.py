"""Read plain or zipped census block shapefiles, in parallel by record range."""

import zipfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import IO
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach.filesystem import open_input
from blockreach.formats.archives import extract_only_member
from blockreach.formats.shapefile import (
    assemble_shape,
    count_shapes,
    read_attributes,
    read_rings,
    read_table_header,
)
from blockreach.formats.wkb import encode_wkb
from blockreach.functions.sql import literal, named
from blockreach.functions.text import parse_count
from blockreach.operators.coverage import prepare_blocks
from blockreach.scratch import materialize, temporary_folder
from blockreach.sizing import collect_at_most, distribute_work
from blockreach.sources.files import (
    CORRUPT_FILE_ERRORS,
    ScanResult,
    flat_map_rows,
    scan_all_or_nothing,
)

RING_COUNTS = ("polygons", "holes")

# Attributes that are always in the block schema, even if no input file has them.
_CORE_ATTRIBUTES = {"geoid20": "string", "housing20": "bigint"}
_EXTENSIONS = (".dbf", ".shx", ".shp")
_TYPE_WIDENING_ORDER = ["bigint", "double", "string"]
_MAX_ATTRIBUTES = 2_000
_RECORDS_PER_BATCH = 2_000


def _extract_shapefile(uri: str, folder: str) -> str:
    """Return a shapefile's URI without its extension, first extracting it into ``folder`` if zipped."""
    if not uri.endswith(".zip"):
        return uri.removesuffix(".shp")
    stem = f"{folder}/{uuid4().hex}"
    with open_input(uri) as source, zipfile.ZipFile(source) as archive:
        for extension in _EXTENSIONS:
            extract_only_member(archive, extension, stem + extension)
    return stem


@contextmanager
def _open_parts(stem: str) -> Iterator[list[IO[bytes]]]:
    """Open streams for the attribute table (.dbf), the index (.shx) and the shapes (.shp)."""
    with ExitStack() as stack:
        try:
            streams = [
                stack.enter_context(open_input(stem + extension))
                for extension in _EXTENSIONS
            ]
        except FileNotFoundError as error:
            raise ValueError("a part of the shapefile is missing") from error
        yield streams


def _read_metadata(folder: str, file: dict) -> Iterator[dict[str, list]]:
    """Yield a shapefile's stem, record count and fields. Corruption is recorded for the scan to report."""
    try:
        stem = _extract_shapefile(file["uri"], folder)
        with _open_parts(stem) as (dbf, _, _):
            header = read_table_header(dbf)
        fields = [(field.name, field.data_type) for field in header.fields]
        yield {"stem": [stem], "records": [header.records], "fields": [fields]}
    except CORRUPT_FILE_ERRORS as error:
        yield {"records": [0], "damage": [str(error)]}


def _read_range(work: dict) -> Iterator[dict[str, list]]:
    if work["damage"] is not None:
        raise ValueError(work["damage"])
    with _open_parts(work["stem"]) as (dbf, shx, shp):
        header = read_table_header(dbf)
        if count_shapes(shx, shp) != header.records or "geoid20" not in {
            field.name for field in header.fields
        }:
            raise ValueError("the attributes do not give every shape a GEOID20")
        for start in range(work["first"], work["end"], _RECORDS_PER_BATCH):
            records = range(start, min(start + _RECORDS_PER_BATCH, work["end"]))
            batch = {"attributes": [], "geometry_wkb": [], "polygons": [], "holes": []}
            for attributes, rings in zip(
                read_attributes(dbf, header, records), read_rings(shx, shp, records)
            ):
                if attributes is not None:
                    shape, outer_ring_count = assemble_shape(rings)
                    batch["attributes"].append(attributes)
                    batch["geometry_wkb"].append(shape and encode_wkb(shape))
                    batch["polygons"].append(outer_ring_count)
                    batch["holes"].append(len(rings) - outer_ring_count)
            yield batch


def _merge_attribute_types(metadata_df: DataFrame) -> dict[str, str]:
    """Merge the attribute schemas of all files in field order, using the widest type found for each."""
    fields = metadata_df.select(F.posexplode("fields")).groupBy("col.name")
    fields = fields.agg(
        F.min("pos").alias("place"), F.collect_set("col.data_type").alias("types")
    )
    rows = sorted(
        collect_at_most(fields, _MAX_ATTRIBUTES, "attributes"),
        key=lambda row: (row.place, row.name),
    )
    return {
        row.name: max(row.types, key=_TYPE_WIDENING_ORDER.index) for row in rows
    } | _CORE_ATTRIBUTES


def _cast_attribute_sql(name: str, data_type: str) -> str:
    value_sql = f"try_element_at(attributes, {literal(name)})"
    return (
        parse_count(value_sql)
        if data_type == "bigint"
        else f"try_cast({value_sql} AS {data_type})"
    )


def read_blocks(files: DataFrame, records_per_task: int = 50_000) -> ScanResult:
    """Read the listed block shapefiles into one row per record, keeping the columns of ``files``.

    Each row has ``block_geoid``, every attribute except the label (with lowercase names),
    ``geometry_wkb`` and the ``RING_COUNTS``. A file with any corruption contributes no rows. Each
    archive is extracted once, into the shared folder, before its record ranges are read.
    """
    metadata_schema = "stem string, damage string, records bigint, fields array<struct<name: string, data_type: string>>"
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("records") - 1, F.lit(0)), F.lit(records_per_task)
    )
    end = F.least(F.col("first") + records_per_task, "records")
    with temporary_folder(files.sparkSession, "inflated") as folder:
        metadata_df = materialize(
            flat_map_rows(
                distribute_work(files, "uri"),
                partial(_read_metadata, folder),
                metadata_schema,
            ),
            "block-files",
        )
        ranges = (
            metadata_df.withColumn("first", F.explode(starts))
            .withColumn("end", end)
            .drop("records", "fields")
        )
        scan = scan_all_or_nothing(
            distribute_work(ranges, "uri", "first"),
            _read_range,
            "attributes map<string, string>, geometry_wkb binary, polygons int, holes int",
        )
    attributes = named(
        **{
            name: _cast_attribute_sql(name, data_type)
            for name, data_type in _merge_attribute_types(metadata_df).items()
        }
    )
    census_df = scan.rows.select(
        *files.columns, *attributes, "geometry_wkb", *RING_COUNTS
    )
    return ScanResult(
        prepare_blocks(census_df), scan.damaged.select(*files.columns, "problem")
    )
