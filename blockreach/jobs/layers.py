"""Jobs that publish and convert map layers."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach.filesystem import (
    SUCCESS_MARKER,
    publish_bytes,
    qualify_path,
    replacing_folder,
)
from blockreach.functions.geometry import wkb_from_geojson
from blockreach.functions.sql import exprs_to_columns, lookup
from blockreach.model import DEFAULT_RULES, ServiceRules
from blockreach.operators.layers import as_features, as_records, as_typed_records
from blockreach.operators.questions import MAP_QUERIES, LocationQuery
from blockreach.operators.summaries import malformed_values
from blockreach.operators.tiles import build_tile_pyramid
from blockreach.scratch import materialize
from blockreach.sinks.files import add_file_uris, range_partition_by_file, write_files
from blockreach.sinks.geojson import write_geojson
from blockreach.sinks.geopackage import write_geopackage
from blockreach.sinks.tables import write_report, write_table
from blockreach.sources.files import ScanResult, list_folder_entries, list_files
from blockreach.sources.geojson import read_geojson
from blockreach.states import US_STATES, State

WRITERS = {"geojson": write_geojson, "gpkg": write_geopackage}


def export_states(
    coverage: DataFrame,
    output: str,
    extension: str,
    known_states: Sequence[State] = US_STATES,
    rules: ServiceRules = DEFAULT_RULES,
    joined_ids: bool = False,
) -> DataFrame:
    """Write coverage records as one ``geojson`` or ``gpkg`` layer per known state that has blocks.

    A rerun overwrites a state's file. Returns each layer's ``file_path``, ``uri`` and ``features``.
    """
    write = WRITERS[extension]
    paths = {state.fips: f"{state.layer}.{extension}" for state in known_states}
    files = coverage.sparkSession.createDataFrame(
        pa.table({"file_path": pa.array(paths.values(), "string")})
    )
    with_paths = coverage.drop("state_fips").withColumns(
        exprs_to_columns(file_path=lookup("statefp20", paths))
    )
    features = as_features(
        with_paths.dropna(subset="file_path"), ["file_path"], rules, joined_ids
    )
    return write(features, add_file_uris(output, files), skip_empty=True)


def publish_tiles(coverage: DataFrame, output: str, max_zoom: int = 12) -> DataFrame:
    """Write vector tiles of block totals to ``<output>/table`` and return that table.

    The same tiles are written for map clients as ``<output>/tiles/<zoom>/<x>/<y>.pbf``. A rerun
    overwrites the whole tile pyramid.
    """
    tiles = write_table(build_tile_pyramid(coverage, max_zoom), f"{output}/table")
    files = tiles.withColumns(
        exprs_to_columns(file_path="concat_ws('/', zoom, tile_x, tile_y) || '.pbf'")
    )
    with replacing_folder(
        qualify_path(tiles.sparkSession, f"{output}/tiles")
    ) as folder:
        publish_bytes(f"{folder}/{SUCCESS_MARKER}", b"")
        write_files(files, "tile", folder)
    return tiles


def scan_layers(listing: DataFrame, reports: str) -> ScanResult:
    """Read the listed GeoJSON layers, and report malformed ones in the ``<reports>/malformed`` table."""
    scan = read_geojson(listing)
    return ScanResult(
        scan.rows,
        write_report(scan.damaged, f"{reports}/malformed", "malformed layers"),
    )


def query_layers(
    spark: SparkSession,
    folder: str,
    reports: str,
    queries: Mapping[str, LocationQuery] = MAP_QUERIES,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Evaluate named queries for every feature of the ``.geojson`` layers under a folder.

    Malformed files produce no rows and are reported in ``<reports>/malformed``. Malformed technology
    values are treated as having no tiers and are reported in ``<reports>/malformed_values``.
    """
    listing = list_files(spark, list_folder_entries(spark, folder)).filter(
        "endswith(lower(file_path), '.geojson')"
    )
    features, _ = scan_layers(listing, reports)
    key_columns = "file_path", "feature_no", F.col("feature_id").alias("block_geoid")
    malformed = malformed_values(
        as_records(features, rules).select(*key_columns, *rules.columns), rules
    )
    write_report(malformed, f"{reports}/malformed_values", "malformed values")
    result_columns = (query.answer().alias(name) for name, query in queries.items())
    return as_typed_records(features, rules).select(*key_columns, *result_columns)


def convert_layers(
    listing: DataFrame, output: str, reports: str
) -> tuple[DataFrame, DataFrame]:
    """Convert the listed GeoJSON layers to GeoPackages at the same relative paths under ``output``.

    All properties and geometries are preserved. Malformed files are reported and skipped. Returns
    the written files, each with its ``source_path``, and the report.
    """
    listing = materialize(listing, "layers")
    features, malformed = scan_layers(listing, reports)
    target_path = F.concat(
        F.regexp_replace("file_path", r"\.geojson\z", ""), F.lit(".gpkg")
    ).alias("file_path")
    readable = listing.join(malformed, "uri", "left_anti").select(
        F.col("file_path").alias("source_path"), target_path
    )
    converted = features.select(
        target_path,
        F.col("feature_no").alias("position"),
        "feature_id",
        "properties",
        wkb_from_geojson("geometry").alias("geometry_wkb"),
    )
    partitioned = range_partition_by_file(materialize(converted, "features"))
    return (
        write_geopackage(
            partitioned, add_file_uris(output, readable), polygons_only=False
        ),
        malformed,
    )
