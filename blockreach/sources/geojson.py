"""Read GeoJSON layers into DataFrames with one row per feature.

Each row has its ``feature_id``, its ``geometry`` and ``properties`` as JSON strings, a ``shape`` for
polygonal geometries, and a ``property_texts`` map in which nested values remain JSON.
"""

import io
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach.filesystem import escape_glob, open_input, qualify_path
from blockreach.formats.geojson import iter_feature_texts
from blockreach.functions.geometry import shape_from_geojson
from blockreach.functions.summary_json import LONG_STRING_OPTIONS
from blockreach.sinks.geojson import FEATURE_START
from blockreach.sizing import distribute_work
from blockreach.sources.files import ScanResult, scan_all_or_nothing, input_file_uri

_CHARS_PER_BATCH = 8 << 20
_FEATURE_TYPE = "id string, properties map<string, string>, geometry struct<type: string, coordinates: string>"


def _read_features(file: dict) -> Iterator[dict[str, list]]:
    with io.TextIOWrapper(open_input(file["uri"]), "utf-8-sig") as stream:
        batch, char_count = {"feature_no": [], "feature": []}, 0
        for feature_no, feature in enumerate(iter_feature_texts(stream), start=1):
            batch["feature_no"].append(feature_no)
            batch["feature"].append(feature)
            char_count += len(feature)
            if char_count >= _CHARS_PER_BATCH:
                yield batch
                batch, char_count = {"feature_no": [], "feature": []}, 0
        yield batch


def _parse_features(raw_df: DataFrame) -> DataFrame:
    # Use a generator (inline) so each feature is parsed once, even if a later step filters on its columns.
    features = raw_df.select(
        "*",
        F.inline(F.array(F.from_json("feature", _FEATURE_TYPE, LONG_STRING_OPTIONS))),
    )
    derived_columns = {
        "property_texts": F.col("properties"),
        "shape": shape_from_geojson(F.col("geometry")),
        **{
            name: F.from_json("feature", f"{name} string", LONG_STRING_OPTIONS)[name]
            for name in ("properties", "geometry")
        },
    }
    return (
        features.withColumns(derived_columns)
        .withColumnRenamed("id", "feature_id")
        .drop("feature")
    )


def read_geojson(files: DataFrame) -> ScanResult:
    """Read the listed FeatureCollections, however formatted, numbering features from 1 in ``feature_no``.

    JSON is not splittable, so one task streams through each file to extract the raw features, which
    are then parsed in parallel. A malformed file contributes no rows, even those before the error.
    """
    scan = scan_all_or_nothing(
        distribute_work(files, "uri"),
        _read_features,
        "feature_no bigint, feature string",
    )
    return ScanResult(_parse_features(scan.rows), scan.damaged)


def read_exported_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """Read the features this library exported under ``folder``, with ``file_path`` relative to it.

    These files have one feature per line, so Spark can split them like any text file.
    """
    folder = qualify_path(spark, folder)
    lines = spark.read.text(
        escape_glob(folder), recursiveFileLookup=True, pathGlobFilter="*.geojson"
    )
    features = lines.filter(F.col("value").startswith(FEATURE_START)).select(
        F.substr(input_file_uri(), F.lit(len(folder) + 2)).alias("file_path"),
        F.rtrim("value", F.lit(",")).alias("feature"),
    )
    return _parse_features(features)
