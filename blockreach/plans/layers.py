"""Queries that read or write GeoJSON and GeoPackage layers and summarize their contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach.functions import geometry
from blockreach.jobs.build import build_layers
from blockreach.jobs.layers import (
    convert_layers,
    export_states,
    query_layers,
    scan_layers,
)
from blockreach.operators.coverage import TOTALS, coverage_records, score_summaries
from blockreach.operators.layers import (
    PUBLISHED_TOTALS,
    as_records,
    brand_count,
    published_names,
    with_brand_counts,
)
from blockreach.scratch import new_folder
from blockreach.sizing import run_concurrently
from blockreach.sources.deliveries import STATE_FOLDER
from blockreach.sources.files import list_folder_entries
from blockreach.sources.geojson import read_exported_geojson
from blockreach.sources.geopackage import read_geopackage
from blockreach.sources.warehouse import Warehouse


def _agreeing(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct rows of two DataFrames that must be equal; evaluating the result fails if they differ."""
    combined_df = left_df.withColumn("side", F.lit(1)).unionByName(
        right_df.withColumn("side", F.lit(-1))
    )
    count_diff_df = combined_df.groupBy(*left_df.columns).agg(
        F.sum("side").alias("balance")
    )
    error_message = F.concat(
        F.lit("The two formats disagree on "), F.to_json(F.struct(*left_df.columns))
    )
    return count_diff_df.filter(
        F.assert_true(F.col("balance") == 0, error_message).isNull()
    ).drop("balance")


def build_coverage_layers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full build on the archived deliveries and return block metrics, asserting both formats match."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_folder(spark, "layers")
    base_folders = list_folder_entries(spark, warehouse.restore("lake_files"))
    layers_df = build_layers(
        spark,
        base_folders,
        output=output,
        known_states=warehouse.states,
        rules=warehouse.rules,
    ).result

    def extract_metrics(features_df: DataFrame) -> DataFrame:
        records_df = with_brand_counts(
            as_records(features_df, warehouse.rules), warehouse.rules
        )
        return records_df.select(
            *STATE_FOLDER, "block_geoid", "housing20", "technologies", *TOTALS
        )

    properties = {"HOUSING20", *published_names(warehouse.rules).values()} - {"stats"}
    return _agreeing(
        extract_metrics(
            read_exported_geojson(spark, output).join(layers_df, "file_path")
        ),
        extract_metrics(
            read_geopackage(
                layers_df.filter(F.col("file_path").endswith(".gpkg")), properties
            )
        ),
    )


def _export_coverage_layers(
    warehouse: Warehouse, output: str, extension: str
) -> DataFrame:
    *inputs, states = run_concurrently(
        warehouse.spark,
        warehouse.blocks,
        warehouse.offers,
        warehouse.companies,
        lambda: warehouse.states,
    )
    return export_states(
        coverage_records(*inputs, warehouse.rules),
        output,
        extension,
        states,
        warehouse.rules,
    )


def export_geojson(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one GeoJSON coverage layer per state and return per-feature metrics read back from the files."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_folder(spark, "geojson")
    _export_coverage_layers(warehouse, output, "geojson")
    records_df = with_brand_counts(
        as_records(read_exported_geojson(spark, output), warehouse.rules),
        warehouse.rules,
    )
    return records_df.select(
        F.col("feature_id").alias("block_geoid"),
        "file_path",
        F.col("shape.type").alias("geometry_type"),
        F.array_size(geometry.points(F.col("shape"))).cast("bigint").alias("points"),
        "technologies",
        *TOTALS,
    )


def export_geopackage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one GeoPackage coverage layer per state and return per-feature metrics read back from the files."""
    output = output or new_folder(spark, "geopackage")
    warehouse = Warehouse(spark, data_dir)
    layers_df = _export_coverage_layers(warehouse, output, "gpkg")
    features_df = read_geopackage(
        layers_df, ["block_geoid", "Fiber", *PUBLISHED_TOTALS.values()]
    )
    return as_records(features_df, warehouse.rules).select(
        "block_geoid",
        "file_path",
        "srs_id",
        "geometry_wkb",
        brand_count("fiber").alias("fiber_brands"),
        *TOTALS,
    )


def scan_geojson_layers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the archived GeoJSON layers and return each feature's attributes and geometry statistics."""
    output = output or new_folder(spark, "reports")
    listing = Warehouse(spark, data_dir).listing("layer_files")
    features_df, _ = scan_layers(listing, output)
    shape = F.col("shape")
    return with_brand_counts(as_records(features_df)).select(
        "file_path",
        "feature_no",
        F.col("feature_id").alias("block_geoid"),
        "housing20",
        "technologies",
        "brand_entries",
        shape["type"].alias("geometry_type"),
        F.array_size(geometry.rings(shape)).cast("bigint").alias("rings"),
        F.array_size(geometry.points(shape)).cast("bigint").alias("points"),
        geometry.min_coordinate(shape, 0).alias("min_lon"),
        geometry.min_coordinate(shape, 1).alias("min_lat"),
    )


def score_geojson_layers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute per-block service statistics for the archived layers, which were published without them."""
    output = output or new_folder(spark, "reports")
    warehouse = Warehouse(spark, data_dir)
    features_df, _ = scan_layers(warehouse.listing("layer_files"), output)
    records_df = as_records(features_df, warehouse.rules).withColumn(
        "block_geoid", F.col("feature_id")
    )
    scored_df = score_summaries(records_df, warehouse.rules, ["file_path"])
    return scored_df.select(
        "file_path", "block_geoid", "total_bsls", "residential_bsls", *TOTALS
    )


def query_published_layers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a map user's coverage and speed queries on every archived feature, using only the layer files."""
    output = output or new_folder(spark, "reports")
    return query_layers(
        spark, Warehouse(spark, data_dir).restore("layer_files"), output
    )


def geojson_to_geopackage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the archived GeoJSON layers to GeoPackage and return each file's status and output statistics."""
    output = output or new_folder(spark, "converted")
    listing = Warehouse(spark, data_dir).listing("layer_files")
    written_df, malformed_df = convert_layers(listing, output, f"{output}/_reports")
    features_df = as_records(read_geopackage(written_df, ["HOUSING20"]))
    bounds = geometry.wkb_bounds("geometry_wkb", polygons_only=False)
    file_stats_df = (
        features_df.select("file_path", "housing20", "geometry_wkb", bounds)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("features"),
            F.count_if(F.isnull("geometry_wkb")).alias("null_geometries"),
            F.sum("housing20").alias("housing_units"),
            *[
                agg_fn(column).alias(column)
                for agg_fn, column in zip(
                    (F.min, F.min, F.max, F.max), geometry.BOUNDS_COLUMNS
                )
            ],
        )
    )
    converted_df = (
        written_df.select(
            "source_path", F.lit("converted").alias("status"), "file_path"
        )
        .join(file_stats_df, "file_path", "left")
        .fillna(0, ["features", "null_geometries", "housing_units"])
        .select("source_path", "status", *file_stats_df.columns)
        .withColumnRenamed("file_path", "gpkg_path")
        .withColumnRenamed("source_path", "file_path")
    )
    failures_df = malformed_df.select("file_path", F.lit("malformed").alias("status"))
    return converted_df.unionByName(failures_df, allowMissingColumns=True)
