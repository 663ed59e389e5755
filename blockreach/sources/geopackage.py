"""Read GeoPackage feature layers into DataFrames, in parallel by row range."""

from collections.abc import Collection, Iterator
from functools import partial

from pyspark.sql import DataFrame

from blockreach.formats.geopackage import (
    blob_to_wkb,
    ensure_mounted,
    open_database,
    quoted,
)
from blockreach.scratch import materialize, mounted_folder
from blockreach.sizing import distribute_work
from blockreach.sources.files import flat_map_rows

_ROWS_PER_BATCH = 2_000


def _plan_ranges(
    staging: str | None, rows_per_task: int, file: dict
) -> Iterator[dict[str, list]]:
    mounted_path = ensure_mounted(file["uri"], staging)
    with open_database(mounted_path) as connection:
        layers = connection.execute(
            "SELECT table_name, column_name, srs_id FROM gpkg_geometry_columns"
        )
        for layer, geometry_column, srs_id in layers.fetchall():
            metadata = {
                "layer": [layer],
                "srs_id": [srs_id],
                "geometry": [geometry_column],
                "mounted": [mounted_path],
            }
            next_fid_query, end = (
                f"SELECT min(rowid) FROM {quoted(layer)} WHERE rowid >= ?",
                float("-inf"),
            )
            while (
                start := connection.execute(next_fid_query, [end]).fetchone()[0]
            ) is not None:
                end = start + rows_per_task
                yield metadata | {"fids": [[start, end]]}


def _read_range(
    wanted: Collection[str] | None, work: dict
) -> Iterator[dict[str, list]]:
    layer = work["layer"]
    geometry_column = work["geometry"]
    with open_database(work["mounted"]) as connection:
        table_info = connection.execute(
            "SELECT name FROM pragma_table_info(?) WHERE NOT pk", [layer]
        )
        names = [
            name
            for (name,) in table_info
            if name != geometry_column and (wanted is None or name in wanted)
        ]
        columns = ", ".join(map(quoted, [geometry_column, *names]))
        query = f"SELECT rowid, {columns} FROM {quoted(layer)} WHERE rowid >= ? AND rowid < ?"
        cursor = connection.execute(query, work["fids"])
        while batch := cursor.fetchmany(_ROWS_PER_BATCH):
            yield {
                "fid": [row[0] for row in batch],
                "geometry_wkb": [blob_to_wkb(row[1]) for row in batch],
                "property_texts": [
                    [
                        (name, str(value))
                        for name, value in zip(names, row[2:])
                        if value is not None
                    ]
                    for row in batch
                ],
            }


def read_geopackage(
    files: DataFrame,
    properties: Collection[str] | None = None,
    rows_per_task: int = 100_000,
) -> DataFrame:
    """Read the GeoPackage at each ``uri`` into one row per feature, keeping the columns of ``files``.

    Each row has its ``layer``, the layer's ``srs_id``, its ``fid``, its ``geometry_wkb`` and a
    ``property_texts`` map of non-null values, limited to ``properties`` if given. A file that is
    not on mounted storage is copied there once and shared by all its row ranges.
    """
    range_schema = (
        "layer string, srs_id int, geometry string, mounted string, fids array<bigint>"
    )
    feature_schema = (
        "fid bigint, geometry_wkb binary, property_texts map<string, string>"
    )
    read_range = partial(_read_range, None if properties is None else set(properties))
    with mounted_folder(files.sparkSession, "geopackages") as staging:
        ranges = flat_map_rows(
            distribute_work(files, "uri"),
            partial(_plan_ranges, staging, rows_per_task),
            range_schema,
        )
        features = flat_map_rows(
            distribute_work(ranges, "uri", "fids"), read_range, feature_schema
        )
        return materialize(features.drop("geometry", "mounted", "fids"), "features")
