"""Write GeoJSON FeatureCollections in EPSG:4269, with one feature per line."""

import json
import shutil
from collections.abc import Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from blockreach.filesystem import open_input, open_output
from blockreach.functions.geometry import wkb_batch_to_geojson
from blockreach.functions.sql import quote_identifier, literal, named_struct
from blockreach.functions.summary_json import JSON_TEXT_METADATA
from blockreach.sinks.files import assemble_files

CRS = {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::4269"}}
FEATURE_START = '{"type":"Feature",'

_COLLECTION_HEADER = (
    f'{{"type":"FeatureCollection","crs":{json.dumps(CRS)},"features":['.encode()
)
_COLLECTION_FOOTER = b"\n]}\n"


def _encode_part(rows: pa.RecordBatch) -> tuple[bytes, None]:
    features = pc.binary_join_element_wise(
        rows["head"], wkb_batch_to_geojson(rows["geometry_wkb"]), "}", ""
    )
    return b",\n".join(features.cast("binary").to_pylist()), None


def _merge_parts(_file_path: str, uri: str, parts: Sequence[dict]) -> None:
    with open_output(uri) as output_file:
        output_file.write(_COLLECTION_HEADER)
        for index, part in enumerate(parts):
            output_file.write(b",\n" if index else b"\n")
            with open_input(part["uri"]) as part_file:
                shutil.copyfileobj(part_file, output_file)
        output_file.write(_COLLECTION_FOOTER)


def _properties_json_sql(features: DataFrame) -> str:
    """Build the SQL expression that serializes ``properties``, a JSON string or a struct, as a JSON object."""
    properties_type = features.schema["properties"].dataType
    if not isinstance(properties_type, StructType):
        # Raw line breaks only occur between JSON tokens, so they are safe to strip.
        return r"coalesce(replace(replace(properties, '\r'), '\n'), 'null')"
    member_exprs = []
    for is_json, fields in groupby(
        properties_type, lambda field: field.metadata == JSON_TEXT_METADATA
    ):
        exprs = {
            field.name: f"properties.{quote_identifier(field.name)}" for field in fields
        }
        if is_json:
            member_exprs += [
                f"{literal(json.dumps(name))} || ':' || nvl({expr}, 'null')"
                for name, expr in exprs.items()
            ]
        else:
            member_exprs.append(
                f"btrim(to_json({named_struct(exprs)}, map('ignoreNullFields', 'false')), '{{}}')"
            )
    return f"'{{' || concat_ws(',', {', '.join(member_exprs)}) || '}}'"


def write_geojson(
    features: DataFrame, files: DataFrame, skip_empty: bool = False
) -> DataFrame:
    """Write one FeatureCollection per ``file_path`` and ``uri`` in ``files`` and return the feature counts.

    ``features`` must have ``file_path``, ``position`` (order within the file), ``feature_id``,
    ``geometry_wkb`` and ``properties`` columns. ``properties`` is either a JSON string or a struct of
    scalar fields and JSON string fields tagged with ``JSON_TEXT_METADATA``. Geometry that cannot be
    parsed as a polygon or multipolygon is written as null.
    """
    feature_id_sql = "coalesce(to_json(CAST(feature_id AS variant)), 'null')"
    members_sql = f"""'"id":', {feature_id_sql}, ',"properties":', {_properties_json_sql(features)}, ',"geometry":'"""
    rows = features.selectExpr(
        "file_path",
        "position",
        "geometry_wkb",
        f"concat('{FEATURE_START}', {members_sql}) head",
    )
    return assemble_files(rows, files, _encode_part, _merge_parts, skip_empty)
