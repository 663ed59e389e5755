"""Conversions between coverage records and map layer features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from blockreach.functions import summary_json
from blockreach.functions.sql import (
    apply_lambda,
    exprs_to_columns,
    quote_identifier,
    literal,
    named,
)
from blockreach.functions.text import parse_count
from blockreach.model import DEFAULT_RULES, ServiceRules
from blockreach.operators.columns import convert_columns

# Property names of the three totals in published layers.
PUBLISHED_TOTALS = {
    "total_served": "TotalServed",
    "total_underserved": "TotalUnderserved",
    "total_unserved": "TotalUnserved",
}


def published_names(rules: ServiceRules) -> dict[str, str]:
    """Map the library's own columns to their published property names, in output order."""
    technologies = {
        technology.column: technology.name for technology in rules.technologies
    }
    return (
        {"block_geoid": "block_geoid"}
        | technologies
        | PUBLISHED_TOTALS
        | {"stats": "stats"}
    )


def as_features(
    coverage: DataFrame,
    scope: Sequence[str],
    rules: ServiceRules = DEFAULT_RULES,
    joined_ids: bool = False,
) -> DataFrame:
    """Convert coverage records to features for the layer writers, retaining the ``scope`` columns.

    Any other column not added by the library is treated as a census attribute and becomes a property
    with an uppercase name. ``properties`` is a struct whose nested values are serialized as JSON and
    tagged with ``JSON_TEXT_METADATA``. Missing technologies are null.
    """
    property_names = published_names(rules)
    reserved_cols = {"geometry_wkb", *property_names, *scope}
    attributes = [field for field in coverage.schema if field.name not in reserved_cols]
    property_names |= {field.name: field.name.upper() for field in attributes}
    nested_cols = [
        field.name for field in attributes if not isinstance(field.dataType, AtomicType)
    ]
    json_cols = {
        name: summary_json.to_compact_json(quote_identifier(name))
        for name in nested_cols
    }
    json_cols["stats"] = summary_json.to_compact_json(
        summary_json.to_published_stats("stats", joined_ids)
    )
    properties = [
        (
            F.col(quote_identifier(name)).alias(
                property_name, metadata=summary_json.JSON_TEXT_METADATA
            )
            if name in (*rules.columns, *json_cols)
            else F.expr(
                f"{quote_identifier(name)} AS {quote_identifier(property_name)}"
            )
        )
        for name, property_name in property_names.items()
    ]
    feature_cols = *named(position="block_geoid", feature_id="block_geoid"), F.struct(
        *properties
    ).alias("properties")
    serialized = convert_columns(
        coverage, rules.columns, summary_json.technology_json
    ).withColumns(json_cols)
    return serialized.select(*scope, *feature_cols, "geometry_wkb")


def as_records(features: DataFrame, rules: ServiceRules = DEFAULT_RULES) -> DataFrame:
    """Add coverage record columns extracted from each feature's ``property_texts`` map.

    Technology values and ``stats`` remain JSON strings, and missing properties are null.
    """
    property_names = published_names(rules) | {"housing20": "HOUSING20"}
    value_exprs = {
        name: f"try_element_at(property_texts, {literal(key)})"
        for name, key in property_names.items()
    }
    count_exprs = {
        name: parse_count(value_exprs[name])
        for name in ("housing20", *PUBLISHED_TOTALS)
    }
    return features.withColumns(exprs_to_columns(**value_exprs | count_exprs))


def as_typed_records(
    features: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Apply ``as_records`` and parse technology values and ``stats``; a technology value of ``{}`` becomes null."""

    def parse_or_null(json_col: Column) -> Column:
        return apply_lambda(
            "value -> IF(size(value) > 0, value, NULL)",
            summary_json.parse_technology(json_col),
        )

    records = as_records(features, rules).withColumn(
        "stats", summary_json.parse_stats("stats")
    )
    return convert_columns(records, rules.columns, parse_or_null)


def brand_count(technology_text: Column | str) -> Column:
    """Count the distinct brands in a technology's JSON string, returning 0 if it is not a JSON object."""
    count_lambda = "text -> bigint(size(array_distinct(coalesce(json_object_keys(text), array()))))"
    return apply_lambda(count_lambda, technology_text)


def with_brand_counts(
    records: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Add the count of ``technologies`` with a brand and the total ``brand_entries`` to ``as_records`` output."""
    records_with_counts = records.withColumn(
        "counts", F.transform(F.array(*rules.columns), brand_count)
    )
    metrics = exprs_to_columns(
        technologies="size(array_remove(counts, 0))",
        brand_entries="aggregate(counts, 0L, (total, count) -> total + count)",
    )
    return records_with_counts.withColumns(metrics).drop("counts")
