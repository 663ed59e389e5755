"""Conversion between typed summary values and the JSON stored in map layers.

A typed *technology value* maps each brand to ``struct<holding_company, R, B, X>``, where a category
is an array of ``struct<download, upload, low_latency, locations>``. A typed *statistics value* is
``struct<total_bsls, residential_bsls, R, B, X>``, where a category is
``struct<served_ids, underserved_ids, unserved_ids, served, underserved>``.
"""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from blockreach.functions.sql import (
    apply_lambda,
    quote_identifier,
    literal,
    sql_literals,
    named_struct,
)
from blockreach.functions.text import join_ids, parse_integer, split_ids
from blockreach.model import CATEGORIES

# Field names of the published JSON, spelled as existing map projects expect them.
HOLDING_COMPANY = "Holding_Company"
DOWNLOAD = "max_Adv_DL_speed"
UPLOAD = "max_Adv_UL_speed"
LOW_LATENCY = "low_latency"
LOCATIONS = "Served_Location"
STATS_TOTALS = {
    "total_bsls": "Total BSLs",
    "residential_bsls": "Total Residential BLSs",
}
STATS_BUCKETS = {"served_ids": "2", "underserved_ids": "1", "unserved_ids": "0"}
STATS_COUNTS = {"served": "Served", "underserved": "Underserved"}

# By default the parser rejects strings over 20 million characters, which a very large block's id list exceeds.
LONG_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

# Column metadata that marks a string as JSON, so JSON writers embed it instead of quoting it.
JSON_TEXT_METADATA = {"format": "json"}

_TIER_FIELDS = (DOWNLOAD, UPLOAD, LOW_LATENCY, LOCATIONS)
_STRICT_JSON_OPTIONS = LONG_STRING_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def _struct_type(fields: dict[str, str]) -> str:
    return (
        "struct<"
        + ", ".join(
            f"{quote_identifier(name)}: {data_type}"
            for name, data_type in fields.items()
        )
        + ">"
    )


def _parse_json_strict(text: str, value_type: str) -> str:
    """Build SQL that parses exactly one JSON value of the given type; null for any other input.

    ``from_json`` alone ignores trailing text and returns partial results on a schema mismatch.
    Wrapping the input in an object exposes the mismatch. Text that may follow an object member
    cannot follow an array element, so also validating it inside an array rules out trailing text.
    """
    wrapped = f"""'{{"value":' || {text} || '}}'"""
    schema = f"value {value_type}, rejected string"
    options = sql_literals(chain(*_STRICT_JSON_OPTIONS.items()))
    is_valid = f"whole.rejected IS NULL AND json_array_length('[' || {text} || ']') = 1"
    parsed = f"from_json({wrapped}, {literal(schema)}, map({options}))"
    return f"transform(array({parsed}), whole -> IF({is_valid}, whole.value, NULL))[0]"


def _technology_type(leaf_type: str) -> str:
    tier = _struct_type(dict.fromkeys(_TIER_FIELDS, leaf_type))
    return f"map<string, {_struct_type({HOLDING_COMPANY: leaf_type} | dict.fromkeys(CATEGORIES, f'array<{tier}>'))}>"


def _has_invalid_field(brands: str, serializer: str) -> str:
    """Build a predicate for a null brand or tier, or a scalar field whose serialized form starts with [ or {."""
    is_nested = f"ascii({serializer}({{}})) IN ({ord('[')}, {ord('{')})".format
    bad_tier = " OR ".join(is_nested(f"tier.{name}") for name in _TIER_FIELDS)
    tiers = " || ".join(f"nvl(brand.{name}, array())" for name in CATEGORIES)
    bad_brand = f"{is_nested(f'brand.{HOLDING_COMPANY}')} OR exists({tiers}, tier -> tier IS NULL OR {bad_tier})"
    return (
        f"(exists(map_values({brands}), brand -> brand IS NULL OR {bad_brand}) IS TRUE)"
    )


def parse_technology(text: Column | str) -> Column:
    """Parse a JSON string into a typed technology value; null if the input is null or malformed.

    Valid input is a single object of brands, each an object whose categories are arrays of objects,
    with no array or object in a scalar field. Fields may be missing, and unknown ones are ignored.
    Nothing is merged or reordered. A missing or non-integer speed defaults to 0, and ``low_latency``
    is null unless its value is ``"1"`` or ``"0"``.
    """
    tier = named_struct(
        {
            "download": f"coalesce({parse_integer(f'tier.{DOWNLOAD}')}, 0)",
            "upload": f"coalesce({parse_integer(f'tier.{UPLOAD}')}, 0)",
            "low_latency": f"CASE tier.{LOW_LATENCY} WHEN '1' THEN true WHEN '0' THEN false END",
            "locations": split_ids(f"tier.{LOCATIONS}"),
        }
    )
    categories = {
        name: f"transform(coalesce(brand.{name}, array()), tier -> {tier})"
        for name in CATEGORIES
    }
    brand = named_struct({"holding_company": f"brand.{HOLDING_COMPANY}"} | categories)
    # With a string schema, an array looks like a string starting with a bracket. Reparse as variant only in that case.
    variant = f"try_cast(try_parse_json(text) AS {_technology_type('variant')})"
    variant_invalid = f"exists(array({variant}), exact -> exact IS NULL OR {_has_invalid_field('exact', 'to_json')})"
    is_malformed = f"{_has_invalid_field('brands', 'string')} AND {variant_invalid}"
    to_typed = f"brands -> IF({is_malformed}, NULL, transform_values(brands, (name, brand) -> {brand}))"
    return apply_lambda(
        f"text -> transform(array({_parse_json_strict('text', _technology_type('string'))}), {to_typed})[0]",
        text,
    )


def to_published_technology(value: Column | str) -> Column:
    """Convert a typed technology value to the published schema, ready for ``to_compact_json``."""
    tier = named_struct(
        {
            DOWNLOAD: "string(tier.download)",
            UPLOAD: "string(tier.upload)",
            LOW_LATENCY: "if(tier.low_latency, '1', '0')",
            LOCATIONS: join_ids("tier.locations"),
        }
    )
    categories = {
        name: f"transform(brand.{name}, tier -> {tier})" for name in CATEGORIES
    }
    brand = named_struct({HOLDING_COMPANY: "brand.holding_company"} | categories)
    return apply_lambda(
        f"brands -> transform_values(brands, (name, brand) -> {brand})", value
    )


def to_published_stats(stats: Column | str, joined_ids: bool = False) -> Column:
    """Convert a typed statistics value to the published schema, ready for ``to_compact_json``.

    Location ids are output as arrays, or as comma-separated strings if ``joined_ids`` is set.
    """

    def format_category(struct: str) -> str:
        id_fields = {label: f"{struct}.{name}" for name, label in STATS_BUCKETS.items()}
        buckets = {
            label: join_ids(ids) if joined_ids else ids
            for label, ids in id_fields.items()
        }
        return named_struct(
            buckets
            | {label: f"{struct}.{name}" for name, label in STATS_COUNTS.items()}
        )

    totals = {label: f"typed.{name}" for name, label in STATS_TOTALS.items()}
    published = named_struct(
        totals | {name: format_category(f"typed.{name}") for name in CATEGORIES}
    )
    return apply_lambda(f"typed -> {published}", stats)


def parse_stats(text: Column | str) -> Column:
    """Parse JSON into a typed statistics value; null if malformed. Ids may be arrays or comma-separated."""

    def field_refs(struct: str, labels: dict[str, str]) -> dict[str, str]:
        return {
            name: f"{struct}.{quote_identifier(label)}"
            for name, label in labels.items()
        }

    def parse_category(struct: str) -> str:
        buckets = {
            name: f"if(startswith({ids}, '['), from_json({ids}, 'array<string>'), {split_ids(ids)})"
            for name, ids in field_refs(struct, STATS_BUCKETS).items()
        }
        return named_struct(buckets | field_refs(struct, STATS_COUNTS))

    category_type = _struct_type(
        dict.fromkeys(STATS_BUCKETS.values(), "string")
        | dict.fromkeys(STATS_COUNTS.values(), "bigint")
    )
    stats_type = _struct_type(
        dict.fromkeys(STATS_TOTALS.values(), "bigint")
        | dict.fromkeys(CATEGORIES, category_type)
    )
    typed = named_struct(
        field_refs("raw", STATS_TOTALS)
        | {name: parse_category(f"raw.{name}") for name in CATEGORIES}
    )
    raw = apply_lambda(f"text -> {_parse_json_strict('text', stats_type)}", text)
    return apply_lambda(f"raw -> CASE WHEN raw IS NOT NULL THEN {typed} END", raw)


def to_compact_json(value: Column | str) -> Column:
    """Serialize a value to compact JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def technology_json(value: Column | str) -> Column:
    """Serialize a typed technology value to the published JSON format."""
    return to_compact_json(to_published_technology(value))
