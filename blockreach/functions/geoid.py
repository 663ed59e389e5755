"""SQL expressions for census block GEOIDs and the parent areas identified by their prefixes."""

from collections.abc import Collection

from blockreach.functions.sql import literal, is_in, named_struct

BLOCK_DIGITS = 15

# Length of the block GEOID prefix that identifies each parent area.
AREA_DIGITS = {"block_group": 12, "tract": 11, "county": 5, "state": 2}

NATIONAL_AREA_ID = "ALL"


def pad_block_id(geoid: str) -> str:
    """Left-pad a block GEOID to restore leading zeros dropped by spreadsheets. Longer IDs are not truncated."""
    return f"if(length({geoid}) < {BLOCK_DIGITS}, lpad({geoid}, {BLOCK_DIGITS}, '0'), {geoid})"


def extract_area_id(level: str, geoid: str = "block_geoid") -> str:
    """Extract the block group, tract, county or state ID from a block GEOID."""
    return f"substring({geoid}, 1, {AREA_DIGITS[level]})"


def raw_geoid_in_states(fips_codes: Collection[str]) -> str:
    """Build a state filter on the raw ``block_geoid``, which may be missing its leading zero.

    The exact predicate on the padded ID can't be pushed down to Parquet, so it is combined with a
    looser prefix filter on the raw ID that lets the scan skip other states' row groups.
    """
    prefixes = sorted(
        {prefix for fips in fips_codes for prefix in (fips, fips.lstrip("0"))}
    )
    pushdown_filter = (
        " OR ".join(
            f"startswith(block_geoid, {literal(prefix)})" for prefix in prefixes
        )
        or "false"
    )
    return f"(({pushdown_filter}) AND {is_in(extract_area_id('state', pad_block_id('block_geoid')), fips_codes)})"


def explode_parent_areas(geoid: str, *levels: str) -> str:
    """Explode a GEOID into one (``area_level``, ``area_id``) row per given level, plus a national row."""
    area_ids = {level: extract_area_id(level, geoid) for level in levels} | {
        "nation": literal(NATIONAL_AREA_ID)
    }
    structs = [
        named_struct({"area_level": literal(level), "area_id": area_id})
        for level, area_id in area_ids.items()
    ]
    return f"inline(array({', '.join(structs)}))"


STATE = extract_area_id("state")
COUNTY = extract_area_id("county")
TRACT = extract_area_id("tract")
