"""DuckDB SQL equivalents of the ``summaries`` queries."""

from blockreach.plans.shared_sql import (
    BEST_OFFER_ORDER,
    JSON_BY_TECHNOLOGY,
    SCORE,
    TECHNOLOGY_COLUMNS,
    WITH_SUMMARIES,
    build_summary_json_sql,
)

_IS_SLOW = "(download < 400 OR upload < 100 OR latency = '0')"
_IS_FAST_WIRED = (
    "tech_name IN ('Cable', 'Copper', 'Fiber') AND download >= 400 AND upload >= 100"
)


def _aggregate_per_chunk_sql(**aggregations: str) -> str:
    return f"""{WITH_SUMMARIES}
    SELECT summary_id, block_geoid, {", ".join(f"{expr} AS {name}" for name, expr in aggregations.items())}
    FROM stored_summaries LEFT JOIN listed USING (summary_id, block_geoid) GROUP BY summary_id, block_geoid"""


def _count_distinct_locations_sql(condition: str) -> str:
    return f"count(DISTINCT location_id) FILTER ({condition})"


MERGE_SUMMARIES = f"""{WITH_SUMMARIES},
brands AS (SELECT block_geoid, tech_name, brand_name, first(holding_company ORDER BY summary_id) AS holding_company
           FROM entries GROUP BY ALL),
sources AS (SELECT block_geoid, last(source_file ORDER BY summary_id) AS source_file
            FROM stored_summaries GROUP BY ALL)
SELECT block_geoid, source_file, {JSON_BY_TECHNOLOGY}
FROM sources LEFT JOIN ({build_summary_json_sql("block_geoid", "listed", "brands")}) USING (block_geoid) GROUP BY ALL
"""

FLATTEN_SUMMARIES = f"""{WITH_SUMMARIES}
SELECT DISTINCT summary_id, tech_name, brand_name, category, download, upload, low_latency, location_id,
       block_geoid, holding_company
FROM listed
"""

SCORE_STORED_SUMMARIES = f"""{WITH_SUMMARIES},
winners AS (SELECT * FROM (SELECT *, {SCORE} AS score FROM listed WHERE eligible)
            QUALIFY row_number() OVER (PARTITION BY block_geoid, location_id ORDER BY {BEST_OFFER_ORDER}) = 1)
SELECT block_geoid, count(location_id) AS total_bsls, count(*) FILTER (category <> 'B') AS residential_bsls,
       count(*) FILTER (score = 2) AS total_served, count(*) FILTER (score = 1) AS total_underserved,
       count(*) FILTER (score = 0) AS total_unserved
FROM (SELECT DISTINCT block_geoid FROM stored_summaries) LEFT JOIN winners USING (block_geoid) GROUP BY ALL
"""

NORMALIZE_SUMMARY_JSON = f"""{WITH_SUMMARIES}
SELECT summary_id, tech_name,
       CASE WHEN value IS NULL THEN 'malformed' WHEN summary_json IS NULL THEN 'empty' ELSE 'ok' END AS status,
       coalesce(brands, 0) AS brands, coalesce(tiers, 0) AS tiers, summary_json
FROM texts LEFT JOIN ({build_summary_json_sql("summary_id", "listed", "entries")}) USING (summary_id, tech_name)
"""

TECHNOLOGY_LOCATION_COUNTS = _aggregate_per_chunk_sql(
    **{
        column: _count_distinct_locations_sql(f"lower(tech_name) = '{column}'")
        for column in TECHNOLOGY_COLUMNS
    }
)

LOCATIONS_MEETING_THRESHOLD = _aggregate_per_chunk_sql(
    locations=_count_distinct_locations_sql(
        "tech_name = 'LicFWA' AND download >= 100 AND upload >= 20 AND latency = '1'"
    )
)

LOCATIONS_BELOW_THRESHOLD = _aggregate_per_chunk_sql(
    locations=_count_distinct_locations_sql(f"tech_name = 'Cable' AND {_IS_SLOW}")
)

BELOW_THRESHOLD_LOCATION_LIST = _aggregate_per_chunk_sql(
    location_ids=f"""coalesce(string_agg(location_id, ',' ORDER BY location_id)
                              FILTER (tech_name IN ('Cable', 'Copper') AND {_IS_SLOW}), '')""",
    entries=f"count(*) FILTER (tech_name IN ('Cable', 'Copper') AND {_IS_SLOW})",
)

MULTI_TECHNOLOGY_LOCATION_COUNT = _aggregate_per_chunk_sql(
    mixed_latency_locations=_count_distinct_locations_sql(
        f"{_IS_FAST_WIRED} AND latency = if(tech_name = 'Cable', '1', '0')"
    ),
    low_latency_locations=_count_distinct_locations_sql(
        f"{_IS_FAST_WIRED} AND latency = '1'"
    ),
)
