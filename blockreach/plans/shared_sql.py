"""DuckDB common table expressions (CTEs) and SQL fragments shared by the ``*_sql`` modules."""

IS_VALID = """(
    technology IN (SELECT technology FROM technology_codes)
    AND business_residential_code IN ('R', 'B', 'X')
    AND provider_id IS NOT NULL AND brand_name IS NOT NULL AND location_id IS NOT NULL
    AND max_advertised_download_speed IS NOT NULL AND max_advertised_upload_speed IS NOT NULL
    AND low_latency IS NOT NULL AND block_geoid IS NOT NULL)"""

SCORE = """CASE WHEN low_latency AND download >= 100 AND upload >= 20 THEN 2
                WHEN low_latency AND download >= 25 AND upload >= 3 THEN 1 ELSE 0 END"""

BEST_OFFER_ORDER = """score DESC, download::HUGEINT + upload DESC, tech_order, brand_name,
    CASE category WHEN 'R' THEN 1 WHEN 'B' THEN 2 ELSE 3 END, download DESC, low_latency DESC"""


def _build_offers_sql(table: str) -> str:
    return f"""
    SELECT *, {SCORE} AS score, eligible AND score = 2 AS qualifies, left(block_geoid, 2) AS state_fips,
           left(block_geoid, 5) AS county_fips
    FROM (SELECT * REPLACE (lpad(block_geoid, greatest(15, length(block_geoid))::INT, '0') AS block_geoid,
                            low_latency <> 0 AS low_latency),
                 max_advertised_download_speed AS download, max_advertised_upload_speed AS upload,
                 business_residential_code AS category
          FROM (SELECT * FROM {table} WHERE {IS_VALID}))
    JOIN technology_codes USING (technology)"""


def build_location_status_sql(offers_table: str) -> str:
    """Build SQL that aggregates offers to one row per location with its service level and status."""
    return f"""
    SELECT block_geoid, location_id, state_fips, county_fips,
           coalesce(max(score) FILTER (eligible), 0) AS level,
           ['unserved', 'underserved', 'served'][level + 1] AS status
    FROM {offers_table} GROUP BY block_geoid, location_id, state_fips, county_fips"""


def build_block_totals_sql(locations_table: str) -> str:
    """Build SQL that counts total, served and underserved locations per block."""
    return f"""
    SELECT block_geoid, count(*) AS locations, count(*) FILTER (level = 2) AS served,
           count(*) FILTER (level = 1) AS underserved
    FROM {locations_table} GROUP BY block_geoid"""


def _build_coverage_sql(totals_table: str) -> str:
    return f"""
    SELECT geoid20 AS block_geoid, statefp20 AS state_fips, housing20, pop20, ur20,
           coalesce(t.locations, 0) AS locations, coalesce(served, 0) AS total_served,
           coalesce(underserved, 0) AS total_underserved,
           CASE WHEN housing20 IS NOT NULL
                THEN greatest(housing20 - total_served - total_underserved, 0) END AS total_unserved
    FROM census_blocks LEFT JOIN {totals_table} t ON t.block_geoid = geoid20"""


WITH_OFFERS = f"""
WITH offers AS ({_build_offers_sql("availability")}),
prior_offers AS ({_build_offers_sql("availability_prior")}),
changes AS (SELECT DISTINCT * FROM ({_build_offers_sql("availability_changes")})
            WHERE change_type IN ('upsert', 'withdraw')),
decisions AS (SELECT * FROM changes QUALIFY row_number() OVER (
    PARTITION BY provider_id, location_id, technology, category ORDER BY filed_at DESC, change_id DESC) = 1),
owners AS (SELECT provider_id, holding_company AS owner FROM provider_lists
           WHERE list_suffix = (SELECT max(list_suffix) FROM provider_lists)
           QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY row_id DESC) = 1),
owned_offers AS (SELECT offers.*, coalesce(owner, 'Unknown') AS holding_company
                 FROM offers LEFT JOIN owners USING (provider_id)),
winners AS (SELECT * FROM offers WHERE eligible
            QUALIFY row_number() OVER (PARTITION BY block_geoid, location_id ORDER BY {BEST_OFFER_ORDER}) = 1),
category_winners AS (SELECT * FROM offers WHERE eligible QUALIFY row_number() OVER (
    PARTITION BY block_geoid, location_id, category ORDER BY {BEST_OFFER_ORDER}) = 1),
places AS ({build_location_status_sql("offers")}),
prior_places AS ({build_location_status_sql("prior_offers")}),
totals AS ({build_block_totals_sql("places")}),
prior_totals AS ({build_block_totals_sql("prior_places")}),
coverage AS ({_build_coverage_sql("totals")}),
prior_coverage AS ({_build_coverage_sql("prior_totals")})
"""

TECHNOLOGY_COLUMNS = (
    "copper",
    "cable",
    "fiber",
    "geosat",
    "ngeost",
    "unlfwa",
    "licfwa",
    "lbrfwa",
    "other",
)

JSON_BY_TECHNOLOGY = ", ".join(
    f"max(summary_json) FILTER (lower(tech_name) = '{column}') AS {column}"
    for column in TECHNOLOGY_COLUMNS
)


def build_summary_json_sql(group_key: str, offers_table: str, brands_table: str) -> str:
    """Build SQL for the canonical summary JSON per grouping key and technology.

    ``offers_table`` holds location-level offers and ``brands_table`` maps each brand to its holding company.
    """
    tier_lists_sql = ", ".join(
        f"""'{category}', coalesce(list(tier ORDER BY download, upload, low_latency)
                                   FILTER (category = '{category}'), [])"""
        for category in "RBX"
    )
    return f"""
    SELECT {group_key}, tech_name, count(*) AS brands, sum(tiers)::BIGINT AS tiers,
           '{{' || string_agg(to_json(brand_name) || ':' || entry, ',' ORDER BY brand_name) || '}}' AS summary_json
    FROM (SELECT {group_key}, tech_name, brand_name, count(*) AS tiers,
                 json_object('Holding_Company', holding_company, {tier_lists_sql}) AS entry
          FROM (SELECT {group_key}, tech_name, brand_name, category, download, upload, low_latency,
                       {{'max_Adv_DL_speed': download::VARCHAR, 'max_Adv_UL_speed': upload::VARCHAR,
                        'low_latency': low_latency::INT::VARCHAR,
                        'Served_Location': string_agg(DISTINCT location_id, ',' ORDER BY location_id)}} AS tier
                FROM {offers_table} GROUP BY {group_key}, tech_name, brand_name, category, download, upload, low_latency)
          JOIN {brands_table} USING ({group_key}, tech_name, brand_name)
          GROUP BY {group_key}, tech_name, brand_name, holding_company)
    GROUP BY {group_key}, tech_name"""


def _parse_speed_sql(field: str) -> str:
    field_expr = f"(tier ->> '{field}')"
    return f"coalesce(CASE WHEN regexp_full_match({field_expr}, '-?[0-9]+') THEN try_cast({field_expr} AS BIGINT) END, 0)"


WITH_SUMMARIES = f"""
WITH texts AS (
    SELECT summary_id, block_geoid, tech_name, tech_order, eligible,
           CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS value
    FROM (UNPIVOT stored_summaries ON {", ".join(TECHNOLOGY_COLUMNS)} INTO NAME tech_column VALUE text)
    JOIN technology_codes ON lower(tech_name) = tech_column),
entries AS (
    SELECT * EXCLUDE (value, member), member.key AS brand_name, member.value AS entry,
           member.value ->> 'Holding_Company' AS holding_company
    FROM (SELECT *, unnest(map_entries(value::JSON::MAP(VARCHAR, JSON))) AS member FROM texts)),
stored_tiers AS (
    SELECT * EXCLUDE (entry), unnest((entry -> category)::JSON[]) AS tier
    FROM (SELECT *, unnest(['R', 'B', 'X']) AS category FROM entries)),
listed AS (
    SELECT * FROM (
        SELECT * EXCLUDE (tier), {_parse_speed_sql("max_Adv_DL_speed")} AS download, {_parse_speed_sql("max_Adv_UL_speed")} AS upload,
               tier ->> 'low_latency' AS latency, coalesce(latency = '1', false) AS low_latency,
               unnest(string_split(tier ->> 'Served_Location', ',')) AS location_id
        FROM stored_tiers)
    WHERE location_id <> '')
"""
