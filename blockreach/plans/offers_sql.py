"""DuckDB reference SQL for the ``offers`` queries."""

from blockreach.plans.shared_sql import IS_VALID, WITH_OFFERS, build_summary_json_sql

QUARANTINE_OFFERS = f"""
SELECT *, concat_ws(',',
    CASE WHEN provider_id IS NULL THEN 'provider' END,
    CASE WHEN brand_name IS NULL THEN 'brand' END,
    CASE WHEN location_id IS NULL THEN 'location' END,
    CASE WHEN (technology IN (SELECT technology FROM technology_codes)) IS NOT TRUE THEN 'technology' END,
    CASE WHEN max_advertised_download_speed IS NULL THEN 'download' END,
    CASE WHEN max_advertised_upload_speed IS NULL THEN 'upload' END,
    CASE WHEN low_latency IS NULL THEN 'latency' END,
    CASE WHEN (business_residential_code IN ('R', 'B', 'X')) IS NOT TRUE THEN 'category' END,
    CASE WHEN block_geoid IS NULL THEN 'block' END) AS reasons
FROM availability WHERE {IS_VALID} IS NOT TRUE
"""

ENRICH_OFFERS = f"""{WITH_OFFERS}
SELECT block_geoid, location_id, provider_id, brand_name, holding_company, tech_name, eligible, category,
       download, upload, low_latency, score
FROM owned_offers
"""

SELECT_STATE_OFFERS = f"""{WITH_OFFERS}
SELECT state_fips, state_abbr, concat_ws('_', state_fips, state_abbr, state_name) AS state_folder,
       count(block_geoid) AS offers, count(DISTINCT block_geoid) AS blocks,
       count(DISTINCT provider_id) AS providers
FROM state_codes LEFT JOIN offers USING (state_fips)
WHERE state_abbr IN ('TH', 'AY', 'OI', 'XX')
   OR state_fips BETWEEN (SELECT state_fips FROM state_codes WHERE state_abbr = 'AB')
                     AND (SELECT state_fips FROM state_codes WHERE state_abbr = 'AD')
GROUP BY ALL
"""

TIER_LOCATIONS = f"""{WITH_OFFERS}
SELECT block_geoid, tech_name, brand_name, category, download, upload, low_latency,
       string_agg(DISTINCT location_id, ',' ORDER BY location_id) AS location_ids,
       count(DISTINCT location_id) AS locations
FROM offers GROUP BY ALL
"""

BRAND_OFFERINGS = f"""{WITH_OFFERS},
branded AS (SELECT *, brand_name AS brand FROM offers),
brands AS (SELECT block_geoid, tech_name, brand_name, brand_name AS brand,
                  arg_min(holding_company, provider_id) AS holding_company
           FROM owned_offers GROUP BY ALL)
SELECT block_geoid, tech_name, brand_name, holding_company, summary_json
FROM brands JOIN ({build_summary_json_sql("block_geoid, brand", "branded", "brands")}) USING (block_geoid, tech_name, brand)
"""

BEST_OFFER = f"""{WITH_OFFERS}
SELECT block_geoid, location_id, score, tech_name, brand_name, category, download, upload, low_latency
FROM winners
"""

BEST_OFFER_PER_CATEGORY = f"""{WITH_OFFERS}
SELECT block_geoid, location_id, category, score, tech_name, brand_name, download, upload, low_latency
FROM category_winners
"""
