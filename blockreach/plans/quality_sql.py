"""DuckDB reference SQL for the ``quality`` queries."""

from blockreach.plans.shared_sql import WITH_OFFERS

CENSUS_RECONCILIATION = f"""{WITH_OFFERS}
SELECT block_geoid,
       CASE WHEN geoid20 IS NULL THEN 'not_in_census'
            WHEN housing20 IS NULL THEN 'housing_unknown'
            WHEN housing20 > 0 AND locations = 0 THEN 'no_offers'
            WHEN housing20 <= 0 AND locations > 0 THEN 'no_housing'
            WHEN locations > 0 AND locations > housing20 THEN 'locations_exceed_housing' END AS finding,
       locations, housing20
FROM (SELECT coalesce(geoid20, block_geoid) AS block_geoid, geoid20, housing20, coalesce(locations, 0) AS locations
      FROM census_blocks FULL JOIN totals ON geoid20 = totals.block_geoid)
WHERE finding IS NOT NULL
"""

LOCATION_BLOCK_CONFLICTS = f"""{WITH_OFFERS}
SELECT location_id, count(*) AS blocks, string_agg(block_geoid, ',' ORDER BY block_geoid) AS block_geoids,
       first(block_geoid ORDER BY providers DESC, block_geoid) AS likely_block, max(providers) AS likely_providers
FROM (SELECT location_id, block_geoid, count(DISTINCT provider_id) AS providers FROM offers GROUP BY ALL)
GROUP BY ALL HAVING count(*) > 1
"""

AMBIGUOUS_BRANDS = f"""{WITH_OFFERS},
keyed AS (SELECT *, trim(regexp_replace(
                        translate(brand_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                        ' +', ' ', 'g'), ' ') AS brand_key,
                 count(DISTINCT block_geoid) OVER (PARTITION BY brand_name) AS spelled_in
          FROM owned_offers)
SELECT brand_key, count(DISTINCT brand_name) AS spellings, count(DISTINCT provider_id) AS providers,
       count(DISTINCT holding_company) AS holding_companies, count(DISTINCT block_geoid) AS blocks,
       first(brand_name ORDER BY spelled_in DESC, brand_name) AS main_spelling
FROM keyed GROUP BY ALL HAVING spellings > 1 OR providers > 1
"""

SPEED_CLAIM_OUTLIERS = f"""{WITH_OFFERS},
claimed AS (SELECT DISTINCT provider_id, block_geoid, location_id, tech_name, download, upload
            FROM offers WHERE download > 0),
medians AS (SELECT tech_name, list(download ORDER BY download)[(count(*) + 1) // 2] AS median_download
            FROM claimed GROUP BY ALL)
SELECT provider_id, tech_name, download, upload, count(*) AS claims, median_download,
       download / median_download AS times_median
FROM claimed JOIN medians USING (tech_name) WHERE download > 50 * median_download::HUGEINT GROUP BY ALL
"""
