"""DuckDB reference SQL for the ``reports`` queries with exact results."""

from blockreach.plans.shared_sql import WITH_OFFERS

COVERAGE_ROLLUP = f"""{WITH_OFFERS}
SELECT *, total_served / nullif(total_served + total_underserved + total_unserved, 0) AS served_share
FROM (SELECT area_level, if(digits = 0, 'ALL', left(block_geoid, digits)) AS area_id, count(*) AS blocks,
             sum(coalesce(housing20, 0))::BIGINT AS housing_units, sum(total_served)::BIGINT AS total_served,
             sum(total_underserved)::BIGINT AS total_underserved,
             sum(coalesce(total_unserved, 0))::BIGINT AS total_unserved
      FROM (SELECT *, unnest(['block_group', 'tract', 'county', 'state', 'nation']) AS area_level,
                   unnest([12, 11, 5, 2, 0]) AS digits FROM coverage)
      GROUP BY ALL)
"""

TOP_UNSERVED_BLOCKS = f"""{WITH_OFFERS}
SELECT state_fips,
       (row_number() OVER (PARTITION BY state_fips ORDER BY total_unserved DESC, block_geoid))::INT AS state_rank,
       block_geoid, housing20, total_served, total_underserved, total_unserved
FROM coverage WHERE total_unserved > 0 QUALIFY state_rank <= 25
"""

SERVICE_RULE_SCENARIOS = f"""{WITH_OFFERS}
SELECT state_fips, tech_scope, min_download, min_upload, count(DISTINCT (block_geoid, location_id)) AS locations,
       count(DISTINCT (block_geoid, location_id))
           FILTER (in_scope AND low_latency AND download >= min_download AND upload >= min_upload) AS covered,
       covered / locations AS covered_share
FROM (SELECT *, unnest([25, 100, 400, 1000]) AS min_download, unnest([3, 20, 100, 1000]) AS min_upload
      FROM (SELECT *, unnest(['wired', 'eligible', 'all']) AS tech_scope,
                   unnest([technology IN (10, 40, 50), eligible, true]) AS in_scope FROM offers))
GROUP BY state_fips, tech_scope, min_download, min_upload
"""

URBAN_RURAL_GAP = f"""{WITH_OFFERS}
SELECT state_fips, CASE ur20 WHEN 'U' THEN 'urban' WHEN 'R' THEN 'rural' ELSE 'unknown' END AS area_type,
       count(*) AS blocks, sum(coalesce(pop20, 0))::BIGINT AS population, sum(locations)::BIGINT AS locations,
       sum(total_served)::BIGINT AS served, sum(total_served) / nullif(sum(locations), 0) AS served_share,
       sum(coalesce(pop20, 0) * if(locations = 0, 1, 1 - total_served / locations)) AS people_not_served
FROM coverage GROUP BY ALL
"""

HEX_COVERAGE = f"""{WITH_OFFERS}
SELECT h3_res8_id, count(DISTINCT block_geoid) AS blocks, count(*) AS locations,
       count(*) FILTER (level = 2) AS served, count(*) FILTER (level = 1) AS underserved,
       count(*) FILTER (level = 0) AS unserved
FROM places
JOIN (SELECT block_geoid, location_id, coalesce(min(h3_res8_id), 'unknown') AS h3_res8_id FROM offers GROUP BY ALL)
USING (block_geoid, location_id) GROUP BY ALL
"""

RESIDENTIAL_SERVICE_GAP = f"""{WITH_OFFERS}
SELECT county_fips, count(*) FILTER (any_served) AS served, count(*) FILTER (homes) AS residential,
       count(*) FILTER (homes_served) AS residential_served,
       count(*) FILTER (any_served AND NOT homes_served) AS business_only_served,
       count(*) FILTER (any_served AND NOT homes_served AND homes) AS overstated
FROM (SELECT county_fips, block_geoid, location_id, bool_or(qualifies) AS any_served,
             bool_or(category <> 'B') AS homes, bool_or(qualifies AND category <> 'B') AS homes_served
      FROM offers GROUP BY ALL)
GROUP BY ALL
"""

LOCATIONS_LACKING_SERVICE = f"""{WITH_OFFERS}
SELECT block_geoid, location_id, status, count(DISTINCT provider_id) FILTER (eligible) AS eligible_providers,
       max(download) FILTER (eligible) AS max_download, max(upload) FILTER (eligible) AS max_upload,
       bool_or(category <> 'B') AS residential, bool_or(NOT eligible AND score = 2) AS has_alternative
FROM offers JOIN places USING (block_geoid, location_id) WHERE level < 2 GROUP BY ALL
"""

AUDIT_SAMPLE = f"""{WITH_OFFERS}
SELECT block_geoid, location_id, state_fips, status,
       (row_number() OVER (stratum ORDER BY sha256(block_geoid || ':' || location_id), block_geoid,
                                            location_id))::INT AS draw_no,
       count(*) OVER stratum AS stratum_locations, greatest(stratum_locations / 50, 1) AS weight
FROM places WINDOW stratum AS (PARTITION BY state_fips, status) QUALIFY draw_no <= 50
"""

TECHNOLOGY_REACH = f"""{WITH_OFFERS},
medians AS (SELECT state_fips, tech_name, list(best ORDER BY best)[(count(*) + 1) // 2] AS median_download
            FROM (SELECT state_fips, tech_name, block_geoid, location_id, max(download) AS best
                  FROM offers GROUP BY ALL)
            GROUP BY ALL),
states AS (SELECT state_fips, count(*) AS in_state FROM places GROUP BY ALL)
SELECT state_fips, tech_name, count(DISTINCT provider_id) AS providers, count(DISTINCT block_geoid) AS blocks,
       count(DISTINCT (block_geoid, location_id)) AS locations,
       count(DISTINCT (block_geoid, location_id)) FILTER (score = 2) AS fast_locations,
       locations / in_state AS location_share, median_download
FROM offers JOIN medians USING (state_fips, tech_name) JOIN states USING (state_fips)
GROUP BY state_fips, tech_name, in_state, median_download
"""

TECHNOLOGY_COMBINATIONS = f"""{WITH_OFFERS},
mixes AS (SELECT block_geoid, location_id, string_agg(tech_name, '+' ORDER BY tech_order) AS mix
          FROM (SELECT DISTINCT block_geoid, location_id, tech_name, tech_order FROM offers WHERE eligible)
          GROUP BY ALL)
SELECT state_fips, coalesce(mix, 'none') AS tech_mix, count(*) AS locations, count(*) FILTER (level = 2) AS served
FROM places LEFT JOIN mixes USING (block_geoid, location_id) GROUP BY ALL
"""
