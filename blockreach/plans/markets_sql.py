"""DuckDB reference SQL for the ``markets`` queries with exact results."""

from blockreach.plans.shared_sql import WITH_OFFERS

HOLDING_COMPANY_FOOTPRINT = f"""{WITH_OFFERS}
SELECT holding_company, count(DISTINCT provider_id) AS providers, count(DISTINCT brand_name) AS brands,
       count(DISTINCT state_fips) AS states, count(DISTINCT block_geoid) AS blocks,
       count(DISTINCT (block_geoid, location_id)) AS locations,
       count(DISTINCT (block_geoid, location_id)) FILTER (qualifies) AS served_locations,
       count(DISTINCT (block_geoid, location_id)) FILTER (technology = 50) AS fiber_locations
FROM owned_offers GROUP BY ALL
"""

COUNTY_COMPETITION = f"""{WITH_OFFERS},
serving AS (SELECT DISTINCT block_geoid, location_id, holding_company,
                   if(holding_company = 'Unknown', provider_id, '') AS loner
            FROM owned_offers WHERE qualifies),
contested AS (SELECT county_fips, block_geoid, location_id, count(holding_company) AS rivals
              FROM places LEFT JOIN serving USING (block_geoid, location_id) GROUP BY ALL),
shares AS (SELECT county_fips, sum(1 / rivals) / sum(sum(1 / rivals)) OVER (PARTITION BY county_fips) AS share
           FROM serving JOIN contested USING (block_geoid, location_id)
           GROUP BY county_fips, holding_company, loner)
SELECT county_fips, count(*) FILTER (rivals = 0) AS with_none, count(*) FILTER (rivals = 1) AS with_one,
       count(*) FILTER (rivals = 2) AS with_two, count(*) FILTER (rivals > 2) AS with_more,
       (SELECT count(*) FROM shares WHERE county_fips = c.county_fips) AS companies,
       (SELECT sum(share * share) FROM shares WHERE county_fips = c.county_fips) AS concentration
FROM contested c GROUP BY county_fips
"""

PROVIDER_OVERLAP = f"""{WITH_OFFERS},
serving AS (SELECT *, count(*) OVER (PARTITION BY provider_id) AS footprint,
                   count(*) OVER (PARTITION BY block_geoid, location_id) AS rivals
            FROM (SELECT DISTINCT block_geoid, location_id, provider_id FROM offers WHERE qualifies))
SELECT a.provider_id AS provider_a, b.provider_id AS provider_b, count(*) AS shared_locations,
       count(*) FILTER (a.rivals = 2) AS only_these_two,
       count(*) / max(a.footprint) AS share_of_a, count(*) / max(b.footprint) AS share_of_b
FROM serving a JOIN serving b USING (block_geoid, location_id)
WHERE a.provider_id < b.provider_id GROUP BY ALL
"""

PROVIDER_EXIT_IMPACT = f"""{WITH_OFFERS}
SELECT state_fips, provider_id, count(*) AS locations,
       count(*) FILTER (today = 2 AND left_with = 1) AS served_to_underserved,
       count(*) FILTER (today = 2 AND left_with = 0) AS served_to_unserved,
       count(*) FILTER (today = 1 AND left_with = 0) AS underserved_to_unserved
FROM (SELECT *, max(best) OVER here AS today,
             coalesce(max(best) OVER (here ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
                                      EXCLUDE CURRENT ROW), 0) AS left_with
      FROM (SELECT state_fips, block_geoid, location_id, provider_id, max(score) AS best
            FROM offers WHERE eligible GROUP BY ALL)
      WINDOW here AS (PARTITION BY block_geoid, location_id))
GROUP BY ALL
"""

OWNERSHIP_HISTORY = """
WITH dated AS (
    SELECT provider_id, try_strptime(list_suffix, '%d%b%Y')::DATE AS valid_from,
           coalesce(last(holding_company ORDER BY row_id), 'Unknown') AS company
    FROM provider_lists
    WHERE provider_id IS NOT NULL AND regexp_full_match(list_suffix, '[0-9]{2}[a-z]{3}[0-9]{4}')
    GROUP BY ALL HAVING valid_from IS NOT NULL),
starts AS (SELECT *, lag(company) OVER (PARTITION BY provider_id ORDER BY valid_from) AS previous_company
           FROM dated QUALIFY previous_company IS DISTINCT FROM company)
SELECT provider_id, valid_from, lead(valid_from) OVER (PARTITION BY provider_id ORDER BY valid_from) AS valid_to,
       company AS holding_company, previous_company
FROM starts
"""
