"""DuckDB reference queries for ``blocks``."""

from blockreach.plans.shared_sql import (
    JSON_BY_TECHNOLOGY,
    WITH_OFFERS,
    build_summary_json_sql,
)

BLOCK_COVERAGE = f"""{WITH_OFFERS}
SELECT block_geoid, housing20, total_served, total_underserved, total_unserved FROM coverage
"""

BLOCK_SUMMARY = f"""{WITH_OFFERS},
brands AS (SELECT block_geoid, tech_name, brand_name, arg_min(holding_company, provider_id) AS holding_company
           FROM owned_offers GROUP BY ALL)
SELECT block_geoid, {JSON_BY_TECHNOLOGY} FROM ({build_summary_json_sql("block_geoid", "offers", "brands")}) GROUP BY ALL
"""

BLOCK_SERVICE_STATS = f"""{WITH_OFFERS}
SELECT block_geoid, count(location_id) AS total_bsls, count(*) FILTER (category <> 'B') AS residential_bsls,
       count(*) FILTER (category = 'R' AND score = 2) AS r_served,
       count(*) FILTER (category = 'R' AND score = 1) AS r_underserved,
       count(*) FILTER (category = 'B' AND score = 2) AS b_served,
       count(*) FILTER (category = 'B' AND score = 1) AS b_underserved,
       count(*) FILTER (category = 'X' AND score = 2) AS x_served,
       count(*) FILTER (category = 'X' AND score = 1) AS x_underserved,
       count(*) FILTER (score = 2) AS total_served, count(*) FILTER (score = 1) AS total_underserved,
       count(*) FILTER (score = 0) AS total_unserved
FROM totals LEFT JOIN winners USING (block_geoid) GROUP BY ALL
"""

PER_CATEGORY_SERVICE_STATS = f"""{WITH_OFFERS}
SELECT block_geoid, count(DISTINCT location_id) AS locations,
       coalesce(any_value(housing20), count(DISTINCT location_id)) AS total_bsls,
       count(DISTINCT location_id) FILTER (category <> 'B') AS residential_bsls,
       count(*) FILTER (score = 2) AS total_served, count(*) FILTER (score = 1) AS total_underserved,
       greatest(total_bsls - total_served - total_underserved, 0) AS total_unserved
FROM totals LEFT JOIN category_winners USING (block_geoid) LEFT JOIN census_blocks ON geoid20 = block_geoid
GROUP BY block_geoid
"""


def _buckets_sql(best_offers_cte: str) -> str:
    ids = "coalesce(string_agg(location_id, ',' ORDER BY location_id) FILTER (score = {}), '')".format
    return f"""{WITH_OFFERS}
    SELECT block_geoid, category, {ids(2)} AS served_ids, {ids(1)} AS underserved_ids, {ids(0)} AS unserved_ids,
           count(*) FILTER (score = 2) AS served, count(*) FILTER (score = 1) AS underserved
    FROM (SELECT block_geoid, unnest(['R', 'B', 'X']) AS category FROM totals)
    LEFT JOIN {best_offers_cte} USING (block_geoid, category) GROUP BY ALL"""


CATEGORY_BUCKETS = _buckets_sql("winners")

PER_CATEGORY_BUCKETS = _buckets_sql("category_winners")

COVERAGE_TABLE = f"""{WITH_OFFERS}
SELECT block_geoid, state_fips,
       (SELECT count(DISTINCT technology) FROM offers WHERE block_geoid = c.block_geoid)::INT AS technologies,
       housing20 AS total_bsls,
       (SELECT count(*) FROM winners WHERE block_geoid = c.block_geoid AND category <> 'B') AS residential_bsls,
       total_served, total_underserved, total_unserved
FROM coverage c
"""

REBUILD_SELECTED_STATES = f"""{WITH_OFFERS},
chosen AS (SELECT state_fips FROM state_codes
           WHERE state_abbr = 'TH'
              OR state_fips BETWEEN (SELECT state_fips FROM state_codes WHERE state_abbr = 'AB')
                                AND (SELECT state_fips FROM state_codes WHERE state_abbr = 'AD'))
SELECT block_geoid, state_fips, built_from, total_served, total_underserved, total_unserved
FROM (SELECT *, 'current' AS built_from FROM coverage SEMI JOIN chosen USING (state_fips)
      UNION ALL SELECT *, 'prior' FROM prior_coverage ANTI JOIN chosen USING (state_fips))
"""

RESUME_COVERAGE_BUILD = f"""{WITH_OFFERS}
SELECT state_fips, CASE WHEN state_fips < '20' THEN 1 ELSE 2 END AS run_no, count(*) AS blocks,
       sum(total_served)::BIGINT AS total_served, sum(total_underserved)::BIGINT AS total_underserved,
       coalesce(sum(total_unserved), 0)::BIGINT AS total_unserved
FROM coverage GROUP BY state_fips
"""
