"""DuckDB reference queries for ``changes``."""

from blockreach.plans.shared_sql import (
    WITH_OFFERS,
    build_location_status_sql,
    build_block_totals_sql,
)

RELEASE_STATUS_CHANGES = f"""{WITH_OFFERS}
SELECT county_fips, coalesce(p.status, 'absent') AS prior_status, coalesce(c.status, 'absent') AS current_status,
       count(*) AS locations
FROM prior_places p FULL JOIN places c USING (county_fips, block_geoid, location_id) GROUP BY ALL
"""

_QUALIFY_FASTEST = """QUALIFY row_number() OVER (
    PARTITION BY provider_id, location_id, technology, category ORDER BY download DESC, upload DESC) = 1"""

RELEASE_OFFER_DIFF = f"""{WITH_OFFERS}
SELECT provider_id, tech_name, count(*) FILTER (p.download IS NULL) AS added,
       count(*) FILTER (c.download IS NULL) AS removed,
       count(*) FILTER (c.download > p.download OR c.download = p.download AND c.upload > p.upload) AS upgraded,
       count(*) FILTER (c.download < p.download OR c.download = p.download AND c.upload < p.upload) AS downgraded,
       count(*) FILTER (c.download = p.download AND c.upload = p.upload) AS unchanged
FROM (SELECT * FROM prior_offers {_QUALIFY_FASTEST}) p
FULL JOIN (SELECT * FROM offers {_QUALIFY_FASTEST}) c USING (provider_id, location_id, tech_name, category)
GROUP BY ALL
"""

FIBER_BUILDOUT = f"""{WITH_OFFERS},
built AS (SELECT state_fips, provider_id, block_geoid, location_id FROM offers WHERE technology = 50
          EXCEPT SELECT state_fips, provider_id, block_geoid, location_id FROM prior_offers WHERE technology = 50),
earlier AS (SELECT block_geoid, location_id, bool_or(technology = 50) AS fiber, bool_or(qualifies) AS served
            FROM prior_offers GROUP BY ALL)
SELECT state_fips, provider_id, count(*) AS new_locations, count(*) FILTER (fiber) AS had_fiber,
       count(*) FILTER (NOT fiber AND served) AS was_served,
       count(*) FILTER (NOT fiber AND NOT served) AS was_not_served, count(*) FILTER (fiber IS NULL) AS was_absent
FROM built LEFT JOIN earlier USING (block_geoid, location_id) GROUP BY ALL
"""

_WITH_CORRECTED = f"""{WITH_OFFERS},
corrected AS (SELECT * FROM offers ANTI JOIN decisions USING (provider_id, location_id, technology, category)
              UNION ALL BY NAME SELECT * FROM decisions WHERE change_type = 'upsert')"""

APPLY_OFFER_CHANGES = f"""{_WITH_CORRECTED}
SELECT DISTINCT provider_id, location_id, technology, category, block_geoid, brand_name, download, upload,
       low_latency, change_id
FROM corrected
"""

REFRESH_CHANGED_BLOCKS = f"""{_WITH_CORRECTED},
corrected_places AS ({build_location_status_sql("corrected")})
SELECT block_geoid, coalesce(b.served, 0) AS served_before, coalesce(b.underserved, 0) AS underserved_before,
       coalesce(a.served, 0) AS total_served, coalesce(a.underserved, 0) AS total_underserved
FROM totals b FULL JOIN ({build_block_totals_sql("corrected_places")}) a USING (block_geoid)
"""

OFFER_HISTORY = f"""{WITH_OFFERS}
SELECT change_id, provider_id, location_id, technology, category, block_geoid, download, upload, low_latency,
       (count(*) FILTER (change_type = 'upsert') OVER in_time)::INT AS version_no, filed_at AS valid_from,
       lead(filed_at) OVER in_time AS valid_to, lead(change_type) OVER in_time AS ended_by
FROM changes
WINDOW in_time AS (PARTITION BY provider_id, location_id, technology, category ORDER BY filed_at, change_id)
QUALIFY change_type = 'upsert'
"""
