"""DuckDB SQL equivalents of the final results of the ``streams`` queries."""

from blockreach.plans.shared_sql import WITH_OFFERS, WITH_SUMMARIES

STREAM_BLOCK_COVERAGE = f"""{WITH_OFFERS}
SELECT block_geoid, housing20, total_served, total_underserved, total_unserved FROM coverage WHERE locations > 0
"""

STREAM_SUMMARY_MERGE = f"""{WITH_SUMMARIES}
SELECT block_geoid, tech_name, brand_name, category, download, upload, low_latency,
       string_agg(DISTINCT location_id, ',' ORDER BY location_id) AS location_ids,
       count(DISTINCT location_id) AS locations, min(summary_id) AS first_summary_id,
       max(summary_id) AS last_summary_id
FROM listed GROUP BY ALL
"""

STREAM_LATEST_CHANGES = f"""{WITH_OFFERS}
SELECT provider_id, location_id, technology, category, change_id, change_type, filed_at, block_geoid,
       brand_name, download, upload, low_latency
FROM decisions
"""

STREAM_DAILY_CHANGES = f"""{WITH_OFFERS}
SELECT make_timestamp(epoch_us(filed_at))::DATE AS filed_day, tech_name,
       count(*) FILTER (NOT late AND change_type = 'upsert') AS upserts,
       count(*) FILTER (NOT late AND change_type = 'withdraw') AS withdrawals,
       count(*) FILTER (late) AS late_changes
FROM (SELECT *, epoch_us(received_at) - epoch_us(filed_at) > 168 * 3600000000 AS late FROM changes)
GROUP BY ALL
"""

STREAM_SERVICE_LOSS_ALERTS = f"""{WITH_OFFERS},
fragile AS (SELECT * FROM (SELECT DISTINCT block_geoid, location_id, provider_id, technology, category
                           FROM offers WHERE qualifies)
            QUALIFY count(*) OVER (PARTITION BY block_geoid, location_id) = 1)
SELECT change_id, filed_at, block_geoid, provider_id, location_id, technology, category,
       if(change_type = 'withdraw', 'withdrawn', 'downgraded') AS reason
FROM changes JOIN fragile USING (block_geoid, location_id, provider_id, technology, category)
WHERE change_type = 'withdraw' OR NOT qualifies
"""
