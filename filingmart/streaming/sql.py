"""DuckDB reference queries that compute the final results of the streaming jobs from full tables."""

from filingmart.model.sql import LAYOUTS
from filingmart.plans.sql import MART_BY_SECTOR_SQL
from filingmart.sources.sql import FETCH_KEY_SQL, build_fetch_ctes, fetched_measures_sql

STREAM_SNAPSHOT_REFRESH_SQL = f"""{build_fetch_ctes(LAYOUTS)}
SELECT table_name, source_id, date_key, run_at, fetch_items AS row_count, sum(measure)::DECIMAL(38, 0) AS measure_total
FROM verdicts LEFT JOIN {fetched_measures_sql(LAYOUTS)} USING (table_name, source_id, date_key)
WHERE status = 'current' GROUP BY ALL
"""

STREAM_PAGE_LANDING_SQL = """
SELECT dataset, date_trunc('hour', received_at) AS hour_start, count(*) AS page_count,
       count(*) - count(payload) AS timeout_count, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM (SELECT DISTINCT * FROM feed_pages) GROUP BY ALL
"""

STREAM_FETCH_PROGRESS_SQL = f"""{build_fetch_ctes(LAYOUTS)}
SELECT {FETCH_KEY_SQL}, max(page_no) AS last_page_no,
       CASE arg_max(outcome, page_no) WHEN 'missing' THEN 'waiting' WHEN 'broken' THEN 'broken' ELSE 'complete' END
           AS state,
       coalesce(sum(item_count), 0)::BIGINT AS items_so_far,
       CASE WHEN state != 'waiting' THEN max(received_at) END AS settled_at
FROM requests GROUP BY {FETCH_KEY_SQL}
"""

STREAM_QUALITY_MONITOR_SQL = """
SELECT date_key, count(*) AS row_count,
       count(*) FILTER (date_key IS NULL OR ins_type IS NULL OR coverage IS NULL) AS null_rows,
       count(*) FILTER (nth = 2) AS duplicate_groups, count(*) FILTER (nth > 1) AS surplus_rows
FROM (
    SELECT *, row_number() OVER (PARTITION BY date_key, ins_type, coverage, sex, age_group, origin, car_type) AS nth
    FROM fact_auto_contract
) GROUP BY date_key
"""

STREAM_MART_SUMMARY_SQL = MART_BY_SECTOR_SQL

STREAM_PREMIUM_LOSS_MATCH_SQL = """
SELECT l.id AS loss_id, l.date_key, l.loss_amount, count(c.id) AS contract_rows,
       sum(c.elapsed_premium)::BIGINT AS elapsed_premium
FROM fact_auto_loss l
LEFT JOIN fact_auto_contract c
    ON l.date_key = c.date_key AND l.ins_type = c.ins_type AND l.coverage = c.coverage AND l.car_type = c.car_type
    AND c.created_at BETWEEN l.created_at - INTERVAL 168 HOUR AND l.created_at + INTERVAL 168 HOUR
GROUP BY ALL
"""
