"""Independent DuckDB reference queries for the streaming jobs. Tests compare each job's final output with these."""

from skytally.ingest.sql import STAMP_ROWS
from skytally.monitoring.sql import REQUESTS
from skytally.replication.sql import MERGE_REPLICA_CURRENT
from skytally.reports.sql import IS_EXTREME, IS_HEATWAVE, latest_raw_per_city_sql
from skytally.warehouse.sql import LOAD_WAREHOUSE

STREAM_DEDUPE_RESPONSES = "SELECT DISTINCT * FROM responses"

# Ids depend on batch boundaries, so this query covers only the other columns.
INGESTED_READINGS = f"SELECT * EXCLUDE request_id FROM ({STAMP_ROWS})"

STREAM_MERGE_REPLICA = MERGE_REPLICA_CURRENT

STREAM_LOAD_WAREHOUSE = LOAD_WAREHOUSE

STREAM_LATEST_PER_CITY = latest_raw_per_city_sql(
    "wind_speed, description, created_at, raw_id"
)

STREAM_HOURLY_SUMMARY = """
SELECT city, country, date_trunc('hour', created_at) AS hour_start, count(*) AS n_rows,
    min(temperature) AS min_temperature, max(temperature) AS max_temperature, max(wind_speed) AS max_wind_speed,
    avg(humidity) AS avg_humidity
FROM observations WHERE created_at IS NOT NULL GROUP BY ALL
"""

STREAM_WEATHER_ALERTS = f"""
WITH triggering AS (
    SELECT *, 'extreme' AS kind FROM observations WHERE {IS_EXTREME}
    UNION ALL SELECT *, 'heatwave' FROM observations WHERE {IS_HEATWAVE}
), linked AS (
    SELECT *, lag(created_at) OVER (PARTITION BY city, country, kind ORDER BY created_at) AS previous_at
    FROM triggering WHERE created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (created_at > previous_at + INTERVAL 1800 SECOND)
        OVER (PARTITION BY city, country, kind ORDER BY created_at) AS n
    FROM linked
)
SELECT city, country, kind, min(created_at) AS started_at, max(created_at) AS last_at, count(*) AS n_rows,
    max(temperature) AS max_temperature, max(wind_speed) AS max_wind_speed
FROM numbered GROUP BY city, country, kind, n
"""

STREAM_REQUEST_HEALTH = f"""
SELECT period_start, count(*) AS n_requests, count(*) - count(status_code) AS n_transport_errors,
    count(*) FILTER (status_code <> 200) AS n_http_errors, avg(latency) AS avg_elapsed_s, max(latency) AS max_elapsed_s
FROM (
    SELECT *, time_bucket(INTERVAL 2 MINUTE, fetched_at) - to_minutes(unnest([0, 2, 4, 6, 8])) AS period_start
    FROM {REQUESTS}
) GROUP BY period_start
"""

STREAM_STORE_LATENCY = f"""
SELECT request_id, id AS observation_id, r.city AS asked_city, o.city AS stored_city,
    epoch_us(created_at) - epoch_us(fetched_at) AS latency_us
FROM {REQUESTS} r JOIN observations o USING (trace_id) WHERE latency_us BETWEEN -1000000 AND 120000000
"""

STREAM_COLLECT_TRACES = """
WITH each_span AS (SELECT DISTINCT * FROM spans), roots AS (
    SELECT DISTINCT ON (trace_id) trace_id, span_name AS root_name,
        [a.attr_value FOR a IN span_attributes IF a.attr_key = 'city' AND a.attr_value IS NOT NULL][1] AS city
    FROM each_span WHERE parent_span_id IS NULL ORDER BY started_at, span_id
)
SELECT s.trace_id, root_name, city, min(s.started_at) AS started_at,
    greatest(epoch_us(max(s.ended_at)) - epoch_us(min(s.started_at)), 0) AS duration_us, count(*) AS n_spans,
    count(s.parent_span_id) - count(p.span_id) AS n_orphans,
    count(*) FILTER (list_contains(s.span_attributes, {attr_key: 'error', attr_value: 'true'})) AS n_errors
FROM each_span s LEFT JOIN roots r ON r.trace_id = s.trace_id
LEFT JOIN each_span p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
GROUP BY s.trace_id, root_name, city
"""
