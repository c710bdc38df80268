"""What the monitoring reports return, stated independently as DuckDB SQL. The tests compare the two."""

from skytally.ingest.sql import REQUESTS_WITH_OUTCOME

REQUESTS = "(SELECT DISTINCT *, CASE WHEN status_code IS NOT NULL THEN elapsed_s END AS latency FROM responses)"

REQUEST_AUDIT = f"""
SELECT request_id, trace_id, city, 'https://forecast.invalid/now' AS base_url, status_code AS response_code,
    substr(body, 1, 500) AS response_body, outcome <> 'ok' AS error,
    CASE WHEN outcome = 'ok' THEN coalesce(try_cast(doc ->> '$.main.temp' AS DOUBLE), 0) END AS temperature,
    CASE WHEN outcome = 'ok' THEN coalesce(try_cast(doc ->> '$.main.humidity' AS INT), 0) END AS humidity,
    CASE WHEN outcome = 'ok' THEN coalesce(doc ->> '$.weather[0].description', 'Unknown') END AS weather_description
FROM ({REQUESTS_WITH_OUTCOME})
"""

REQUEST_OUTAGES = f"""
WITH series AS (
    SELECT *, row_number() OVER w AS n, count(*) FILTER (status_code = 200) OVER w AS answers_so_far,
        lead(fetched_at) OVER w AS next_at
    FROM {REQUESTS} WINDOW w AS (PARTITION BY city ORDER BY fetched_at, request_id)
)
SELECT first(request_id ORDER BY n) AS first_request_id, city, min(fetched_at) AS started_at,
    max(fetched_at) AS last_failed_at, count(*) AS n_failed, count(*) - count(status_code) AS n_transport_errors,
    last(next_at ORDER BY n) AS recovered_at
FROM series WHERE status_code IS DISTINCT FROM 200 GROUP BY city, answers_so_far HAVING count(*) >= 3
"""

LAST_KNOWN_READING = f"""
SELECT request_id, r.city, fetched_at, id AS observation_id, created_at AS observed_at,
    temperature, humidity, description
FROM (FROM {REQUESTS} WHERE status_code IS DISTINCT FROM 200) r
ASOF LEFT JOIN (
    SELECT DISTINCT ON (city, created_at) * FROM observations WHERE created_at IS NOT NULL ORDER BY id DESC
) o
    ON r.city = o.city AND fetched_at >= created_at
"""

REQUEST_LINEAGE = f"""
WITH traces AS (
    SELECT trace_id, count(DISTINCT id) AS stored, min(id) AS first_id, count(raw_id) AS replicated,
        min(extracted_at) AS first_extracted_at
    FROM observations LEFT JOIN raw_records ON source_id = id GROUP BY trace_id
)
SELECT request_id, trace_id, status_code, coalesce(stored, 0) AS n_stored, first_id,
    coalesce(replicated, 0) AS n_replicated, first_extracted_at,
    CASE WHEN replicated > 0 THEN 'replica' WHEN stored > 0 THEN 'stored' ELSE 'landed' END AS reached
FROM {REQUESTS} LEFT JOIN traces USING (trace_id)
"""

REQUEST_COUNT = f"SELECT count(*) AS requests_total FROM {REQUESTS}"

LATENCY_HISTOGRAM = f"""
SELECT le, count(latency) FILTER (le = '+Inf' OR latency <= try_cast(le AS DOUBLE)) AS bucket_count,
    count(latency) AS total_count, coalesce(sum(latency), 0) AS total_seconds
FROM unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75',
    '1.0', '2.5', '5.0', '7.5', '10.0', '+Inf']) bounds(le)
LEFT JOIN {REQUESTS} ON latency IS NOT NULL GROUP BY le
"""

METRICS_SCRAPE_SERIES = f"""
SELECT scrape_at, count(*) AS new_requests, (sum(count(*)) OVER w)::BIGINT AS requests_total,
    (sum(count(latency)) OVER w)::BIGINT AS timed_total, coalesce(sum(sum(latency)) OVER w, 0) AS seconds_total
FROM (SELECT latency, time_bucket(INTERVAL 15 SECOND, fetched_at) + INTERVAL 15 SECOND AS scrape_at FROM {REQUESTS})
GROUP BY scrape_at WINDOW w AS (ORDER BY scrape_at)
"""

LOCATION_FRESHNESS = f"""
SELECT city, n_listed, count(request_id) AS n_requests, count(*) FILTER (status_code = 200) AS n_answered,
    last(status_code ORDER BY fetched_at, request_id) AS last_status,
    max(fetched_at) FILTER (status_code = 200) AS last_answered_at,
    (epoch_us(TIMESTAMP '2025-03-15 00:00:00') - epoch_us(last_answered_at)) / 1e6 AS age_seconds
FROM (SELECT city, count(*) AS n_listed FROM locations GROUP BY city) LEFT JOIN {REQUESTS} USING (city)
GROUP BY city, n_listed
"""

CITY_ALIAS_GROUPS = f"""
WITH RECURSIVE asked AS (
    SELECT city AS a, doc ->> '$.name' AS b FROM ({REQUESTS_WITH_OUTCOME})
    WHERE status_code = 200 AND json_type(doc, '$.name') = 'VARCHAR' AND a <> '' AND b <> ''
), links AS MATERIALIZED (FROM (SELECT a, b FROM asked UNION SELECT b, a FROM asked)),
reach AS (SELECT a, a AS b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
SELECT a AS city_name, min(b) AS group_name, count(*) AS group_size FROM reach GROUP BY a
"""

SPAN_EVENT_TIMINGS = """
SELECT started_at::DATE AS span_date, span_name, e.event_name AS event_name, count(*) AS n_events,
    avg(epoch_us(e.event_at) - epoch_us(started_at)) AS avg_offset_us,
    max(epoch_us(e.event_at) - epoch_us(started_at)) AS max_offset_us
FROM (SELECT started_at, span_name, unnest(span_events) AS e FROM (SELECT DISTINCT * FROM spans)) GROUP BY ALL
"""

SPAN_TIME_BREAKDOWN = """
WITH timed AS (SELECT DISTINCT *, greatest(epoch_us(ended_at) - epoch_us(started_at), 0) AS us FROM spans),
children AS (SELECT trace_id, parent_span_id AS span_id, sum(us) AS child_us FROM timed GROUP BY 1, 2)
SELECT started_at::DATE AS span_date, span_name, count(*) AS n_spans,
    count(*) FILTER (list_contains(span_attributes, {attr_key: 'error', attr_value: 'true'})) AS n_errors,
    sum(us)::BIGINT AS total_us, max(us) AS max_us, sum(greatest(us - coalesce(child_us, 0), 0))::BIGINT AS self_us
FROM timed LEFT JOIN children USING (trace_id, span_id) GROUP BY ALL
"""

SPAN_TREES = """
WITH RECURSIVE nodes AS (SELECT DISTINCT trace_id, span_id, parent_span_id, span_name FROM spans),
trees AS (
    SELECT n.trace_id, n.span_id, n.span_id AS top_span_id, 0 AS depth, n.parent_span_id IS NULL AS rooted
    FROM nodes n ANTI JOIN nodes p ON p.trace_id = n.trace_id AND p.span_id = n.parent_span_id
    UNION ALL
    SELECT n.trace_id, n.span_id, top_span_id, depth + 1, rooted
    FROM trees t JOIN nodes n ON n.trace_id = t.trace_id AND n.parent_span_id = t.span_id
)
SELECT trace_id, span_id, span_name, top_span_id, depth, coalesce(rooted, false) AS is_rooted
FROM nodes LEFT JOIN trees USING (trace_id, span_id)
"""
