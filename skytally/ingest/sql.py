"""What the ingest queries return, stated independently as DuckDB SQL. The tests compare the two."""

READING_COLUMNS = """city, country, latitude, longitude, temperature, feels_like, humidity, pressure, wind_speed,
    wind_direction, description, visibility, is_daytime"""

REQUESTS_WITH_OUTCOME = """
SELECT *, CASE
    WHEN status_code IS NULL THEN 'transport_error'
    WHEN status_code <> 200 THEN 'http_error'
    WHEN doc IS NULL THEN 'bad_json'
    WHEN json_type(doc) <> 'OBJECT' OR json_type(doc, '$.name') IS NULL THEN 'missing_name'
    WHEN list_bool_or([t <> 'OBJECT' FOR t IN json_type(doc, ['$.sys', '$.coord', '$.main', '$.wind'])])
        OR json_type(doc, '$.weather') IS NOT NULL AND json_type(doc, '$.weather[0]') IS DISTINCT FROM 'OBJECT'
        OR list_bool_or(
            [t <> 'VARCHAR' FOR t IN json_type(doc, ['$.name', '$.sys.country', '$.weather[0].description'])]
        )
        OR list_bool_or([t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') FOR t IN json_type(doc,
            ['$.coord.lat', '$.coord.lon', '$.main.temp', '$.main.feels_like', '$.wind.speed', '$.sys.sunrise'])])
        OR list_bool_or([v IS NOT NULL AND (json_type(v) NOT IN ('BIGINT', 'UBIGINT') OR try_cast(v AS INT) IS NULL)
            FOR v IN json_extract(doc, ['$.main.humidity', '$.main.pressure', '$.wind.deg', '$.visibility'])])
        OR length(doc ->> '$.name') > 255 OR length(doc ->> '$.sys.country') > 255 THEN 'invalid'
    ELSE 'ok' END AS outcome
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM responses)
"""

CLASSIFY_RESPONSES = (
    f"SELECT request_id, city, status_code, outcome FROM ({REQUESTS_WITH_OUTCOME})"
)

REPLY_FIELD_COVERAGE = f"""
WITH replies AS (SELECT doc FROM ({REQUESTS_WITH_OUTCOME}) WHERE status_code = 200 AND json_type(doc) = 'OBJECT'),
fields AS (
    SELECT unnest(['name', 'sys.country', 'sys.sunrise', 'coord.lat', 'coord.lon', 'main.temp', 'main.feels_like',
        'main.humidity', 'main.pressure', 'wind.speed', 'wind.deg', 'weather[0].description',
        'visibility']) AS field_path
)
SELECT field_path,
    count(doc) FILTER (json_type(doc, '$.' || field_path) <> 'NULL') AS n_present,
    count(doc) FILTER (json_type(doc, '$.' || field_path) = 'NULL') AS n_null,
    count(doc) FILTER (json_type(doc, '$.' || field_path) IS NULL) AS n_absent
FROM fields LEFT JOIN replies ON doc IS NOT NULL GROUP BY field_path
"""

STAMP_ROWS = f"""
SELECT request_id, doc ->> '$.name' AS city, coalesce(doc ->> '$.sys.country', '') AS country,
    coalesce(try_cast(doc ->> '$.coord.lat' AS DOUBLE), 0) AS latitude,
    coalesce(try_cast(doc ->> '$.coord.lon' AS DOUBLE), 0) AS longitude,
    coalesce(try_cast(doc ->> '$.main.temp' AS DOUBLE), 0) AS temperature,
    coalesce(try_cast(doc ->> '$.main.feels_like' AS DOUBLE), 0) AS feels_like,
    coalesce(try_cast(doc ->> '$.main.humidity' AS INT), 0) AS humidity,
    coalesce(try_cast(doc ->> '$.main.pressure' AS INT), 0) AS pressure,
    coalesce(try_cast(doc ->> '$.wind.speed' AS DOUBLE), 0) AS wind_speed,
    coalesce(try_cast(doc ->> '$.wind.deg' AS INT), 0) AS wind_direction,
    coalesce(doc ->> '$.weather[0].description', '') AS description,
    coalesce(try_cast(doc ->> '$.visibility' AS INT), 0) AS visibility,
    coalesce(try_cast(doc ->> '$.sys.sunrise' AS DOUBLE) > 0, false) AS is_daytime,
    fetched_at AS created_at, trace_id
FROM ({REQUESTS_WITH_OUTCOME}) WHERE outcome = 'ok'
"""

FLATTEN_PAYLOAD = f"SELECT request_id, {READING_COLUMNS} FROM ({STAMP_ROWS})"

ASSIGN_IDS = f"""
SELECT row_number() OVER (ORDER BY created_at, request_id) AS id, * EXCLUDE request_id FROM ({STAMP_ROWS})
"""

INGEST_RESPONSES = ASSIGN_IDS

DOUBLE_WRITE = f"""
WITH once AS ({ASSIGN_IDS})
SELECT 2 * id - 1 AS id, {READING_COLUMNS}, created_at, trace_id FROM once
UNION ALL SELECT 2 * id, {READING_COLUMNS}, created_at + INTERVAL 1 MICROSECOND, 'no_trace_id' FROM once
"""

APPEND_OBSERVATIONS = "SELECT * FROM observations"

RESUME_INGEST = f"""
SELECT (SELECT coalesce(max(id), 0) FROM observations) + row_number() OVER (ORDER BY created_at, request_id) AS id,
    * EXCLUDE request_id
FROM ({STAMP_ROWS}) accepted
WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.trace_id = accepted.trace_id)
"""

CHECK_CONSTRAINTS = f"""
WITH cells AS (
    FROM (SELECT line_id, COLUMNS(* EXCLUDE line_id)::VARCHAR FROM staged_observations)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (id, {READING_COLUMNS}, trace_id))
), broken AS (
    SELECT line_id, 'null:' || field AS rule FROM cells WHERE cell IS NULL AND field <> 'trace_id'
    UNION ALL SELECT line_id, 'too_long:' || field FROM cells
    WHERE length(cell) > 255 AND field IN ('city', 'country', 'trace_id')
    UNION ALL SELECT line_id, 'duplicate:id' FROM staged_observations QUALIFY count(id) OVER (PARTITION BY id) > 1
)
SELECT line_id, id, coalesce(string_agg(rule, ',' ORDER BY rule), '') AS violations, count(rule)::INT AS n_violations
FROM staged_observations LEFT JOIN broken USING (line_id) GROUP BY line_id, id
"""

UPSERT_STAGED_OBSERVATIONS = """
WITH winners AS (
    SELECT * EXCLUDE line_id FROM staged_observations
    WHERE COLUMNS(* EXCLUDE (created_at, trace_id)) IS NOT NULL
        AND greatest(length(city), length(country), length(trace_id)) <= 255
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1
), changed AS (FROM winners EXCEPT FROM observations)
SELECT *, CASE WHEN id IN (SELECT id FROM observations) THEN 'updated' ELSE 'inserted' END AS change_kind FROM changed
UNION ALL SELECT *, 'unchanged' FROM observations WHERE id NOT IN (SELECT id FROM changed)
"""

COLLAPSE_DOUBLE_WRITES = f"""
WITH stored AS (SELECT *, struct_pack({READING_COLUMNS}) AS reading FROM observations)
SELECT * EXCLUDE reading FROM stored c
WHERE trace_id IS DISTINCT FROM 'no_trace_id' OR NOT EXISTS (
    SELECT 1 FROM stored o
    WHERE o.trace_id IS DISTINCT FROM 'no_trace_id' AND o.reading = c.reading
        AND c.created_at BETWEEN o.created_at AND o.created_at + INTERVAL 60 SECOND
)
"""
