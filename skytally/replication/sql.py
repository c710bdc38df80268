"""Independent DuckDB SQL reference implementations that the tests compare the replication queries against."""

PAYLOAD_TYPES = {
    "id": "BIGINT",
    "city": "VARCHAR",
    "country": "VARCHAR",
    "latitude": "DOUBLE",
    "longitude": "DOUBLE",
    "temperature": "DOUBLE",
    "feels_like": "DOUBLE",
    "humidity": "BIGINT",
    "pressure": "BIGINT",
    "wind_speed": "DOUBLE",
    "wind_direction": "BIGINT",
    "description": "VARCHAR",
    "visibility": "BIGINT",
    "is_daytime": "BOOLEAN",
    "created_at": "VARCHAR",
    "trace_id": "VARCHAR",
}

_JSON_TYPES = {
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "VARCHAR": "'VARCHAR'",
    "BOOLEAN": "'BOOLEAN'",
}


def _typed_field_sql(path: str, sql_type: str = "BIGINT", doc: str = "doc") -> str:
    has_type = f"json_type({doc}, '$.{path}') IN ({_JSON_TYPES[sql_type]})"
    return f"CASE WHEN {has_type} THEN try_cast({doc} ->> '$.{path}' AS {sql_type}) END"


def _object(json_expr: str) -> str:
    return f"CASE WHEN json_valid({json_expr}) AND regexp_matches({json_expr}, '^\\s*[{{]') THEN {json_expr} END"


RECORDS_WITH_FIELDS = f"""
SELECT *, {", ".join(f"{_typed_field_sql(name, sql_type)} AS {name}" for name, sql_type in PAYLOAD_TYPES.items())}
FROM (SELECT *, {_object("payload")} AS doc FROM raw_records)
"""

_BAD_FIELDS = ", ".join(
    (
        f"CASE WHEN {name} IS NULL AND json_type(doc, '$.{name}') IS DISTINCT FROM 'NULL' THEN '{name}' END"
        if name in ("created_at", "trace_id")
        else f"CASE WHEN {name} IS NULL THEN '{name}' END"
    )
    for name in sorted(PAYLOAD_TYPES)
)

CHECKED_RECORDS = f"""
SELECT *, concat_ws(',', {_BAD_FIELDS}) AS bad_fields FROM (
    SELECT * REPLACE (
        CASE WHEN created_at >= '0001' AND regexp_full_match(
            created_at, '\\d{{4}}-\\d\\d-\\d\\d[T ]([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d(\\.\\d{{1,6}})?'
        ) THEN try_cast(created_at AS TIMESTAMP) END AS created_at
    ) FROM ({RECORDS_WITH_FIELDS})
)
"""

_VALUE_COLUMNS = ", ".join(name for name in PAYLOAD_TYPES if name != "id")

# JSON key order, whitespace and number formatting may vary, so these two queries omit the payload column itself.
REPLICATED_VALUES = """
SELECT id AS source_id, * REPLACE (
    humidity::BIGINT AS humidity, pressure::BIGINT AS pressure, wind_direction::BIGINT AS wind_direction,
    visibility::BIGINT AS visibility, strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f') AS created_at
) FROM observations
"""

REPLICATED_VALUES_PAST_CURSOR = f"""
{REPLICATED_VALUES} WHERE coalesce(id > (SELECT max(source_id) FROM raw_records), true)
"""

SYNC_TRANSFORM = """
SELECT id, city, country, temperature, humidity, wind_speed, description AS weather_condition,
    strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f') AS "timestamp"
FROM observations WHERE trace_id IS DISTINCT FROM 'no_trace_id'
"""

SYNC_REJECTS = f"""
SELECT raw_id, sync_id, source_id, CASE WHEN doc IS NULL THEN 'no_object' ELSE 'bad_fields' END AS reason,
    CASE WHEN doc IS NULL THEN '' ELSE checked.bad_fields END AS bad_fields
FROM ({CHECKED_RECORDS}) checked WHERE checked.bad_fields <> ''
"""

MERGE_REPLICA_CURRENT = f"""
SELECT source_id, raw_id, {_VALUE_COLUMNS} FROM ({CHECKED_RECORDS}) WHERE bad_fields = ''
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY raw_id DESC) = 1
"""

SHARD_BY_TIME = """
SELECT grain, coalesce(shard, 'undated') AS shard, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id FROM (
    SELECT id, 'day' AS grain, strftime(created_at, '%Y-%m-%d') AS shard FROM observations
    UNION ALL SELECT id, 'month', strftime(created_at, '%Y-%m') FROM observations
) GROUP BY ALL
"""

SHARD_BY_KEY = """
SELECT (id & 15)::INT AS shard, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id,
    count(DISTINCT city) AS n_cities
FROM observations GROUP BY ALL
"""

JDBC_SINK = "SELECT * FROM raw_records"

SYNC_STATS = f"""
SELECT CASE WHEN grouping(stream_name) = 1 THEN 'total' ELSE 'stream' END AS scope, stream_namespace, stream_name,
    count(*) AS records_emitted, count(doc) AS records_committed, count(*) - count(doc) AS records_filtered_out,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS bytes_emitted,
    coalesce(sum(strlen(doc)), 0)::BIGINT AS bytes_committed,
    bytes_emitted - bytes_committed AS bytes_filtered_out
FROM ({RECORDS_WITH_FIELDS}) GROUP BY GROUPING SETS ((stream_namespace, stream_name), ())
"""

RECONCILE_REPLICA = f"""
WITH replica AS (
    SELECT source_id AS id, bad_fields, struct_pack({_VALUE_COLUMNS}) AS copied, count(*) OVER (PARTITION BY source_id) AS n
    FROM ({CHECKED_RECORDS}) QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY raw_id DESC) = 1
), source AS (SELECT id, struct_pack({_VALUE_COLUMNS}) AS original FROM observations)
SELECT id, CASE
    WHEN source.id IS NULL THEN 'extra'
    WHEN n IS NULL AND coalesce(id > (SELECT max(source_id) FROM raw_records), true) THEN 'pending'
    WHEN n IS NULL THEN 'missing'
    WHEN bad_fields <> '' THEN 'malformed'
    WHEN copied IS DISTINCT FROM original THEN 'different'
    WHEN n > 1 THEN 'repeated' END AS finding, coalesce(n, 0) AS n_copies
FROM source FULL JOIN replica USING (id) WHERE finding IS NOT NULL
"""

REPAIR_REPLICA = f"""
{REPLICATED_VALUES}
WHERE id IN (SELECT id FROM ({RECONCILE_REPLICA}) WHERE finding IN ('missing', 'malformed', 'different'))
"""

REPLICATION_LAG = """
WITH lags AS (
    SELECT created_at::DATE AS created_date, epoch_us(min(extracted_at)) - epoch_us(created_at) AS lag_us
    FROM observations LEFT JOIN raw_records ON source_id = id WHERE created_at IS NOT NULL GROUP BY id, created_at
), ranked AS (
    SELECT *, count(lag_us) OVER (PARTITION BY created_date ORDER BY lag_us) AS up_to,
        count(lag_us) OVER (PARTITION BY created_date) AS n
    FROM lags
)
SELECT created_date, count(*) AS n_rows, count(lag_us) AS n_replicated,
    min(lag_us) FILTER (100 * up_to >= 50 * n) AS p50_lag_us, min(lag_us) FILTER (100 * up_to >= 95 * n) AS p95_lag_us,
    max(lag_us) AS max_lag_us
FROM ranked GROUP BY created_date
"""

RAW_SCHEMA_DRIFT = f"""
SELECT stream_name, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ({_JSON_TYPES["DOUBLE"]}) THEN 'number' ELSE lower(kind) END
        AS json_type,
    count(*) AS n_records, min(extracted_at) AS first_seen_at, max(extracted_at) AS last_seen_at,
    field_name IN {tuple(PAYLOAD_TYPES)} AS is_known
FROM (
    SELECT stream_name, extracted_at, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
    FROM ({RECORDS_WITH_FIELDS})
) GROUP BY ALL
"""

_MESSAGES = "SELECT DISTINCT *, regexp_extract(entry, '(?s)^(?:[^ ]* ){4}(.*)', 1) AS message FROM sync_logs"

_SUMMARIES = f"""
SELECT log_id, sync_id, {_object("substr(message, 15)")} AS doc FROM ({_MESSAGES})
WHERE starts_with(message, 'sync summary: ') AND doc IS NOT NULL
"""

_LAST_SUMMARIES = f"""
SELECT sync_id, arg_max(doc, log_id) AS doc, count(*) AS n
FROM ({_SUMMARIES}) WHERE sync_id IS NOT NULL GROUP BY sync_id
"""

SYNC_STAGE_TIMINGS = f"""
SELECT log_id, stage, sync_id, {_typed_field_sql("elapsedTimeInNanos", doc="metrics")} AS elapsed_nanos,
    {_typed_field_sql("executionCount", doc="metrics")} AS executions, elapsed_nanos / nullif(executions, 0) AS avg_nanos
FROM (
    SELECT log_id, sync_id, unnest(json_keys(doc, '$.performanceMetrics')) AS stage,
        unnest(json_extract(doc, '$.performanceMetrics.*')) AS metrics
    FROM ({_SUMMARIES})
)
"""

SYNC_RUN_REPORT = f"""
SELECT sync_id, coalesce(n, 0) AS n_summaries, {_typed_field_sql("status", "VARCHAR")} AS status,
    {_typed_field_sql("recordsSynced")} AS records_synced, {_typed_field_sql("bytesSynced")} AS bytes_synced,
    epoch_ms({_typed_field_sql("startTime")}) AS started_at, {_typed_field_sql("endTime")} - {_typed_field_sql("startTime")} AS duration_ms,
    {_typed_field_sql("totalStats.sourceReadEndTime")} - {_typed_field_sql("totalStats.sourceReadStartTime")} AS read_ms,
    {_typed_field_sql("totalStats.destinationWriteEndTime")} - {_typed_field_sql("totalStats.destinationWriteStartTime")} AS write_ms,
    CASE WHEN duration_ms > 0 THEN 1000 * records_synced / duration_ms END AS records_per_second
FROM (SELECT DISTINCT sync_id FROM sync_logs WHERE sync_id IS NOT NULL) LEFT JOIN ({_LAST_SUMMARIES}) USING (sync_id)
"""

SYNC_FAILURE_REPORT = f"""
WITH completed AS (SELECT sync_id FROM ({_SUMMARIES}) WHERE {_typed_field_sql("status", "VARCHAR")} = 'completed'),
failures AS (
    SELECT *, {_object("substr(message, 15)")} AS doc, sync_id IN (FROM completed) AS is_completed
    FROM ({_MESSAGES}) WHERE starts_with(message, 'sync failure: ')
)
SELECT try_cast(regexp_extract(entry, '^\\d{{4}}-\\d\\d-\\d\\d') AS DATE) AS log_date,
    coalesce({_typed_field_sql("kind", "VARCHAR")}, 'unknown') AS kind, count(*) AS n_failures, count(DISTINCT sync_id) AS n_runs,
    count(DISTINCT sync_id) FILTER (is_completed) AS n_runs_completed
FROM failures GROUP BY ALL
"""

SYNC_DELIVERY_AUDIT = f"""
WITH reported AS (
    SELECT sync_id, {_typed_field_sql("streamNamespace", "VARCHAR", "s")} AS space,
        {_typed_field_sql("streamName", "VARCHAR", "s")} AS name,
        sum({_typed_field_sql("stats.recordsCommitted", doc="s")}) AS n, sum({_typed_field_sql("stats.bytesCommitted", doc="s")}) AS size
    FROM (SELECT sync_id, unnest(json_extract(doc, '$.streamStats[*]')) AS s FROM ({_LAST_SUMMARIES})) GROUP BY ALL
), landed AS (
    SELECT sync_id, stream_namespace AS space, stream_name AS name, count(*) AS n, sum(strlen(payload)) AS size
    FROM raw_records GROUP BY ALL
)
SELECT coalesce(r.sync_id, l.sync_id) AS sync_id, coalesce(r.space, l.space) AS stream_namespace,
    coalesce(r.name, l.name) AS stream_name,
    coalesce(r.n, 0)::BIGINT AS reported_records, coalesce(r.size, 0)::BIGINT AS reported_bytes,
    coalesce(l.n, 0)::BIGINT AS landed_records, coalesce(l.size, 0)::BIGINT AS landed_bytes,
    reported_records = landed_records AND reported_bytes = landed_bytes AS agrees
FROM reported r FULL JOIN landed l
    ON r.sync_id = l.sync_id AND r.space IS NOT DISTINCT FROM l.space AND r.name IS NOT DISTINCT FROM l.name
"""
