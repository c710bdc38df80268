"""Table schemas, declared as mappings from column name to SQL type."""

from collections.abc import Mapping

# The fields of one weather API response.
READING = {
    "city": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
    "temperature": "double",
    "feels_like": "double",
    "humidity": "int",
    "pressure": "int",
    "wind_speed": "double",
    "wind_direction": "int",
    "description": "string",
    "visibility": "int",
    "is_daytime": "boolean",
}

# The operational table: one row per stored reading.
OBSERVATIONS = {
    "id": "bigint",
    **READING,
    "created_at": "timestamp_ntz",
    "trace_id": "string",
}

# Unvalidated corrections and late-arriving readings; line_id increases with arrival order.
STAGED_OBSERVATIONS = {"line_id": "bigint", **OBSERVATIONS}

# The cities that the pollers request.
LOCATIONS = {"location_id": "bigint", "poller_id": "bigint", "city": "string"}

# Landed API responses. A request may be delivered more than once, producing exact duplicate rows.
RESPONSES = {
    "request_id": "bigint",
    "city": "string",
    "trace_id": "string",
    "fetched_at": "timestamp_ntz",
    "status_code": "int",
    "elapsed_s": "double",
    "error": "string",
    "body": "string",
}

# The raw replica: each operational row serialized as JSON. raw_id increases with arrival order.
RAW_RECORDS = {
    "raw_id": "bigint",
    "sync_id": "bigint",
    "stream_namespace": "string",
    "stream_name": "string",
    "source_id": "bigint",
    "extracted_at": "timestamp_ntz",
    "payload": "string",
}

# The replication log. Rows with the same log_id are exact duplicates.
SYNC_LOGS = {"log_id": "bigint", "sync_id": "bigint", "entry": "string"}

# Exported trace spans. Rows with the same trace_id and span_id are exact duplicates.
SPANS = {
    "span_id": "string",
    "trace_id": "string",
    "parent_span_id": "string",
    "span_name": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "span_attributes": "array<struct<attr_key:string,attr_value:string>>",
    "span_events": "array<struct<event_name:string,event_at:timestamp_ntz>>",
}

TABLES = {
    "locations": LOCATIONS,
    "responses": RESPONSES,
    "observations": OBSERVATIONS,
    "staged_observations": STAGED_OBSERVATIONS,
    "raw_records": RAW_RECORDS,
    "sync_logs": SYNC_LOGS,
    "spans": SPANS,
}

# Unique key columns of the tables that have no duplicate rows.
UNIQUE_KEYS = {
    "locations": ["location_id"],
    "observations": ["id"],
    "staged_observations": ["line_id"],
    "raw_records": ["raw_id"],
}

PLACE_KEYS = ["city", "country"]

# Placeholder trace id on the second copy of a duplicated reading.
NO_TRACE_ID = "no_trace_id"

# Maximum length, in characters, of city, country and trace_id in the operational table.
MAX_NAME_LENGTH = 255


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
