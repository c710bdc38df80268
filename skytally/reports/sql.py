"""What the standing reports return, stated independently as DuckDB SQL. The tests compare the two."""

from skytally.replication.sql import PAYLOAD_TYPES, RECORDS_WITH_FIELDS

IS_CITY = "city = 'Velmorra'"
IS_IN_RANGE = "created_at BETWEEN TIMESTAMP '2025-02-01 00:00:00' AND TIMESTAMP '2025-02-28 00:00:00'"
IS_RAINY = "contains(description, 'rain')"
IS_CLEAR_SKY = "contains(description, 'clear sky')"
IS_EXTREME = "(wind_speed > 10 OR visibility < 2000)"
IS_HEATWAVE = "(temperature > 35 AND humidity > 70)"

_SUMMARY = "city, country, temperature, humidity"
_NEWEST_FIRST = "ORDER BY created_at DESC NULLS FIRST, id DESC"


def _ranking_sql(measurement: str, source: str) -> str:
    return f"""SELECT city, country, max({measurement}) AS max_{measurement} FROM {source}
        GROUP BY ALL ORDER BY 3 DESC, 1, 2 LIMIT 10"""


def _latest_rows_sql(columns: str, condition: str) -> str:
    return f"SELECT {_SUMMARY}, {columns} FROM observations WHERE {condition} {_NEWEST_FIRST} LIMIT 10"


PREVIEW = "FROM observations ORDER BY id LIMIT 10"
ROW_COUNT = "SELECT count(*) AS n_rows FROM observations"
CITY_ROWS = f"FROM observations WHERE {IS_CITY} ORDER BY id LIMIT 10"
HOTTEST = _ranking_sql("temperature", "observations")
WINDIEST = _ranking_sql("wind_speed", "observations")
TIME_RANGE = f"FROM observations WHERE {IS_IN_RANGE}"
RAINY = _latest_rows_sql("wind_speed, description", IS_RAINY)
CLEAR_SKY = _latest_rows_sql("wind_speed, description", IS_CLEAR_SKY)
EXTREME = _latest_rows_sql("wind_speed, visibility, description", IS_EXTREME)
HEATWAVE = _latest_rows_sql("description", IS_HEATWAVE)
LATEST_PER_CITY = f"""
SELECT DISTINCT ON (city) {_SUMMARY}, description, created_at, 1::BIGINT AS row_num FROM observations {_NEWEST_FIRST}
"""

_ZEROS = {"VARCHAR": "''", "BOOLEAN": "false", "BIGINT": "0", "DOUBLE": "0"}
_FIELDS_OR_ZERO = ", ".join(
    f"coalesce({name}, {_ZEROS[kind]}) AS {name}"
    for name, kind in PAYLOAD_TYPES.items()
)
_RENAMED = 'description AS weather_condition, created_at AS "timestamp"'

RAW_READINGS = f"(SELECT raw_id, {_FIELDS_OR_ZERO} FROM ({RECORDS_WITH_FIELDS}))"


def _latest_raw_rows_sql(columns: str, condition: str) -> str:
    return f"SELECT {columns} FROM {RAW_READINGS} WHERE {condition} {_NEWEST_FIRST}, raw_id DESC LIMIT 10"


def latest_raw_per_city_sql(columns: str) -> str:
    """SQL for some columns of each city's newest replica record."""
    return f"SELECT DISTINCT ON (city) {_SUMMARY}, {columns} FROM {RAW_READINGS} {_NEWEST_FIRST}, raw_id DESC"


RAW_ROW_COUNT = "SELECT count(*) AS n_rows FROM raw_records"
RAW_EXTRACT = f"SELECT * EXCLUDE (raw_id, trace_id) FROM {RAW_READINGS}"
RAW_LATEST_PER_CITY = latest_raw_per_city_sql(
    "wind_speed, description, created_at, 1::BIGINT AS row_num"
)
RAW_LATEST_REPORT = latest_raw_per_city_sql(f"{_RENAMED}, 1::BIGINT AS row_num")
RAW_HOTTEST = _ranking_sql("temperature", RAW_READINGS)
RAW_WINDIEST = _ranking_sql("wind_speed", RAW_READINGS)
RAW_CITY_HISTORY = _latest_raw_rows_sql(
    'created_at AS "timestamp", temperature, humidity, pressure, wind_speed, description AS weather_condition',
    IS_CITY,
)
RAW_RAINY = _latest_raw_rows_sql(f"{_SUMMARY}, wind_speed, {_RENAMED}", IS_RAINY)
RAW_CLEAR_SKY = _latest_raw_rows_sql(
    f"{_SUMMARY}, wind_speed, {_RENAMED}", IS_CLEAR_SKY
)
RAW_EXTREME = _latest_raw_rows_sql(
    f"{_SUMMARY}, wind_speed, visibility, {_RENAMED}", IS_EXTREME
)
RAW_HEATWAVE = _latest_raw_rows_sql(f"{_SUMMARY}, {_RENAMED}", IS_HEATWAVE)
