"""Independent DuckDB SQL reference implementations of the warehouse queries, used by tests to verify results."""

CREATED_AT_EXPR = (
    "date_trunc('second', coalesce(created_at, TIMESTAMP '2025-03-15 00:00:00'))"
)


def build_conform_sql(source: str) -> str:
    """Build the SQL that conforms the operational rows in `source` to the warehouse schema."""
    return f"""
    SELECT city, country, latitude, longitude, temperature::FLOAT AS temperature, feels_like::FLOAT AS feels_like,
        humidity::SMALLINT AS humidity, pressure::INT AS pressure, wind_speed::FLOAT AS wind_speed,
        wind_direction::INT AS wind_direction, description, coalesce(visibility, 0)::BIGINT AS visibility, is_daytime,
        {CREATED_AT_EXPR} AS created_at, trace_id, strftime({CREATED_AT_EXPR}, '%Y%m')::INT AS "month"
    FROM {source}
    WHERE humidity BETWEEN 0 AND 255 AND pressure BETWEEN 0 AND 65535 AND wind_direction BETWEEN 0 AND 65535
        AND coalesce(visibility, 0) BETWEEN 0 AND 4294967295
    """


CONFORM_WAREHOUSE = build_conform_sql("observations")

LOAD_WAREHOUSE = CONFORM_WAREHOUSE

WAREHOUSE_LAYOUT = f"""
SELECT "month", count(*) AS n_rows, count(DISTINCT (city, country)) AS n_places,
    min(created_at) AS first_at, max(created_at) AS last_at
FROM ({LOAD_WAREHOUSE}) GROUP BY ALL
"""

EXPIRE_ROWS = (
    f"FROM ({LOAD_WAREHOUSE}) WHERE created_at > TIMESTAMP '2024-03-15 00:00:00'"
)

BACKFILL_WAREHOUSE = build_conform_sql("""(
    FROM (SELECT DISTINCT ON (id) * FROM staged_observations ANTI JOIN observations USING (id) ORDER BY line_id DESC)
    WHERE COLUMNS(* EXCLUDE (visibility, created_at, trace_id)) IS NOT NULL
)""")
