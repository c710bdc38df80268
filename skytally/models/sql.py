"""The rows that the predictors return, without their predictions, as DuckDB SQL. The tests compare the two."""

_USABLE = "created_at IS NOT NULL AND temperature BETWEEN -90 AND 60 AND humidity BETWEEN 1 AND 100"
_HELD_OUT = "created_at >= TIMESTAMP '2025-01-01'"

RAIN_CLASSIFIER_ROWS = f"""
SELECT id, contains(nullif(description, ''), 'rain') AS is_rainy FROM observations
WHERE {_USABLE} AND pressure BETWEEN 800 AND 1100 AND {_HELD_OUT}
"""

IMPUTE_FEELS_LIKE_ROWS = f"""
SELECT id, feels_like = 0 AS is_missing, feels_like FROM observations WHERE {_USABLE} AND (is_missing OR {_HELD_OUT})
"""

TEMPERATURE_NOWCAST_ROWS = f"""
WITH hours AS (
    SELECT city, country, date_trunc('hour', created_at) AS hour_start, avg(temperature) AS avg_temperature
    FROM observations WHERE {_USABLE} AND {_HELD_OUT} GROUP BY ALL
)
SELECT h.*, n.avg_temperature AS next_temperature FROM hours h
LEFT JOIN hours n ON n.city = h.city AND n.country = h.country AND n.hour_start = h.hour_start + INTERVAL 1 HOUR
"""
