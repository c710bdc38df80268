"""What the analyses return, stated independently as DuckDB SQL. The tests compare the two."""

from skytally.reports.sql import IS_CLEAR_SKY, IS_EXTREME, IS_HEATWAVE, IS_RAINY

_DATED_OBSERVATIONS = "(SELECT *, created_at::DATE AS created_date FROM observations WHERE created_at IS NOT NULL)"

_HAS_POSITION = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)"

_HAVERSINE_KM = """2 * 6371 * asin(least(1, sqrt(pow(sin(radians(a.latitude - b.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2))))"""

DAILY_CITY_SUMMARY = f"""
SELECT city, country, created_date, count(*) AS n_readings, min(temperature) AS min_temperature,
    max(temperature) AS max_temperature, avg(temperature) AS avg_temperature, max(wind_speed) AS max_wind_speed,
    count(*) FILTER ({IS_RAINY}) AS n_rainy, count(*) FILTER ({IS_EXTREME}) AS n_extreme,
    count(*) FILTER ({IS_HEATWAVE}) AS n_heatwave, first(description ORDER BY n DESC, description) AS main_description
FROM (
    SELECT *, count(*) OVER (PARTITION BY city, country, created_date, description) AS n
    FROM {_DATED_OBSERVATIONS} WHERE trace_id IS DISTINCT FROM 'no_trace_id'
) GROUP BY city, country, created_date
"""

MONTHLY_COUNTRY_ROLLUP = f"""
SELECT CASE grouping("month", country, city)
    WHEN 0 THEN 'city' WHEN 1 THEN 'country' WHEN 3 THEN 'month' ELSE 'total' END
        AS scope,
    "month", country, city, count(*) AS n_rows, count(DISTINCT place) AS n_places, max(temperature) AS max_temperature,
    max(wind_speed) AS max_wind_speed, avg({IS_RAINY}::INT) AS rainy_share
FROM (SELECT *, strftime(created_at, '%Y%m')::INT AS "month", [city, country] AS place FROM {_DATED_OBSERVATIONS})
GROUP BY ROLLUP ("month", country, city) HAVING count(*) > 0
"""

DAILY_HOTTEST_PLACES = f"""
SELECT created_date, row_number() OVER (PARTITION BY created_date ORDER BY temperature DESC, city, country)::INT
        AS place_rank,
    city, country, temperature AS max_temperature, created_at AS peak_at
FROM (SELECT DISTINCT ON (created_date, city, country) * FROM {_DATED_OBSERVATIONS} ORDER BY temperature DESC, created_at)
QUALIFY place_rank <= 10
"""

POLLING_GAPS = f"""
SELECT *, epoch_us(gap_end) - epoch_us(gap_start) AS gap_us, gap_us // 120000000 - 1 AS missed_sweeps FROM (
    SELECT city, country, lag(created_at) OVER (PARTITION BY city, country ORDER BY created_at) AS gap_start,
        created_at AS gap_end
    FROM {_DATED_OBSERVATIONS}
) WHERE gap_us > 240000000
"""

WEATHER_EPISODES = f"""
WITH judged AS (
    SELECT *, unnest(['rain', 'clear_sky', 'extreme', 'heatwave']) AS kind,
        unnest([{IS_RAINY}, {IS_CLEAR_SKY}, {IS_EXTREME}, {IS_HEATWAVE}]) AS holds
    FROM {_DATED_OBSERVATIONS}
), linked AS (
    SELECT *, lag(holds) OVER w AND created_at <= lag(created_at) OVER w + INTERVAL 600 SECOND AS goes_on
    FROM judged WINDOW w AS (PARTITION BY city, country, kind ORDER BY created_at, id)
), numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY city, country, kind ORDER BY created_at, id) AS n
    FROM linked WHERE holds
)
SELECT kind, first(id ORDER BY created_at, id) AS first_id, city, country, min(created_at) AS started_at,
    max(created_at) AS ended_at, count(*) AS n_rows, max(temperature) AS max_temperature,
    max(wind_speed) AS max_wind_speed
FROM numbered GROUP BY kind, city, country, n
"""

TEMPERATURE_SPIKES = f"""
SELECT id, city, country, created_at, temperature,
    min(temperature) OVER w AS prior_min, max(temperature) OVER w AS prior_max, count(*) OVER w AS n_prior
FROM {_DATED_OBSERVATIONS}
WINDOW w AS (
    PARTITION BY city, country ORDER BY epoch_us(created_at) RANGE BETWEEN 1800000000 PRECEDING AND 1 PRECEDING
)
QUALIFY round(temperature - prior_max, 2) >= 5 OR round(prior_min - temperature, 2) >= 5
"""

NEIGHBOUR_TEMPERATURE_CHECK = f"""
WITH sites AS (
    SELECT latitude, longitude, date_trunc('hour', created_at) AS hour_start,
        last(temperature ORDER BY created_at, id) AS temperature
    FROM {_DATED_OBSERVATIONS} WHERE {_HAS_POSITION} GROUP BY 1, 2, 3
)
SELECT a.*, count(b.temperature) AS n_neighbours, min(b.temperature) AS neighbour_min,
    list(b.temperature ORDER BY b.temperature)[(count(*) + 1) // 2] AS neighbour_median,
    max(b.temperature) AS neighbour_max
FROM sites a LEFT JOIN sites b
    ON a.hour_start = b.hour_start AND (a.latitude <> b.latitude OR a.longitude <> b.longitude)
    AND {_HAVERSINE_KM} <= 50
GROUP BY 1, 2, 3, 4
"""

EXTREME_WEATHER_REGIONS = f"""
WITH RECURSIVE sites AS MATERIALIZED (
    SELECT created_date, latitude, longitude, count(*) AS n_rows,
        row_number() OVER (ORDER BY created_date, latitude, longitude) AS n
    FROM {_DATED_OBSERVATIONS} WHERE {IS_EXTREME} AND {_HAS_POSITION} GROUP BY 1, 2, 3
), links AS MATERIALIZED (
    SELECT a.n AS here, b.n AS there
    FROM sites a JOIN sites b ON a.created_date = b.created_date AND {_HAVERSINE_KM} <= 30
), reach AS (
    SELECT n AS here, n AS there FROM sites
    UNION SELECT reach.here, links.there FROM reach JOIN links ON reach.there = links.here
)
SELECT s.* EXCLUDE n, head.latitude AS region_latitude, head.longitude AS region_longitude, region_sites
FROM (SELECT here, min(there) AS least_n, count(*) AS region_sites FROM reach GROUP BY here)
JOIN sites s ON s.n = here JOIN sites head ON head.n = least_n
"""
