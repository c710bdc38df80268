"""Independent DuckDB reference queries that the tests compare with the output of the multi-stage jobs."""

from skytally.ingest.sql import STAMP_ROWS
from skytally.replication.sql import MERGE_REPLICA_CURRENT
from skytally.reports import sql as reports
from skytally.warehouse.sql import build_conform_sql

REPLIES_TO_LATEST_REPORT = f"""
SELECT DISTINCT ON (city) city, country, temperature, humidity::BIGINT AS humidity, wind_speed, description,
    strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f') AS created_at, 1::BIGINT AS row_num
FROM ({STAMP_ROWS}) accepted ORDER BY accepted.created_at DESC, request_id DESC
"""

SYNC_POST_TRANSFORM = build_conform_sql(f"({MERGE_REPLICA_CURRENT})")

_PLACES = "count(DISTINCT (city, country))"
_CITIES = "count(DISTINCT city)"
_SHARED_MATCHES = {
    "hottest": _PLACES,
    "windiest": _PLACES,
    "rainy": f"count(*) FILTER ({reports.IS_RAINY})",
    "clear_sky": f"count(*) FILTER ({reports.IS_CLEAR_SKY})",
    "extreme": f"count(*) FILTER ({reports.IS_EXTREME})",
    "heatwave": f"count(*) FILTER ({reports.IS_HEATWAVE})",
}


def _report_counts_sql(
    source: str, limited: dict[str, str], unlimited: dict[str, str]
) -> str:
    structs = [
        f"{{report: '{name}', rows_matched: {count_sql}, "
        f"rows_written: least({count_sql}, {10 if name in limited else 'NULL'})}}"
        for name, count_sql in (limited | unlimited).items()
    ]
    return f"SELECT unnest([{', '.join(structs)}], recursive := true) FROM {source}"


PUBLISH_TYPED_REPORTS = _report_counts_sql(
    "observations",
    limited={
        "preview": "count(*)",
        "city_rows": f"count(*) FILTER ({reports.IS_CITY})",
        **_SHARED_MATCHES,
    },
    unlimited={
        "row_count": "1",
        "time_range": f"count(*) FILTER ({reports.IS_IN_RANGE})",
        "latest_per_city": _CITIES,
    },
)

PUBLISH_RAW_REPORTS = _report_counts_sql(
    reports.RAW_READINGS,
    limited={"raw_city_history": f"count(*) FILTER ({reports.IS_CITY})"}
    | {f"raw_{name}": count_sql for name, count_sql in _SHARED_MATCHES.items()},
    unlimited={
        "raw_row_count": "1",
        "raw_extract": "count(*)",
        "raw_latest_per_city": _CITIES,
        "raw_latest_report": _CITIES,
    },
)
