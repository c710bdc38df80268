"""The eleven report queries on the raw replica.

Duplicate and malformed records are included; an invalid field defaults to '' or 0. Timestamps remain strings and
sort lexicographically. Each query parses only the fields it needs, and text searches skip payloads that cannot
contain the search term. To run many queries, parse once with `parsed` and pass that result instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions import conditions
from skytally.replication import payloads
from skytally.reports import questions
from skytally.reports.questions import ReportResult, ReportCriteria, ReportQuery
from skytally.schemas import PLACE_KEYS

FIELDS = [field for field in payloads.PAYLOAD if field != "trace_id"]
RECENCY_ORDER = ["created_at", "id", "raw_id"]

_SUMMARY_COLUMNS = ["city", "country", "temperature", "humidity"]
_CONDITION_COLUMN = "description AS weather_condition"
_TIMESTAMP_COLUMN = "created_at AS timestamp"


def parsed(records: DataFrame) -> DataFrame:
    """Parse every field the queries need, keeping `raw_id` as a tiebreaker."""
    return payloads.extract(records, FIELDS, keep=["raw_id"])


def _fields(records: DataFrame, *fields: str, mentioning: str = "") -> DataFrame:
    if "payload" not in records.columns:
        return records.select("raw_id", *fields)
    return payloads.extract(
        records.filter(payloads.may_contain(mentioning)), fields, keep=["raw_id"]
    )


def _extract_readings(
    records: DataFrame, *extra_fields: str, mentioning: str = ""
) -> DataFrame:
    return _fields(
        records,
        "id",
        *_SUMMARY_COLUMNS,
        *extra_fields,
        "description",
        "created_at",
        mentioning=mentioning
    )


def _get_latest_matches(
    matches_df: DataFrame, criteria: ReportCriteria, columns: list[str]
) -> ReportResult:
    return questions.first(
        matches_df,
        [F.desc(column) for column in RECENCY_ORDER],
        criteria.limit,
        columns,
    )


def _report_columns(*extra_columns: str) -> list[str]:
    return [*_SUMMARY_COLUMNS, *extra_columns, _CONDITION_COLUMN, _TIMESTAMP_COLUMN]


def row_count(records: DataFrame, _criteria: ReportCriteria) -> ReportResult:
    """Count the records without reading their payloads."""
    return questions.count_rows(records)


def extract(records: DataFrame, _criteria: ReportCriteria) -> ReportResult:
    """Parse every record into structured columns."""
    return questions.unlimited_result(_fields(records, *FIELDS).drop("raw_id"))


def latest_per_city(
    records: DataFrame, _criteria: ReportCriteria | None = None
) -> ReportResult:
    """Return the latest record for each city name, using the payload's field names."""
    columns = [*_SUMMARY_COLUMNS[1:], "wind_speed", "description", "created_at"]
    return questions.get_latest_per_city(
        _extract_readings(records, "wind_speed"), RECENCY_ORDER, columns
    )


def latest_report(records: DataFrame, _criteria: ReportCriteria) -> ReportResult:
    """Return the latest record for each city name, using the report's column names."""
    return questions.get_latest_per_city(
        _extract_readings(records), RECENCY_ORDER, _report_columns()[1:]
    )


def hottest(records: DataFrame, criteria: ReportCriteria) -> ReportResult:
    """Return the top places by maximum temperature."""
    return questions.get_top_places(
        _fields(records, *PLACE_KEYS, "temperature"), "temperature", criteria.limit
    )


def windiest(records: DataFrame, criteria: ReportCriteria) -> ReportResult:
    """Return the top places by maximum wind speed."""
    return questions.get_top_places(
        _fields(records, *PLACE_KEYS, "wind_speed"), "wind_speed", criteria.limit
    )


def city_history(records: DataFrame, criteria: ReportCriteria) -> ReportResult:
    """Return the latest readings for one city name, regardless of country."""
    readings_df = _extract_readings(
        records, "pressure", "wind_speed", mentioning=criteria.city
    )
    columns = [
        _TIMESTAMP_COLUMN,
        "temperature",
        "humidity",
        "pressure",
        "wind_speed",
        _CONDITION_COLUMN,
    ]
    return _get_latest_matches(
        readings_df.filter(F.col("city") == criteria.city), criteria, columns
    )


def rainy(records: DataFrame, criteria: ReportCriteria) -> ReportResult:
    """Return the latest records that mention rain."""
    readings_df = _extract_readings(records, "wind_speed", mentioning=conditions.RAIN)
    return _get_latest_matches(
        readings_df.filter(conditions.is_rainy()),
        criteria,
        _report_columns("wind_speed"),
    )


def clear_sky(records: DataFrame, criteria: ReportCriteria) -> ReportResult:
    """Return the latest records that report a clear sky."""
    readings_df = _extract_readings(
        records, "wind_speed", mentioning=conditions.CLEAR_SKY
    )
    return _get_latest_matches(
        readings_df.filter(conditions.is_clear_sky()),
        criteria,
        _report_columns("wind_speed"),
    )


def extreme(records: DataFrame, criteria: ReportCriteria) -> ReportResult:
    """Return the latest records with high wind or low visibility, including a visibility that defaults to 0."""
    matches_df = _extract_readings(records, "wind_speed", "visibility").filter(
        conditions.is_extreme(criteria.thresholds)
    )
    return _get_latest_matches(
        matches_df, criteria, _report_columns("wind_speed", "visibility")
    )


def heatwave(records: DataFrame, criteria: ReportCriteria) -> ReportResult:
    """Return the latest records with both high temperature and high humidity."""
    return _get_latest_matches(
        _extract_readings(records).filter(conditions.is_heatwave(criteria.thresholds)),
        criteria,
        _report_columns(),
    )


EXTRACT_REPORT = "raw_extract"

REPORT_QUERIES: dict[str, ReportQuery] = {
    "raw_row_count": row_count,
    EXTRACT_REPORT: extract,
    "raw_latest_per_city": latest_per_city,
    "raw_latest_report": latest_report,
    "raw_hottest": hottest,
    "raw_windiest": windiest,
    "raw_city_history": city_history,
    "raw_rainy": rainy,
    "raw_clear_sky": clear_sky,
    "raw_extreme": extreme,
    "raw_heatwave": heatwave,
}
