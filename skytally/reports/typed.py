"""The eleven report queries over typed rows from the operational table or the warehouse.

Readings are not deduplicated. Rows with a null timestamp sort as the latest.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions import conditions
from skytally.functions.times import as_utc, timestamp_lit, year_month
from skytally.reports import questions
from skytally.reports.questions import ReportResult, ReportCriteria, ReportQuery
from skytally.sources.table import DAY_COLUMN, filter_day_range
from skytally.warehouse.layout import MONTH

_SUMMARY_COLUMNS = ["city", "country", "temperature", "humidity"]


def _get_tiebreaker(rows: DataFrame) -> str:
    """Return the tiebreaker column: `id`, or `trace_id` for the warehouse, which has no `id`."""
    return "id" if "id" in rows.columns else "trace_id"


def _get_latest_matches(
    rows: DataFrame, condition: Column, criteria: ReportCriteria, *columns: str
) -> ReportResult:
    order = [F.desc_nulls_first("created_at"), F.desc(_get_tiebreaker(rows))]
    result = questions.first(
        rows.filter(condition),
        order,
        criteria.limit,
        [*_SUMMARY_COLUMNS, *columns, "description"],
    )
    return replace(result, condition=condition)


def _get_earliest_matches(
    rows: DataFrame, condition: Column, criteria: ReportCriteria
) -> ReportResult:
    result = questions.first(
        rows.filter(condition).drop(DAY_COLUMN), [_get_tiebreaker(rows)], criteria.limit
    )
    return replace(result, condition=condition)


def preview(rows: DataFrame, criteria: ReportCriteria) -> ReportResult:
    """Return the first stored rows."""
    return _get_earliest_matches(rows, F.lit(True), criteria)


def row_count(rows: DataFrame, _criteria: ReportCriteria) -> ReportResult:
    """Return the row count."""
    return questions.count_rows(rows)


def city_rows(rows: DataFrame, criteria: ReportCriteria) -> ReportResult:
    """Return the first stored rows for one city name, regardless of country."""
    return _get_earliest_matches(rows, F.col("city") == criteria.city, criteria)


def hottest(rows: DataFrame, criteria: ReportCriteria) -> ReportResult:
    """Return the top places by maximum recorded temperature."""
    return questions.get_top_places(rows, "temperature", criteria.limit)


def windiest(rows: DataFrame, criteria: ReportCriteria) -> ReportResult:
    """Return the top places by maximum recorded wind speed."""
    return questions.get_top_places(rows, "wind_speed", criteria.limit)


def time_range(rows: DataFrame, criteria: ReportCriteria) -> ReportResult:
    """Return all rows in a time range, pruning the warehouse by month and tables with `DAY_COLUMN` by day."""
    rows = filter_day_range(
        rows, as_utc(criteria.start).date(), as_utc(criteria.end).date()
    )
    start = timestamp_lit(criteria.start)
    end = timestamp_lit(criteria.end)
    if MONTH in rows.columns:
        rows = rows.filter(F.col(MONTH).between(year_month(start), year_month(end)))
    return questions.unlimited_result(
        rows.filter(F.col("created_at").between(start, end))
    )


def rainy(rows: DataFrame, criteria: ReportCriteria) -> ReportResult:
    """Return the latest rows whose description mentions rain."""
    return _get_latest_matches(rows, conditions.is_rainy(), criteria, "wind_speed")


def clear_sky(rows: DataFrame, criteria: ReportCriteria) -> ReportResult:
    """Return the latest rows that report a clear sky."""
    return _get_latest_matches(rows, conditions.is_clear_sky(), criteria, "wind_speed")


def extreme(rows: DataFrame, criteria: ReportCriteria) -> ReportResult:
    """Return the latest rows with high wind or low visibility."""
    return _get_latest_matches(
        rows,
        conditions.is_extreme(criteria.thresholds),
        criteria,
        "wind_speed",
        "visibility",
    )


def heatwave(rows: DataFrame, criteria: ReportCriteria) -> ReportResult:
    """Return the latest rows with both high temperature and high humidity."""
    return _get_latest_matches(
        rows, conditions.is_heatwave(criteria.thresholds), criteria
    )


def latest_per_city(rows: DataFrame, _criteria: ReportCriteria) -> ReportResult:
    """Return the latest row for each city name, regardless of country."""
    recency_order = [
        F.col("created_at").isNull().alias("is_undated"),
        "created_at",
        _get_tiebreaker(rows),
    ]
    return questions.get_latest_per_city(
        rows, recency_order, [*_SUMMARY_COLUMNS[1:], "description", "created_at"]
    )


QUESTIONS: dict[str, ReportQuery] = {
    "preview": preview,
    "row_count": row_count,
    "city_rows": city_rows,
    "hottest": hottest,
    "windiest": windiest,
    "time_range": time_range,
    "rainy": rainy,
    "clear_sky": clear_sky,
    "extreme": extreme,
    "heatwave": heatwave,
    "latest_per_city": latest_per_city,
}
