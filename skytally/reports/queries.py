"""Entry points that run the standard reports against a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.reports import raw, typed
from skytally.reports.questions import ReportCriteria
from skytally.sources.datasets import load, load_dated, load_for_parsing

DEFAULT_CRITERIA = ReportCriteria(
    city="Velmorra", start=datetime(2025, 2, 1), end=datetime(2025, 2, 28)
)


def preview(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return ten rows of the operational table."""
    return typed.preview(load(spark, data_dir, "observations"), criteria).report


def row_count(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Count the rows in the operational table."""
    return typed.row_count(load(spark, data_dir, "observations"), criteria).report


def city_rows(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return ten observations for one city."""
    return typed.city_rows(load(spark, data_dir, "observations"), criteria).report


def hottest(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the top ten places by maximum recorded temperature."""
    return typed.hottest(load(spark, data_dir, "observations"), criteria).report


def windiest(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the top ten places by maximum recorded wind speed."""
    return typed.windiest(load(spark, data_dir, "observations"), criteria).report


def time_range(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return all observations within a time range."""
    return typed.time_range(
        load_dated(spark, data_dir, "observations"), criteria
    ).report


def rainy(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the ten latest observations that mention rain."""
    return typed.rainy(load(spark, data_dir, "observations"), criteria).report


def clear_sky(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the ten latest clear-sky observations."""
    return typed.clear_sky(load(spark, data_dir, "observations"), criteria).report


def extreme(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the ten latest observations with high wind or low visibility."""
    return typed.extreme(load(spark, data_dir, "observations"), criteria).report


def heatwave(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the ten latest observations with both high temperature and high humidity."""
    return typed.heatwave(load(spark, data_dir, "observations"), criteria).report


def latest_per_city(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the latest observation for each city."""
    return typed.latest_per_city(load(spark, data_dir, "observations"), criteria).report


def raw_row_count(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Count the records in the raw replica."""
    return raw.row_count(load(spark, data_dir, "raw_records"), criteria).report


def raw_extract(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Parse every record in the raw replica into structured weather columns."""
    return raw.extract(
        load_for_parsing(spark, data_dir, "raw_records"), criteria
    ).report


def raw_latest_per_city(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the latest raw record for each city, using the payload's field names."""
    return raw.latest_per_city(
        load_for_parsing(spark, data_dir, "raw_records"), criteria
    ).report


def raw_latest_report(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the latest raw record for each city, using the report's column names."""
    return raw.latest_report(
        load_for_parsing(spark, data_dir, "raw_records"), criteria
    ).report


def raw_hottest(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the top ten places by maximum temperature in the raw replica."""
    return raw.hottest(
        load_for_parsing(spark, data_dir, "raw_records"), criteria
    ).report


def raw_windiest(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the top ten places by maximum wind speed in the raw replica."""
    return raw.windiest(
        load_for_parsing(spark, data_dir, "raw_records"), criteria
    ).report


def raw_city_history(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the ten latest readings for one city in the raw replica."""
    return raw.city_history(
        load_for_parsing(spark, data_dir, "raw_records"), criteria
    ).report


def raw_rainy(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the ten latest raw records that mention rain."""
    return raw.rainy(load_for_parsing(spark, data_dir, "raw_records"), criteria).report


def raw_clear_sky(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the ten latest raw records that report a clear sky."""
    return raw.clear_sky(
        load_for_parsing(spark, data_dir, "raw_records"), criteria
    ).report


def raw_extreme(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the ten latest raw records with high wind or low visibility."""
    return raw.extreme(
        load_for_parsing(spark, data_dir, "raw_records"), criteria
    ).report


def raw_heatwave(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the ten latest raw records with both high temperature and high humidity."""
    return raw.heatwave(
        load_for_parsing(spark, data_dir, "raw_records"), criteria
    ).report
