"""Named analysis queries over the operational table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skytally.analysis import series, spatial, summaries, volumes
from skytally.sources.datasets import load
from skytally.sources.scratch import new_scratch_path


def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a daily weather summary per place to a scratch directory, excluding double-write duplicates."""
    return summaries.publish_daily_summary(
        load(spark, data_dir, "observations"), new_scratch_path(spark, "daily")
    )


def monthly_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observations by month, country and city, with subtotals."""
    return summaries.monthly_rollup(load(spark, data_dir, "observations"))


def daily_hottest_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest places per day, with the timestamp of each peak."""
    return summaries.daily_hottest(load(spark, data_dir, "observations"))


def polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each place's time series where at least one polling sweep is missing."""
    return series.find_gaps(load(spark, data_dir, "observations"))


def weather_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When rain, clear sky, extreme weather or a heatwave began and ended at each place."""
    return series.find_episodes(load(spark, data_dir, "observations"))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers relative to a place's previous 30 minutes, such as defaulted zeros and wrong units."""
    return series.find_spikes(load(spark, data_dir, "observations"))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's hourly temperature with those of the other sites within 50 km."""
    return spatial.compare_neighbour_temperatures(load(spark, data_dir, "observations"))


def extreme_weather_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby sites with extreme weather on the same day into regions."""
    return spatial.find_extreme_regions(load(spark, data_dir, "observations"))


def approx_distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 30-day and cumulative distinct city counts."""
    return volumes.estimate_distinct_cities(load(spark, data_dir, "observations"))


def approx_heavy_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty cities by row count."""
    return volumes.top_cities_by_row_count(load(spark, data_dir, "observations"))


def balanced_time_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time boundaries that split a transfer into sixteen shards of nearly equal size."""
    return volumes.compute_time_boundaries(load(spark, data_dir, "observations"))
