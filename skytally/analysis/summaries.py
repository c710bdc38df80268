"""Daily and monthly aggregations of observations. Rows with a null `created_at` are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions import conditions
from skytally.functions.conditions import DEFAULT_THRESHOLDS, Thresholds
from skytally.functions.times import date_of, year_month
from skytally.schemas import PLACE_KEYS
from skytally.sources.merge import upsert
from skytally.sources.scratch import checkpoint
from skytally.sources.table import Table


def dated(observations: DataFrame) -> DataFrame:
    """Drop rows with a null `created_at` and add a `created_date` column."""
    return observations.filter("created_at IS NOT NULL").withColumn(
        "created_date", date_of("created_at")
    )


def daily_summary(
    observations: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate weather metrics per place and day, excluding untraced double-write duplicates."""
    by_description = (
        dated(observations.filter(~conditions.is_double_write_copy()))
        .groupBy(*PLACE_KEYS, "created_date", "description")
        .agg(
            F.count("*").alias("n"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.sum("temperature").alias("sum_temperature"),
            F.max("wind_speed").alias("max_wind_speed"),
            F.count_if(conditions.is_rainy()).alias("n_rainy"),
            F.count_if(conditions.is_extreme(thresholds)).alias("n_extreme"),
            F.count_if(conditions.is_heatwave(thresholds)).alias("n_heatwave"),
        )
    )
    return by_description.groupBy(*PLACE_KEYS, "created_date").agg(
        F.sum("n").alias("n_readings"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.expr("sum(sum_temperature) / sum(n) AS avg_temperature"),
        F.max("max_wind_speed").alias("max_wind_speed"),
        *(
            F.sum(count_col).alias(count_col)
            for count_col in ("n_rainy", "n_extreme", "n_heatwave")
        ),
        F.expr("min_by(description, struct(-n, description)) AS main_description"),
    )


def publish_daily_summary(
    observations: DataFrame, target: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Upsert `daily_summary` into `target` by date, leaving other dates unchanged, and return the full table."""
    table = Table(observations.sparkSession, target)
    upsert(
        table,
        checkpoint(daily_summary(observations, thresholds)),
        ["created_date"],
        order=["created_date", *PLACE_KEYS],
    )
    return table.read()


def monthly_rollup(observations: DataFrame) -> DataFrame:
    """Aggregate by month, country and city, with subtotals and a grand total labelled by `scope`."""
    # Pre-aggregate by month and place so the rollup does not expand every input row into four grouping sets.
    place_stats = (
        observations.filter("created_at IS NOT NULL")
        .groupBy(year_month("created_at").alias("month"), "country", "city")
        .agg(
            F.count("*").alias("n"),
            F.count_if(conditions.is_rainy()).alias("n_rainy"),
            F.max("temperature").alias("temperature"),
            F.max("wind_speed").alias("wind_speed"),
        )
    )
    groups = place_stats.withColumn("place", F.struct(*PLACE_KEYS)).rollup(
        "month", "country", "city"
    )
    return groups.agg(
        F.expr(
            "array('city', 'country', 'month', 'total')[bit_count(grouping_id())] AS scope"
        ),
        F.sum("n").alias("n_rows"),
        F.count_distinct("place").alias("n_places"),
        F.max("temperature").alias("max_temperature"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.expr("sum(n_rainy) / sum(n) AS rainy_share"),
    ).selectExpr("scope", "* EXCEPT (scope)")


def daily_hottest(observations: DataFrame, places_per_day: int = 10) -> DataFrame:
    """Rank each day's hottest places, with the timestamp at which each first reached its peak."""
    peaks = (
        dated(observations)
        .groupBy("created_date", *PLACE_KEYS)
        .agg(
            F.max("temperature").alias("max_temperature"),
            F.expr("min_by(created_at, struct(-temperature, created_at)) AS peak_at"),
        )
    )
    # Spark applies the per-day rank limit within each task before shuffling for this window.
    rank_window = Window.partitionBy("created_date").orderBy(
        F.desc("max_temperature"), *PLACE_KEYS
    )
    return (
        peaks.withColumn("place_rank", F.row_number().over(rank_window))
        .filter(F.col("place_rank") <= places_per_day)
        .select("created_date", "place_rank", *PLACE_KEYS, "max_temperature", "peak_at")
    )
