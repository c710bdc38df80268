"""Impute the feels-like temperature for readings where the response omitted it and 0 was stored instead."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.conditions import is_plausible
from skytally.models.linear import LinearModel, fit_ridge_regression

# Water vapour pressure in hPa, by the Magnus formula.
_VAPOUR_PRESSURE = (
    "humidity / 100 * 6.105 * exp(17.27 * temperature / (237.7 + temperature))"
)

# Humidity raises the feels-like temperature. Wind lowers it, especially in cold weather.
FEATURES = [
    "temperature",
    "humidity",
    _VAPOUR_PRESSURE,
    "least(wind_speed, 40)",
    "least(wind_speed, 40) * least(temperature - 10, 0)",
]

# A larger difference between feels-like and measured temperature is a unit error and is excluded from training.
_MAX_DIFFERENCE = 40


def filter_valid_readings(observations: DataFrame) -> DataFrame:
    """Keep timestamped readings with plausible measurements, and flag absent feels-like values as `is_missing`."""
    valid_df = observations.filter(
        F.col("created_at").isNotNull() & is_plausible("temperature", "humidity")
    )
    return valid_df.withColumn("is_missing", F.col("feels_like") == 0)


def train(readings: DataFrame) -> LinearModel:
    """Fit a ridge regression for the difference between the feels-like and measured temperatures."""
    train_df = readings.filter(
        f"NOT is_missing AND abs(feels_like - temperature) <= {_MAX_DIFFERENCE}"
    )
    return fit_ridge_regression(
        train_df, FEATURES, "feels_like - temperature", penalty=0.001
    )


def with_prediction(readings: DataFrame, model: LinearModel) -> DataFrame:
    """Add `predicted_feels_like`."""
    return readings.withColumn(
        "predicted_feels_like", F.col("temperature") + model.score()
    )
