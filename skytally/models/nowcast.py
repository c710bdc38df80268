"""Forecast each place's mean temperature for the next hour."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.conditions import is_plausible
from skytally.functions.times import timestamp_lit, period_start, seconds
from skytally.models.linear import LinearModel, fit_ridge_regression
from skytally.schemas import PLACE_KEYS

_HOUR_S = 3600


def _clip_change_sql(change_expr: str) -> str:
    """Return SQL that clips a temperature change to a realistic hourly range, so stored zeros cannot skew the fit."""
    return f"least(greatest(coalesce({change_expr}, 0), -4), 4)"


# Lead time in hours from this hour's mean reading time to the middle of the next hour, and the solar angle halfway.
_LEAD_HOURS = "(1.5 - mean_minute / 60)"
_SUN_ANGLE = f"radians(15 * (hour(hour_start) + 1.5 - {_LEAD_HOURS} / 2) + longitude)"

FEATURES = [
    f"{_LEAD_HOURS} * sin({_SUN_ANGLE})",
    f"{_LEAD_HOURS} * cos({_SUN_ANGLE})",
    _clip_change_sql("last_temperature - avg_temperature"),
    _clip_change_sql("avg_temperature - previous_temperature"),
]


def build_hourly_history(observations: DataFrame) -> DataFrame:
    """Aggregate plausible readings per place and hour, adding the mean temperatures of the previous and next hours."""
    hourly_df = (
        observations.filter(
            F.col("created_at").isNotNull() & is_plausible("temperature", "humidity")
        )
        .groupBy(*PLACE_KEYS, period_start("created_at", _HOUR_S).alias("hour_start"))
        .agg(
            F.avg("temperature").alias("avg_temperature"),
            F.max_by("temperature", "created_at").alias("last_temperature"),
            F.avg(F.minute("created_at")).alias("mean_minute"),
            F.max_by("longitude", F.abs("longitude")).alias("longitude"),
        )
    )
    window = Window.partitionBy(*PLACE_KEYS).orderBy("hour_start")

    def mean_at_offset(offset: int) -> Column:
        is_adjacent = F.lead("hour_start", offset).over(window) == F.col(
            "hour_start"
        ) + seconds(offset * _HOUR_S)
        return F.when(is_adjacent, F.lead("avg_temperature", offset).over(window))

    return hourly_df.withColumns(
        {
            "previous_temperature": mean_at_offset(-1),
            "next_temperature": mean_at_offset(1),
        }
    )


def train(history: DataFrame, cutoff: datetime) -> LinearModel:
    """Fit the next-hour temperature change on pairs of consecutive hours that both ended by `cutoff`."""
    has_ended = F.col("hour_start") <= timestamp_lit(cutoff - timedelta(hours=2))
    train_df = history.filter(F.col("next_temperature").isNotNull() & has_ended)
    return fit_ridge_regression(
        train_df,
        FEATURES,
        _clip_change_sql("next_temperature - avg_temperature"),
        penalty=0.01,
    )


def with_forecast(history: DataFrame, model: LinearModel) -> DataFrame:
    """Add `predicted_next`, using no features from after the row's own hour."""
    return history.withColumn(
        "predicted_next", F.col("avg_temperature") + model.score()
    )
