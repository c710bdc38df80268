"""Predict rain from measurements alone, so that readings without a description can also be classified."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.conditions import is_plausible, is_rainy
from skytally.models.linear import LinearModel, fit_logistic_regression
from skytally.sources.scratch import checkpoint

# Rain, fog and snow all come with high humidity and low visibility. The last two clipped features separate them.
FEATURES = [
    "temperature",
    "pressure",
    "least(wind_speed, 40)",
    "humidity",
    "greatest(humidity - 70, 0)",
    "greatest(humidity - 85, 0)",
    "int(visibility <= 0)",
    "int(visibility >= 10000)",
    "least(greatest(visibility, 0), 10000)",
    "least(greatest(visibility, 0), 2000)",
    "least(greatest(temperature, -2), 3)",
]

# Default step sizes for rounding the measurements during training.
ROUNDING_STEPS = {
    "temperature": 1,
    "humidity": 1,
    "pressure": 1,
    "wind_speed": 1,
    "visibility": 100,
}


def usable_readings(observations: DataFrame) -> DataFrame:
    """Keep timestamped readings with plausible measurements, and add `is_rainy` (null without a description)."""
    valid_df = observations.filter(
        F.col("created_at").isNotNull()
        & is_plausible("temperature", "humidity", "pressure")
    )
    return valid_df.withColumn(
        "is_rainy", F.when(F.col("description") != "", is_rainy())
    )


def train(
    readings: DataFrame, steps: Mapping[str, float] = ROUNDING_STEPS
) -> LinearModel:
    """Fit a logistic regression for rain on the labelled rows from `usable_readings`.

    Measurements are binned by rounding to `steps`, so the solver iterates over a small table of bin counts regardless
    of the number of readings. Measurements missing from `steps` are not rounded.
    """
    rounded = (
        (
            f"rint({name} / {steps[name]}) * {steps[name]} AS {name}"
            if name in steps
            else name
        )
        for name in ROUNDING_STEPS
    )
    bin_counts = (
        readings.filter("is_rainy IS NOT NULL")
        .groupBy(*map(F.expr, rounded), "is_rainy")
        .count()
    )
    return fit_logistic_regression(
        checkpoint(bin_counts), FEATURES, "is_rainy", "count", penalty=0.001
    )


def with_rain_probability(readings: DataFrame, model: LinearModel) -> DataFrame:
    """Add `rain_probability`, from 0 to 1."""
    return readings.withColumn("rain_probability", 1 / (1 + F.exp(-model.score())))
