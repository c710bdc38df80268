"""Weather condition predicates shared by reports, episodes and alerts."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.schemas import NO_TRACE_ID

# Valid sensor ranges in metric units. Values in kelvin or pascals and defaulted zeros fall outside them.
PLAUSIBLE_RANGES = {
    "temperature": (-90, 60),
    "humidity": (1, 100),
    "pressure": (800, 1100),
    "wind_speed": (0, 120),
    "visibility": (0, 100_000),
}


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for extreme weather and heatwaves. All comparisons are strict."""

    wind_speed: float = 10
    visibility: int = 2000
    temperature: float = 35
    humidity: int = 70


DEFAULT_THRESHOLDS = Thresholds()

RAIN = "rain"
CLEAR_SKY = "clear sky"


def is_rainy() -> Column:
    """Return whether the description contains "rain" (case-sensitive), regardless of intensity."""
    return F.col("description").contains(RAIN)


def is_clear_sky() -> Column:
    """Return whether the description contains "clear sky"."""
    return F.col("description").contains(CLEAR_SKY)


def is_extreme(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return whether wind speed is above its threshold or visibility is below its threshold."""
    return (F.col("wind_speed") > thresholds.wind_speed) | (
        F.col("visibility") < thresholds.visibility
    )


def is_heatwave(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return whether both temperature and humidity exceed their thresholds."""
    return (F.col("temperature") > thresholds.temperature) & (
        F.col("humidity") > thresholds.humidity
    )


def is_double_write_copy() -> Column:
    """Return whether the row is the untraced copy of a double-written reading. Never null."""
    return F.col("trace_id").eqNullSafe(NO_TRACE_ID)


def is_plausible(*measurements: str) -> Column:
    """Return whether all the given measurements are within their plausible ranges (inclusive)."""
    return F.expr(
        " AND ".join(
            "{} BETWEEN {} AND {}".format(name, *PLAUSIBLE_RANGES[name])
            for name in measurements
        )
    )


def has_position() -> Column:
    """Return whether the coordinates are in range and are not the (0, 0) placeholder for missing values."""
    return F.expr(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude != 0 OR longitude != 0)"
    )
