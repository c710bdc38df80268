"""Per-place time series analysis: gap, episode and spike detection."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions import conditions
from skytally.functions.conditions import DEFAULT_THRESHOLDS, Thresholds
from skytally.functions.times import micros_between, period_number, seconds
from skytally.ingest.poller import SWEEP_SECONDS
from skytally.operators.runs import find_runs
from skytally.operators.skew import lookup_join
from skytally.schemas import PLACE_KEYS


def find_gaps(observations: DataFrame, sweep_s: int = SWEEP_SECONDS) -> DataFrame:
    """Find gaps longer than two sweep intervals in each place's time series, with the number of missed sweeps.

    Such a gap cannot fit inside a time bucket of two intervals, so each bucket is pre-aggregated to its first
    and last timestamp. By default this leaves at most 360 rows per place and day, regardless of input size.
    """
    buckets = (
        observations.filter("created_at IS NOT NULL")
        .groupBy(*PLACE_KEYS, period_number("created_at", 2 * sweep_s))
        .agg(F.min("created_at").alias("gap_end"), F.max("created_at").alias("last_at"))
    )
    gap_start = F.lag("last_at").over(
        Window.partitionBy(*PLACE_KEYS).orderBy("gap_end")
    )
    sweep_us = sweep_s * 1_000_000
    return (
        buckets.select(*PLACE_KEYS, gap_start.alias("gap_start"), "gap_end")
        .withColumn("gap_us", micros_between("gap_start", "gap_end"))
        .filter(F.col("gap_us") > 2 * sweep_us)
        .withColumn("missed_sweeps", F.expr(f"gap_us div {sweep_us} - 1"))
    )


def find_episodes(
    observations: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    max_gap_s: int = 600,
) -> DataFrame:
    """Each place's unbroken runs of rain, clear sky, extreme weather and heatwave."""
    runs = find_runs(
        observations.filter("created_at IS NOT NULL"),
        keys=PLACE_KEYS,
        time="created_at",
        row_id="id",
        conditions={
            "rain": conditions.is_rainy(),
            "clear_sky": conditions.is_clear_sky(),
            "extreme": conditions.is_extreme(thresholds),
            "heatwave": conditions.is_heatwave(thresholds),
        },
        measures={
            "max_temperature": (F.max, F.col("temperature")),
            "max_wind_speed": (F.max, F.col("wind_speed")),
        },
        max_gap_s=max_gap_s,
    )
    return runs.select(
        "kind",
        "first_id",
        *PLACE_KEYS,
        "started_at",
        "ended_at",
        "n_rows",
        "max_temperature",
        "max_wind_speed",
    )


def _filter_volatile_periods(
    readings: DataFrame, period_s: int, min_range: float
) -> DataFrame:
    """Keep periods whose rounded temperature range, combined with an adjacent period, is at least `min_range`.

    Other periods cannot contain a spike or any of its lookback window. In normal weather few periods pass this filter.
    """
    readings = readings.withColumn("period", period_number("created_at", period_s))
    periods = readings.groupBy(*PLACE_KEYS, "period").agg(
        F.min("temperature").alias("low"), F.max("temperature").alias("high")
    )
    place_window = Window.partitionBy(*PLACE_KEYS).orderBy("period")
    frames = (place_window.rangeBetween(-1, 0), place_window.rangeBetween(0, 1))
    temp_range = F.greatest(
        *(F.max("high").over(frame) - F.min("low").over(frame) for frame in frames)
    )
    volatile_periods = (
        periods.withColumn("span", temp_range)
        .filter(F.round("span", 2) >= min_range)
        .select(*PLACE_KEYS, "period")
    )
    return lookup_join(
        readings,
        volatile_periods,
        volatile_periods.columns,
        "left_semi",
        spread_by=["id"],
    ).drop("period")


def find_spikes(
    observations: DataFrame, lookback_s: int = 1800, min_deviation: float = 5
) -> DataFrame:
    """Find readings at least `min_deviation` degrees outside their place's range over the previous `lookback_s` seconds.

    A sliding window frame would rescan the lookback for every row. Instead, time is bucketed into periods of
    `lookback_s` seconds, and each reading gets a copy shifted one period later (`is_echo`). A reading's lookback
    is then the earlier originals in its period plus the shifted copies at or after its timestamp. This takes two
    linear-time running aggregates per place and period. Identical readings are pre-aggregated into counts.
    """
    keys = [*PLACE_KEYS, "created_at", "temperature"]
    readings = _filter_volatile_periods(
        observations.filter("created_at IS NOT NULL").select("id", *keys),
        lookback_s,
        min_deviation,
    )
    with_shifted_copies = (
        readings.groupBy(*keys)
        .count()
        .withColumn("is_echo", F.explode(F.lit([False, True])))
        .withColumn(
            "created_at",
            F.col("created_at") + seconds(lookback_s) * F.col("is_echo").cast("int"),
        )
        .withColumns(
            {
                "period": period_number("created_at", lookback_s),
                "tick": period_number("created_at", 0.000001),
            }
        )
    )
    period_window = Window.partitionBy(*PLACE_KEYS, "period")
    before_frame = period_window.orderBy("tick").rangeBetween(
        Window.unboundedPreceding, -1
    )
    at_or_after_frame = period_window.orderBy(F.desc("tick")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def aggregate_lookback(
        agg_func: Callable[[Column], Column], column: str
    ) -> list[Column]:
        original, shifted = (
            F.when(F.col("is_echo") == is_shifted, F.col(column))
            for is_shifted in (False, True)
        )
        return [
            agg_func(original).over(before_frame),
            agg_func(shifted).over(at_or_after_frame),
        ]

    spikes = (
        with_shifted_copies.select(
            *keys,
            "is_echo",
            F.least(*aggregate_lookback(F.min, "temperature")).alias("prior_min"),
            F.greatest(*aggregate_lookback(F.max, "temperature")).alias("prior_max"),
            sum(
                F.coalesce(partial_count, F.lit(0))
                for partial_count in aggregate_lookback(F.sum, "count")
            ).alias("n_prior"),
        )
        .filter(
            f"NOT is_echo AND round(greatest(temperature - prior_max, prior_min - temperature), 2) >= {min_deviation}"
        )
        .drop("is_echo")
    )
    return lookup_join(readings, spikes, keys, "inner", spread_by=["id"])
