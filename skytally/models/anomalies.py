"""Anomaly scores for readings, relative to their place, season and hour of the day.

The baseline mean and variance of each measurement are estimated per (place, season, hour) cell. Polling is
bursty, so many cells have few readings. Estimates therefore use hierarchical shrinkage: each cell is shrunk
towards its place and season, which is shrunk towards its place, which is shrunk towards the global estimate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.conditions import is_plausible, is_double_write_copy
from skytally.operators.skew import lookup_join
from skytally.schemas import PLACE_KEYS
from skytally.sources.scratch import checkpoint

# The scored measurements, each with a standard deviation floor below which differences are sensor noise.
MIN_STDDEVS = {"temperature": 1.0, "humidity": 3.0, "pressure": 1.5, "wind_speed": 0.8}

ANOMALY_THRESHOLD = 4.0

_CELL_KEYS = [*PLACE_KEYS, "season", "hour"]

# The weight of the prior at each level, as an equivalent number of readings.
_PRIOR_READINGS = 10


def _with_season_and_hour(observations: DataFrame) -> DataFrame:
    """Add `season` (0 for December to February, and so on) and `hour`. Both are -1 if `created_at` is null."""
    return observations.selectExpr(
        "*",
        "coalesce(quarter(created_at + INTERVAL 1 MONTH) - 1, -1) AS season",
        "coalesce(hour(created_at), -1) AS hour",
    )


def _shrink_towards_prior(cells: DataFrame, level_keys: list[str] | None) -> DataFrame:
    """Update each cell's prior mean and variance with the readings of its `level_keys` group, or its own if None."""

    def level_sum_sql(column: str) -> str:
        return (
            f"sum({column}) OVER (PARTITION BY {', '.join(level_keys)})"
            if level_keys
            else column
        )

    columns = {}
    for name in MIN_STDDEVS:
        count, total, sum_squares = (
            level_sum_sql(f"{name}_power{power}") for power in range(3)
        )
        sum_squared_deviations = (
            f"{sum_squares} - pow({total}, 2) / greatest({count}, 1)"
        )
        for estimate, observed in {
            f"{name}_mean": total,
            f"{name}_variance": sum_squared_deviations,
        }.items():
            columns[estimate] = F.expr(
                f"({observed} + {_PRIOR_READINGS} * {estimate}) / ({count} + {_PRIOR_READINGS})"
            )
    return cells.withColumns(columns)


def fit_normals(observations: DataFrame) -> DataFrame:
    """Estimate the baseline mean and variance of each measurement for every observed place, season and hour.

    Implausible values and untraced double-write duplicates are excluded. A place has at most 97 cells, which
    bounds the size of the window partitions.
    """
    power_sums = []
    for name in MIN_STDDEVS:
        is_valid = is_plausible(name) & ~is_double_write_copy()
        for power in range(3):
            power_sums.append(
                F.sum(F.when(is_valid, F.pow(name, power)).otherwise(0)).alias(
                    f"{name}_power{power}"
                )
            )
    cells = checkpoint(
        _with_season_and_hour(observations).groupBy(*_CELL_KEYS).agg(*power_sums)
    )
    global_sums = cells.agg(
        *(F.sum(column).alias(column) for column in cells.columns[len(_CELL_KEYS) :])
    ).first()
    global_stats = {}
    for name in MIN_STDDEVS:
        count, total, sum_squares = (
            global_sums[f"{name}_power{power}"] or 0.0 for power in range(3)
        )
        mean = total / max(count, 1)
        global_stats |= {
            f"{name}_mean": F.lit(mean),
            f"{name}_variance": F.lit(sum_squares / max(count, 1) - mean**2),
        }
    cells = cells.withColumns(global_stats)
    for level_keys in (PLACE_KEYS, [*PLACE_KEYS, "season"], None):
        cells = _shrink_towards_prior(cells, level_keys)
    return cells.select(*_CELL_KEYS, *global_stats)


def score_readings(observations: DataFrame, normals: DataFrame) -> DataFrame:
    """Compute each reading's z-score per measurement, with the largest absolute z-score as `anomaly_score`.

    `main_factor` names the measurement with that score. Readings whose cell is missing from `normals` get nulls.
    """
    readings = _with_season_and_hour(observations).select(
        "id", *_CELL_KEYS, "created_at", *MIN_STDDEVS
    )
    z_scores = (
        f"({name} - {name}_mean) / sqrt(greatest({name}_variance, {min_stddev**2}D)) AS {name}_z"
        for name, min_stddev in MIN_STDDEVS.items()
    )
    when_clauses = " ".join(f"WHEN abs({name}_z) THEN '{name}'" for name in MIN_STDDEVS)
    return (
        lookup_join(readings, normals, _CELL_KEYS, "left", spread_by=["id"])
        .selectExpr("id", *PLACE_KEYS, "created_at", *z_scores)
        .withColumn(
            "anomaly_score", F.greatest(*(F.abs(f"{name}_z") for name in MIN_STDDEVS))
        )
        .withColumn("main_factor", F.expr(f"CASE anomaly_score {when_clauses} END"))
        .withColumn("is_anomalous", F.col("anomaly_score") >= ANOMALY_THRESHOLD)
    )
