"""Incrementally maintained tables that accept arbitrarily late data.

Each batch is aggregated on its own and then merged with the stored rows that it affects. The target table doubles
as the streaming state, so no rows are dropped by a watermark and no state is stored twice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.conditions import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    is_extreme,
    is_heatwave,
)
from skytally.functions.times import (
    date_of,
    timestamp_lit,
    period_number,
    period_start,
    seconds,
)
from skytally.monitoring.requests import LATENCY
from skytally.operators.latest import latest_by
from skytally.replication import payloads
from skytally.reports.raw import RECENCY_ORDER
from skytally.schemas import PLACE_KEYS
from skytally.sources.merge import merge_with_reducer
from skytally.sources.table import DAY_COLUMN, Table
from skytally.streaming.ingestion import start_deduplicated_requests
from skytally.streaming.runner import (
    CommitMarkers,
    StreamSource,
    StreamOptions,
    prune_columns,
    start_table_sink,
)

_MEASUREMENT_COLUMNS = [
    *PLACE_KEYS,
    "created_at",
    "temperature",
    "humidity",
    "wind_speed",
]


def start_latest_per_city(
    records: StreamSource, target: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain the latest replica record for each city. A late-arriving older record never overwrites it."""
    fields = [
        "id",
        *PLACE_KEYS,
        "temperature",
        "humidity",
        "wind_speed",
        "description",
        "created_at",
    ]

    def write_batch(table: Table, batch_df: DataFrame, markers: CommitMarkers) -> None:
        readings = payloads.extract(batch_df, fields, keep=["raw_id"])
        merge_with_reducer(
            table,
            readings,
            ["city"],
            lambda df: latest_by(df, ["city"], RECENCY_ORDER),
            marks=markers,
        )

    return start_table_sink(
        prune_columns(records, "raw_id", "payload"), target, options, write_batch
    )


def start_hourly_summary(
    observations: StreamSource, target: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain hourly weather aggregates for each place."""
    keys = ["hour_start", *PLACE_KEYS]

    def aggregate_hourly(partials: DataFrame) -> DataFrame:
        totals = partials.groupBy(*keys).agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("min_temperature").alias("min_temperature"),
            F.max("max_temperature").alias("max_temperature"),
            F.max("max_wind_speed").alias("max_wind_speed"),
            F.sum("sum_humidity").alias("sum_humidity"),
        )
        return totals.withColumn(
            "avg_humidity", F.col("sum_humidity") / F.col("n_rows")
        )

    def write_batch(table: Table, batch_df: DataFrame, markers: CommitMarkers) -> None:
        bucketed_df = batch_df.filter("created_at IS NOT NULL").withColumn(
            "hour_start", period_start("created_at", 3600)
        )
        partials = bucketed_df.selectExpr(
            *keys,
            "1L AS n_rows",
            "temperature AS min_temperature",
            "temperature AS max_temperature",
            "wind_speed AS max_wind_speed",
            "humidity AS sum_humidity",
        )
        merge_with_reducer(table, partials, keys, aggregate_hourly, marks=markers)

    return start_table_sink(
        prune_columns(observations, *_MEASUREMENT_COLUMNS),
        target,
        options,
        write_batch,
        dated_by="hour_start",
    )


def start_request_health(
    responses: StreamSource,
    target: str,
    options: StreamOptions,
    length: str = "10 minutes",
    slide: str = "2 minutes",
) -> StreamingQuery:
    """Maintain request counts, error counts and latency per sliding window, over deduplicated requests."""
    input_columns = ["request_id", "fetched_at", "status_code", "elapsed_s"]
    sum_exprs = {
        "n_requests": "1",
        "n_transport_errors": "if(status_code IS NULL, 1, 0)",
        "n_http_errors": "if(status_code != 200, 1, 0)",
        "n_timed": f"if({LATENCY} IS NULL, 0, 1)",
        "sum_elapsed_s": LATENCY,
    }

    def aggregate_windows(partials: DataFrame) -> DataFrame:
        totals = partials.groupBy("period_start").agg(
            *(F.sum(name).alias(name) for name in sum_exprs),
            F.max("max_elapsed_s").alias("max_elapsed_s"),
        )
        return totals.withColumn(
            "avg_elapsed_s", F.try_divide("sum_elapsed_s", "n_timed")
        )

    def write_batch(requests: DataFrame, markers: CommitMarkers) -> None:
        table = Table(requests.sparkSession, target, dated_by="period_start")
        partials = requests.withColumn(
            "period", F.window("fetched_at", length, slide)
        ).selectExpr(
            "period.start AS period_start",
            *(f"{sql} AS {name}" for name, sql in sum_exprs.items()),
            f"{LATENCY} AS max_elapsed_s",
        )
        if not table.has_reached(markers):
            merge_with_reducer(
                table, partials, ["period_start"], aggregate_windows, marks=markers
            )

    return start_deduplicated_requests(
        prune_columns(responses, *input_columns),
        lambda df: df[input_columns],
        [target],
        options,
        write_batch,
    )


def start_weather_alerts(
    observations: StreamSource,
    target: str,
    options: StreamOptions,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    max_gap_s: int = 1800,
) -> StreamingQuery:
    """Sessionize each place's extreme or heatwave readings into alerts. A late row may merge two alerts."""
    keys = [*PLACE_KEYS, "kind"]
    alert_kinds = F.array(
        F.when(is_extreme(thresholds), "extreme"),
        F.when(is_heatwave(thresholds), "heatwave"),
    )

    def filter_within_gap(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        min_time, max_time = incoming_df.agg(
            F.min("started_at"), F.max("last_at")
        ).first()
        if min_time is None:
            return stored_df.limit(0)
        start = timestamp_lit(min_time) - seconds(max_gap_s)
        end = timestamp_lit(max_time) + seconds(max_gap_s)
        return stored_df.filter(
            (F.col(DAY_COLUMN) >= date_of(start))
            & (F.col("last_at") >= start)
            & (F.col("started_at") <= end)
        )

    def merge_alerts(intervals: DataFrame) -> DataFrame:
        return _merge_intervals(intervals, keys, max_gap_s)

    def write_batch(table: Table, batch_df: DataFrame, markers: CommitMarkers) -> None:
        alert_readings = batch_df.filter(
            F.col("created_at").isNotNull()
            & (is_extreme(thresholds) | is_heatwave(thresholds))
        )
        intervals = alert_readings.withColumn(
            "kind", F.explode(F.array_compact(alert_kinds))
        ).selectExpr(
            *keys,
            "created_at AS started_at",
            "created_at AS last_at",
            "1L AS n_rows",
            "temperature AS max_temperature",
            "wind_speed AS max_wind_speed",
        )
        merge_with_reducer(
            table,
            intervals,
            keys,
            merge_alerts,
            narrow=filter_within_gap,
            order=["last_at", *keys],
            marks=markers,
        )

    return start_table_sink(
        prune_columns(observations, *_MEASUREMENT_COLUMNS, "visibility"),
        target,
        options,
        write_batch,
        dated_by="last_at",
    )


def _merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap_s: int
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap_s` apart.

    Intervals that start in the same time bucket of that length always merge. Pre-aggregating them limits the
    window function's input to one row per key and bucket, regardless of the number of readings.
    """
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_rows").alias("n_rows"),
        F.max("max_temperature").alias("max_temperature"),
        F.max("max_wind_speed").alias("max_wind_speed"),
    ]
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, period_number("started_at", max_gap_s))
        .agg(*aggregations)
        .withColumn(
            "after_pause", F.col("started_at") > max_previous_end + seconds(max_gap_s)
        )
        .withColumn("spell", F.count_if("after_pause").over(window))
        .groupBy(*keys, "spell")
        .agg(*aggregations)
        .drop("spell")
    )
