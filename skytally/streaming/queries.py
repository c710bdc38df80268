"""Queries that replay historical data through a streaming job in micro-batches and return its final table."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skytally.replication import payloads
from skytally.replication.sync import Replication
from skytally.schemas import PLACE_KEYS, TABLES
from skytally.sources.datasets import dataset_path
from skytally.sources.scratch import new_scratch_path
from skytally.sources.table import read_table
from skytally.streaming import ingestion, live_tables
from skytally.streaming.arrivals import replay
from skytally.streaming.runner import StreamOptions
from skytally.streaming.store_latency import start_store_latency
from skytally.streaming.traces import start_trace_collection
from skytally.warehouse.layout import WAREHOUSE_SCHEMA
from skytally.warehouse.queries import LOAD_TIME

BATCHES = 3


def _replay_tables(
    spark: SparkSession,
    data_dir: str,
    tables: list[str],
    start_job: Callable[..., StreamingQuery],
) -> DataFrame:
    """Replay `tables` through `start_job(*streams, target, options)` to completion and return the target table."""
    streams = [
        replay(spark, dataset_path(spark, data_dir, name), TABLES[name], BATCHES)
        for name in tables
    ]
    scratch_dir = new_scratch_path(spark, "stream")
    options = StreamOptions(f"{scratch_dir}/checkpoint", every_s=None)
    start_job(*streams, f"{scratch_dir}/table", options).awaitTermination()
    return read_table(spark, f"{scratch_dir}/table")


def stream_dedupe_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed responses with duplicate deliveries removed."""
    return _replay_tables(spark, data_dir, ["responses"], ingestion.start_dedupe)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operational table built by streaming ingestion of the landed responses."""

    def start_job(
        responses: DataFrame, target: str, options: StreamOptions
    ) -> StreamingQuery:
        return ingestion.start_ingest(
            responses, target, f"{target}-quarantine", options
        )

    return _replay_tables(spark, data_dir, ["responses"], start_job)


def stream_replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw replica built by streaming replication of the operational rows."""

    def start_job(
        observations: DataFrame, target: str, options: StreamOptions
    ) -> StreamingQuery:
        return ingestion.start_replication(
            observations, Replication(target, f"{target}-log"), options
        )

    return payloads.decode(_replay_tables(spark, data_dir, ["observations"], start_job))


def stream_merge_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed current-state table built by streaming upserts of the replica records."""

    def start_job(
        records: DataFrame, target: str, options: StreamOptions
    ) -> StreamingQuery:
        return ingestion.start_merge(records, target, f"{target}-quarantine", options)

    return _replay_tables(spark, data_dir, ["raw_records"], start_job)


def stream_load_warehouse(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return the month-partitioned warehouse table built by a streaming load of the operational rows."""

    def start_job(
        observations: DataFrame, target: str, options: StreamOptions
    ) -> StreamingQuery:
        return ingestion.start_warehouse_load(
            observations, target, f"{target}-quarantine", options, load_time
        )

    return _replay_tables(spark, data_dir, ["observations"], start_job).select(
        *WAREHOUSE_SCHEMA
    )


def stream_latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather reading for each city, computed from streamed replica records."""
    latest_df = _replay_tables(
        spark, data_dir, ["raw_records"], live_tables.start_latest_per_city
    )
    return latest_df.select(
        *PLACE_KEYS,
        "temperature",
        "humidity",
        "wind_speed",
        "description",
        "created_at",
        "raw_id",
    )


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly weather aggregates for each place."""
    hourly_df = _replay_tables(
        spark, data_dir, ["observations"], live_tables.start_hourly_summary
    )
    metric_columns = [
        "n_rows",
        "min_temperature",
        "max_temperature",
        "max_wind_speed",
        "avg_humidity",
    ]
    return hourly_df.select(*PLACE_KEYS, "hour_start", *metric_columns)


def stream_weather_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per session of extreme or heatwave readings at each place."""
    return _replay_tables(
        spark, data_dir, ["observations"], live_tables.start_weather_alerts
    )


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts, error counts and latency over ten-minute windows that slide every two minutes."""
    windowed_df = _replay_tables(
        spark, data_dir, ["responses"], live_tables.start_request_health
    )
    count_columns = ["n_requests", "n_transport_errors", "n_http_errors"]
    return windowed_df.select(
        "period_start", *count_columns, "avg_elapsed_s", "max_elapsed_s"
    )


def stream_store_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests joined to their stored observations, with the latency between the two."""
    return _replay_tables(
        spark, data_dir, ["responses", "observations"], start_store_latency
    )


def stream_collect_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trace summaries built from exported spans, for finding slow, failed and incomplete requests."""

    def start_job(
        spans: DataFrame, target: str, options: StreamOptions
    ) -> StreamingQuery:
        return start_trace_collection(spans, target, f"{target}-spans", options)

    return _replay_tables(spark, data_dir, ["spans"], start_job)
