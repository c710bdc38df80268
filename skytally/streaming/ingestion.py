"""Streaming jobs for polling, ingestion, replication and warehouse loading."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.times import utc_now
from skytally.ingest.loading import validate_for_storage, store_requests
from skytally.ingest.poller import run_sweep
from skytally.operators.skew import ensure_parallelism
from skytally.replication.current import upsert_batch
from skytally.replication.sync import APPEND, Replication, sync
from skytally.sources.merge import filter_to_incoming_range
from skytally.sources.scratch import checkpoint
from skytally.sources.table import Table
from skytally.sources.weather_service import WeatherService
from skytally.streaming.runner import (
    CommitMarkers,
    StreamSource,
    StreamOptions,
    start,
    start_table_sink,
)
from skytally.warehouse import maintenance
from skytally.warehouse.loading import append_rows


def start_deduplicated_requests(
    responses: StreamSource,
    transform: Callable[[DataFrame], DataFrame],
    targets: Sequence[str],
    options: StreamOptions,
    handler: Callable[[DataFrame, CommitMarkers], object],
) -> StreamingQuery:
    """Start a stream that applies `transform` and passes each request to `handler` once, however late it is redelivered.

    Processed ids are tracked in a state table. Ids increase over time, so a batch reads only the table's latest files.
    """

    def process_batch(batch_df: DataFrame, markers: CommitMarkers) -> None:
        state_table = Table(batch_df.sparkSession, options.memory)
        if state_table.has_reached(markers):
            return
        requests = transform(batch_df).distinct()
        if state_table.paths:
            requests = requests.join(
                filter_to_incoming_range(state_table.read(), batch_df, "request_id"),
                "request_id",
                "left_anti",
            )
        requests = checkpoint(requests)
        handler(requests, markers)
        # Commit the ids last so that a replayed batch treats the same requests as new.
        state_table.append(requests.select("request_id").hint("rebalance"), markers)

    return start(responses, [*targets, options.memory], options, process_batch)


def start_dedupe(
    responses: StreamSource, target: str, options: StreamOptions
) -> StreamingQuery:
    """Deduplicate requests, including failed ones, and append them to the table at `target`."""

    def append_batch(requests: DataFrame, markers: CommitMarkers) -> None:
        table = Table(requests.sparkSession, target)
        if not table.has_reached(markers):
            table.append(requests, markers)

    return start_deduplicated_requests(
        responses, lambda df: df, [target], options, append_batch
    )


def start_ingest(
    responses: StreamSource,
    target: str,
    quarantine: str,
    options: StreamOptions,
    *,
    double_write: bool = False,
) -> StreamingQuery:
    """Deduplicate requests, append the valid ones to the operational table and quarantine the rest."""

    def validate_batch(batch_df: DataFrame) -> DataFrame:
        return validate_for_storage(ensure_parallelism(batch_df))

    def write_batch(requests: DataFrame, markers: CommitMarkers) -> None:
        store_requests(
            requests, target, quarantine, double_write=double_write, marks=markers
        )

    return start_deduplicated_requests(
        responses, validate_batch, [target, quarantine], options, write_batch
    )


def start_polling(
    spark: SparkSession,
    read_locations: Callable[[], DataFrame],
    service: WeatherService,
    landing: str,
    target: str,
    quarantine: str,
    options: StreamOptions,
    *,
    double_write: bool = False,
) -> StreamingQuery:
    """Poll all cities repeatedly, pausing between sweeps. The list is reloaded each time, so edits need no restart.

    A sweep that landed before a shutdown is recovered from the landed responses without calling the API again.
    """
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )

    def poll(_tick: DataFrame, markers: CommitMarkers) -> None:
        run_sweep(
            read_locations(),
            service,
            landing,
            target,
            quarantine,
            double_write=double_write,
            marks=markers,
        )

    return start(ticks, [landing, target, quarantine], options, poll, pausing=True)


def start_replication(
    observations: StreamSource, config: Replication, options: StreamOptions
) -> StreamingQuery:
    """Append incoming rows to the replica. Each batch runs as a separate sync and logs its record and byte counts."""

    def replicate_batch(
        _table: Table, batch_df: DataFrame, markers: CommitMarkers
    ) -> None:
        sync(batch_df.sparkSession, batch_df, config, APPEND, markers)

    return start_table_sink(observations, config.target, options, replicate_batch)


def start_merge(
    records: StreamSource, target: str, quarantine: str, options: StreamOptions
) -> StreamingQuery:
    """Upsert incoming replica records into the typed current-state table. The upsert is idempotent."""
    return start(
        records,
        [target, quarantine],
        options,
        lambda df, markers: upsert_batch(df, target, quarantine, markers),
    )


def start_warehouse_load(
    observations: StreamSource,
    target: str,
    quarantine: str,
    options: StreamOptions,
    load_time: datetime | None = None,
    retention_clock: Callable[[], datetime] | None = None,
) -> StreamingQuery:
    """Append each incoming row to its monthly warehouse partition exactly once.

    Null timestamps default to `load_time`, or to the current time. Each partition's small files are compacted
    periodically between batches. With a `retention_clock`, the stream also deletes expired rows and skips rows that
    are already expired on arrival. Each step is atomic for readers.
    """

    def load_batch(batch_df: DataFrame, markers: CommitMarkers) -> None:
        append_rows(
            batch_df,
            target,
            quarantine,
            load_time or utc_now(),
            markers,
            retention_clock and retention_clock(),
        )

    def run_maintenance(spark: SparkSession) -> None:
        if retention_clock:
            maintenance.delete_expired_rows(spark, target, retention_clock())
        maintenance.compact(spark, target, small_only=True)

    return start(
        observations, [quarantine], options, load_batch, upkeep=run_maintenance
    )
