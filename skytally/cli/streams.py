"""Long-running streaming subcommands. A source is either a directory of incoming Parquet files or a table."""

from argparse import Namespace

from pyspark.sql import SparkSession

from skytally.cli.arguments import (
    DOUBLE_WRITE,
    LOG,
    QUARANTINE,
    SOURCE,
    STREAM,
    TARGET,
    THRESHOLDS,
    Commands,
    option,
    required_option,
    stream_options_from_args,
    thresholds,
    time_option,
)
from skytally.functions.times import utc_now
from skytally.replication.sync import Replication
from skytally.schemas import TABLES
from skytally.sources.table import Table
from skytally.streaming import ingestion, live_tables
from skytally.streaming.arrivals import read_file_stream
from skytally.streaming.commits import read_commit_stream
from skytally.streaming.runner import StreamSource
from skytally.streaming.store_latency import start_store_latency
from skytally.streaming.traces import TRACE_TRIGGER_SECONDS, start_trace_collection

commands = Commands()

_FILES_PER_BATCH = option(
    "--files-per-batch",
    "take at most this many arriving files, or commits, at once",
    type=int,
)
_COMMON = (SOURCE, TARGET, *STREAM, _FILES_PER_BATCH)


def _stream(
    spark: SparkSession, args: Namespace, kind: str, path: str | None = None
) -> StreamSource:
    path = path or args.source
    if Table(spark, path).version:
        return read_commit_stream(spark, path, TABLES[kind], args.files_per_batch)
    return read_file_stream(spark, path, TABLES[kind], args.files_per_batch)


@commands(*_COMMON)
def stream_dedupe(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate landed responses, emitting each request once."""
    ingestion.start_dedupe(
        _stream(spark, args, "responses"), args.target, stream_options_from_args(args)
    ).awaitTermination()


@commands(*_COMMON, QUARANTINE, DOUBLE_WRITE)
def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate, flatten and append landed responses to the operational table."""
    responses = _stream(spark, args, "responses")
    options = stream_options_from_args(args)
    query = ingestion.start_ingest(
        responses, args.target, args.quarantine, options, double_write=args.double_write
    )
    query.awaitTermination()


@commands(*_COMMON, LOG)
def stream_replicate(spark: SparkSession, args: Namespace) -> None:
    """Continuously replicate operational rows to the raw replica."""
    observations = _stream(spark, args, "observations")
    config = Replication(args.target, args.log)
    ingestion.start_replication(
        observations, config, stream_options_from_args(args)
    ).awaitTermination()


@commands(*_COMMON, QUARANTINE)
def stream_merge(spark: SparkSession, args: Namespace) -> None:
    """Continuously merge replica records into a typed table that holds the current version of each row."""
    records = _stream(spark, args, "raw_records")
    ingestion.start_merge(
        records, args.target, args.quarantine, stream_options_from_args(args)
    ).awaitTermination()


@commands(*_COMMON, QUARANTINE)
def stream_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Append new operational rows to the warehouse."""
    observations = _stream(spark, args, "observations")
    ingestion.start_warehouse_load(
        observations, args.target, args.quarantine, stream_options_from_args(args)
    ).awaitTermination()


@commands(
    *_COMMON,
    QUARANTINE,
    time_option("--as-of", "a fixed time for the retention clock; now by default")
)
def stream_upkeep(spark: SparkSession, args: Namespace) -> None:
    """Maintain the warehouse: load new operational rows, delete expired rows and compact small files."""
    observations = _stream(spark, args, "observations")
    options = stream_options_from_args(args)
    ingestion.start_warehouse_load(
        observations,
        args.target,
        args.quarantine,
        options,
        retention_clock=lambda: args.as_of or utc_now(),
    ).awaitTermination()


@commands(
    *_COMMON, required_option("--span-store", "the table that keeps each span once")
)
def stream_traces(spark: SparkSession, args: Namespace) -> None:
    """Store exported spans and update a table with one row per trace every ten seconds."""
    spans = _stream(spark, args, "spans")
    options = stream_options_from_args(args, TRACE_TRIGGER_SECONDS)
    start_trace_collection(
        spans, args.target, args.span_store, options
    ).awaitTermination()


@commands(*_COMMON)
def stream_latest(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the latest weather per city from replica records."""
    records = _stream(spark, args, "raw_records")
    live_tables.start_latest_per_city(
        records, args.target, stream_options_from_args(args)
    ).awaitTermination()


@commands(*_COMMON)
def stream_hourly(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of hourly weather aggregates per location from operational rows."""
    observations = _stream(spark, args, "observations")
    live_tables.start_hourly_summary(
        observations, args.target, stream_options_from_args(args)
    ).awaitTermination()


@commands(*_COMMON, *THRESHOLDS)
def stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of extreme-weather and heatwave alerts from operational rows."""
    observations = _stream(spark, args, "observations")
    options = stream_options_from_args(args)
    live_tables.start_weather_alerts(
        observations, args.target, options, thresholds(args)
    ).awaitTermination()


@commands(*_COMMON)
def stream_health(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of request counts, failures and latency over sliding windows from landed responses."""
    responses = _stream(spark, args, "responses")
    live_tables.start_request_health(
        responses, args.target, stream_options_from_args(args)
    ).awaitTermination()


@commands(*_COMMON, required_option("--observations", "the arriving operational rows"))
def stream_latency(spark: SparkSession, args: Namespace) -> None:
    """Join landed responses to their stored rows and record the latency between the two."""
    streams = _stream(spark, args, "responses"), _stream(
        spark, args, "observations", args.observations
    )
    start_store_latency(
        *streams, args.target, stream_options_from_args(args)
    ).awaitTermination()
