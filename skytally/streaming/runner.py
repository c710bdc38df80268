"""Run streaming queries with exactly-once writes to their target tables.

No stream uses Spark's state store, which could only be bounded by dropping late rows. Job state is kept in Parquet
tables instead, and each batch reads only the dates or ids that it affects.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.ingest.poller import SWEEP_SECONDS
from skytally.sources.merge import compact_small_files
from skytally.sources.table import Table

CommitMarkers = Mapping[str, int]


@dataclass(frozen=True)
class NotificationStream:
    """A stream of notifications. `resolve` maps a batch of them to the referenced rows and their commit markers."""

    notices: DataFrame
    resolve: Callable[[DataFrame], tuple[DataFrame, CommitMarkers]] = lambda df: (
        df,
        {},
    )


StreamSource = DataFrame | NotificationStream


def prune_columns(source: StreamSource, *columns: str) -> StreamSource:
    """Select only `columns` from a DataFrame source. Spark does not push column pruning through `foreachBatch`."""
    return source if isinstance(source, NotificationStream) else source.select(*columns)


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, trigger and maintenance settings for a stream.

    A stream restarted with the same `checkpoint` resumes where it stopped. It triggers a batch every `every_s`
    seconds indefinitely; with None it processes the available data and stops. After every `batches_per_merge`
    batches it runs table maintenance, compacting the small files that those batches wrote.
    """

    checkpoint: str
    every_s: int | None = SWEEP_SECONDS
    batches_per_merge: int = 100

    @property
    def memory(self) -> str:
        """Path of the table that holds the job's state across batches."""
        return f"{self.checkpoint}/memory"


def _sleep_while_active(spark: SparkSession, query_id: str, duration_s: int) -> None:
    """Sleep for `duration_s` seconds, or until the query stops."""
    for _ in range(duration_s):
        if (query := spark.streams.get(query_id)) and query.isActive:
            time.sleep(1)


def start(
    sources: StreamSource | Sequence[StreamSource],
    targets: Sequence[str],
    options: StreamOptions,
    handler: Callable[..., object],
    *,
    upkeep: Callable[[SparkSession], object] | None = None,
    pausing: bool = False,
) -> StreamingQuery:
    """Start a query that calls `handler(df, ..., markers)` for each batch, with one DataFrame per source.

    The handler must commit the markers with its rows so that it can detect a replayed batch. `targets` are the
    unpartitioned tables that it writes. They are compacted periodically, which is also when `upkeep` is called.
    The trigger interval is measured from the start of the previous batch, or from its end if `pausing` is set.
    """
    sources = sources if isinstance(sources, Sequence) else [sources]
    inputs = {
        f"source{i}": (
            src if isinstance(src, NotificationStream) else NotificationStream(src)
        )
        for i, src in enumerate(sources)
    }
    tagged_streams = (
        source.notices.select(F.struct("*").alias(name))
        for name, source in inputs.items()
    )
    stream = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # The query id is stored in the checkpoint, so a new checkpoint tracks its batch ids under a new marker.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        source_dfs = []
        markers = {f"batch:{query_id}": batch_id}
        for name, source in inputs.items():
            source_df, offsets = source.resolve(
                batch_df.filter(f"{name} IS NOT NULL").select(f"{name}.*")
            )
            source_dfs.append(source_df)
            markers.update(offsets)
        handler(*source_dfs, markers)
        if (batch_id + 1) % options.batches_per_merge == 0:
            for target in targets:
                compact_small_files(Table(spark, target))
            if upkeep:
                upkeep(spark)
        if pausing and options.every_s:
            _sleep_while_active(stream.sparkSession, query_id, options.every_s)

    interval = f"{0 if pausing else options.every_s} seconds"
    trigger = (
        {"availableNow": True}
        if options.every_s is None
        else {"processingTime": interval}
    )
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", str(options.checkpoint)
    )
    return writer.trigger(**trigger).start()


def start_table_sink(
    source: StreamSource,
    target: str,
    options: StreamOptions,
    write_batch: Callable[[Table, DataFrame, CommitMarkers], object],
    dated_by: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `write_batch(table, df, markers)` for each batch not yet committed to `target`."""

    def write_if_uncommitted(batch_df: DataFrame, markers: CommitMarkers) -> None:
        table = Table(batch_df.sparkSession, target, dated_by=dated_by)
        if not table.has_reached(markers):
            write_batch(table, batch_df, markers)

    return start(source, [target], options, write_if_uncommitted)
