"""Full and cursor-based incremental replication of a table, as JSON records or typed rows.

A run is a single pass without a shuffle: each task reads, filters, transforms and writes its partition while
collecting metrics. The rows and the cursor are then committed atomically.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import timestamp_lit, utc_now
from skytally.replication import payloads, run_log
from skytally.replication.run_log import Stream, SyncCounts, SyncRun
from skytally.session import get_planned_partition_count
from skytally.sources import files
from skytally.sources.table import Table, read_table

FULL = "full"
INCREMENTAL = "incremental"
APPEND = "append"
MODES = (FULL, INCREMENTAL, APPEND)

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33

# A table path, a DataFrame, or a function that reads one from a database. The function receives the cursor's
# exclusive lower bound (or None) as `after`, so that it can partition the read over just the new rows.
Source = str | DataFrame | Callable[..., DataFrame]


@dataclass(frozen=True)
class Replication:
    """The target of a replication and the processing applied to the source.

    `cursor` is an integer column that increases as rows are inserted. `where` filters rows and `transform` is
    applied to the result. With `as_json` the target is a raw replica, and `transform` must keep the cursor column.
    """

    target: str
    log_folder: str
    stream: Stream = Stream()
    cursor: str = "id"
    where: Column | None = None
    transform: Callable[[DataFrame], DataFrame] | None = None
    as_json: bool = True


@dataclass(frozen=True)
class SyncResult:
    """The result of a completed run, with its committed rows read back from the target."""

    sync_id: int
    counts: SyncCounts
    rows: DataFrame


class Transfer:
    """Convert source rows to the target schema, exposed as `rows`. Metrics are available once `rows` is written.

    Raw ids start after `last_raw_id` and are interleaved across tasks, so they stay roughly dense and a retried task
    cannot collide with another. Concurrent transfers each need a distinct `shard_index` below `num_shards`.
    """

    def __init__(
        self,
        df: DataFrame,
        replication: Replication,
        sync_id: int,
        last_raw_id: int,
        shard_index: int = 0,
        num_shards: int = 1,
    ):
        self._replication = replication
        self._last_raw_id = last_raw_id
        self._emitted = Observation()
        self._committed = Observation()
        metrics = [F.count("*").alias("committed")]
        output_df = self._filter_and_reshape(df)
        if replication.as_json:
            num_partitions = max(get_planned_partition_count(df), 1)
            row_index = (
                F.monotonically_increasing_id() % _IDS_PER_PARTITION * num_partitions
                + F.spark_partition_id()
            )
            output_df = output_df.coalesce(num_partitions).select(
                (row_index * num_shards + (last_raw_id + 1 + shard_index)).alias(
                    "raw_id"
                ),
                F.lit(sync_id).cast("bigint").alias("sync_id"),
                F.lit(replication.stream.namespace)
                .cast("string")
                .alias("stream_namespace"),
                F.lit(replication.stream.name).alias("stream_name"),
                F.col(replication.cursor).cast("bigint").alias("source_id"),
                timestamp_lit(utc_now()).alias("extracted_at"),
                payloads.encode(output_df.columns).alias("payload"),
            )
            metrics += [
                F.sum(F.octet_length("payload")).alias("bytes"),
                F.max("raw_id").alias("last_raw_id"),
            ]
        self.rows = output_df.observe(self._committed, *metrics)

    def _filter_and_reshape(self, df: DataFrame) -> DataFrame:
        replication = self._replication
        payload_bytes = (
            F.octet_length(payloads.encode(df.columns))
            if replication.as_json
            else F.lit(0)
        )
        # Filter on a flag column so the optimiser cannot prune the observed metrics when the predicate is constant.
        flagged_df = df.withColumn(
            "_is_kept", F.lit(True) if replication.where is None else replication.where
        ).observe(
            self._emitted,
            F.count("*").alias("emitted"),
            F.count_if("_is_kept").alias("kept"),
            F.sum(F.when(F.col("_is_kept"), 0).otherwise(payload_bytes)).alias(
                "bytes_filtered_out"
            ),
            F.max(replication.cursor).alias("cursor"),
        )
        df = flagged_df.filter("_is_kept").drop("_is_kept")
        return replication.transform(df) if replication.transform else df

    def counts(self, staged_paths: Sequence[str]) -> SyncCounts:
        """Return the record and byte counts for the data read, filtered out and written to `staged_paths`."""
        metrics = self._emitted.get | self._committed.get
        bytes_written = (
            metrics["bytes"]
            if self._replication.as_json
            else files.size(self.rows.sparkSession, staged_paths[0])
        )
        return SyncCounts(
            records_emitted=metrics["emitted"],
            records_filtered_out=metrics["emitted"] - metrics["kept"],
            records_committed=metrics["committed"],
            bytes_committed=bytes_written or 0,
            bytes_filtered_out=metrics["bytes_filtered_out"] or 0,
        )

    def position(self, previous_cursor: int | None = None) -> dict:
        """Return the checkpoint to commit with the rows: the cursor (at least `previous_cursor`) and last raw id."""
        cursors = [
            value
            for value in (previous_cursor, self._emitted.get["cursor"])
            if value is not None
        ]
        last_raw_id = self._committed.get.get("last_raw_id") or self._last_raw_id
        return {"cursor": max(cursors, default=None), "last_raw_id": last_raw_id}


def sync(
    spark: SparkSession,
    source: Source,
    replication: Replication,
    mode: str,
    marks: Mapping | None = None,
) -> SyncResult:
    """Run one replication and log its summary. A failed run raises `SyncError` and leaves the target intact.

    "full" replaces the target with a snapshot, "incremental" appends the rows past the committed cursor,
    and "append" appends all rows, for sources that deliver each row once. `marks` is extra commit metadata.
    """
    if mode not in MODES:
        raise ValueError(f"the sync mode must be one of {MODES}, not {mode!r}")
    with SyncRun(spark, replication.log_folder, replication.stream) as run:
        with run.stage(run_log.READ_DESTINATION):
            table = Table(spark, replication.target)
            cursor, last_raw_id = get_committed_position(table, replication)
        after = cursor if mode == INCREMENTAL else None
        with run.stage(run_log.READ_SOURCE):
            source_df = _open(spark, source, after)
        with run.stage(run_log.PROCESS):
            if after is not None:
                source_df = source_df.filter(F.col(replication.cursor) > after)
            transfer = Transfer(source_df, replication, run.sync_id, last_raw_id)
        with run.stage(run_log.WRITE):
            staged_paths = table.stage(transfer.rows)
        with run.stage(run_log.COMMIT):
            counts = transfer.counts(staged_paths)
            position = transfer.position(None if mode == FULL else cursor)
            replaced_paths = table.paths if mode == FULL else []
            table.commit(
                staged_paths,
                replaced_paths,
                {**(marks or {}), **position, "last_sync": asdict(counts)},
            )
        run.counts = counts
    return SyncResult(run.sync_id, counts, table.read(staged_paths))


def _open(spark: SparkSession, source: Source, after: int | None) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return source(after=after) if callable(source) else read_table(spark, source)


def get_committed_position(
    table: Table, replication: Replication
) -> tuple[int | None, int]:
    """Return the committed cursor and maximum raw id. Scans the table only if it has data but no stored cursor."""
    if "cursor" in table.marks or not table.paths:
        return table.marks.get("cursor"), table.marks.get("last_raw_id", 0)
    if not replication.as_json:
        return table.read().agg(F.max(replication.cursor)).first()[0], 0
    cursor, last_raw_id = table.read().agg(F.max("source_id"), F.max("raw_id")).first()
    return cursor, last_raw_id or 0
