"""A resumable full sync that transfers shards concurrently and retries only the pending ones after a failure.

Each shard is staged, invisible to readers, and checkpointed with a metadata-only commit. The final commit atomically
replaces the old replica with all shards. The first run also pins the snapshot's maximum id, so rows inserted before
a resumed run are all left to the next incremental sync, regardless of their shard.
"""

import logging
from collections import Counter
from dataclasses import asdict, dataclass
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.replication import run_log, shards
from skytally.replication.run_log import SyncCounts, SyncError, SyncRun
from skytally.replication.sync import (
    Replication,
    SyncResult,
    Transfer,
    get_committed_position,
)
from skytally.session import run_concurrently
from skytally.sources.table import DAY_COLUMN, RESERVED, Table

logger = logging.getLogger(__name__)

_PROGRESS_KEY = "sharded_sync"


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding settings: `by` is "day", "month" or "id" (ranges of `ids_per_shard`); `at_once` caps concurrency."""

    by: str = "month"
    ids_per_shard: int = 1_000_000_000
    at_once: int = 8

    def label(self, key: str) -> Column:
        """Return an expression for each row's shard label."""
        if self.by != "id":
            return shards.time_shard(self.by)
        return F.expr(
            f"string(`{key}` DIV {self.ids_per_shard} - int(`{key}` % {self.ids_per_shard} < 0))"
        )

    def rows_of(self, df: DataFrame, key: str, label: str) -> DataFrame:
        """Filter to one shard, using a predicate that can be pushed down to Parquet or a database."""
        if self.by != "id":
            return shards.filter_time_shard(df, self.by, label)
        min_id = int(label) * self.ids_per_shard
        return df.filter(
            f"`{key}` BETWEEN {min_id} AND {min_id + self.ids_per_shard - 1}"
        ).drop(DAY_COLUMN)


def _load_or_init_progress(
    table: Table, df: DataFrame, key: str, sharding: ShardingConfig
) -> dict:
    """Return the checkpoint of an unfinished sync with the same sharding, or initialise a new one."""
    shard_spec = [sharding.by, sharding.ids_per_shard]
    if (checkpoint := table.marks.get(_PROGRESS_KEY)) and checkpoint[
        "split"
    ] == shard_spec:
        return checkpoint
    max_keys = dict(df.groupBy(sharding.label(key)).agg(F.max(key)).collect())
    return {
        "split": shard_spec,
        "cursor": max(max_keys.values(), default=None),
        "pending": sorted(max_keys),
        "sent": [],
    }


def _prepare_shard_source(
    df: DataFrame, sharding: ShardingConfig, labels: list[str]
) -> DataFrame:
    """Return `df`, pre-partitioned by shard if each shard in `labels` would otherwise need a full scan.

    Id ranges and stored dates already allow pruning. Pre-partitioning reads the data twice, so it does not pay off for
    two shards or fewer. If it fails, the shards fall back to the source, so a bad row fails only its own shard.
    """
    if sharding.by == "id" or DAY_COLUMN in df.columns or len(labels) <= 2:
        return df
    try:
        return shards.split_by_time(df, sharding.by, labels)
    except Exception as cause:
        logger.warning(
            "the source could not be split (%s), so every shard scans it",
            type(cause).__name__,
        )
        return df


def sync_in_shards(
    df: DataFrame, replication: Replication, sharding: ShardingConfig
) -> SyncResult:
    """Replace the target with a snapshot of `df`, or resume an unfinished sync, and log the run.

    A failed shard is logged and does not stop the others. The run then raises `SyncError` and leaves the old replica
    unchanged. Time shards of a source without stored dates are read from a temporary copy in the scratch folder.
    """
    spark = df.sparkSession
    key = replication.cursor
    commit_lock = Lock()
    with SyncRun(spark, replication.log_folder, replication.stream) as run:
        with run.stage(run_log.READ_DESTINATION):
            table = Table(spark, replication.target)
            cursor, last_raw_id = get_committed_position(table, replication)
        with run.stage(run_log.READ_SOURCE):
            progress = _load_or_init_progress(table, df, key, sharding)
            labels = list(progress["pending"])
            snapshot_df = _prepare_shard_source(
                df.filter(F.col(key) <= progress["cursor"]), sharding, labels
            )
        position = {"cursor": cursor, "last_raw_id": last_raw_id}
        total_counts = Counter()

        def sync_shard(shard_index: int, label: str) -> SyncError | None:
            try:
                shard_df = sharding.rows_of(snapshot_df, key, label)
                transfer = Transfer(
                    shard_df,
                    replication,
                    run.sync_id,
                    last_raw_id,
                    shard_index,
                    len(labels),
                )
                staged_paths = Table(spark, replication.target).stage(transfer.rows)
            except Exception as cause:
                return run_log.build_sync_error(run_log.WRITE, cause, f"shard {label}")
            with commit_lock:
                total_counts.update(asdict(transfer.counts(staged_paths)))
                progress["pending"].remove(label)
                progress["sent"] += staged_paths
                position["last_raw_id"] = max(
                    position["last_raw_id"], transfer.position()["last_raw_id"]
                )
                table.commit(
                    marks={
                        **position,
                        _PROGRESS_KEY: progress,
                        RESERVED: progress["sent"],
                    }
                )
            return None

        with run.stage(run_log.WRITE):
            jobs = [
                partial(sync_shard, shard_index, label)
                for shard_index, label in enumerate(labels)
            ]
            failures = [
                failure
                for failure in run_concurrently(spark, *jobs, at_once=sharding.at_once)
                if failure
            ]
        run.counts = SyncCounts(**total_counts)
        for failure in failures[:-1]:
            run.report(failure)
        if failures:
            raise failures[-1]
        with run.stage(run_log.COMMIT):
            # Stage an empty DataFrame to register the schema, since earlier runs may have written the shards.
            empty_paths = table.stage(
                Transfer(
                    df.drop(DAY_COLUMN), replication, run.sync_id, last_raw_id
                ).rows.limit(0)
            )
            final_marks = {
                **position,
                "cursor": progress["cursor"],
                _PROGRESS_KEY: None,
                RESERVED: None,
            }
            table.commit(progress["sent"] or empty_paths, table.paths, final_marks)
    return SyncResult(run.sync_id, run.counts, table.read())
