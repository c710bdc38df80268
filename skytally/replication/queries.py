"""Replication jobs and audits on a data directory. Jobs write to a scratch directory and return their output."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.conditions import is_double_write_copy
from skytally.functions.times import format_iso_timestamp
from skytally.replication import audit, log_reports, payloads, shards
from skytally.replication.current import merge_backlog, append_valid_records
from skytally.replication.repair import repair
from skytally.replication.sync import FULL, INCREMENTAL, Replication, sync
from skytally.schemas import OBSERVATIONS
from skytally.session import run_concurrently
from skytally.sources.datasets import clone_table, load, load_for_parsing
from skytally.sources.scratch import checkpoint, new_scratch_path
from skytally.sources.table import Table, read_table

KEY_SHARDS = 16
BACKLOG_LOADS = 3


def _setup_existing_replica(spark: SparkSession, data_dir: str) -> Replication:
    scratch_dir = new_scratch_path(spark, "sync")
    return Replication(
        clone_table(spark, data_dir, "raw_records", f"{scratch_dir}/replica"),
        f"{scratch_dir}/log",
    )


def encode_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each operational row as a replica JSON payload and return it with its decoded fields."""
    rows = load_for_parsing(spark, data_dir, "observations")
    return payloads.decode(
        rows.select(
            F.col("id").alias("source_id"),
            payloads.encode(OBSERVATIONS).alias("payload"),
        )
    )


def sync_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw replica with a snapshot of the operational table."""
    config = _setup_existing_replica(spark, data_dir)
    sync(spark, load_for_parsing(spark, data_dir, "observations"), config, FULL)
    return payloads.decode(read_table(spark, config.target))


def sync_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two incremental syncs and return the records added to the raw replica. The second sync adds none."""
    config = _setup_existing_replica(spark, data_dir)
    existing_paths = Table(spark, config.target).paths
    source_df = load_for_parsing(spark, data_dir, "observations")
    for _ in range(2):
        sync(spark, source_df, config, INCREMENTAL)
    replica = Table(spark, config.target)
    return payloads.decode(
        replica.read([path for path in replica.paths if path not in existing_paths])
    )


def _select_report_columns(rows: DataFrame) -> DataFrame:
    renamed = [
        F.col("description").alias("weather_condition"),
        format_iso_timestamp("created_at").alias("timestamp"),
    ]
    return rows.select(
        "id", "city", "country", "temperature", "humidity", "wind_speed", *renamed
    )


def sync_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the operational table, dropping untraced double-write duplicates and projecting to the report columns."""
    scratch_dir = new_scratch_path(spark, "sync")
    config = Replication(
        f"{scratch_dir}/target",
        f"{scratch_dir}/log",
        where=~is_double_write_copy(),
        transform=_select_report_columns,
        as_json=False,
    )
    return sync(spark, load(spark, data_dir, "observations"), config, FULL).rows


def sync_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the replica records that do not match the source schema."""
    scratch_dir = new_scratch_path(spark, "rejects")
    append_valid_records(
        load_for_parsing(spark, data_dir, "raw_records"),
        f"{scratch_dir}/accepted",
        f"{scratch_dir}/quarantine",
    )
    return read_table(spark, f"{scratch_dir}/quarantine").select(
        "raw_id", "sync_id", "source_id", "reason", "bad_fields"
    )


def merge_replica_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the replica's records in batches into a typed current-state table."""
    scratch_dir = new_scratch_path(spark, "current")
    records = load_for_parsing(spark, data_dir, "raw_records")
    merge_backlog(
        records, f"{scratch_dir}/current", f"{scratch_dir}/quarantine", BACKLOG_LOADS
    )
    return read_table(spark, f"{scratch_dir}/current")


def _shard_stats_columns() -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    ]


def shard_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the operational table as daily and monthly shards, and return per-shard statistics."""
    rows = load(spark, data_dir, "observations")
    scratch_dir = new_scratch_path(spark, "shards")

    def write_time_shards(grain: str) -> DataFrame:
        table = shards.write_shards(
            rows, f"{scratch_dir}/{grain}", shards.time_shard(grain)
        )
        return table.read().withColumn("grain", F.lit(grain))

    sharded_dfs = run_concurrently(
        spark, *(partial(write_time_shards, grain) for grain in shards.GRAINS)
    )
    return (
        reduce(DataFrame.unionByName, sharded_dfs)
        .groupBy("grain", shards.SHARD)
        .agg(*_shard_stats_columns())
    )


def shard_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the operational table as sixteen shards by id, and return per-shard statistics."""
    rows = load(spark, data_dir, "observations")
    sharded_df = shards.write_shards(
        rows, new_scratch_path(spark, "shards"), shards.key_shard(rows, KEY_SHARDS)
    ).read()
    return sharded_df.groupBy(shards.SHARD).agg(
        *_shard_stats_columns(), F.count_distinct("city").alias("n_cities")
    )


def sync_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and bytes emitted, committed and filtered out, per stream and in total."""
    return audit.compute_volume_by_stream(
        load_for_parsing(spark, data_dir, "raw_records")
    )


def reconcile_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every id that differs between the raw replica and the operational table."""
    return audit.reconcile(
        load(spark, data_dir, "observations"),
        load_for_parsing(spark, data_dir, "raw_records"),
    )


def repair_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resync rows that are missing, malformed or stale in the replica, and return their decoded values."""
    resynced_df = repair(
        load(spark, data_dir, "observations"), _setup_existing_replica(spark, data_dir)
    ).rows
    return payloads.decode(resynced_df).drop("payload")


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the replication lag per day and how many rows never reached the replica."""
    return audit.compute_lag_by_day(
        load(spark, data_dir, "observations"), load(spark, data_dir, "raw_records")
    )


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key and JSON type in the replica's payloads, with when it was first and last seen."""
    return audit.detect_schema_drift(load_for_parsing(spark, data_dir, "raw_records"))


def sync_stage_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-stage timings for each replication run."""
    return log_reports.stage_timings(load_for_parsing(spark, data_dir, "sync_logs"))


def sync_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status, volume, duration and throughput of each replication run."""
    return log_reports.run_report(load_for_parsing(spark, data_dir, "sync_logs"))


def sync_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replication failures per day and kind."""
    return log_reports.failure_report(load_for_parsing(spark, data_dir, "sync_logs"))


def sync_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the volume each run reported as committed with the volume that landed in the replica."""
    logs = load_for_parsing(spark, data_dir, "sync_logs")
    return log_reports.audit_deliveries(logs, load(spark, data_dir, "raw_records"))
