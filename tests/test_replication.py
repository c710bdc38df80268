"""Test syncs, sharding, the typed copy of the replica, and databases."""

import json
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from skytally.replication import log_reports, shards
from skytally.replication.audit import reconcile
from skytally.replication.current import upsert_batch, append_valid_records
from skytally.replication.repair import repair
from skytally.replication.run_log import SyncCounts, SyncError, read_log
from skytally.replication.sharded_sync import ShardingConfig, sync_in_shards
from skytally.replication.sync import FULL, INCREMENTAL, Replication, sync
from skytally.sources.datasets import load, load_dated
from skytally.sources.table import DAY_COLUMN, RESERVED, Table, read_table
from tests.compare import assert_rows_equal, count_scanned_rows
from tests.rows import (
    SimulatedCrash,
    at,
    fail_first_task_attempt,
    make_df,
    make_observation,
    make_replica_record,
    stopping_at_commit,
    to_json,
    collect_sorted,
)


@pytest.fixture
def replication(tmp_path):
    return Replication(str(tmp_path / "replica"), str(tmp_path / "log"))


def make_observations_df(spark, *ids):
    return make_df(spark, "observations", [make_observation(row_id) for row_id in ids])


def test_payload_is_source_row_serialized_as_json(spark, replication):
    row = make_observation(
        1, city='Old "Quay" \\ 🌊', created_at=at(0.000001), trace_id=None
    )
    result = sync(spark, make_df(spark, "observations", [row]), replication, FULL)
    (payload,) = collect_sorted(result.rows, "payload")
    assert json.loads(payload) == json.loads(to_json(row))
    assert result.counts == SyncCounts(1, 0, 1, len(payload.encode()))


def test_incremental_sync_advances_cursor_and_full_sync_resets_it(spark, replication):
    def sync_ids(mode, *ids):
        return collect_sorted(
            sync(spark, make_observations_df(spark, *ids), replication, mode).rows,
            "source_id",
        )

    assert sync_ids(INCREMENTAL, -1, 5) == [-1, 5]
    assert sync_ids(INCREMENTAL, -1, 4, 5, 6) == [6]
    assert sync_ids(INCREMENTAL, -1, 4, 5, 6) == []
    assert [
        row[1]
        for row in collect_sorted(
            read_table(spark, replication.target), "raw_id", "source_id"
        )
    ] == [-1, 5, 6]
    assert sync_ids(FULL, 1) == [1]
    assert sync_ids(INCREMENTAL, 1, 2) == [2]
    assert collect_sorted(read_table(spark, replication.target), "source_id") == [1, 2]


def test_failed_runs_are_logged_and_leave_replica_and_cursor_unchanged(
    spark, tmp_path, replication
):
    sync(spark, make_observations_df(spark, 1), replication, FULL)
    source_df = make_observations_df(spark, 1, 2, 3)
    failing_config = replace(replication, where=F.expr("assert_true(id < 3) IS NULL"))
    failure_cases = {
        "connection": (str(tmp_path / "no such source"), replication, INCREMENTAL),
        "format": (source_df.drop("id"), replication, INCREMENTAL),
        "write": (source_df, failing_config, FULL),
    }
    for kind, args in failure_cases.items():
        with pytest.raises(SyncError) as exc_info:
            sync(spark, *args)
        assert exc_info.value.kind == kind
        assert collect_sorted(read_table(spark, replication.target), "source_id") == [1]
    with pytest.raises(SyncError), stopping_at_commit(replication.target):
        sync(spark, source_df, replication, INCREMENTAL)
    sync(spark, source_df, replication, INCREMENTAL)
    replica_df = read_table(spark, replication.target)
    log_df = read_log(spark, replication.log_folder)

    assert collect_sorted(replica_df, "source_id") == [1, 2, 3]
    failure_counts = collect_sorted(
        log_reports.failure_report(log_df), "kind", "n_runs"
    )
    assert failure_counts == [("connection", 1), ("format", 1), ("write", 2)]
    runs = log_reports.run_report(log_df).orderBy("sync_id").collect()
    outcomes = [(run.status, run.records_synced) for run in runs]
    assert outcomes == [("completed", 1), *[("failed", 0)] * 4, ("completed", 2)]
    assert 0 < runs[-1].write_ms <= runs[-1].duration_ms
    assert all(
        collect_sorted(log_reports.audit_deliveries(log_df, replica_df), "agrees")
    )


def test_task_retries_do_not_duplicate_rows_or_counts(spark, replication):
    result = sync(
        spark,
        fail_first_task_attempt(make_observations_df(spark, *range(40))),
        replication,
        FULL,
    )
    assert (result.counts.records_emitted, result.counts.records_committed) == (40, 40)
    assert collect_sorted(result.rows, "source_id") == list(range(40))
    assert len(set(collect_sorted(result.rows, "raw_id"))) == 40


def test_sync_applies_filter_and_transform(spark, replication):
    odd_ids_config = replace(
        replication,
        where=F.expr("id % 2 = 1"),
        transform=lambda df: df.selectExpr("-id AS n"),
        as_json=False,
    )
    counts = sync(
        spark, make_observations_df(spark, 1, 2, 3, 4), odd_ids_config, INCREMENTAL
    ).counts
    assert (
        counts.records_emitted,
        counts.records_filtered_out,
        counts.records_committed,
    ) == (4, 2, 2)
    assert (
        sync(
            spark,
            make_observations_df(spark, 1, 2, 3, 4, 5),
            odd_ids_config,
            INCREMENTAL,
        ).counts.records_emitted
        == 1
    )
    assert collect_sorted(read_table(spark, replication.target), "n") == [-5, -3, -1]


def test_sync_reports_counts_when_all_rows_are_filtered_out(spark, replication):
    result = sync(
        spark,
        make_observations_df(spark, 1, 2),
        replace(replication, where=F.lit(False)),
        FULL,
    )
    assert result.counts == SyncCounts(
        2, 2, 0, 0, bytes_filtered_out=2 * len(to_json(make_observation(1)))
    )


def test_repair_resends_only_missing_or_incorrect_rows_and_preserves_cursor(
    spark, replication
):
    records = [
        make_replica_record(1, 1),
        make_replica_record(2, 3, "{cut"),
        make_replica_record(3, 4, humidity=1),
        make_replica_record(4, 5),
    ]
    Table(spark, replication.target).append(make_df(spark, "raw_records", records))
    source_df = make_observations_df(spark, 1, 2, 3, 4, 5, 6)
    assert collect_sorted(repair(source_df, replication).rows, "source_id") == [2, 3, 4]
    assert collect_sorted(
        reconcile(source_df, read_table(spark, replication.target)), "id", "finding"
    ) == [
        (3, "repeated"),
        (4, "repeated"),
        (6, "pending"),
    ]
    assert repair(source_df, replication).counts == SyncCounts()
    assert collect_sorted(
        sync(spark, source_df, replication, INCREMENTAL).rows, "source_id"
    ) == [6]


def test_rewrite_shard_leaves_other_shards_unchanged(spark, tmp_path):
    observations = [
        make_observation(1),
        make_observation(2, created_at=None),
        make_observation(3, created_at=at(86400)),
    ]
    df = make_df(spark, "observations", observations)
    day_shard = shards.time_shard("day")
    original_partitions = shards.write_shards(df, tmp_path, day_shard).partitions()
    assert sorted(original_partitions) == ["2025-02-10", "2025-02-11", "undated"]
    assert_rows_equal(
        spark.read.parquet(*original_partitions["undated"]), df.filter("id = 2")
    )

    shards.rewrite_shard(
        df.withColumn("humidity", F.lit(1)), tmp_path, day_shard, "2025-02-10"
    )
    table = shards.rewrite_shard(df.filter("id != 2"), tmp_path, day_shard, "undated")
    assert collect_sorted(table.read(), "id", "humidity") == [(1, 1), (3, 60)]
    assert table.partitions()["2025-02-11"] == original_partitions["2025-02-11"]


@pytest.mark.usefixtures("in_new_york")
@pytest.mark.parametrize(
    ("grain", "label"),
    [("day", "2025-02-28"), ("month", "2024-02"), ("day", "undated")],
)
def test_filter_time_shard_on_unpartitioned_files(spark, awkward_dir, grain, label):
    df = load(spark, awkward_dir, "observations")
    shard_df = shards.filter_time_shard(df, grain, label)
    assert_rows_equal(shard_df, df.filter(shards.time_shard(grain) == label))
    assert shard_df.count() > 0


@pytest.mark.parametrize("label", ["2025-02-11", "undated"])
def test_filter_time_shard_prunes_date_partitions(spark, dated_dir, label):
    shard_df = shards.filter_time_shard(
        load_dated(spark, dated_dir, "observations"), "day", label
    )
    assert shard_df.count() == count_scanned_rows(shard_df) == 10


def test_raw_ids_increase_without_large_gaps_regardless_of_partitioning_and_retries(
    spark, replication
):
    source_df = spark.range(0, 100, numPartitions=20)
    repartition_config = replace(replication, transform=lambda df: df.repartition(50))
    runs = [
        (source_df, replication),
        (fail_first_task_attempt(source_df), replication),
        (source_df.repartition(7), repartition_config),
        (source_df, replication),
    ]
    raw_ids = [
        raw_id
        for df, config in runs
        for raw_id in collect_sorted(sync(spark, df, config, FULL).rows, "raw_id")
    ]
    assert (
        raw_ids == sorted(set(raw_ids)) and len(raw_ids) == 400 and raw_ids[-1] < 1000
    )


def test_resumed_sharded_sync_retries_only_failed_shards(spark, dated_dir, replication):
    sync(spark, make_observations_df(spark, 999), replication, FULL)
    source_df = load_dated(spark, dated_dir, "observations")
    daily_sharding = ShardingConfig("day")
    with pytest.raises(SyncError, match="shard undated"):
        sync_in_shards(
            source_df,
            replace(
                replication, where=F.expr("assert_true(id NOT IN (15, 55)) IS NULL")
            ),
            daily_sharding,
        )
    target_table = Table(spark, replication.target)
    assert collect_sorted(target_table.read(), "source_id") == [999]
    assert (
        len(set(target_table.marks[RESERVED]) - set(target_table.retired(timedelta(0))))
        == 4
    )

    extended_df = source_df.union(
        source_df.filter("id IN (0, 10)").withColumn("id", F.col("id") + 100)
    )
    resumed = sync_in_shards(extended_df, replication, daily_sharding)
    assert (
        collect_sorted(resumed.rows, "source_id") == list(range(60))
        and len(set(collect_sorted(resumed.rows, "raw_id"))) == 60
    )
    resent_df = resumed.rows.filter(F.col("sync_id") == resumed.sync_id)
    assert collect_sorted(resent_df, "source_id") == [*range(10, 20), *range(50, 60)]
    log_df = read_log(spark, replication.log_folder)
    runs = collect_sorted(
        log_reports.run_report(log_df), "sync_id", "status", "records_synced"
    )
    assert [run[1:] for run in runs[1:]] == [("failed", 40), ("completed", 20)]
    assert log_df.filter("contains(entry, 'sync failure')").count() == 2
    assert collect_sorted(
        sync(spark, extended_df.drop(DAY_COLUMN), replication, INCREMENTAL).rows,
        "source_id",
    ) == [100, 110]


def write_and_read_parquet(spark, path, rows):
    make_df(spark, "observations", rows).coalesce(1).write.parquet(str(path))
    return read_table(spark, path)


def make_observation_in_month(row_id, month_offset, **overrides):
    return make_observation(
        row_id, created_at=at(31 * 86_400 * month_offset), **overrides
    )


@pytest.mark.parametrize("grain", shards.GRAINS)
def test_each_shard_of_unpartitioned_source_scans_only_its_own_rows(
    spark, tmp_path, replication, grain
):
    def record_scan_count(shard_df):
        scan_counts.append(count_scanned_rows(shard_df))
        return shard_df

    source_df = write_and_read_parquet(
        spark,
        tmp_path / "source",
        [make_observation_in_month(n, n % 4) for n in range(20)],
    )
    scan_counts = []
    result = sync_in_shards(
        source_df,
        replace(replication, transform=record_scan_count),
        ShardingConfig(grain, at_once=1),
    )
    assert scan_counts[:4] == [5, 5, 5, 5] and collect_sorted(
        result.rows, "source_id"
    ) == list(range(20))


def test_sharding_unpartitioned_source_keeps_duplicate_and_undated_rows_but_drops_null_ids(
    spark, tmp_path, replication
):
    valid_rows = [
        make_observation_in_month(1, 0),
        make_observation_in_month(1, 0),
        make_observation_in_month(1, 1),
        make_observation_in_month(2, 2, city=None),
        make_observation(3, created_at=None),
    ]
    source_df = write_and_read_parquet(
        spark,
        tmp_path / "source",
        [*valid_rows, make_observation_in_month(4, 0, id=None)],
    )
    result = sync_in_shards(source_df, replication, ShardingConfig("month"))
    synced_rows = [
        tuple(json.loads(payload).items())
        for payload in collect_sorted(result.rows, "payload")
    ]
    assert_rows_equal(
        synced_rows, [tuple(json.loads(to_json(row)).items()) for row in valid_rows]
    )
    assert (
        sync_in_shards(
            source_df.limit(0), replication, ShardingConfig("month")
        ).rows.count()
        == 0
    )


def test_unreadable_row_fails_only_its_shard_and_is_reread_on_resume(
    spark, tmp_path, replication
):
    source_df = write_and_read_parquet(
        spark, tmp_path / "source", [make_observation_in_month(n, n) for n in range(5)]
    )
    unreadable_df = source_df.withColumn(
        "city", F.expr("if(id < 3, raise_error('unreadable'), city)")
    )
    with pytest.raises(SyncError):
        sync_in_shards(unreadable_df, replication, ShardingConfig("month"))
    resumed = sync_in_shards(
        source_df.union(source_df.withColumn("id", F.col("id") + 100)),
        replication,
        ShardingConfig("month"),
    )
    assert collect_sorted(resumed.rows, "source_id") == list(range(5))
    assert collect_sorted(
        resumed.rows.filter(F.col("sync_id") == resumed.sync_id), "source_id"
    ) == [0, 1, 2]


def test_pending_shards_complete_empty_when_source_rows_are_deleted(
    spark, tmp_path, replication
):
    source_df = write_and_read_parquet(
        spark, tmp_path / "source", [make_observation_in_month(n, n) for n in range(4)]
    )
    with pytest.raises(SyncError):
        sync_in_shards(
            source_df,
            replace(replication, where=F.expr("assert_true(id = 3) IS NULL")),
            ShardingConfig("month"),
        )
    assert collect_sorted(
        sync_in_shards(
            source_df.filter("id = 3"), replication, ShardingConfig("month")
        ).rows,
        "source_id",
    ) == [3]


def test_string_keys_are_sharded_by_hash(spark):
    df = make_df(
        spark,
        "observations",
        [make_observation(row_id, city=f"City {row_id % 20}") for row_id in range(60)],
    )
    assignments_df = df.select(
        "city", shards.key_shard(df, 4, "city").alias("shard")
    ).distinct()
    assert assignments_df.count() == 20 and set(
        collect_sorted(assignments_df, "shard")
    ) == {0, 1, 2, 3}


def test_valid_records_are_appended_and_malformed_records_quarantined(spark, tmp_path):
    rows = [
        make_replica_record(1, 1),
        make_replica_record(2, 2, "{cut"),
        make_replica_record(3, 3, humidity="60", city=None),
        make_replica_record(4, 1),
    ]
    records_df = make_df(spark, "raw_records", rows)
    for _ in range(2):
        append_valid_records(records_df, tmp_path / "accepted", tmp_path / "quarantine")
    assert_rows_equal(
        read_table(spark, tmp_path / "accepted"), records_df.filter("source_id = 1")
    )
    assert collect_sorted(
        read_table(spark, tmp_path / "quarantine"),
        "raw_id",
        "reason",
        "bad_fields",
        "payload",
    ) == [
        (2, "no_object", "", "{cut"),
        (3, "bad_fields", "city,humidity", rows[2]["payload"]),
    ]


def test_upsert_handles_out_of_order_batches_crashes_and_replays(spark, tmp_path):
    older_batch = [
        make_replica_record(1, 1, humidity=1),
        make_replica_record(2, 2, humidity=2),
    ]
    newer_batch = [
        make_replica_record(3, 1, humidity=3),
        make_replica_record(4, 2, "{cut"),
        make_replica_record(5, 3, humidity=5),
    ]

    def upsert(batch):
        upsert_batch(
            make_df(spark, "raw_records", batch),
            tmp_path / "current",
            tmp_path / "quarantine",
        )

    with pytest.raises(SimulatedCrash), stopping_at_commit(tmp_path / "current"):
        upsert(newer_batch)
    for batch in (newer_batch, older_batch, older_batch):
        upsert(batch)
    assert collect_sorted(
        read_table(spark, tmp_path / "current"), "source_id", "humidity"
    ) == [(1, 3), (2, 2), (3, 5)]
    assert collect_sorted(read_table(spark, tmp_path / "quarantine"), "raw_id") == [4]
