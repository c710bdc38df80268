"""Tests for table commits, upserts, compaction and scratch paths."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skytally.sources import merge, scratch
from skytally.sources.table import ConcurrentWriteError, Table, read_table
from tests.compare import assert_rows_equal
from tests.rows import collect_sorted

ZERO_RETENTION = timedelta(0)


def snapshot_files(directory):
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def test_staged_rows_are_not_visible_until_committed(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(spark.range(2), {"cursor": 1})
    staged_paths = table.stage(spark.range(2, 4))
    assert collect_sorted(read_table(spark, tmp_path), "id") == [0, 1]
    table.commit(staged_paths, marks={"cursor": 3})
    assert collect_sorted(read_table(spark, tmp_path), "id") == [0, 1, 2, 3]
    assert Table(spark, tmp_path).marks == {"cursor": 3}


def test_replace_preserves_old_files_and_reader_snapshots(spark, tmp_path):
    table = Table(spark, tmp_path)
    old_paths = table.append(spark.range(3))
    snapshot_df = table.read()
    old_files = snapshot_files(tmp_path)
    table.replace(spark.range(1).selectExpr("'other columns' AS note"))
    assert collect_sorted(snapshot_df, "id") == [0, 1, 2]
    assert collect_sorted(table.read(), "note") == ["other columns"]
    assert old_files.items() <= snapshot_files(tmp_path).items()
    assert table.retired(ZERO_RETENTION) == old_paths


def test_retired_excludes_recent_files_and_files_referenced_by_dependents(
    spark, tmp_path
):
    table = Table(spark, tmp_path / "origin")
    old_paths = table.append(spark.range(3))
    dependent_table = Table(spark, tmp_path / "adopter").adopt(table.path)
    table.replace(spark.range(1))
    staged_paths = table.stage(spark.range(2))
    assert table.retired() == []
    assert table.retired(ZERO_RETENTION, [dependent_table.path]) == staged_paths
    assert table.retired(ZERO_RETENTION) == old_paths + staged_paths


def test_table_opens_at_latest_commit(spark, tmp_path):
    table = Table(spark, tmp_path, {"id": "bigint"})
    for version in range(1, 19):
        table.commit(marks={"n": version})
        assert Table(spark, tmp_path).marks["n"] == version


def test_concurrent_write_is_rejected(spark, tmp_path):
    first_writer = Table(spark, tmp_path)
    second_writer = Table(spark, tmp_path)
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(5, 6))
    assert collect_sorted(read_table(spark, tmp_path), "id") == [0]


def test_append_rejects_schema_mismatch(spark, tmp_path):
    Table(spark, tmp_path).append(spark.range(1))
    with pytest.raises(ValueError, match="do not match"):
        Table(spark, tmp_path).append(spark.range(1).toDF("other"))


def test_plain_parquet_files_can_be_adopted_but_are_never_overwritten(spark, tmp_path):
    parquet_dir = tmp_path / "plain"
    spark.range(3).write.parquet(str(parquet_dir))
    original_files = snapshot_files(parquet_dir)
    with pytest.raises(ValueError, match="adopt"):
        Table(spark, parquet_dir).append(spark.range(1))
    table = Table(spark, tmp_path / "table").adopt(parquet_dir)
    merge.upsert(table, spark.range(2, 5), ["id"])
    assert collect_sorted(table.read(), "id") == [0, 1, 2, 3, 4]
    assert snapshot_files(parquet_dir) == original_files
    assert table.retired(ZERO_RETENTION) == []


@pytest.mark.usefixtures("at_scale")
def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    table = Table(spark, tmp_path / "a name with 100% odd characters")
    table.append(spark.range(0, 40, numPartitions=4).withColumn("value", F.lit("old")))
    files_before = set(table.read().inputFiles())
    merge.upsert(
        table,
        spark.createDataFrame([(12, "new"), (99, "new")], "id bigint, value string"),
        ["id"],
    )
    assert (
        len(files_before - set(table.read().inputFiles()))
        == len(table.retired(ZERO_RETENTION))
        == 1
    )
    assert_rows_equal(
        table.read(), [(n, "new" if n in (12, 99) else "old") for n in [*range(40), 99]]
    )


def test_small_file_compaction_preserves_rows_and_marks(spark, tmp_path):
    table = Table(spark, tmp_path)
    for start in (20, 0, 10):
        table.append(spark.range(start, start + 10, numPartitions=2), {"cursor": 7})
    assert merge.compact_small_files(table, ["id"]) == 6
    assert len(table.read().inputFiles()) == 1
    assert [row.id for row in table.read().collect()] == list(range(30))
    assert table.marks == {"cursor": 7}
    assert merge.compact_small_files(table, ["id"]) == 0


def mock_cluster_session(conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_scratch_path_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs://shared/checkpoints"}
    )
    assert scratch.new_scratch_path(session, "job").startswith(
        "hdfs://shared/checkpoints/"
    )
    assert checkpoint_dirs == ["hdfs://shared/checkpoints"]


def test_scratch_path_on_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(mock_cluster_session({})[0], "job")
