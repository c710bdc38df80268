"""Tests for warehouse loading, backfill, compaction and retention."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pytest
from pyarrow import parquet

from skytally.sources.table import read_table
from skytally.warehouse.layout import open_warehouse, read_warehouse
from skytally.warehouse.loading import append_rows, backfill, load_snapshot
from skytally.warehouse.maintenance import compact, describe_months, delete_expired_rows
from tests.compare import assert_rows_equal
from tests.rows import (
    SimulatedCrash,
    make_df,
    make_observation,
    make_staged_row,
    stopping_at_commit,
    collect_sorted,
)

NOW = datetime(2025, 3, 15)


@pytest.fixture
def target(tmp_path):
    return tmp_path / "warehouse"


@pytest.fixture
def store(spark, tmp_path, target):
    def load_rows(rows, load_fn=load_snapshot):
        load_fn(
            make_df(spark, "observations", rows), target, tmp_path / "quarantine", NOW
        )
        return open_warehouse(spark, target).partitions()

    return load_rows


def make_random_observations(count, months, seed=1):
    rng = Random(seed)
    return [
        make_observation(
            seed * 1000 + i,
            city=rng.choice(["Velmorra", "Orvène", "Abel"]),
            country=rng.choice(["XA", "XB"]),
            created_at=datetime(2024, rng.choice(months), rng.randint(1, 28)),
        )
        for i in range(count)
    ]


def is_sorted(folders):
    """Return whether a month partition is non-empty and sorted across its files, read in name order."""
    paths = [
        path
        for folder in folders
        for path in sorted(Path(folder.removeprefix("file:")).glob("*.parquet"))
    ]
    rows = [
        row for path in paths for row in parquet.ParquetFile(path).read().to_pylist()
    ]
    sort_keys = [(row["country"], row["city"], row["created_at"]) for row in rows]
    return bool(sort_keys) and sort_keys == sorted(sort_keys)


@pytest.mark.usefixtures("at_scale")
def test_snapshot_load_sorts_partitions_and_is_idempotent(
    spark, tmp_path, target, store
):
    rows = [
        *make_random_observations(200, [1, 2]),
        make_observation(1, humidity=256, pressure=-1),
        make_observation(2, created_at=None),
    ]
    store(rows)
    first_load_df = read_warehouse(spark, target)
    partitions = store(rows)
    assert sorted(partitions) == ["202401", "202402", "202503"] and all(
        map(is_sorted, partitions.values())
    )
    assert_rows_equal(read_warehouse(spark, target), first_load_df)
    assert first_load_df.count() == 201
    reasons = collect_sorted(read_table(spark, tmp_path / "quarantine"), "reason")
    assert reasons == ["out_of_range:humidity,out_of_range:pressure"]


def test_backfill_keeps_sort_order_skips_unaffected_partitions_and_is_idempotent(
    spark, tmp_path, target, store
):
    before = store(make_random_observations(60, [1, 2]))
    staged_rows = [
        make_staged_row(
            n, n, city="Mid", created_at=datetime(2024, 2, 9), visibility=None
        )
        for n in (1, 2)
    ]
    staged_rows.append(make_staged_row(3, 3, city=None))

    def run_backfill(rows):
        return backfill(
            make_df(spark, "staged_observations", rows), target, tmp_path / "late", NOW
        )

    assert (
        collect_sorted(run_backfill(staged_rows), "city", "visibility")
        == [("Mid", 0)] * 2
    )
    assert run_backfill(staged_rows).count() == 0
    assert collect_sorted(
        run_backfill(
            [
                *staged_rows,
                make_staged_row(4, 4, city="New", created_at=datetime(2024, 2, 9)),
            ]
        ),
        "city",
    ) == ["New"]
    after = open_warehouse(spark, target).partitions()
    assert after["202401"] == before["202401"] and is_sorted(after["202402"])
    assert read_warehouse(spark, target).count() == 63
    assert collect_sorted(read_table(spark, tmp_path / "late"), "id", "reason") == [
        (3, "null:city")
    ]


@pytest.mark.parametrize("file_bytes", [1, 1 << 20])
def test_compaction_restores_sort_order_and_preserves_rows(
    spark, target, store, file_bytes
):
    store(make_random_observations(60, [1, 2, 3]))
    for seed in (2, 3):
        before = store(make_random_observations(60, [2, 3], seed), append_rows)
    expected_df = read_warehouse(spark, target)
    assert not is_sorted(before["202402"])

    with pytest.raises(SimulatedCrash), stopping_at_commit(target):
        compact(spark, target, file_bytes)
    assert compact(spark, target, file_bytes) == [202402, 202403]
    after = open_warehouse(spark, target).partitions()
    assert after["202401"] == before["202401"] and all(map(is_sorted, after.values()))
    assert collect_sorted(describe_months(spark, target), "n_files") == (
        [1, 3, 3] if file_bytes == 1 else [1, 1, 1]
    )
    assert_rows_equal(read_warehouse(spark, target), expected_df)
    assert compact(spark, target, file_bytes) == []


def test_retention_drops_expired_partitions_and_rewrites_only_cutoff_partition(
    spark, target, store
):
    times = [(1, 31, 0), (2, 28, 12), (2, 28, 13), (2, 29, 12), (2, 29, 13), (3, 1, 0)]
    before = store(
        [
            make_observation(i, created_at=datetime(2024, *time))
            for i, time in enumerate(times)
        ]
    )
    as_of = datetime(2025, 2, 28, 12)
    with pytest.raises(SimulatedCrash), stopping_at_commit(target):
        delete_expired_rows(spark, target, as_of)
    assert read_warehouse(spark, target).count() == 6

    report_df = delete_expired_rows(spark, target, as_of)
    assert collect_sorted(report_df, "month", "rows_removed", "rows_kept") == [
        (202401, 1, 0),
        (202402, 2, 2),
        (202403, 0, 1),
    ]
    table = open_warehouse(spark, target)
    assert (
        sorted(table.partitions()) == ["202402", "202403"]
        and table.partitions()["202403"] == before["202403"]
    )
    *replaced_paths, uncommitted_path = table.retired(timedelta(0))
    assert (
        replaced_paths == before["202401"] + before["202402"]
        and "/load=v2-" in uncommitted_path
    )

    delete_expired_rows(spark, target, as_of)
    assert open_warehouse(spark, target).version == table.version
    delete_expired_rows(spark, target, datetime(2025, 3, 1))
    assert open_warehouse(spark, target).partitions() == {}


def test_maintenance_fails_on_nonexistent_path(spark, target):
    with pytest.raises(FileNotFoundError):
        delete_expired_rows(spark, target, NOW)
    with pytest.raises(FileNotFoundError):
        compact(spark, target)
