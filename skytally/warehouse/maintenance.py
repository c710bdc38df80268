"""Retention and compaction for a table partitioned by month."""

from datetime import datetime
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import as_utc, timestamp_lit
from skytally.sources import files
from skytally.sources.merge import TARGET_FILE_BYTES
from skytally.warehouse.layout import (
    SORT_COLUMNS,
    MONTH,
    range_partition_and_sort,
    open_warehouse,
)

RETENTION_YEARS = 1


def is_expired(as_of: datetime, years: int = RETENTION_YEARS) -> Column:
    """Check whether a row is at least `years` calendar years old at `as_of`. Leap-day rows expire on 28 February."""
    return F.col("created_at") + F.expr(f"INTERVAL {years} YEAR") <= timestamp_lit(
        as_of
    )


def get_last_expiring_month(as_of: datetime, years: int = RETENTION_YEARS) -> int:
    """Return the latest month, as yyyymm, that can contain expired rows at `as_of`."""
    as_of = as_utc(as_of)
    return (as_of.year - years) * 100 + as_of.month


def delete_expired_rows(
    spark: SparkSession, target: str, as_of: datetime, years: int = RETENTION_YEARS
) -> DataFrame:
    """Delete expired rows in a single commit and report the deleted and retained row counts per month.

    Only the cutoff month is read and rewritten. Earlier partitions are dropped without a scan and later ones
    are left untouched. The report is lazily evaluated, so it costs nothing unless it is used.
    """
    table = open_warehouse(spark, target).must_exist()
    before_df = table.read()
    cutoff_month = get_last_expiring_month(as_of, years)
    staged_paths = []
    obsolete_paths = table.paths_of(
        month for month in table.partitions() if int(month) < cutoff_month
    )

    cutoff_paths = table.paths_of([cutoff_month])
    cutoff_df = table.read(cutoff_paths)
    if cutoff_paths and not cutoff_df.filter(is_expired(as_of, years)).isEmpty():
        staged_paths = table.stage(
            range_partition_and_sort(
                cutoff_df.filter(~is_expired(as_of, years)),
                F.monotonically_increasing_id(),
            )
        )
        obsolete_paths += cutoff_paths
    if obsolete_paths:
        table.commit(staged_paths, obsolete_paths)

    retained_stats_df = (
        table.read()
        .groupBy(MONTH)
        .agg(F.count("*").alias("rows_kept"), F.min("created_at").alias("oldest_kept"))
    )
    monthly_stats_df = (
        before_df.groupBy(MONTH)
        .count()
        .join(retained_stats_df, MONTH, "left")
        .fillna({"rows_kept": 0})
    )
    rows_removed = (F.col("count") - F.col("rows_kept")).alias("rows_removed")
    return monthly_stats_df.select(
        timestamp_lit(as_of).alias("as_of"),
        MONTH,
        rows_removed,
        "rows_kept",
        "oldest_kept",
    )


def compact(
    spark: SparkSession,
    target: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
    *,
    small_only: bool = False,
) -> list[int]:
    """Rewrite each partition fragmented by appends as one sorted run of large files, and return the compacted months.

    All partitions are written by one job and committed together. A partition's file count never increases. With
    `small_only`, appends of at least `target_file_bytes` are skipped, so the cost of frequent calls is bounded
    by the new rows.
    """
    table = open_warehouse(spark, target).must_exist()
    paths = [
        path
        for path in table.paths
        if not small_only or files.size(spark, path) < target_file_bytes
    ]
    fragmented_partitions = {
        int(month): folders
        for month, folders in table.partitions(paths).items()
        if len(folders) > 1
    }
    single_file_months, repartitioned_dfs = [], []
    for month, folders in fragmented_partitions.items():
        file_sizes = [
            entry.size
            for folder in folders
            for entry in files.list_entries(spark, folder)
        ]
        file_count = min(ceil(sum(file_sizes) / target_file_bytes), len(file_sizes))
        if file_count == 1:
            single_file_months.append(month)
        else:
            repartitioned_dfs.append(
                range_partition_and_sort(
                    table.read(folders), F.monotonically_increasing_id(), file_count
                )
            )
    if single_file_months:
        partition_id = F.array_position(F.lit(single_file_months), F.col(MONTH)).cast(
            "int"
        )
        single_file_df = table.read(
            [
                folder
                for month in single_file_months
                for folder in fragmented_partitions[month]
            ]
        )
        repartitioned_dfs.append(
            single_file_df.repartitionById(len(single_file_months), partition_id)
        )
    if repartitioned_dfs:
        staged_paths = table.stage(
            reduce(DataFrame.union, repartitioned_dfs).sortWithinPartitions(
                *SORT_COLUMNS
            )
        )
        table.commit(
            staged_paths,
            [
                folder
                for folders in fragmented_partitions.values()
                for folder in folders
            ],
            change=None,
        )
    return sorted(fragmented_partitions)


def describe_months(spark: SparkSession, target: str) -> DataFrame:
    """Return the current row count, location count, time range and data file count of each monthly partition."""
    df = open_warehouse(spark, target).read_dated("file")
    file_stats_df = df.groupBy(MONTH, "file", "country", "city").agg(
        F.count("*").alias("n_rows"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return file_stats_df.groupBy(MONTH).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("country", "city").alias("n_places"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.count_distinct("file").alias("n_files"),
    )
