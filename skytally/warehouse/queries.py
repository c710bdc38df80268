"""Warehouse jobs that read a data directory, write to a scratch directory and return the written data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.sources.datasets import load
from skytally.sources.scratch import new_scratch_path
from skytally.warehouse.layout import conform, read_warehouse
from skytally.warehouse.loading import backfill, find_late_readings, load_snapshot
from skytally.warehouse.maintenance import describe_months, delete_expired_rows

# A fixed default keeps results reproducible; scheduled runs pass the current time.
LOAD_TIME = datetime(2025, 3, 15)


def _create_temp_warehouse(
    spark: SparkSession, data_dir: str, load_time: datetime
) -> str:
    scratch_dir = new_scratch_path(spark, "warehouse")
    load_snapshot(
        load(spark, data_dir, "observations"),
        f"{scratch_dir}/warehouse",
        f"{scratch_dir}/quarantine",
        load_time,
    )
    return f"{scratch_dir}/warehouse"


def conform_warehouse(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Cast the operational rows to the warehouse's narrower types and apply its defaults, without writing them."""
    return conform(load(spark, data_dir, "observations"), load_time).drop("id")


def load_warehouse(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load the operational table into a new warehouse partitioned by month."""
    return read_warehouse(spark, _create_temp_warehouse(spark, data_dir, load_time))


def warehouse_layout(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load the warehouse and return the row count, location count and time range of each monthly partition."""
    return describe_months(
        spark, _create_temp_warehouse(spark, data_dir, load_time)
    ).drop("n_files")


def expire_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Load the warehouse, enforce its one-year retention policy, and return the remaining rows."""
    target = _create_temp_warehouse(spark, data_dir, as_of)
    delete_expired_rows(spark, target, as_of)
    return read_warehouse(spark, target)


def backfill_warehouse(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load the warehouse, then backfill the staged late-arriving readings into their monthly partitions."""
    target = _create_temp_warehouse(spark, data_dir, load_time)
    late_df = find_late_readings(
        load(spark, data_dir, "staged_observations"),
        load(spark, data_dir, "observations"),
    )
    return backfill(late_df, target, new_scratch_path(spark, "late-rejects"), load_time)
