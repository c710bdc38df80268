"""Load operational rows into the warehouse and backfill late-arriving readings."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.latest import latest_by
from skytally.session import run_concurrently
from skytally.sources.merge import quarantine_rejects, filter_to_incoming_range
from skytally.sources.scratch import checkpoint
from skytally.sources.table import Table
from skytally.warehouse.layout import (
    BACKFILL_ID,
    MONTH,
    WAREHOUSE_SCHEMA,
    conform,
    range_partition_and_sort,
    open_warehouse,
    get_rejected_rows,
)
from skytally.warehouse.maintenance import is_expired


def _to_storage_layout(
    rows: DataFrame, load_time: datetime, as_of: datetime | None = None
) -> DataFrame:
    conformed_df = conform(rows, load_time)
    sorted_df = range_partition_and_sort(
        conformed_df.filter(~is_expired(as_of)) if as_of else conformed_df,
        tiebreak=F.col("id"),
    )
    return sorted_df.select(
        *WAREHOUSE_SCHEMA, F.lit(None).cast("bigint").alias(BACKFILL_ID)
    )


def load_snapshot(
    rows: DataFrame, target: str, quarantine: str, load_time: datetime
) -> None:
    """Overwrite the warehouse at `target` with the valid `rows`, and `quarantine` with the rejected ones."""
    spark = rows.sparkSession
    run_concurrently(
        spark,
        lambda: open_warehouse(spark, target).replace(
            _to_storage_layout(rows, load_time)
        ),
        lambda: Table(spark, quarantine).replace(
            get_rejected_rows(rows).hint("rebalance")
        ),
    )


def append_rows(
    rows: DataFrame,
    target: str,
    quarantine: str,
    load_time: datetime,
    marks: Mapping | None = None,
    as_of: datetime | None = None,
) -> None:
    """Append `rows` as new files. This is cheap but fragments the affected partitions until they are compacted.

    `marks` identify a streaming batch; a batch that is already committed is skipped. Rows that have
    expired by `as_of` are filtered out.
    """
    table = open_warehouse(rows.sparkSession, target)
    if not table.has_reached(marks):
        quarantine_rejects(get_rejected_rows(rows), quarantine, "id")
        table.append(_to_storage_layout(rows, load_time, as_of), marks)


def find_late_readings(staged_df: DataFrame, observations_df: DataFrame) -> DataFrame:
    """Return the latest staged row for each id that is missing from the operational table."""
    latest_df = latest_by(staged_df.filter("id IS NOT NULL"), ["id"], ["line_id"])
    return latest_df.join(
        filter_to_incoming_range(observations_df, staged_df, "id").select("id"),
        "id",
        "left_anti",
    )


def backfill(
    late_df: DataFrame, target: str, quarantine: str, load_time: datetime
) -> DataFrame:
    """Merge late readings, unique by `id`, into their monthly partitions and read back the inserted rows.

    Only partitions that receive rows are rewritten. Previously backfilled ids are skipped, so reruns and
    overlapping inputs are safe.
    """
    spark = late_df.sparkSession
    late_df = checkpoint(late_df)
    quarantine_rejects(get_rejected_rows(late_df), quarantine, "line_id")

    table = open_warehouse(spark, target)
    backfilled_ids_df = (
        table.read().select(BACKFILL_ID).filter(F.col(BACKFILL_ID).isNotNull())
    )
    incoming_df = conform(late_df, load_time).withColumnRenamed("id", BACKFILL_ID)
    new_df = checkpoint(incoming_df.join(backfilled_ids_df, BACKFILL_ID, "left_anti"))
    months = [month for (month,) in new_df.select(MONTH).distinct().collect()]
    written_paths = []
    if months:
        merged_df = table.read(table.paths_of(months)).unionByName(new_df)
        written_paths = table.replace_partitions(
            range_partition_and_sort(
                merged_df, tiebreak=F.monotonically_increasing_id()
            )
        )
    return (
        table.read(written_paths)
        .join(new_df.select(BACKFILL_ID), BACKFILL_ID, "left_semi")
        .select(*WAREHOUSE_SCHEMA)
    )
