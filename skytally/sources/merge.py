"""Copy-on-write merges for an unpartitioned `Table`, rewriting only the files that contain affected rows.

Files are sorted by key, so rows that change together are co-located and older files are not rewritten.
Keys must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.skew import broadcast_if_small
from skytally.sources import files
from skytally.sources.scratch import checkpoint
from skytally.sources.table import CORRECTED, DAY_COLUMN, Table

# Files below this size are compacted, and tables below it are rewritten without file pruning.
SMALL_FILE_SETTING = "spark.skytally.smallFileBytes"
_SMALL_FILE_BYTES = 32 << 20
_MAX_SMALL_TABLE_PATHS = 8

TARGET_FILE_BYTES = 256 << 20

# Takes the existing and incoming rows, and returns the existing rows that could be affected.
PruneFn = Callable[[DataFrame, DataFrame], DataFrame]


def _get_small_file_threshold(table: Table) -> int:
    return int(table.spark.conf.get(SMALL_FILE_SETTING, str(_SMALL_FILE_BYTES)))


def _is_small(table: Table) -> bool:
    if len(table.paths) > _MAX_SMALL_TABLE_PATHS:
        return False
    return sum(
        files.size(table.spark, path) for path in table.paths
    ) <= _get_small_file_threshold(table)


def filter_to_incoming_range(
    existing: DataFrame, incoming: DataFrame, column: str
) -> DataFrame:
    """Filter `existing` to the incoming min/max range of `column`. Parquet data skipping excludes timestamps."""
    low, high = incoming.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    sql_type = existing.schema[column].dataType
    return existing.filter(
        F.col(column).between(F.lit(low).cast(sql_type), F.lit(high).cast(sql_type))
    )


def on_days_of(
    existing: DataFrame, incoming: DataFrame, *timestamps: Column
) -> DataFrame:
    """Filter `Table.read_dated` rows to the days of the incoming `timestamps`. A very late row adds only one day."""
    days = (
        incoming.select(
            F.explode(F.array(*timestamps).cast("array<date>")).alias(DAY_COLUMN)
        )
        .dropna()
        .distinct()
    )
    date_literals = ", ".join(
        f"DATE '{day}'" for (day,) in days.selectExpr(f"string({DAY_COLUMN})").collect()
    )
    return existing.filter(
        f"{DAY_COLUMN} IN ({date_literals})" if date_literals else "false"
    )


def _get_distinct_keys(incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    return broadcast_if_small(checkpoint(incoming.select(*keys).distinct()))


def _touched_files(
    table: Table, incoming: DataFrame, keys: DataFrame, narrow: PruneFn | None = None
) -> list[str]:
    """Return the files containing any of `keys`, reading only key columns and skipping data by Parquet statistics."""
    existing = table.read_dated("_file")
    if narrow:
        candidates = narrow(existing, incoming)
    elif table.dated_by in keys.columns:
        candidates = on_days_of(existing, keys, F.col(table.dated_by))
    else:
        candidates = filter_to_incoming_range(existing, keys, keys.columns[0])
    touched_files_df = (
        candidates.join(keys, keys.columns, "left_semi").select("_file").distinct()
    )
    return [
        files.uri_to_path(table.spark, uri) for (uri,) in touched_files_df.collect()
    ]


def _stage_sorted(table: Table, df: DataFrame, order: Sequence[str]) -> list[str]:
    return table.stage(df.repartitionByRange(*order).sortWithinPartitions(*order))


def upsert(
    table: Table,
    incoming: DataFrame,
    keys: Sequence[str],
    *,
    order: Sequence[str] | None = None,
    marks: Mapping | None = None,
) -> None:
    """Upsert `incoming` in a single commit, replacing all existing rows with matching keys.

    `incoming` should be checkpointed. Rows with new keys go to separate files so that streaming readers receive them.
    """
    keys, order, touched_paths = list(keys), order or keys, table.paths
    incoming_keys = incoming.select(*keys).distinct()
    if touched_paths and not _is_small(table):
        incoming_keys = _get_distinct_keys(incoming, keys)
        touched_paths = _touched_files(table, incoming, incoming_keys)
    if (
        not touched_paths
        or table.read(touched_paths).join(incoming_keys, keys, "left_semi").isEmpty()
    ):
        table.commit(_stage_sorted(table, incoming, order), marks=marks)
        return
    existing = table.read(touched_paths)
    inserts, updates = (
        incoming.join(existing, keys, how).select(*incoming.columns)
        for how in ("anti", "semi")
    )
    new_paths = _stage_sorted(table, inserts, order)
    rewritten_paths = _stage_sorted(
        table,
        updates.unionByName(existing.join(incoming_keys, keys, "left_anti")),
        order,
    )
    table.commit(
        [*rewritten_paths, *new_paths],
        touched_paths,
        marks,
        new=new_paths,
        change=CORRECTED,
    )


def merge_with_reducer(
    table: Table,
    incoming: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
    *,
    narrow: PruneFn | None = None,
    order: Sequence[str] | None = None,
    marks: Mapping | None = None,
) -> None:
    """Merge `incoming` in a single commit, keeping the table equal to `reducer` applied to all rows merged so far.

    `reducer` must combine only rows with equal `keys` and accept its own output as input. `narrow` prunes the
    existing rows to search; the default filters to the incoming days, or to the range of the first key.
    """
    touched_paths = table.paths
    merged = reducer(incoming)
    if not _is_small(table):
        incoming = merged = checkpoint(merged)
        touched_paths = _touched_files(
            table, incoming, _get_distinct_keys(incoming, keys), narrow
        )
    if touched_paths:
        merged = reducer(
            incoming.unionByName(table.read(touched_paths).select(*incoming.columns))
        )
    table.commit(_stage_sorted(table, merged, order or keys), touched_paths, marks)


def insert_if_absent(
    table: Table, incoming: DataFrame, key: str, *, drawn_from: DataFrame | None = None
) -> None:
    """Idempotently append the rows whose `key` is not already in the table.

    `drawn_from` is an optional, cheap-to-read source of the incoming rows. Only its key range is searched.
    """
    if table.paths:
        existing = (
            table.read()
            if drawn_from is None
            else filter_to_incoming_range(table.read(), drawn_from, key)
        )
        incoming = incoming.join(existing.select(key), key, "left_anti").select(
            *incoming.columns
        )
    table.append(incoming)


def quarantine_rejects(rejects: DataFrame, quarantine: str, key: str) -> Table:
    """Append new rejects to the table at `quarantine`. Rejects are sparse, so they are rebalanced into few files."""
    table = Table(rejects.sparkSession, quarantine)
    insert_if_absent(table, rejects.hint("rebalance"), key)
    return table


def compact_small_files(table: Table, order: Sequence[str] = ()) -> int:
    """Compact the small files left by frequent appends, and return the number of files compacted."""
    if table.partition_by:
        raise ValueError(
            f"{table.path} is partitioned, so it has to be compacted partition by partition"
        )
    small_files = files.list_small_files(
        table.spark, table.paths, _get_small_file_threshold(table)
    )
    if len(small_files) < 2:
        return 0
    paths = [entry.path for entry in small_files]
    file_count = ceil(sum(entry.size for entry in small_files) / TARGET_FILE_BYTES)
    df = table.read(paths)
    if table.dated_by and not order:
        order = [table.dated_by]
    if order:
        df = df.repartitionByRange(file_count, *order).sortWithinPartitions(*order)
    else:
        df = df.coalesce(file_count)
    table.commit(table.stage(df), paths, change=None)
    return len(small_files)
