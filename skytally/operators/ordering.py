"""Order-dependent operations that avoid moving all rows to a single partition.

Rows are range-partitioned into blocks of similar size. Each block is processed independently, and one summary
row per block propagates the result across block boundaries. Range boundaries come from sampling, so the blocks
are checkpointed to ensure that a retried task sees the same rows in the same partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.skew import MAX_HOT_KEYS, find_hot_keys, is_hot_key
from skytally.sources.scratch import checkpoint

BLOCK = "_block"
UNCUT = -1


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    return checkpoint(
        df.repartitionByRange(*order).withColumn(BLOCK, F.spark_partition_id())
    )


def _lookup_block_value(values: Mapping[int, object], sql_type: str) -> Column:
    """Return a column that looks up each row's block id in `values`."""
    values_csv = ",".join(
        str(values.get(block, 0)) for block in range(max(values, default=0) + 1)
    )
    return F.expr(f"cast(split('{values_csv}', ',') AS array<{sql_type}>)[{BLOCK}]")


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add column `name` with consecutive row numbers from `start`, ordered by `order`. The result is checkpointed."""
    return with_row_number_no_shuffle(df.repartitionByRange(*order), order, name, start)


def with_row_number_no_shuffle(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    start: int = 1,
    where: str = "true",
) -> DataFrame:
    """Add consecutive row numbers without a shuffle, ordered by partition id and then by `order`.

    Only rows matching the SQL predicate `where` are numbered; the others get null. The predicate must never
    evaluate to null. The result is checkpointed.
    """
    sorted_df = df.sortWithinPartitions(~F.expr(where), *order)
    blocks = checkpoint(
        sorted_df.withColumns(
            {BLOCK: F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
    )
    offsets = {}
    for block, min_id, n_rows in sorted(
        blocks.filter(where).groupBy(BLOCK).agg(F.min(name), F.count("*")).collect()
    ):
        offsets[block] = start - min_id
        start += n_rows
    return blocks.withColumn(
        name,
        F.when(F.expr(where), F.col(name) + _lookup_block_value(offsets, "bigint")),
    ).drop(BLOCK)


def with_running_totals(
    df: DataFrame, order: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Add cumulative sums over a unique `order`. `totals` maps each output column to the non-null column it sums."""
    blocks = _range_partition(df, order)
    block_sums = blocks.groupBy(BLOCK).agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    summaries = sorted(block_sums.collect())
    window = (
        Window.partitionBy(BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    columns = {}
    for name, sql_type in block_sums.dtypes[1:]:
        offsets, total = {}, 0
        for summary in summaries:
            offsets[summary[BLOCK]] = total
            total += summary[name]
        columns[name] = _lookup_block_value(offsets, sql_type) + F.sum(
            totals[name]
        ).over(window)
    return blocks.withColumns(columns).drop(BLOCK)


def split_hot_series(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Add a `BLOCK` column so that no (key, block) pair is too large for one window partition.

    Rows of non-hot keys stay together in the block `UNCUT`. Rows of hot keys are range-partitioned into blocks
    whose ids increase with `order`. If the number of hot keys reaches `MAX_HOT_KEYS`, all keys are treated as hot.

    Returns a tuple of all rows and the range-partitioned subset, which is None if there are no hot keys.
    """
    hot_keys = find_hot_keys(df, keys)
    unsplit_df = df.withColumn(BLOCK, F.lit(UNCUT))
    if not hot_keys:
        return unsplit_df, None
    is_hot = is_hot_key(keys, hot_keys) if len(hot_keys) < MAX_HOT_KEYS else F.lit(True)
    hot_df = _range_partition(df.filter(is_hot), [*keys, *order])
    return unsplit_df.filter(~is_hot).unionByName(hot_df), hot_df
