"""Split a transfer into shards that can be written and retried independently."""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skytally.functions.times import date_of
from skytally.session import temporary_settings
from skytally.sources.scratch import new_scratch_path
from skytally.sources.table import DAY_COLUMN, Table, filter_day_range

SHARD = "shard"
UNDATED = "undated"

_LABEL_LENGTHS = {"day": len("yyyy-MM-dd"), "month": len("yyyy-MM")}
GRAINS = tuple(_LABEL_LENGTHS)

_PARTITION_COLUMN = "_shard_folder"

# Each task keeps one open file per shard and falls back to sorting only if it sees more shards than this.
_MAX_OPEN_FILES = 32
# Divide Parquet's default row group and page sizes among the open files to bound buffer memory.
_PARQUET_BUFFER_OPTIONS = {
    "parquet.block.size": (128 << 20) // _MAX_OPEN_FILES,
    "parquet.page.size": (1 << 20) // _MAX_OPEN_FILES,
}


def time_shard(grain: str, column: str = "created_at") -> Column:
    """Return each row's shard label: its day (yyyy-MM-dd), its month (yyyy-MM), or "undated"."""
    return F.coalesce(
        F.substring(date_of(column).cast("string"), 1, _LABEL_LENGTHS[grain]),
        F.lit(UNDATED),
    )


def split_by_time(df: DataFrame, grain: str, labels: list[str]) -> DataFrame:
    """Copy each shard in `labels` to a scratch partition for `filter_time_shard`, in one pass without a shuffle."""
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, "shards")
    labelled_df = df.withColumn(_PARTITION_COLUMN, time_shard(grain)).filter(
        F.col(_PARTITION_COLUMN).isin(labels)
    )
    with temporary_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    ):
        labelled_df.write.options(**_PARQUET_BUFFER_OPTIONS).partitionBy(
            _PARTITION_COLUMN
        ).parquet(scratch_path)
    return spark.read.schema(labelled_df.schema).parquet(scratch_path)


def filter_time_shard(df: DataFrame, grain: str, label: str) -> DataFrame:
    """Return rows whose `time_shard` is `label`. Prunes partitions if `df` is from `read_dated` or `split_by_time`."""
    if _PARTITION_COLUMN in df.columns:
        df = df.filter(F.col(_PARTITION_COLUMN) == label).drop(_PARTITION_COLUMN)
    if label == UNDATED:
        return df.filter(
            F.isnull(DAY_COLUMN if DAY_COLUMN in df.columns else "created_at")
        ).drop(DAY_COLUMN)
    first_day = date.fromisoformat(label if grain == "day" else f"{label}-01")
    last_day = (
        first_day
        if grain == "day"
        else first_day.replace(day=monthrange(first_day.year, first_day.month)[1])
    )
    return filter_day_range(df, first_day, last_day).filter(
        f"date(created_at) BETWEEN DATE '{first_day}' AND DATE '{last_day}'"
    )


def key_shard(df: DataFrame, num_shards: int, column: str = "id") -> Column:
    """Return each row's zero-based shard index: the key modulo `num_shards`, hashing non-integer keys first."""
    key = (
        F.col(column)
        if isinstance(df.schema[column].dataType, IntegralType)
        else F.xxhash64(column)
    )
    return F.pmod(key, F.lit(num_shards)).cast("int")


def write_shards(df: DataFrame, target: str, shard_expr: Column) -> Table:
    """Overwrite the table at `target` with `df`, partitioned by shard.

    The rebalance hint writes a small shard as one file and splits a large one across as many tasks as needed.
    """
    table = Table(df.sparkSession, target, partition_by=SHARD)
    table.replace(df.withColumn(SHARD, shard_expr).hint("rebalance", SHARD))
    return table


def rewrite_shard(
    df: DataFrame, target: str, shard_expr: Column, shard_value: str | int
) -> Table:
    """Overwrite the partition for `shard_value` from the source `df`, leaving all other partitions unchanged."""
    table = Table(df.sparkSession, target, partition_by=SHARD)
    table.replace_partitions(
        df.filter(shard_expr == shard_value)
        .withColumn(SHARD, shard_expr)
        .hint("rebalance"),
        also=[shard_value],
    )
    return table
