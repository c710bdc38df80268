"""Hot key detection and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from skytally.session import parallelism
from skytally.sources.scratch import checkpoint

# A key is hot when its row count exceeds the average rows per task, clamped to these two bounds.
HOT_KEY_FLOOR_SETTING = "spark.skytally.hotKeyMinRows"
_HOT_KEY_FLOOR = 10_000
_HOT_KEY_CEILING = 5_000_000

# Keys ranked below this hold at most 1/MAX_HOT_KEYS of the rows each, about one task's share on a large cluster.
MAX_HOT_KEYS = 32_768

# Maximum size of a broadcast, in bytes of in-memory rows.
BROADCAST_LIMIT_SETTING = "spark.skytally.broadcastBytes"
_BROADCAST_LIMIT = 64 << 20


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> list[int]:
    """Return the hashes of up to `MAX_HOT_KEYS` hot keys, most frequent first. Only the key columns are read.

    For pre-aggregated input, `weight` names the column that holds the row count.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_FLOOR_SETTING, str(_HOT_KEY_FLOOR)))
    weighted_df = df.select(
        F.xxhash64(*keys).alias("key"),
        (F.col(weight) if weight else F.lit(1)).alias("weight"),
    )
    counts_df = (
        weighted_df.rollup("key")
        .agg(F.sum("weight").alias("count"))
        .filter(F.col("count") > min_rows)
    )
    top_counts = (
        counts_df.orderBy(F.desc("count"), "key").limit(MAX_HOT_KEYS + 1).collect()
    )
    if not top_counts:
        return []
    threshold = min(top_counts[0]["count"] / parallelism(spark), _HOT_KEY_CEILING)
    return [key for key, count in top_counts[1:] if count > threshold]


def is_hot_key(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    """Return a predicate that matches rows whose key hash is in `hashes`, as returned by `find_hot_keys`."""
    if not hashes:
        return F.lit(False)
    return F.expr(
        f"xxhash64({', '.join(f'`{key}`' for key in keys)}) IN ({', '.join(f'{h}L' for h in hashes)})"
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    *,
    on: Column | None = None,
    census: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Join on `keys` and the optional condition `on`, salting any hot keys in `left`.

    Supports inner, left, semi and anti joins. Left rows with a hot key are salted with a hash of `spread_by`,
    and only the right rows with that key are replicated per salt. Without hot keys this is a plain join.
    If given, `census` is used for hot key detection instead of `left`. It should be cheaper to scan and must
    contain at least the hot keys of `left`. `weight` names its row count column.
    """
    right = right.withColumns(
        {key: F.col(key).cast(left.schema[key].dataType) for key in keys}
    )
    if hot_keys := find_hot_keys(left if census is None else census, keys, weight):
        num_salts = (
            F.when(is_hot_key(keys, hot_keys), 4 * parallelism(left.sparkSession))
            .otherwise(1)
            .cast("bigint")
        )
        left = left.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), num_salts))
        right = right.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        keys = [*keys, "_salt"]
    right_keys = {key: f"_right_{key}" for key in keys}
    keys_match = F.expr(
        " AND ".join(
            f"`{key}` = `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_keys),
        keys_match if on is None else keys_match & on,
        how,
    )
    return joined_df.drop("_salt", *right_keys.values())


def _estimate_bytes_sql(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Build a SQL expression that estimates the in-memory size of `expr` in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _estimate_bytes_sql(f"{expr}.`{f.name}`", f.dataType, depth)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        item_size = _estimate_bytes_sql(
            f"item{depth}", data_type.elementType, depth + 1
        )
        return f"16L + coalesce(aggregate({expr}, 0L, (sum{depth}, item{depth}) -> sum{depth} + {item_size}), 0)"
    return "8L"


def _fits_broadcast(df: DataFrame) -> bool:
    column_sizes_sql = "".join(
        f" + {_estimate_bytes_sql(f'`{field.name}`', field.dataType)}"
        for field in df.schema
    )
    size_bytes = df.selectExpr(f"sum(8L{column_sizes_sql})").first()[0] or 0
    return size_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_BROADCAST_LIMIT))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` fits the broadcast limit. Expects checkpointed input with no map columns."""
    return F.broadcast(df) if _fits_broadcast(df) else df


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Broadcast `right` if it is small, to avoid shuffling `left`. Otherwise fall back to `salted_join`."""
    right = checkpoint(right)
    if _fits_broadcast(right):
        joined_df = left.join(F.broadcast(right), list(keys), how)
        return joined_df.select(*left.columns, *joined_df.columns[len(left.columns) :])
    return salted_join(left, right, keys, how, spread_by)


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Return the rows of the materialised `df` whose `key` is not in `existing_df`, which may be far larger.

    Only keys are compared. If the keys of `df` fit in a broadcast, `existing_df` is filtered without a shuffle.
    Otherwise the new keys are computed first, and full rows are shuffled only if those keys are also too large
    to broadcast.
    """
    incoming_keys = df.select(key)
    existing_keys = existing_df.select(key)
    if _fits_broadcast(incoming_keys):
        matched_keys = existing_keys.join(
            F.broadcast(incoming_keys), key, "left_semi"
        ).distinct()
        return df.join(F.broadcast(matched_keys), key, "left_anti").select(*df.columns)
    # Wrap the key in a struct to make the join null-safe.
    new_keys = (
        incoming_keys.distinct()
        .join(existing_keys.distinct(), key, "left_anti")
        .select(F.struct(key).alias("_key"))
    )
    return lookup_join(
        df.withColumn("_key", F.struct(key)), new_keys, ["_key"], "left_semi", [row_id]
    ).drop("_key")


def ensure_parallelism(df: DataFrame, partition_keys: Sequence[str] = ()) -> DataFrame:
    """Repartition a scan before expensive per-row work if it has far fewer partitions than there are cores.

    Large tables already have enough partitions and are not shuffled. Uses round-robin partitioning, or cheaper
    hash partitioning if `partition_keys` are given. Those keys must not be skewed.
    """
    num_cores = parallelism(df.sparkSession)
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores, *partition_keys)
