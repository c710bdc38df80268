"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.ordering import with_global_row_number
from skytally.operators.skew import broadcast_if_small
from skytally.sources.scratch import checkpoint


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    row_id: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return `n_rows`, `n_values` (the non-null count) and one column per entry of `percentiles`, per non-null key.

    Uses the nearest-rank method: a percentile is the smallest value with at least that percentage of the values
    at or below it. All rows are numbered in one distributed sort, so each percentile is a lookup by row number.
    """
    ranked = with_global_row_number(
        df.select(*keys, value_col, row_id),
        [*keys, F.asc_nulls_last(value_col), row_id],
        "_position",
    )
    group_stats = ranked.groupBy(*keys).agg(
        F.min("_position").alias("_first"),
        F.count("*").alias("n_rows"),
        F.count(value_col).alias("n_values"),
    )
    positions = group_stats.withColumn(
        "_percent", F.explode(F.lit(sorted(set(percentiles.values()))))
    ).withColumn(
        "_position",
        F.expr("_first + greatest((_percent * n_values + 99) div 100 - 1, 0)"),
    )
    matched = ranked.select("_position", value_col).join(
        broadcast_if_small(checkpoint(positions)), "_position"
    )
    aggs = (
        F.expr(f"max(if(_percent = {pct}, {value_col}, NULL)) AS {name}")
        for name, pct in percentiles.items()
    )
    return matched.groupBy(*keys, "n_rows", "n_values").agg(*aggs)
