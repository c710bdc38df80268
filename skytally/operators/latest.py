"""Select the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Return the row with the greatest `order` for each key, along with any per-key aggregates in `aggs`.

    Partial aggregation keeps one row per key in each task before the shuffle, so hot keys do not cause skew.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_winner"), *aggs
    )
    return latest.select(*keys, "_winner.*", *latest.columns[len(keys) + 1 :])
