"""Skew-tolerant as-of join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.ordering import BLOCK, split_hot_series

_ORDER = ["_at", "_is_probe", "_id"]


def _to_events(
    df: DataFrame, keys: Sequence[str], order: tuple[str, str], is_probe: bool
) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in keys))
    return df.select(
        *keys,
        F.col(order[0]).alias("_at"),
        F.lit(is_probe).alias("_is_probe"),
        F.col(order[1]).alias("_id"),
        payload.alias("_probe" if is_probe else "_fact"),
    )


def asof_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    probe_order: tuple[str, str],
    fact_order: tuple[str, str],
) -> DataFrame:
    """Left join each probe row to the latest fact row with the same keys at or before its timestamp.

    `probe_order` and `fact_order` each name a timestamp column and a unique id column. Ties between facts are
    broken by the highest id. Both sides are unioned into one sorted timeline and forward-filled, so a probe is
    never paired with more than one fact. A hot key's timeline is split into blocks, each seeded with the last
    fact from the preceding blocks.
    """
    valid_facts = facts.dropna(subset=[*keys, fact_order[0]])
    events = _to_events(valid_facts, keys, fact_order, False).unionByName(
        _to_events(probes, keys, probe_order, True), allowMissingColumns=True
    )
    timeline, hot_events = split_hot_series(events, keys, _ORDER)
    if hot_events is not None:
        preceding_blocks = (
            Window.partitionBy(*keys)
            .orderBy(BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        seed_facts = (
            hot_events.groupBy(*keys, BLOCK)
            .agg(
                F.expr("max_by(_fact, if(_is_probe, NULL, struct(_at, _id))) AS _last")
            )
            .select(
                *keys,
                BLOCK,
                F.last("_last", ignorenulls=True).over(preceding_blocks).alias("_fact"),
            )
        )
        timeline = timeline.unionByName(seed_facts, allowMissingColumns=True)
    window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(*_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("_fact", F.last("_fact", ignorenulls=True).over(window))
        .filter("_is_probe")
        .select(*keys, "_probe.*", "_fact.*")
    )
