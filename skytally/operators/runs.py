"""Find maximal runs of consecutive rows that meet a condition (gaps and islands)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skytally.functions.times import seconds
from skytally.operators.ordering import BLOCK, UNCUT, split_hot_series

# An aggregate function and its input column. The function must also merge its own partial results (sum, min or max).
Measure = tuple[Callable[[str], Column], Column]


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    row_id: str,
    conditions: Mapping[str, Column],
    measures: Mapping[str, Measure],
    max_gap_s: int | None = None,
) -> DataFrame:
    """Return one row per run of each named condition, with each key's rows ordered by `time`, then `row_id`.

    A gap longer than `max_gap_s` also ends a run. In addition to the keys and measures, the result has `kind`
    (the condition's name), `first_id`, `started_at`, `ended_at`, `n_rows` and `next_at` (the timestamp of the
    first row after the run). `time` must be non-null and `row_id` must be unique.

    All conditions share one sort. A hot key's series is split into blocks, and runs that cross a block boundary
    are merged afterwards.
    """
    measures = {"n_rows": (F.sum, F.lit(1)), **measures}
    series, hot_series = split_hot_series(
        df.select(
            *keys,
            F.col(time).alias("_at"),
            F.col(row_id).alias("_id"),
            *(
                condition.eqNullSafe(True).alias(f"_holds_{kind}")
                for kind, condition in conditions.items()
            ),
            *(value.alias(name) for name, (_, value) in measures.items()),
        ),
        keys,
        ["_at", "_id"],
    )
    aggs = [agg_func(name).alias(name) for name, (agg_func, _) in measures.items()]
    runs = _find_runs_within_blocks(series, keys, list(conditions), aggs, max_gap_s)
    if hot_series is not None:
        runs = _merge_runs_across_blocks(runs, keys, aggs, max_gap_s)
    return runs.select(
        *keys, "kind", "first_id", "started_at", "ended_at", "next_at", *measures
    )


def _is_within_gap(
    prev_time: Column, current_time: Column, max_gap_s: int | None
) -> Column:
    """Check that `prev_time` is non-null and, if `max_gap_s` is set, within that gap of `current_time`. Never null."""
    if max_gap_s is None:
        return prev_time.isNotNull()
    return (current_time <= prev_time + seconds(max_gap_s)).eqNullSafe(True)


def _run_start_id(row_id: str, continues_run: Column, window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(F.when(~continues_run, F.col(row_id)), ignorenulls=True).over(
        running_window
    )


def _find_runs_within_blocks(
    series: DataFrame,
    keys: Sequence[str],
    kinds: list[str],
    aggs: list[Column],
    max_gap_s: int | None,
) -> DataFrame:
    """Find the runs within each block.

    Blocks of a split series also emit their first and last rows when those do not meet the condition.
    """
    window = Window.partitionBy(*keys, BLOCK).orderBy("_at", "_id")
    with_lag_lead = series.withColumns(
        {
            "_previous_at": F.lag("_at").over(window),
            "next_at": F.lead("_at").over(window),
        }
    )
    within_gap = _is_within_gap(F.col("_previous_at"), F.col("_at"), max_gap_s)
    labels = []
    for kind in kinds:
        is_match = F.col(f"_holds_{kind}")
        first_id = _run_start_id(
            "_id", within_gap & (F.lag(is_match).over(window) == is_match), window
        )
        labels.append(
            F.struct(
                F.lit(kind).alias("kind"),
                is_match.alias("_holds"),
                first_id.alias("first_id"),
            )
        )
    return (
        with_lag_lead.withColumn("_labels", F.array(*labels))
        .selectExpr(
            "*",
            "_previous_at IS NULL AS _opens",
            "next_at IS NULL AS _closes",
            "inline(_labels)",
        )
        .filter(f"_holds OR ({BLOCK} != {UNCUT} AND (_opens OR _closes))")
        .groupBy(*keys, BLOCK, "kind", "_holds", "first_id")
        .agg(
            F.min("_at").alias("started_at"),
            F.max("_at").alias("ended_at"),
            F.expr("if(max(_closes), NULL, max(next_at)) AS next_at"),
            F.max("_opens").alias("_opens"),
            F.max("_closes").alias("_closes"),
            *aggs,
        )
    )


def _merge_runs_across_blocks(
    partial_runs: DataFrame,
    keys: Sequence[str],
    aggs: list[Column],
    max_gap_s: int | None,
) -> DataFrame:
    """Merge partial runs that meet at a block boundary.

    Only a key's boundary runs share a window partition across blocks, so it holds at most two rows per block.
    """
    at_boundary = F.expr(f"{BLOCK} != {UNCUT} AND (_opens OR _closes)")
    window = Window.partitionBy(*keys, "kind", "_inner_block").orderBy(
        BLOCK, F.desc("_opens")
    )
    within_gap = _is_within_gap(
        F.lag("ended_at").over(window), F.col("started_at"), max_gap_s
    )
    continues_run = (
        at_boundary
        & F.col("_opens")
        & within_gap
        & F.col("_holds")
        & F.lag("_holds").over(window)
    )
    next_at = F.when(
        at_boundary & F.col("_closes"), F.lead("started_at").over(window)
    ).otherwise(F.col("next_at"))
    return (
        partial_runs.withColumn("_inner_block", F.when(~at_boundary, F.col(BLOCK)))
        .withColumns({"_continues": continues_run, "next_at": next_at})
        .withColumn("first_id", _run_start_id("first_id", F.col("_continues"), window))
        .filter("_holds")
        .groupBy(*keys, "kind", "first_id")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.max_by("next_at", BLOCK).alias("next_at"),
            *aggs,
        )
    )
