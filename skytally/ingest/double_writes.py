"""Generate and deduplicate double writes, where a poller stores each reading with its trace id and again without."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.conditions import is_double_write_copy
from skytally.functions.times import period_number, seconds
from skytally.operators.skew import salted_join
from skytally.schemas import NO_TRACE_ID, READING


def add_double_writes(df: DataFrame, first_id: int = 1) -> DataFrame:
    """Add an untraced copy of each row one microsecond later. Contiguous ids from `first_id` stay contiguous."""
    return df.selectExpr("*", "explode(array(0, 1)) AS copy").selectExpr(
        f"id + (id - {first_id}) + copy AS id",
        *READING,
        "created_at + copy * INTERVAL '0.000001' SECOND AS created_at",
        f"if(copy = 0, trace_id, '{NO_TRACE_ID}') AS trace_id",
    )


def deduplicate_double_writes(
    observations: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Drop each untraced copy that has a matching original at most `tolerance_seconds` earlier.

    Copies with no matching original are kept. Rows are bucketed into periods of `tolerance_seconds`. Only the
    first original in a copy's period and the last one in the previous period need to be checked, so each copy
    joins to at most one aggregated row, regardless of how many identical readings exist.
    """
    join_keys = [*READING, "_period"]
    bucketed_df = observations.withColumn(
        "_period", period_number("created_at", tolerance_seconds)
    )
    originals_df = bucketed_df.filter(~is_double_write_copy())
    period_bounds_df = (
        originals_df.filter("created_at IS NOT NULL")
        .selectExpr(
            *READING,
            "created_at",
            "posexplode(array(_period, _period + 1)) AS (_ahead, _period)",
        )
        .groupBy(*join_keys)
        .agg(
            F.expr("min(if(_ahead = 0, created_at, NULL)) AS _first_within"),
            F.expr("max(if(_ahead = 1, created_at, NULL)) AS _last_before"),
        )
    )
    created_at = F.col("created_at")
    has_original = (F.col("_first_within") <= created_at) | (
        F.col("_last_before") + seconds(tolerance_seconds) >= created_at
    )
    copies_df = salted_join(
        bucketed_df.filter(is_double_write_copy()),
        period_bounds_df,
        join_keys,
        "left",
        spread_by=["id"],
    )
    unmatched_df = copies_df.filter(~has_original.eqNullSafe(True))
    return originals_df.select(*observations.columns).unionByName(
        unmatched_df.select(*observations.columns)
    )
