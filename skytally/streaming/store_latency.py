"""Stream-stream join that measures the latency from an API request to its row in the operational table.

Both sides are stored as narrow events in one dated state table. Each batch is joined with itself and with the
relevant dates of that table, so either side can arrive arbitrarily late and no batch scans the full history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.times import micros_between, period_number, seconds
from skytally.operators.skew import lookup_join
from skytally.sources.merge import on_days_of
from skytally.sources.scratch import checkpoint
from skytally.sources.table import Table
from skytally.streaming.runner import (
    CommitMarkers,
    StreamSource,
    StreamOptions,
    prune_columns,
    start,
)

_EVENTS = {
    "is_request": "boolean",
    "id": "bigint",
    "city": "string",
    "trace_id": "string",
    "at": "timestamp_ntz",
}
_EVENT_KEY = ["is_request", "id"]
_OF_A_REQUEST = ["request_id", "city", "trace_id", "fetched_at"]
_OF_A_ROW = ["id", "city", "trace_id", "created_at"]


def _find_nearby_events(
    state_table: Table, incoming_df: DataFrame, tolerance_s: int
) -> DataFrame:
    """Return stored events that share a trace id with an incoming event in the same or an adjacent time bucket.

    The lookup joins on hashes, which are much smaller than trace ids. A collision only adds an event that stays
    unmatched, because the final join uses the actual trace ids.
    """
    probe_times = (
        F.col("at") + seconds(offset)
        for offset in (*range(-tolerance_s, tolerance_s, 86_400), tolerance_s)
    )
    trace_hash = F.xxhash64("trace_id")
    period = period_number("at", tolerance_s)
    lookup_keys = (
        incoming_df.select(trace_hash.alias("trace"), period.alias("period"))
        .distinct()
        .withColumn("period", F.expr("explode(sequence(period - 1, period + 1))"))
        .select(F.xxhash64("trace", "period").alias("slot"))
    )
    candidates = on_days_of(
        state_table.read_dated(), incoming_df, *probe_times
    ).withColumn("slot", F.xxhash64(trace_hash, period))
    return lookup_join(
        candidates, lookup_keys, ["slot"], "left_semi", spread_by=["id"]
    ).select(*_EVENTS)


def _filter_unseen_events(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the incoming events that are not in `stored_df`. Duplicates are rare and are detected by key alone."""
    # Stored ids are evenly distributed, so a shuffle hash join is safe and avoids sorting the incoming events.
    duplicate_keys = incoming_df.select(*_EVENT_KEY).join(
        stored_df.select(*_EVENT_KEY).hint("shuffle_hash"), _EVENT_KEY, "left_semi"
    )
    return lookup_join(
        incoming_df, duplicate_keys, _EVENT_KEY, "left_anti", spread_by=["at"]
    )


def _deduplicate_and_sort_by_time(events: DataFrame) -> DataFrame:
    """Deduplicate events and order them by time to match the state table's layout, using one shuffle and sort."""
    dedup_window = Window.partitionBy(
        "at", "id", "is_request", "trace_id", "city"
    ).orderBy("at")
    numbered_df = events.repartitionByRange("at", "id").withColumn(
        "copy", F.row_number().over(dedup_window)
    )
    return numbered_df.filter("copy = 1").drop("copy")


def _join_new_pairs(
    events: DataFrame, clock_skew_s: int, max_latency_s: int
) -> DataFrame:
    """Join requests to their observations, keeping the pairs in which at least one side has `is_new` set."""
    period_s = clock_skew_s + max_latency_s
    first_period = period_number(F.col("fetched_at") - seconds(clock_skew_s), period_s)
    requests = (
        events.filter("is_request")
        .selectExpr(
            "trace_id",
            "id AS request_id",
            "city AS asked_city",
            "at AS fetched_at",
            "is_new AS newly_asked",
        )
        .withColumn("period", F.explode(F.array(first_period, first_period + 1)))
    )
    observations = events.filter("NOT is_request").withColumn(
        "period", period_number("at", period_s)
    )
    latency_us = micros_between("fetched_at", "at")
    return (
        lookup_join(
            observations, requests, ["trace_id", "period"], "inner", spread_by=["id"]
        )
        .withColumn("latency_us", latency_us)
        .filter(
            F.expr("is_new OR newly_asked")
            & latency_us.between(-clock_skew_s * 10**6, max_latency_s * 10**6)
        )
        .selectExpr(
            "request_id",
            "id AS observation_id",
            "asked_city",
            "city AS stored_city",
            "latency_us",
        )
    )


def start_store_latency(
    responses: StreamSource,
    observations: StreamSource,
    target: str,
    options: StreamOptions,
    clock_skew_s: int = 1,
    max_latency_s: int = 120,
) -> StreamingQuery:
    """Join requests to observations on trace id and append each pair once both sides have arrived, in either order.

    The observation must be created between `clock_skew_s` before and `max_latency_s` after the request. The join
    key includes a time bucket of that total length, so a heavily reused trace id only joins to events close in time.
    """

    def process_batch(
        responses_df: DataFrame, observations_df: DataFrame, markers: CommitMarkers
    ) -> None:
        state_table = Table(
            observations_df.sparkSession, options.memory, _EVENTS, dated_by="at"
        )
        if state_table.has_reached(markers):
            return
        # Deduplicate first: a request can be redelivered any number of times, which would skew one range partition.
        requests = responses_df.select(*_OF_A_REQUEST).distinct()
        batch_events = (
            requests.selectExpr("true", "*")
            .union(observations_df.selectExpr("false", *_OF_A_ROW))
            .toDF(*_EVENTS)
        )
        incoming_df = checkpoint(batch_events.dropna(subset=["trace_id", "at"]))
        stored_df = state_table.read([])
        if state_table.paths:
            stored_df = checkpoint(
                _find_nearby_events(
                    state_table, incoming_df, max(clock_skew_s, max_latency_s)
                )
            )
            incoming_df = _filter_unseen_events(incoming_df, stored_df)
        new_events = checkpoint(_deduplicate_and_sort_by_time(incoming_df))
        target_table = Table(observations_df.sparkSession, target)
        if not target_table.has_reached(markers):
            events = new_events.withColumn("is_new", F.lit(True)).union(
                stored_df.withColumn("is_new", F.lit(False))
            )
            target_table.append(
                _join_new_pairs(events, clock_skew_s, max_latency_s).hint("rebalance"),
                markers,
            )
        # Commit the state last so that a replayed batch treats the same events as new.
        state_table.append(new_events, markers)

    sources = [
        prune_columns(responses, *_OF_A_REQUEST),
        prune_columns(observations, *_OF_A_ROW),
    ]
    return start(sources, [target, options.memory], options, process_batch)
