"""Collect exported spans into a span store and maintain one summary row per trace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.monitoring.spans import summarise_traces
from skytally.operators.skew import broadcast_if_small, lookup_join
from skytally.schemas import SPANS
from skytally.sources.merge import on_days_of, upsert
from skytally.sources.scratch import checkpoint
from skytally.sources.table import Table, filter_day_range
from skytally.streaming.runner import CommitMarkers, StreamSource, StreamOptions, start

TRACE_TRIGGER_SECONDS = 10

_SPAN_KEY = ["span_id", "trace_id"]


def start_trace_collection(
    spans: StreamSource, target: str, span_store: str, options: StreamOptions
) -> StreamingQuery:
    """Append deduplicated spans to `span_store` and upsert their `summarise_traces` output into `target`.

    Each trace in a batch is recomputed from its stored spans, so a late parent span resolves its orphans.
    Existing summaries provide the traces' start times, so the span store is read only from the earliest such date.
    """

    def process_batch(batch_df: DataFrame, markers: CommitMarkers) -> None:
        spark = batch_df.sparkSession
        span_table = Table(spark, span_store, SPANS, dated_by="started_at")
        summary_table = Table(spark, target)
        if summary_table.has_reached(markers):
            return
        incoming_spans = checkpoint(batch_df.distinct())
        if not span_table.has_reached(markers):
            stored_spans = on_days_of(
                span_table.read_dated(), incoming_spans, F.col("started_at")
            )
            new_spans = incoming_spans.join(
                stored_spans, _SPAN_KEY, "left_anti"
            ).select(*SPANS)
            span_table.append(new_spans.sortWithinPartitions("started_at"), markers)
        changed_traces = checkpoint(
            incoming_spans.groupBy("trace_id").agg(
                F.min("started_at").alias("started_at")
            )
        )
        trace_ids = changed_traces.select("trace_id")
        start_times = changed_traces
        if summary_table.paths:
            start_times = changed_traces.union(
                summary_table.read()
                .select(*changed_traces.columns)
                .join(broadcast_if_small(trace_ids), "trace_id")
            )
        first_day = start_times.agg(
            F.coalesce(F.min("started_at").cast("date"), F.current_date())
        ).first()[0]
        trace_spans = lookup_join(
            filter_day_range(span_table.read_dated(), first_day),
            trace_ids,
            ["trace_id"],
            "semi",
            ["span_id"],
        )
        upsert(
            summary_table,
            checkpoint(summarise_traces(trace_spans)),
            ["trace_id"],
            order=["started_at", "trace_id"],
            marks=markers,
        )

    return start(spans, [target, span_store], options, process_batch)
