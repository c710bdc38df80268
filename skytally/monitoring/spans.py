"""Build trace spans from landed responses, and derive call trees and timing reports from spans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import date_of, micros_between, seconds
from skytally.monitoring.requests import build_audit_records
from skytally.operators.ancestry import with_top_ancestor

REQUEST_SPAN = "weather_request"

_IS_ERROR = (
    "exists(span_attributes, a -> a.attr_key = 'error' AND a.attr_value = 'true')"
)


def build_request_spans(responses: DataFrame, base_url: str) -> DataFrame:
    """Build one root span per request in the `spans` table schema, with its audit record as attributes.

    The span id is a hash of the request id, so reruns produce the same rows. A request without an elapsed time
    has zero duration. The last event records the outcome. A request that raised an exception also gets an
    `exception` attribute, with the API key redacted.
    """
    timing_cols = ["fetched_at", "elapsed_s"]
    exception_sql = "regexp_replace(error, 'appid=[^& ]*', 'appid=***') AS exception"
    records = build_audit_records(
        responses, base_url, keep=["outcome", exception_sql, *timing_cols]
    )
    attributes_sql = ", ".join(
        f"struct('{name}' AS attr_key, string({name}) AS attr_value)"
        for name in records.columns
        if name not in timing_cols
    )
    end_event_sql = "if(response_code IS NULL, 'request raised', 'reply received')"
    duration = seconds(0.000001) * F.expr("try_cast(round(elapsed_s * 1e6) AS bigint)")
    return records.withColumn(
        "ended_at", F.coalesce(F.try_add("fetched_at", duration), "fetched_at")
    ).selectExpr(
        "lower(lpad(hex(xxhash64(request_id)), 16, '0')) AS span_id",
        "trace_id",
        "string(NULL) AS parent_span_id",
        f"'{REQUEST_SPAN}' AS span_name",
        "fetched_at AS started_at",
        "ended_at",
        f"filter(array({attributes_sql}), a -> a.attr_value IS NOT NULL) AS span_attributes",
        f"""array(
            struct('request begun' AS event_name, fetched_at AS event_at),
            struct({end_event_sql} AS event_name, ended_at AS event_at),
            struct('outcome: ' || outcome AS event_name, ended_at AS event_at)) AS span_events""",
    )


def compute_event_timings(spans: DataFrame) -> DataFrame:
    """Compute the event count and average and maximum offset from span start, per day, span name and event name."""
    offsets = F.transform(
        "span_events",
        lambda event: F.struct(
            event.event_name.alias("event_name"),
            micros_between("started_at", event.event_at).alias("offset"),
        ),
    )
    spans_with_events = spans.filter(F.size("span_events") > 0).withColumn(
        "span_date", date_of("started_at")
    )
    return (
        spans_with_events.select(
            "trace_id", "span_id", "span_date", "span_name", offsets.alias("events")
        )
        .distinct()
        .selectExpr("span_date", "span_name", "inline(events)")
        .groupBy("span_date", "span_name", "event_name")
        .agg(
            F.count("*").alias("n_events"),
            F.avg("offset").alias("avg_offset_us"),
            F.max("offset").alias("max_offset_us"),
        )
    )


def compute_time_breakdown(spans: DataFrame) -> DataFrame:
    """Compute span and error counts, total and maximum duration, and self time per day and span name.

    Self time excludes the time spent in child spans. Each span is exploded into one row keyed by its own id and
    one keyed by its parent's id. Aggregating those rows avoids a self-join, so the spans are scanned once and a
    parent can have any number of children.
    """
    distinct_spans = spans.select(
        "trace_id",
        "span_id",
        "parent_span_id",
        "span_name",
        date_of("started_at").alias("span_date"),
        F.greatest(micros_between("started_at", "ended_at"), F.lit(0)).alias(
            "duration"
        ),
        F.expr(f"{_IS_ERROR} AS is_error"),
    ).distinct()
    with_child_durations = (
        distinct_spans.selectExpr(
            "*", "posexplode(array(span_id, parent_span_id)) AS (as_child, account)"
        )
        .filter("account IS NOT NULL")
        .groupBy("trace_id", "account")
        .agg(
            F.expr(
                "max(if(as_child = 0, struct(span_date, span_name, duration, is_error), NULL)) AS span"
            ),
            F.expr("sum(as_child * duration) AS children"),
        )
        .filter("span IS NOT NULL")
        .select("span.*", "children")
    )
    return with_child_durations.groupBy("span_date", "span_name").agg(
        F.count("*").alias("n_spans"),
        F.count_if("is_error").alias("n_errors"),
        F.sum("duration").alias("total_us"),
        F.max("duration").alias("max_us"),
        F.expr("sum(greatest(duration - children, 0)) AS self_us"),
    )


def build_call_trees(spans: DataFrame) -> DataFrame:
    """Return each span with its topmost ancestor, its depth, and whether that ancestor is a root or an orphan."""
    nodes = spans.select(
        "trace_id", "span_id", "parent_span_id", "span_name"
    ).distinct()
    return with_top_ancestor(nodes, "trace_id", "span_id", "parent_span_id").selectExpr(
        "trace_id",
        "span_id",
        "span_name",
        "top AS top_span_id",
        "cast(depth AS int)",
        "is_rooted",
    )


def summarise_traces(spans: DataFrame) -> DataFrame:
    """Return one row per trace: root name and city, start time, duration, and span, orphan and error counts.

    `spans` must already be deduplicated. The root is the earliest span without a parent, and an orphan is a span
    whose parent is not in the trace. As in `compute_time_breakdown`, each span is also aggregated under its
    parent's id, which avoids a self-join for traces of any size.
    """
    city_sql = "get(filter(span_attributes, a -> a.attr_key = 'city' AND a.attr_value IS NOT NULL), 0).attr_value"
    root_sql = f"if(parent_span_id IS NULL, struct(started_at, span_id, span_name, {city_sql} AS city), NULL) AS root"
    aggs = [
        F.min("root").alias("root"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    span_stats = (
        spans.selectExpr(
            "*",
            root_sql,
            "posexplode(array(span_id, parent_span_id)) AS (as_child, account)",
        )
        .filter("account IS NOT NULL")
        .groupBy("trace_id", "account")
        .agg(
            *aggs,
            F.expr("any(as_child = 0) AS is_present"),
            F.expr(f"any(as_child = 0 AND {_IS_ERROR}) AS is_error"),
            F.sum("as_child").alias("children"),
        )
    )
    counts = {
        "n_spans": "count_if(is_present)",
        "n_orphans": "sum(if(is_present, 0, children))",
        "n_errors": "count_if(is_error)",
    }
    traces = span_stats.groupBy("trace_id").agg(
        *aggs, *(F.expr(sql).alias(name) for name, sql in counts.items())
    )
    duration = F.greatest(micros_between("started_at", "ended_at"), F.lit(0)).alias(
        "duration_us"
    )
    root_name = F.col("root.span_name").alias("root_name")
    return traces.select(
        "trace_id", root_name, "root.city", "started_at", duration, *counts
    )
