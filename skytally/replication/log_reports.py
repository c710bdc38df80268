"""Reports on the replication log, whose entries have the format `date time component LEVEL message`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.strict_json import (
    variant_to_integer,
    get_variant_field,
    variant_to_string,
    with_parsed_object,
)
from skytally.functions.times import from_epoch_millis
from skytally.operators.latest import latest_by
from skytally.replication.audit import STREAM
from skytally.replication.run_log import FAILURE_PREFIX, SUMMARY_PREFIX


def _parse_messages(logs: DataFrame, prefix: str, fields: list[str]) -> DataFrame:
    """Select messages that start with `prefix` and parse the JSON after it into `doc`, which is null if malformed."""
    entries_df = logs.filter(F.col("entry").contains(prefix)).withColumn(
        "message", F.expr("get(split(entry, ' ', 5), 4)")
    )
    messages_df = entries_df.filter(F.col("message").startswith(prefix))
    return with_parsed_object(
        messages_df, f"substr(message, {len(prefix) + 1})", fields, "doc"
    )


def _parse_summaries(logs: DataFrame, *fields: str) -> DataFrame:
    """Return all well-formed summaries, including duplicates, with the given fields parsed into `doc`."""
    return _parse_messages(logs, SUMMARY_PREFIX, list(fields)).filter("doc IS NOT NULL")


def stage_timings(logs: DataFrame) -> DataFrame:
    """Return the elapsed time, execution count and average execution time per summary and stage."""
    return (
        _parse_summaries(logs, "performanceMetrics map<string, variant>")
        .selectExpr(
            "log_id", "explode(doc.performanceMetrics) AS (stage, metrics)", "sync_id"
        )
        .selectExpr(
            "* EXCEPT (metrics)",
            f"{variant_to_integer(get_variant_field('metrics', 'elapsedTimeInNanos'))} AS elapsed_nanos",
            f"{variant_to_integer(get_variant_field('metrics', 'executionCount'))} AS executions",
        )
        .distinct()
        .withColumn("avg_nanos", F.try_divide("elapsed_nanos", "executions"))
    )


def run_report(logs: DataFrame) -> DataFrame:
    """Return one row per run, based on its latest summary. Runs without a summary have null metrics."""
    run_logs = logs.filter("sync_id IS NOT NULL")
    phases = {"read_ms": "sourceRead", "write_ms": "destinationWrite"}

    def phase_time_sql(name: str) -> str:
        return variant_to_integer(get_variant_field("doc.totalStats", f"{name}Time"))

    numeric_fields = (
        f"{name} bigint"
        for name in ("recordsSynced", "bytesSynced", "startTime", "endTime")
    )
    summaries_df = _parse_summaries(
        run_logs, "status variant", *numeric_fields, "totalStats variant"
    ).selectExpr(
        "sync_id",
        "log_id",
        f"{variant_to_string('doc.status')} AS status",
        "doc.recordsSynced AS records_synced",
        "doc.bytesSynced AS bytes_synced",
        "doc.startTime AS start_ms",
        "try_subtract(doc.endTime, doc.startTime) AS duration_ms",
        *(
            f"try_subtract({phase_time_sql(phase + 'End')}, {phase_time_sql(phase + 'Start')}) AS {name}"
            for name, phase in phases.items()
        ),
    )
    latest_df = latest_by(
        summaries_df.distinct(),
        ["sync_id"],
        ["log_id"],
        F.count("*").alias("n_summaries"),
    )
    return (
        run_logs.select("sync_id")
        .distinct()
        .join(latest_df, "sync_id", "left")
        .select(
            "sync_id",
            F.coalesce("n_summaries", F.lit(0)).alias("n_summaries"),
            "status",
            "records_synced",
            "bytes_synced",
            from_epoch_millis("start_ms").alias("started_at"),
            "duration_ms",
            *phases,
            F.expr(
                "if(duration_ms > 0, 1000D * records_synced / duration_ms, NULL) AS records_per_second"
            ),
        )
    )


def failure_report(logs: DataFrame) -> DataFrame:
    """Count failures per day and kind, along with the affected runs and how many of those still completed."""
    date_str = F.substring("entry", 1, len("yyyy-MM-dd"))
    failures_df = _parse_messages(logs, FAILURE_PREFIX, ["kind variant"]).select(
        "log_id",
        "sync_id",
        F.when(
            date_str.rlike(r"^(?!0000)\d{4}-\d\d-\d\d"), date_str.try_cast("date")
        ).alias("log_date"),
        F.expr(f"coalesce({variant_to_string('doc.kind')}, 'unknown') AS kind"),
    )
    completed_df = (
        _parse_summaries(logs, "status variant")
        .filter(f"{variant_to_string('doc.status')} = 'completed'")
        .selectExpr("sync_id", "true AS completed")
        .distinct()
    )
    return (
        failures_df.distinct()
        .groupBy("log_date", "kind", "sync_id")
        .count()
        .join(completed_df, "sync_id", "left")
        .groupBy("log_date", "kind")
        .agg(
            F.sum("count").alias("n_failures"),
            F.count("sync_id").alias("n_runs"),
            F.count("completed").alias("n_runs_completed"),
        )
    )


def audit_deliveries(logs: DataFrame, records: DataFrame) -> DataFrame:
    """Compare the committed records and bytes in each run's latest summary with the replica, per run and stream."""
    stream_stats_sql = f"""struct(
        {variant_to_string(get_variant_field("s", "streamNamespace"))} AS stream_namespace,
        {variant_to_string(get_variant_field("s", "streamName"))} AS stream_name,
        {variant_to_integer(get_variant_field("s", "stats.recordsCommitted"))} AS reported_records,
        {variant_to_integer(get_variant_field("s", "stats.bytesCommitted"))} AS reported_bytes)"""
    summaries_df = _parse_summaries(
        logs.filter("sync_id IS NOT NULL"), "streamStats array<variant>"
    ).selectExpr(
        "sync_id",
        "log_id",
        f"transform(doc.streamStats, s -> {stream_stats_sql}) AS streams",
    )
    reported_df = latest_by(summaries_df, ["sync_id"], ["log_id"]).selectExpr(
        "sync_id", "inline(streams)"
    )
    landed_df = records.selectExpr(
        "sync_id",
        *STREAM,
        "1 AS landed_records",
        "octet_length(payload) AS landed_bytes",
    )
    metrics = ("reported_records", "reported_bytes", "landed_records", "landed_bytes")
    return (
        reported_df.unionByName(landed_df, allowMissingColumns=True)
        .groupBy("sync_id", *STREAM)
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics))
        .withColumn(
            "agrees",
            F.expr(
                "reported_records = landed_records AND reported_bytes = landed_bytes"
            ),
        )
    )
