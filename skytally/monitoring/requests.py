"""Monitoring reports on weather service requests: audit records, outages, fallback readings and lineage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.ingest.replies import OK, screen
from skytally.operators.asof import asof_join
from skytally.operators.runs import find_runs
from skytally.operators.skew import salted_join
from skytally.replication.audit import count_deliveries_by_id

AUDIT_BODY_LENGTH = 500

IS_FAILED = "status_code IS NULL OR status_code != 200"

# Requests that raised an exception have no meaningful latency.
LATENCY = "if(status_code IS NULL, NULL, elapsed_s)"


def deduplicate_requests(responses: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request with `request_id` and the given columns.

    Duplicate deliveries of a request are identical, so each task can drop its duplicates before the shuffle.
    """
    return responses.selectExpr("request_id", *columns).distinct()


def build_audit_records(
    responses: DataFrame, base_url: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one audit record per request, with the truncated response body and, if valid, its weather fields.

    The response is validated before its body is truncated. The columns in `keep` are passed through.
    """
    records = deduplicate_requests(
        screen(responses).withColumn("is_ok", F.col("outcome") == OK),
        "trace_id",
        "city",
        "status_code AS response_code",
        f"left(body, {AUDIT_BODY_LENGTH}) AS response_body",
        "NOT is_ok AS error",
        "if(is_ok, coalesce(delivered.temperature, 0), NULL) AS temperature",
        "if(is_ok, coalesce(delivered.humidity, 0), NULL) AS humidity",
        "if(is_ok, coalesce(delivered.description, 'Unknown'), NULL) AS weather_description",
        *keep,
    )
    request_cols = records.columns[:3]
    response_cols = records.columns[3:]
    return records.select(
        *request_cols, F.lit(base_url).alias("base_url"), *response_cols
    )


def find_outages(responses: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of at least `min_failures` consecutive failed requests per city, with their recovery times."""
    runs = find_runs(
        deduplicate_requests(responses, "city", "fetched_at", "status_code"),
        keys=["city"],
        time="fetched_at",
        row_id="request_id",
        conditions={"failed": F.expr(IS_FAILED)},
        measures={
            "n_transport_errors": (F.sum, F.col("status_code").isNull().cast("int"))
        },
    )
    return runs.filter(F.col("n_rows") >= min_failures).selectExpr(
        "first_id AS first_request_id",
        "city",
        "started_at",
        "ended_at AS last_failed_at",
        "n_rows AS n_failed",
        "n_transport_errors",
        "next_at AS recovered_at",
    )


def find_fallback_readings(responses: DataFrame, observations: DataFrame) -> DataFrame:
    """Join each failed request to its city's latest reading at or before the request time, if there is one."""
    failed_requests = deduplicate_requests(
        responses.filter(IS_FAILED), "city", "fetched_at"
    )
    reading_cols = [
        "id AS observation_id",
        "created_at AS observed_at",
        "temperature",
        "humidity",
        "description",
    ]
    readings = observations.selectExpr("city", *reading_cols)
    joined = asof_join(
        failed_requests,
        readings,
        ["city"],
        ("fetched_at", "request_id"),
        ("observed_at", "observation_id"),
    )
    return joined.select(*failed_requests.columns, *readings.columns[1:])


def build_lineage(
    responses: DataFrame, observations: DataFrame, records: DataFrame
) -> DataFrame:
    """Report the last pipeline stage each request reached, matched by trace id: "landed", "stored" or "replica"."""
    traces = (
        observations.join(count_deliveries_by_id(records), "id", "left")
        .groupBy("trace_id")
        .agg(
            F.count("*").alias("n_stored"),
            F.min("id").alias("first_id"),
            F.sum("n_records").alias("n_replicated"),
            F.min("first_extracted_at").alias("first_extracted_at"),
        )
    )
    requests = deduplicate_requests(responses, "trace_id", "status_code")
    stage_sql = "CASE WHEN n_replicated > 0 THEN 'replica' WHEN n_stored > 0 THEN 'stored' ELSE 'landed' END AS reached"
    return (
        salted_join(
            requests,
            traces,
            ["trace_id"],
            "left",
            spread_by=["request_id"],
            census=responses,
        )
        .fillna({"n_stored": 0, "n_replicated": 0})
        .selectExpr(*requests.columns, *traces.columns[1:], stage_sql)
    )
