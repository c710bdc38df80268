"""The pollers' request counter and latency metrics, reconstructed from landed responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import date_of, period_start, seconds
from skytally.monitoring.requests import LATENCY, deduplicate_requests
from skytally.operators.ordering import with_running_totals

# Standard upper bounds for latency histogram buckets, in seconds.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)

SCRAPE_SECONDS = 15

# Dashboards reference the request counter and the histogram by these metric names.
REQUESTS_METRIC = "weather_service_requests_total"
LATENCY_METRIC = "weather_service_response_duration_seconds"


def _get_timed_requests(responses: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_requests(
        responses.dropna(subset=["status_code", "elapsed_s"]), "elapsed_s", *columns
    )


def count_requests(responses: DataFrame) -> DataFrame:
    """Count distinct requests, regardless of outcome."""
    return responses.agg(F.count_distinct("request_id").alias("requests_total"))


def histogram(
    responses: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS
) -> DataFrame:
    """Build a cumulative latency histogram, counting the responses at or below each upper bound `le`."""
    counts = {
        str(float(bound)): f"count_if(elapsed_s <= {float(bound)}D)" for bound in bounds
    } | {"+Inf": "count(*)"}
    buckets = ", ".join(
        f"struct('{le}' AS le, {count} AS bucket_count)" for le, count in counts.items()
    )
    totals = _get_timed_requests(responses).selectExpr(
        f"array({buckets}) AS buckets",
        "count(*) AS total_count",
        "coalesce(sum(elapsed_s), 0) AS total_seconds",
    )
    return totals.selectExpr("inline(buckets)", "total_count", "total_seconds")


def render_prometheus_metrics(responses: DataFrame) -> str:
    """Render the request counter and latency histogram in the Prometheus text exposition format."""
    buckets = sorted(
        histogram(responses).collect(), key=lambda bucket: float(bucket.le)
    )
    lines = [
        f"# TYPE {REQUESTS_METRIC} counter",
        f"{REQUESTS_METRIC} {count_requests(responses).first().requests_total}",
        f"# TYPE {LATENCY_METRIC} histogram",
        *(
            f'{LATENCY_METRIC}_bucket{{le="{bucket.le}"}} {bucket.bucket_count}'
            for bucket in buckets
        ),
        f"{LATENCY_METRIC}_count {buckets[-1].total_count}",
        f"{LATENCY_METRIC}_sum {buckets[-1].total_seconds}",
    ]
    return "\n".join(lines) + "\n"


def build_scrape_series(
    responses: DataFrame, interval_s: int = SCRAPE_SECONDS
) -> DataFrame:
    """Compute running request and latency totals at the end of each scrape interval that has new requests."""
    scrapes = (
        deduplicate_requests(responses, "fetched_at", f"{LATENCY} AS latency")
        .groupBy(
            (period_start("fetched_at", interval_s) + seconds(interval_s)).alias(
                "scrape_at"
            )
        )
        .agg(
            F.count("*").alias("new_requests"),
            F.count("latency").alias("new_timed"),
            F.expr("coalesce(sum(latency), 0) AS new_seconds"),
        )
    )
    totals = {
        "requests_total": "new_requests",
        "timed_total": "new_timed",
        "seconds_total": "new_seconds",
    }
    return with_running_totals(scrapes, ["scrape_at"], totals).drop(
        "new_timed", "new_seconds"
    )


def compute_latency_quantiles(responses: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate p50, p90 and p99 latency per month and overall ("all"), with a rank error of at most 1 / `accuracy`."""
    return (
        _get_timed_requests(responses, "fetched_at")
        .withColumn(
            "month",
            F.substring(date_of("fetched_at").cast("string"), 1, len("yyyy-MM")),
        )
        .rollup("month")
        .agg(
            F.count("*").alias("n_requests"),
            F.percentile_approx("elapsed_s", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .filter("n_requests > 0")
        .selectExpr(
            "coalesce(month, 'all') AS period",
            "n_requests",
            "q[0] AS p50_s",
            "q[1] AS p90_s",
            "q[2] AS p99_s",
        )
    )
