"""Monitoring reports for a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.monitoring import city_lists, metrics, requests, spans
from skytally.sources.datasets import load, load_for_parsing

# Fixed defaults keep results reproducible; pass your service's URL and the current time to override them.
BASE_URL = "https://forecast.invalid/now"
AS_OF = datetime(2025, 3, 15)


def request_audit(
    spark: SparkSession, data_dir: str, base_url: str = BASE_URL
) -> DataFrame:
    """Return one audit record per request, with the request details, the response and whether it failed."""
    return requests.build_audit_records(
        load_for_parsing(spark, data_dir, "responses"), base_url
    )


def request_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive request failures per city, with their recovery times."""
    return requests.find_outages(load(spark, data_dir, "responses"))


def last_known_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failed request, return the latest reading stored for its city before the failure."""
    return requests.find_fallback_readings(
        load(spark, data_dir, "responses"), load(spark, data_dir, "observations")
    )


def request_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each request by trace id through the operational table to the replica."""
    return requests.build_lineage(
        *(
            load(spark, data_dir, name)
            for name in ("responses", "observations", "raw_records")
        )
    )


def request_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests made to the weather service."""
    return metrics.count_requests(load(spark, data_dir, "responses"))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative histogram of the service's response times."""
    return metrics.histogram(load(spark, data_dir, "responses"))


def metrics_scrape_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the request counter and latency totals at a 15-second scrape interval."""
    return metrics.build_scrape_series(load(spark, data_dir, "responses"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency, per month and overall."""
    return metrics.compute_latency_quantiles(load(spark, data_dir, "responses"))


def location_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the time of the last successful response for each listed city."""
    return city_lists.compute_freshness(
        load(spark, data_dir, "locations"), load(spark, data_dir, "responses"), as_of
    )


def city_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names that resolve to the same city."""
    return city_lists.find_alias_groups(load_for_parsing(spark, data_dir, "responses"))


def request_spans(
    spark: SparkSession, data_dir: str, base_url: str = BASE_URL
) -> DataFrame:
    """Build a trace span for each request, with its attributes and events."""
    return spans.build_request_spans(
        load_for_parsing(spark, data_dir, "responses"), base_url
    )


def span_event_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, each event's time offset from the start of its request or insert span."""
    return spans.compute_event_timings(load(spark, data_dir, "spans"))


def span_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily request, insert and connection durations, including and excluding child spans."""
    return spans.compute_time_breakdown(load(spark, data_dir, "spans"))


def span_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble exported spans into call trees, flagging orphaned spans with no path to their root."""
    return spans.build_call_trees(load(spark, data_dir, "spans"))
