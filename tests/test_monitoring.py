"""Tests for spans and metrics derived from raw API responses. The service URL is a placeholder."""

import re

from skytally.monitoring import metrics, spans
from tests.rows import at, make_df, reply, response, trace, collect_sorted

URL = "https://forecast.invalid/now"

RAW_RESPONSES = [
    response(1),
    response(1),
    response(2, status_code=500, elapsed_s=11.0, body="x" * 600),
    response(
        3, status_code=None, elapsed_s=None, body=None, error="?appid=made-up timed out"
    ),
]


def test_builds_one_span_per_request_with_attributes_and_events(spark):
    spans_df = spans.build_request_spans(
        make_df(spark, "responses", RAW_RESPONSES), URL
    )
    assert spans_df.dtypes == make_df(spark, "spans", []).dtypes
    ok_span, http_error_span, exception_span = span_rows = spans_df.orderBy(
        "started_at"
    ).collect()
    assert (
        len(
            {
                span.span_id
                for span in span_rows
                if re.fullmatch("[0-9a-f]{16}", span.span_id)
            }
        )
        == 3
    )
    assert dict(ok_span.span_attributes) == {
        "request_id": "1",
        "trace_id": trace(1),
        "city": "Velmorra",
        "base_url": URL,
        "response_code": "200",
        "response_body": reply(),
        "error": "false",
        "temperature": "21.5",
        "humidity": "60",
        "weather_description": "few clouds",
        "outcome": "ok",
    }
    assert ok_span.span_events == [
        ("request begun", at(1)),
        ("reply received", at(1.25)),
        ("outcome: ok", at(1.25)),
    ]
    assert dict(http_error_span.span_attributes)["response_body"] == "x" * 500
    assert exception_span.span_events[1] == (
        "request raised",
        at(3),
    ) and "response_code" not in dict(exception_span.span_attributes)
    assert dict(exception_span.span_attributes)["exception"] == "?appid=*** timed out"


def test_span_reports_handle_invalid_durations(spark):
    invalid_duration_rows = [
        response(4, elapsed_s=float("nan")),
        response(5, elapsed_s=1e300),
    ]
    spans_df = spans.build_request_spans(
        make_df(spark, "responses", RAW_RESPONSES + invalid_duration_rows), URL
    )
    assert collect_sorted(
        spans.compute_time_breakdown(spans_df), "n_spans", "n_errors", "total_us"
    ) == [(5, 2, 11_250_000)]
    assert collect_sorted(
        spans.compute_event_timings(spans_df), "event_name", "n_events", "max_offset_us"
    ) == [
        ("outcome: http_error", 1, 11_000_000),
        ("outcome: ok", 3, 250_000),
        ("outcome: transport_error", 1, 0),
        ("reply received", 4, 11_000_000),
        ("request begun", 5, 0),
        ("request raised", 1, 0),
    ]


def test_renders_metrics_in_prometheus_text_format(spark):
    lines = metrics.render_prometheus_metrics(
        make_df(spark, "responses", RAW_RESPONSES)
    ).splitlines()
    samples = dict(
        line.removeprefix(metrics.LATENCY_METRIC).split()
        for line in lines
        if not line.startswith("#")
    )
    assert samples[metrics.REQUESTS_METRIC] == "3"
    assert [
        samples[f'_bucket{{le="{bound}"}}'] for bound in ("0.1", "0.25", "10.0", "+Inf")
    ] == ["0", "1", "1", "2"]
    assert (samples["_count"], samples["_sum"]) == ("2", "11.25")
