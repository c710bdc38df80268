"""Test weather service polling. The service, URL and API key are fake, so no network calls are made."""

import io
import re
import time
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from skytally.ingest.poller import poll_to_landing, run_sweep
from skytally.schemas import NO_TRACE_ID
from skytally.sources import weather_service
from skytally.sources.table import Table, read_table
from skytally.sources.weather_service import Request, WeatherService
from skytally.streaming.ingestion import start_polling
from skytally.streaming.runner import StreamOptions
from tests.rows import make_df, reply, stopping_at_commit, collect_sorted

URL = "https://forecast.invalid/now"
API_KEY = "made up/key"
CITIES = ["Velmorra", "Velmorra", "", "Offline"]


@pytest.fixture
def locations(spark):
    rows = [
        {"location_id": n, "poller_id": 1, "city": city}
        for n, city in enumerate(CITIES)
    ]
    return make_df(spark, "locations", rows)


@pytest.fixture
def calls(tmp_path):
    """Return the path of the file where the fake service logs each request."""
    return tmp_path / "calls.txt"


@pytest.fixture
def service(calls):
    body = reply()

    def fake_transport(request):
        with calls.open("a") as call_log:
            call_log.write(f"{request.url} {request.timeout_s} {request.params}\n")
        if request.params["q"] == "Offline":
            raise TimeoutError(
                f"no reply to ?appid=made+up%2Fkey&units=metric, key {request.params['appid']}"
            )
        return (
            (200, body)
            if request.params["q"]
            else (400, "nothing asked with made+up%2Fkey")
        )

    return WeatherService(URL, API_KEY, fake_transport, connections=2)


def tables(tmp_path):
    return [tmp_path / name for name in ("landing", "table", "quarantine")]


def test_service_requires_api_key_and_omits_it_from_repr(service):
    with pytest.raises(ValueError, match="key"):
        WeatherService(URL, "")
    assert API_KEY not in repr(service)


def test_sweep_requests_each_location_once_and_quarantines_failures(
    spark, tmp_path, locations, service, calls
):
    stored_df = run_sweep(locations, service, *tables(tmp_path), double_write=True)
    expected_calls = [
        f"{URL} 10 { ({'q': city, 'appid': API_KEY, 'units': 'metric'}) }"
        for city in CITIES
    ]
    assert sorted(calls.read_text().splitlines()) == sorted(expected_calls)
    trace_ids = [
        trace_id for _, trace_id in collect_sorted(stored_df, "id", "trace_id")
    ]
    assert trace_ids[1::2] == [NO_TRACE_ID] * 2
    assert len(set(trace_ids[::2])) == 2 and all(
        re.fullmatch("[0-9a-f]{32}", trace_id) for trace_id in trace_ids[::2]
    )
    assert collect_sorted(
        read_table(spark, tmp_path / "quarantine"), "reason", "error", "body"
    ) == [
        ("http_error", None, "nothing asked with ***"),
        ("transport_error", "no reply to ?appid=***&units=metric, key ***", None),
    ]


def test_task_retry_lands_each_location_once(tmp_path, locations):
    def flaky_transport(request):
        if request.params["q"] == "Offline" and TaskContext.get().attemptNumber() == 0:
            raise MemoryError
        return 404, ""

    landing_df = poll_to_landing(
        locations,
        WeatherService(URL, API_KEY, flaky_transport, connections=1),
        tmp_path,
    )
    assert collect_sorted(landing_df, "location_id") == [0, 1, 2, 3]


def test_concurrent_requests_can_exceed_core_count(spark, tmp_path):
    def slow_transport(_request):
        time.sleep(1)
        return 404, ""

    locations_df = make_df(
        spark, "locations", [{"location_id": n, "city": "Velmorra"} for n in range(96)]
    )
    landing_df = poll_to_landing(
        locations_df,
        WeatherService(URL, API_KEY, slow_transport, connections=32),
        tmp_path,
    )
    start_times = collect_sorted(landing_df, "fetched_at")
    max_in_flight = max(
        sum(0 <= (start - other).total_seconds() < 0.9 for other in start_times)
        for start in start_times
    )
    assert spark.sparkContext.defaultParallelism < max_in_flight <= 32
    assert len(set(collect_sorted(landing_df, "request_id"))) == 96


def test_polling_resumes_from_landing_table_without_refetching(
    spark, tmp_path, locations, service, calls
):
    def poll_once():
        options = StreamOptions(tmp_path / "checkpoint", every_s=None)
        start_polling(
            spark, lambda: locations, service, *tables(tmp_path), options
        ).awaitTermination()

    poll_once()
    with pytest.raises(StreamingQueryException), stopping_at_commit(tmp_path / "table"):
        poll_once()
    poll_once()

    n_sweeps = Table(spark, tmp_path / "landing").version
    assert n_sweeps >= 2
    assert len(calls.read_text().splitlines()) == 4 * n_sweeps
    assert (
        len(set(collect_sorted(read_table(spark, tmp_path / "landing"), "request_id")))
        == 4 * n_sweeps
    )
    assert collect_sorted(read_table(spark, tmp_path / "table"), "id") == list(
        range(1, 2 * n_sweeps + 1)
    )
    assert read_table(spark, tmp_path / "quarantine").count() == 2 * n_sweeps


def test_polling_continues_until_stopped(spark, tmp_path, locations, service):
    assert StreamOptions("anywhere").every_s == 120
    options = StreamOptions(tmp_path / "checkpoint", every_s=1)
    query = start_polling(spark, lambda: locations, service, *tables(tmp_path), options)
    try:
        for _ in range(600):
            if query.awaitTermination(0.1) or len(query.recentProgress) >= 2:
                break
        assert query.isActive
    finally:
        query.stop()
    assert read_table(spark, tmp_path / "table").count() >= 4


def test_default_transport_url_encodes_city_and_returns_error_responses(monkeypatch):
    urlopen_calls = []

    def fake_urlopen(url, timeout):
        urlopen_calls.append((url, timeout))
        raise HTTPError(url, 404, "Not Found", {}, io.BytesIO("no Orvène".encode()))

    monkeypatch.setattr(weather_service, "urlopen", fake_urlopen)
    assert weather_service.http_get(Request(URL, {"q": "Orvène & Co"}, 10, {})) == (
        404,
        "no Orvène",
    )
    assert urlopen_calls == [(f"{URL}?q=Orv%C3%A8ne+%26+Co", 10)]
