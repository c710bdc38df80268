"""The continuous jobs under shuffled arrival, stops and restarts."""

import re
import time
from dataclasses import replace
from datetime import datetime, timedelta
from random import Random

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException

from skytally.ingest.staged import validate_and_append, apply_staged
from skytally.operators import skew
from skytally.replication import log_reports, payloads
from skytally.replication.run_log import read_log
from skytally.replication.sql import REPLICATED_VALUES
from skytally.replication.sync import Replication
from skytally.schemas import TABLES
from skytally.session import temporary_settings
from skytally.sources import merge
from skytally.sources.merge import SMALL_FILE_SETTING, compact_small_files
from skytally.sources.table import Table, read_table
from skytally.streaming import ingestion, live_tables, sql, store_latency
from skytally.streaming.arrivals import read_file_stream, replay
from skytally.streaming.commits import CannotFollowError, read_commit_stream
from skytally.streaming.runner import StreamOptions, start, start_table_sink
from skytally.streaming.store_latency import start_store_latency
from skytally.streaming.traces import start_trace_collection
from skytally.warehouse.queries import LOAD_TIME
from tests import awkward
from tests.compare import assert_rows_equal, get_query_plan, count_scanned_rows, run_sql
from tests.rows import (
    make_arrow_table,
    at,
    make_df,
    make_observation,
    response,
    make_staged_row,
    stopping_at_commit,
    trace,
    collect_sorted,
)


def start_ingest(responses, target, options):
    return ingestion.start_ingest(responses, target, f"{target}-quarantine", options)


def start_replication(observations, target, options):
    return ingestion.start_replication(
        observations, Replication(target, f"{target}-log"), options
    )


def start_merge(records, target, options):
    return ingestion.start_merge(records, target, f"{target}-quarantine", options)


def start_warehouse_load(observations, target, options):
    return ingestion.start_warehouse_load(
        observations, target, f"{target}-quarantine", options, LOAD_TIME
    )


def start_traces(spans, target, options):
    return start_trace_collection(spans, target, f"{target}-spans", options)


JOBS = {
    "dedupe": (ingestion.start_dedupe, ["responses"], sql.STREAM_DEDUPE_RESPONSES),
    "ingest": (start_ingest, ["responses"], sql.INGESTED_READINGS),
    "replicate": (start_replication, ["observations"], REPLICATED_VALUES),
    "merge": (start_merge, ["raw_records"], sql.STREAM_MERGE_REPLICA),
    "warehouse": (start_warehouse_load, ["observations"], sql.STREAM_LOAD_WAREHOUSE),
    "latest": (
        live_tables.start_latest_per_city,
        ["raw_records"],
        sql.STREAM_LATEST_PER_CITY,
    ),
    "hourly": (
        live_tables.start_hourly_summary,
        ["observations"],
        sql.STREAM_HOURLY_SUMMARY,
    ),
    "alerts": (
        live_tables.start_weather_alerts,
        ["observations"],
        sql.STREAM_WEATHER_ALERTS,
    ),
    "health": (
        live_tables.start_request_health,
        ["responses"],
        sql.STREAM_REQUEST_HEALTH,
    ),
    "latency": (
        start_store_latency,
        ["responses", "observations"],
        sql.STREAM_STORE_LATENCY,
    ),
    "traces": (start_traces, ["spans"], sql.STREAM_COLLECT_TRACES),
}


class StreamingJobHarness:
    """A job with a folder for the arrivals of each of its sources."""

    def __init__(self, spark, folder, job):
        self.spark = spark
        self.folder = folder
        self.target = str(folder / "table")
        self.start, self.sources, self.sql = JOBS[job]
        self.options = StreamOptions(folder / "checkpoint", every_s=None)
        for name in self.sources:
            (folder / name).mkdir()

    def run(self, **arrivals):
        """Let rows arrive, run the job until it has caught up, and return its table."""
        for name, rows in arrivals.items():
            number = len(list((self.folder / name).iterdir()))
            parquet.write_table(
                make_arrow_table(name, rows), self.folder / name / f"{number}.parquet"
            )
        streams = [
            read_file_stream(self.spark, self.folder / name, TABLES[name])
            for name in self.sources
        ]
        self.start(*streams, self.target, self.options).awaitTermination()
        return read_table(self.spark, self.target)


@pytest.mark.parametrize("job", JOBS)
def test_stops_before_and_after_a_commit_lose_and_repeat_nothing(
    spark, tmp_path, awkward_dir, job
):
    harness = StreamingJobHarness(spark, tmp_path, job)
    tables = {
        name: Random(1).sample(rows, len(rows))
        for name, rows in awkward.tables().items()
    }
    first, second, third = (
        {name: tables[name][part::3] for name in harness.sources} for part in range(3)
    )

    harness.run(**first)
    with pytest.raises(StreamingQueryException), stopping_at_commit(harness.target):
        harness.run(**second)
    with pytest.raises(StreamingQueryException), stopping_at_commit(
        harness.target, after=True
    ):
        harness.run()
    result = harness.run(**third)

    columns, expected = run_sql(harness.sql, awkward_dir)
    result = payloads.decode(result) if job == "replicate" else result
    assert_rows_equal(result.select(*(name for name, _ in columns)), expected)


def test_ingest_numbers_later_batches_higher_and_quarantines_once(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "ingest")
    harness.run(responses=[response(5), response(6, body="")])
    stored = harness.run(responses=[response(1), response(5), response(6, body="")])
    assert collect_sorted(stored, "id", "trace_id") == [(1, trace(5)), (2, trace(1))]
    assert collect_sorted(
        read_table(spark, f"{harness.target}-quarantine"), "request_id", "reason"
    ) == [(6, "bad_json")]


def test_replication_logs_the_records_and_bytes_of_each_batch(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "replicate")
    harness.run(observations=[make_observation(7), make_observation(8)])
    replica = harness.run(observations=[make_observation(1)])
    audit = log_reports.audit_deliveries(
        read_log(spark, f"{harness.target}-log"), replica
    )
    assert collect_sorted(audit, "reported_records", "agrees") == [(1, True), (2, True)]


@pytest.mark.usefixtures("at_scale")
def test_a_late_row_merges_two_alerts(spark, tmp_path):
    def gusts(*seconds):
        return [
            make_observation(second, wind_speed=20.0, created_at=at(second))
            for second in seconds
        ]

    harness = StreamingJobHarness(spark, tmp_path, "alerts")
    assert harness.run(observations=gusts(0, 3600, 9000)).count() == 3
    alerts = harness.run(observations=gusts(1800))
    assert collect_sorted(alerts, "started_at", "last_at", "n_rows") == [
        (at(0), at(3600), 3),
        (at(9000), at(9000), 1),
    ]


def test_a_stream_merges_its_small_files_as_it_goes(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "replicate")
    harness.options = replace(harness.options, batches_per_merge=2)
    replicas = [
        harness.run(observations=[make_observation(number)]) for number in range(3)
    ]
    assert [len(replica.inputFiles()) for replica in replicas] == [1, 1, 2]
    assert collect_sorted(replicas[-1], "raw_id", "source_id") == [
        (1, 0),
        (2, 1),
        (3, 2),
    ]


def test_no_request_is_too_late_and_no_redelivery_too_old(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "dedupe")
    harness.run(responses=[response(1), response(10**8)])
    passed = harness.run(
        responses=[response(1), response(2), response(8000), response(10**8)]
    )
    assert collect_sorted(passed, "request_id") == [1, 2, 8000, 10**8]


def test_either_side_of_a_pair_may_come_first_also_across_midnight(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "latency")
    harness.run(
        responses=[response(43_199)],
        observations=[make_observation(2, created_at=at(4))],
    )
    pairs = harness.run(
        responses=[response(2)],
        observations=[make_observation(43_199, created_at=at(43_200))],
    )
    assert collect_sorted(pairs, "request_id", "latency_us") == [
        (2, 2_000_000),
        (43_199, 1_000_000),
    ]


def test_matching_a_batch_shuffles_its_events_once(spark, tmp_path, monkeypatch):
    def recording(compute, position):
        def recorded(*arguments):
            shuffled.extend(
                re.findall(
                    r"\) Exchange\nInput .*", get_query_plan(arguments[position])
                )
            )
            return compute(*arguments)

        return recorded

    harness = StreamingJobHarness(spark, tmp_path, "latency")
    shuffled = []
    harness.run(responses=[response(1)])
    for module in (skew, store_latency):
        monkeypatch.setattr(module, "checkpoint", recording(module.checkpoint, 0))
    monkeypatch.setattr(Table, "stage", recording(Table.stage, 1))
    assert (
        harness.run(observations=[make_observation(1, created_at=at(2))]).count() == 1
    )
    assert (
        sum(
            "trace_id" in columns and "request_id" not in columns
            for columns in shuffled
        )
        == 1
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_repeated_ids_are_paired_once_and_nulls_match_nothing(
    spark, tmp_path, request, is_large
):
    if is_large:
        request.getfixturevalue("at_scale")
    harness = StreamingJobHarness(spark, tmp_path, "latency")
    row = make_observation(1, city=None, created_at=at(2))
    unmatched = [
        make_observation(7, trace_id=None),
        make_observation(8, trace_id=trace(1), created_at=None),
    ]
    harness.run(
        responses=[response(1), response(1), response(2, trace_id=None)],
        observations=[row, row, *unmatched],
    )
    later = [row, row | {"created_at": at(3)}, row | {"id": 2, "created_at": at(121)}]
    pairs = harness.run(
        responses=[response(1), response(1, city="Renamed")], observations=later
    )
    assert_rows_equal(
        pairs,
        [(1, 1, "Velmorra", None, 1_000_000), (1, 2, "Velmorra", None, 120_000_000)],
    )
    assert read_table(spark, harness.options.memory).count() == 3


def test_events_to_pair_are_remembered_in_time_order(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "latency")
    harness.run(
        observations=[
            make_observation(number, created_at=at(number * 7 % 20))
            for number in range(20)
        ]
    )
    times = [
        event["at"] for event in read_table(spark, harness.options.memory).collect()
    ]
    assert times == [at(second) for second in range(20)]


@pytest.mark.usefixtures("at_scale")
def test_a_trace_may_become_hot_after_a_restart(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "latency")
    harness.run(responses=[response(1)])
    rows = [
        make_observation(number, trace_id=trace(1), created_at=at(2))
        for number in range(20)
    ]
    assert collect_sorted(harness.run(observations=rows), "observation_id") == list(
        range(20)
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("job", ["hourly", "alerts", "health", "latency"])
def test_a_batch_reads_only_the_stored_days_that_it_touches(
    spark, tmp_path, monkeypatch, job
):
    def arrivals(*seconds):
        rows = [
            make_observation(second, wind_speed=20.0, created_at=at(second))
            for second in seconds
        ]
        tables = {"observations": rows, "responses": list(map(response, seconds))}
        return {name: tables[name] for name in harness.sources}

    def measuring(narrow):
        def measured(stored, *arguments):
            nearby = narrow(stored, *arguments)
            shares.append(count_scanned_rows(nearby) / stored.count())
            return nearby

        return measured

    harness = StreamingJobHarness(spark, tmp_path, job)
    shares = []
    search = merge._touched_files
    harness.run(**arrivals(*range(0, 40 * 86_400, 86_400)))
    for module in (merge, store_latency):
        monkeypatch.setattr(module, "on_days_of", measuring(module.on_days_of))
    monkeypatch.setattr(
        merge,
        "_touched_files",
        lambda *given: search(*given[:3], given[3] and measuring(given[3])),
    )
    harness.run(**arrivals(39 * 86_400 + 60))
    assert len(shares) == 1 and 0 < shares[0] <= 0.25


def test_the_warehouse_stream_expires_and_merges_as_it_goes(spark, tmp_path):
    harness, clock = StreamingJobHarness(spark, tmp_path, "warehouse"), [
        datetime(2025, 1, 1)
    ]
    harness.options = replace(harness.options, batches_per_merge=2)
    harness.start = lambda rows, target, options: ingestion.start_warehouse_load(
        rows, target, f"{target}-quarantine", options, retention_clock=lambda: clock[-1]
    )
    folders = []
    for batch in range(6):
        clock += [datetime(2025, 2, 1)] * (batch == 3)
        rows = [
            make_observation(10 * batch + month, created_at=datetime(2024, month, 9))
            for month in (1, 2)
        ]
        stored = harness.run(observations=rows)
        folders.append(len(Table(spark, harness.target).paths))
    assert (
        folders == [2, 2, 4, 1, 2, 1]
        and collect_sorted(stored, "month") == [202402] * 6
    )


def test_a_pausing_stream_waits_after_each_batch(spark, tmp_path):
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    times = []

    def work(_rows, _marks):
        times.append(time.monotonic())
        time.sleep(1)

    query = start(ticks, [], StreamOptions(tmp_path, every_s=1), work, pausing=True)
    while len(times) < 3 and not query.awaitTermination(1):
        pass
    query.stop()
    assert times[2] - times[1] >= 2


def test_a_replay_delivers_every_row_in_several_batches(spark, tmp_path, sample_dir):
    path = f"{sample_dir}/responses.parquet"
    options = StreamOptions(tmp_path / "checkpoint", every_s=None)
    stream = replay(spark, path, TABLES["responses"], 3)
    start_table_sink(
        stream, tmp_path / "copy", options, Table.append
    ).awaitTermination()
    assert Table(spark, tmp_path / "copy").version == 3
    assert_rows_equal(read_table(spark, tmp_path / "copy"), spark.read.parquet(path))


def test_following_a_table_gives_each_committed_row_once(spark, tmp_path):
    source = Table(spark, tmp_path / "source")
    options = StreamOptions(tmp_path / "checkpoint", every_s=None)

    def rows(number):
        return make_df(spark, "observations", [make_observation(number)])

    def catch_up():
        stream = read_commit_stream(spark, source.path)
        start_table_sink(
            stream, tmp_path / "copy", options, Table.append
        ).awaitTermination()

    source.append(rows(1))
    catch_up()
    source.stage(rows(2))
    source.append(rows(3))
    compact_small_files(source, ["id"])
    source.append(rows(4))
    catch_up()
    compact_small_files(source, ["id"])
    catch_up()
    assert collect_sorted(source.read(), "id") == [1, 3, 4]
    assert_rows_equal(read_table(spark, tmp_path / "copy"), source.read())
    source.replace(rows(5))
    with pytest.raises(StreamingQueryException, match=CannotFollowError.__name__):
        catch_up()


@pytest.mark.parametrize("small_file_bytes", ["0", "1000000"])
def test_followers_receive_each_row_that_an_upsert_inserts(
    spark, tmp_path, caplog, small_file_bytes
):
    source = tmp_path / "source"
    followers = {"replica": start_replication, "warehouse": start_warehouse_load}

    def catch_up():
        for name, follow in followers.items():
            options = StreamOptions(tmp_path / f"{name}-checkpoint", every_s=None)
            follow(
                read_commit_stream(spark, source), str(tmp_path / name), options
            ).awaitTermination()

    validate_and_append(
        make_df(spark, "observations", [make_observation(1), make_observation(2)]),
        source,
        tmp_path / "refused",
    )
    catch_up()
    with temporary_settings(spark, {SMALL_FILE_SETTING: small_file_bytes}):
        for lines in (
            [make_staged_row(1, 50)],
            [make_staged_row(2, 50, humidity=1), make_staged_row(3, 60)],
        ):
            apply_staged(
                make_df(spark, "staged_observations", lines),
                source,
                tmp_path / "invalid",
            )
    dependents = [tmp_path / name for name in followers]
    assert Table(spark, source).retired(timedelta(0), dependents) == []
    catch_up()
    assert collect_sorted(read_table(spark, tmp_path / "replica"), "source_id") == [
        1,
        2,
        50,
        60,
    ]
    assert collect_sorted(
        read_table(spark, tmp_path / "warehouse"), "trace_id"
    ) == list(map(trace, [1, 2, 50, 60]))
    assert "corrects earlier rows" in caplog.text and Table(spark, source).retired(
        timedelta(0), dependents
    )
