"""Tests for loading API responses and staged rows into the operational table."""

import pytest

from skytally.ingest import loading
from skytally.ingest.double_writes import deduplicate_double_writes
from skytally.ingest.loading import ingest
from skytally.ingest.staged import validate_and_append, apply_staged, find_violations
from skytally.schemas import NO_TRACE_ID
from skytally.sources.table import Table, read_table
from tests.compare import assert_rows_equal
from tests.rows import (
    SimulatedCrash,
    at,
    make_df,
    make_observation,
    reply,
    response,
    make_staged_row,
    stopping_at_commit,
    trace,
    collect_sorted,
)

RAW_RESPONSES = [
    response(1, fetched_at=at(9)),
    response(2),
    response(2),
    response(3, status_code=None, body=None, error="timed out"),
    response(4, status_code=201),
    response(5, body="{cut"),
    response(6, body="{}"),
    response(7, body=reply(weather=[])),
]


@pytest.fixture
def load(spark, tmp_path):
    def run_ingest(rows, **options):
        return ingest(
            make_df(spark, "responses", rows),
            tmp_path / "table",
            tmp_path / "quarantine",
            **options
        )

    return run_ingest


def test_each_request_is_stored_or_quarantined_with_reason_and_body(
    spark, tmp_path, load
):
    assert collect_sorted(load(RAW_RESPONSES), "id", "trace_id") == [
        (1, trace(2)),
        (2, trace(1)),
    ]
    assert collect_sorted(
        read_table(spark, tmp_path / "quarantine"), "request_id", "reason", "body"
    ) == [
        (3, "transport_error", None),
        (4, "http_error", reply()),
        (5, "bad_json", "{cut"),
        (6, "missing_name", "{}"),
        (7, "invalid", reply(weather=[])),
    ]


def test_rerun_appends_only_new_requests_and_continues_id_sequence(
    spark, tmp_path, load
):
    load(RAW_RESPONSES)
    assert load(RAW_RESPONSES).count() == 0
    assert collect_sorted(
        load([*RAW_RESPONSES, response(8, fetched_at=at(-99))]), "id", "trace_id"
    ) == [(3, trace(8))]
    assert read_table(spark, tmp_path / "table").count() == 3
    assert read_table(spark, tmp_path / "quarantine").count() == 5


def test_crash_between_quarantine_and_table_commits_causes_no_loss_or_duplicates(
    spark, tmp_path, load
):
    with pytest.raises(SimulatedCrash), stopping_at_commit(tmp_path / "table"):
        load(RAW_RESPONSES)
    load(RAW_RESPONSES)
    assert collect_sorted(read_table(spark, tmp_path / "table"), "id") == [1, 2]
    assert read_table(spark, tmp_path / "quarantine").count() == 5


def test_deduplicates_double_writes(load):
    load([response(1)])
    stored_df = load([response(2), response(3)], double_write=True)
    assert collect_sorted(stored_df, "id", "trace_id") == [
        (2, trace(2)),
        (3, NO_TRACE_ID),
        (4, trace(3)),
        (5, NO_TRACE_ID),
    ]
    assert collect_sorted(deduplicate_double_writes(stored_df), "id") == [2, 4]
    assert collect_sorted(
        deduplicate_double_writes(stored_df.filter("id != 2")), "id"
    ) == [3, 4]


def test_violations_are_listed_in_order(spark):
    staged_rows = [
        make_staged_row(1, 7, city="x" * 256, humidity=None),
        make_staged_row(2, 7),
    ]
    staged_rows += [make_staged_row(3, None), make_staged_row(4, 8)]
    expected = [
        (1, 7, "duplicate:id,null:humidity,too_long:city", 3),
        (2, 7, "duplicate:id", 1),
    ]
    expected += [(3, None, "null:id", 1), (4, 8, "", 0)]
    assert_rows_equal(
        find_violations(make_df(spark, "staged_observations", staged_rows)), expected
    )


def test_staged_upsert_is_idempotent_and_advances_id_sequence(spark, tmp_path, load):
    load([response(1), response(2)])
    staged_rows = [
        make_staged_row(1, 1, humidity=1),
        make_staged_row(2, 1, humidity=2),
        make_staged_row(3, 1, city=None),
    ]
    staged_rows += [make_staged_row(4, 50)]
    args = (
        make_df(spark, "staged_observations", staged_rows),
        tmp_path / "table",
        tmp_path / "invalid",
    )
    assert_rows_equal(apply_staged(*args), [(1, "updated"), (50, "inserted")])
    version = Table(spark, tmp_path / "table").version

    assert apply_staged(*args).count() == 0
    assert Table(spark, tmp_path / "table").version == version
    assert collect_sorted(read_table(spark, tmp_path / "table"), "id", "humidity") == [
        (1, 2),
        (2, 60),
        (50, 60),
    ]
    assert collect_sorted(
        read_table(spark, tmp_path / "invalid"), "line_id", "violations"
    ) == [(3, "null:city")]
    assert collect_sorted(load([response(3)]), "id") == [51]


@pytest.mark.usefixtures("at_scale")
def test_incremental_load_parses_only_new_responses(load, monkeypatch):
    load([response(1), response(2)])
    original_screen, parsed_ids = loading.screen, []
    monkeypatch.setattr(
        loading,
        "screen",
        lambda df: parsed_ids.extend(collect_sorted(df, "request_id"))
        or original_screen(df),
    )
    load([response(1), response(2), response(3)])
    assert parsed_ids == [3]


def test_append_enforces_constraints_and_is_idempotent(spark, tmp_path):
    def append(*rows):
        return validate_and_append(
            make_df(spark, "observations", list(rows)),
            tmp_path / "table",
            tmp_path / "refused",
        )

    append(make_observation(1))
    batch = [
        make_observation(1),
        make_observation(1, humidity=1),
        make_observation(2),
        make_observation(2),
        make_observation(3, city=None),
    ]
    batch += [
        make_observation(4, humidity=4, created_at=at(9)),
        make_observation(4),
        make_observation(5),
    ]
    assert collect_sorted(append(*batch), "id", "humidity") == [
        (2, 60),
        (4, 4),
        (5, 60),
    ]
    assert append(*batch).count() == 0
    assert collect_sorted(read_table(spark, tmp_path / "table"), "id") == [1, 2, 4, 5]
    rejected_rows = collect_sorted(
        read_table(spark, tmp_path / "refused"), "id", "humidity", "violations"
    )
    assert rejected_rows == [
        (1, 1, "duplicate:id"),
        (3, 60, "null:city"),
        (4, 60, "duplicate:id"),
    ]
