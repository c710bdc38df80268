"""Test the standard reports, their query plans, and the multi-stage pipelines."""

import re
from datetime import datetime

import pytest

from skytally.catalog import get_query_registry
from skytally.functions.conditions import Thresholds
from skytally.plans.chains import load_then_transform, run_end_to_end
from skytally.plans.publish import publish_raw, publish_typed
from skytally.replication.run_log import SyncError
from skytally.reports import raw, sql, typed
from skytally.reports.queries import DEFAULT_CRITERIA
from skytally.reports.questions import ReportCriteria
from skytally.schemas import OBSERVATIONS
from skytally.sources.datasets import load
from skytally.sources.scratch import checkpoint
from skytally.sources.table import Table, read_table
from skytally.warehouse.layout import read_warehouse
from skytally.warehouse.loading import load_snapshot
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_query_plan,
    count_scanned_rows,
)
from tests.rows import (
    SimulatedCrash,
    at,
    make_df,
    make_observation,
    make_replica_record,
    reply,
    response,
    stopping_at_commit,
    collect_sorted,
)

NOW = datetime(2025, 3, 15)


@pytest.mark.parametrize(
    ("publish", "table", "questions"),
    [
        (publish_typed, "observations", typed.QUESTIONS),
        (publish_raw, "raw_records", raw.REPORT_QUERIES),
    ],
)
def test_rerun_overwrites_each_published_report(
    spark, tmp_path, awkward_dir, publish, table, questions
):
    df = load(spark, awkward_dir, table)
    publish(df, ReportCriteria("Gusty", limit=3), tmp_path)
    publish(df, DEFAULT_CRITERIA, tmp_path)
    assert (
        sorted(path.name for path in tmp_path.iterdir()) == sorted(questions)
        and len(questions) == 11
    )
    for name in questions:
        assert_matches_sql(
            read_table(spark, tmp_path / name), getattr(sql, name.upper()), awkward_dir
        )


def test_raw_reports_share_extract_scans(spark, tmp_path, monkeypatch):
    def stage_spy(table, df, **options):
        if any(f"/{raw.EXTRACT_REPORT}/" in path for path in df.inputFiles()):
            reports_scanning_extract.append(table.path.rpartition("/")[2])
        return original_stage(table, df, **options)

    original_stage = Table.stage
    reports_scanning_extract = []
    monkeypatch.setattr(Table, "stage", stage_spy)
    publish_raw(
        make_df(spark, "raw_records", [make_replica_record(1, 1)]),
        DEFAULT_CRITERIA,
        tmp_path,
    )
    assert reports_scanning_extract == ["raw_row_count"]


@pytest.mark.parametrize("limit", [2, 2000])
def test_shared_scan_reports_match_standalone_queries(spark, tmp_path, limit):
    def make_varied_record(n):
        location = {
            "city": ["Velmorra", "Gusty", None][n % 3],
            "country": ["XA", "XB"][n % 2],
        }
        weather = {
            "description": ["rain", "clear sky", "rain, clear sky", "mist", None][
                n % 5
            ],
            "humidity": 60 + n,
        }
        return make_replica_record(
            n,
            n % 4,
            **location,
            **weather,
            temperature=30.0 + n % 11,
            wind_speed=n % 13,
            created_at=at(n % 7),
        )

    # The truncated payload is synthetic test data.
    rows = [
        *map(make_varied_record, range(60)),
        make_varied_record(55),
        make_replica_record(60, 1, None),
        make_replica_record(61, 1, "{cut"),
    ]
    records_df = make_df(spark, "raw_records", rows)
    criteria = ReportCriteria("Gusty", limit=limit)
    match_counts = dict(
        collect_sorted(
            publish_raw(records_df, criteria, tmp_path), "report", "rows_matched"
        )
    )
    parsed_df = checkpoint(raw.parsed(records_df).coalesce(1))
    for name, query in raw.REPORT_QUERIES.items():
        expected = query(parsed_df, criteria)
        assert_rows_equal(read_table(spark, tmp_path / name), expected.report)
        assert match_counts[name] == expected.matches.count()


def test_thresholds_are_exclusive_and_configurable(spark):
    rows = [
        make_observation(row_id, wind_speed=speed)
        for row_id, speed in enumerate([5.0, 10.0, 10.01])
    ]
    df = make_df(spark, "observations", rows)
    assert collect_sorted(typed.extreme(df, DEFAULT_CRITERIA).report, "wind_speed") == [
        10.01
    ]
    low_threshold_criteria = ReportCriteria("any", thresholds=Thresholds(wind_speed=5))
    assert collect_sorted(
        typed.extreme(df, low_threshold_criteria).report, "wind_speed"
    ) == [10.0, 10.01]


def test_reports_run_on_warehouse_and_time_range_prunes_month_partitions(
    spark, tmp_path
):
    rows = [
        make_observation(month, created_at=datetime(2025, month, 5))
        for month in (1, 2, 3)
    ]
    load_snapshot(
        make_df(spark, "observations", rows),
        tmp_path / "warehouse",
        tmp_path / "quarantine",
        NOW,
    )
    warehouse_df = read_warehouse(spark, tmp_path / "warehouse")
    row_counts = dict(
        collect_sorted(
            publish_typed(warehouse_df, DEFAULT_CRITERIA, tmp_path / "reports"),
            "report",
            "rows_written",
        )
    )
    assert (
        row_counts["preview"],
        row_counts["time_range"],
        row_counts["latest_per_city"],
        row_counts["rainy"],
    ) == (3, 1, 1, 0)
    assert re.search(
        r"PartitionFilters: .*>= 202502.*<= 202502",
        get_query_plan(typed.time_range(warehouse_df, DEFAULT_CRITERIA).report),
    )


def test_time_range_prunes_day_partitions_of_operational_table(spark, dated_dir):
    single_day_criteria = ReportCriteria(
        "any", datetime(2025, 2, 12, 12), datetime(2025, 2, 12, 12, 0, 4)
    )
    report_df = get_query_registry()["time_range"](
        spark, dated_dir, single_day_criteria
    )
    assert report_df.columns == list(OBSERVATIONS) and collect_sorted(
        report_df, "id"
    ) == [20, 21, 22, 23, 24]
    assert count_scanned_rows(report_df) == 10


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("rainy", ["StringContains(description,rain)", "TakeOrderedAndProject"]),
        ("extreme", ["Or(GreaterThan(wind_speed,10.0),LessThan(visibility,2000))"]),
        (
            "hottest",
            [
                "ReadSchema: struct<city:string,country:string,temperature:double>",
                "partial_max",
            ],
        ),
        ("latest_per_city", ["partial_max_by"]),
        ("raw_row_count", ["ReadSchema: struct<>"]),
        (
            "raw_rainy",
            [
                "StringContains(payload,rain)",
                "ReadSchema: struct<raw_id:bigint,payload:string>",
            ],
        ),
        ("daily_hottest_places", ["WindowGroupLimit", "Partial"]),
    ],
)
def test_plans_use_predicate_pushdown_column_pruning_and_partial_aggregation(
    spark, sample_dir, name, expected
):
    plan = get_query_plan(get_query_registry()[name](spark, sample_dir))
    assert [fragment for fragment in expected if fragment not in plan] == []


@pytest.mark.parametrize(
    "name", [*list(raw.REPORT_QUERIES)[1:], "reconcile_replica", "raw_schema_drift"]
)
def test_payload_fields_are_parsed_once(spark, sample_dir, name):
    plan = get_query_plan(get_query_registry()[name](spark, sample_dir))
    assert len(re.findall(r"from_json\(ArrayType\((StructType|MapType)", plan)) == 1


def test_end_to_end_pipeline_can_restart_after_any_stage(spark, tmp_path):
    landing_df = make_df(
        spark,
        "responses",
        [response(1), response(2, body=reply(main={"temp": 30})), response(3, body="")],
    )
    for stage in ("quarantine", "observations", "replica"):
        with pytest.raises((SimulatedCrash, SyncError)), stopping_at_commit(
            tmp_path / stage, after=True
        ):
            run_end_to_end(landing_df, tmp_path)
    assert collect_sorted(
        run_end_to_end(landing_df, tmp_path), "city", "temperature"
    ) == [("Velmorra", 30.0)]
    row_counts = [
        read_table(spark, tmp_path / name).count()
        for name in ("quarantine", "observations", "replica")
    ]
    assert row_counts == [1, 2, 2]


def test_warehouse_is_built_only_after_successful_load(spark, tmp_path):
    rows = [
        make_replica_record(1, 1),
        make_replica_record(2, 1, "{cut"),
        make_replica_record(3, 2),
        make_replica_record(4, 2, humidity=256),
    ]
    records_df = make_df(spark, "raw_records", rows)
    with pytest.raises(SyncError), stopping_at_commit(tmp_path / "raw"):
        load_then_transform(records_df, tmp_path, NOW)
    assert Table(spark, tmp_path / "warehouse").version == 0
    for _ in range(2):
        assert (
            read_warehouse(
                spark, load_then_transform(records_df, tmp_path, NOW)
            ).count()
            == 1
        )
    assert collect_sorted(
        read_table(spark, tmp_path / "malformed"), "raw_id", "reason"
    ) == [(2, "no_object")]
    assert collect_sorted(
        read_table(spark, tmp_path / "out_of_range"), "raw_id", "reason"
    ) == [(4, "out_of_range:humidity")]
