"""Synthetic edge-case test data covering boundary values and malformed records."""

from datetime import datetime
from itertools import count

from skytally.schemas import NO_TRACE_ID, READING
from tests.rows import (
    ABSENT,
    at,
    make_observation,
    make_replica_record,
    reply,
    response,
    make_staged_row,
    to_json,
    trace,
)

MICROSECOND_S = 0.000001

# 02:30 does not exist in New York on this date because of the daylight saving transition.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 0, 120000)

EDGE_CASE_NAMES = [
    "",
    " Velmorra",
    "velmorra",
    'Old "Quay" \\ north ',
    "Orvène",
    "Orvène",
    "晴れ",
    "～",
    "🌊" * 255,
]

# Deliberately corrupted JSON.
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    "<html>",
    '{"name": "cut',
    '{"name": "A"} tail',
    '{"name": "A"}}',
]


def _build_observations() -> list[dict]:
    cases = [{"city": name, "temperature": 45.0} for name in EDGE_CASE_NAMES]
    cases += [
        {"country": country, "temperature": 45.0, "description": "light rain"}
        for country in ("", "XB", "XC")
    ]
    cases += [
        {"description": text}
        for text in ("Rain", "snow grains", "clear sky", "clear  sky", "", "x" * 40_000)
    ]
    cases += [
        {"wind_speed": wind_speed, "visibility": visibility}
        for wind_speed, visibility in ((10, 2000), (10.01, 2000), (10, 1999), (0, -1))
    ]
    cases += [
        {"temperature": temperature, "humidity": humidity}
        for temperature, humidity in ((35, 71), (35.000001, 70), (35.000001, 71))
    ]
    cases += [
        {"humidity": 255},
        {"humidity": 256},
        {"pressure": 65535},
        {"pressure": 65536, "wind_direction": -1},
    ]
    cases += [
        {"created_at": None, "description": "rain", "trace_id": trace_id}
        for trace_id in (None, NO_TRACE_ID)
    ]
    timestamps = [
        DST_GAP_TIME,
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        datetime(2024, 2, 28, 12),
        datetime(2024, 2, 28, 12, 0, 1),
        datetime(2024, 2, 29, 11),
        datetime(2024, 2, 29, 13),
        datetime(2024, 3, 15, 0, 0, 0, 999999),
        datetime(2024, 3, 15, 0, 0, 1),
        datetime(2025, 2, 1),
        datetime(2025, 2, 28),
        datetime(2025, 2, 28, 0, 0, 0, 1),
    ]
    cases += [{"created_at": timestamp} for timestamp in timestamps]
    cases += [{"city": "Twice", "created_at": at(30), "trace_id": None}]
    cases += [
        {"city": "Twice", "created_at": at(30 + delay), "trace_id": NO_TRACE_ID}
        for delay in (-MICROSECOND_S, 0, 1, 60, 60 + MICROSECOND_S)
    ]
    offsets = [
        0,
        240,
        480 + MICROSECOND_S,
        1080 + MICROSECOND_S,
        1680 + 2 * MICROSECOND_S,
        3480 + 2 * MICROSECOND_S,
        5280 + 3 * MICROSECOND_S,
    ]
    cases += [
        {"city": "Gusty", "created_at": at(offset), "wind_speed": 11.0}
        for offset in reversed(offsets)
    ]
    series = [
        (0, 20),
        (0, 21),
        (1800, 26),
        (3600 + MICROSECOND_S, 0),
        (3601, 4.996),
        (3602, 9.99),
        (3603, -5),
        (7200, 273),
    ]
    cases += [
        {"city": "Spiky", "created_at": at(offset), "temperature": temperature}
        for offset, temperature in series
    ]
    coordinates = [(0, 0), (91, 0), (0, 179.95), (0, -179.95), (0, 180), (0, -180)]
    coordinates += [(90, 0), (90, 77), (89.9, 10), (89.9, -170)]
    coordinates += [(10 + step / 4, 20) for step in range(12)]
    cases += [
        {
            "city": "Sited",
            "latitude": lat,
            "longitude": lon,
            "visibility": 0,
            "temperature": n % 4,
        }
        for n, (lat, lon) in enumerate(coordinates)
    ]
    cases += [
        {"trace_id": trace(900), "created_at": at(900 + delay)}
        for delay in (-1 - MICROSECOND_S, -1, 120, 120 + MICROSECOND_S)
    ]
    return [
        make_observation(row_id, **overrides)
        for row_id, overrides in enumerate(cases, start=-3)
    ]


def _build_responses() -> list[dict]:
    bodies = INVALID_JSON_OBJECTS + [
        '{"name": "Bare"}',
        '{"Name": "A"}',
        '{"sys": {"name": "A"}}',
    ]
    bodies += [reply(name) for name in (*EDGE_CASE_NAMES, None, 7, "x" * 256)]
    bodies += [
        reply(main=main)
        for main in (None, [], {}, {"temp": None}, {"temp": "20"}, {"temp": 20}, ABSENT)
    ]
    bodies += [reply(visibility=value) for value in (1.0, 2**31, 2**31 - 1, True)]
    weather_values = (
        [],
        [None],
        [{}],
        [7, {}],
        {"description": "rain"},
        [{"description": 7}],
        [{"description": "mist"}, 7],
    )
    bodies += [reply(weather=weather) for weather in weather_values]
    bodies += [
        reply(sys={"sunrise": 0}),
        reply(sys={"country": "x" * 256}),
        reply(notice="🌊" * 600, gust=None),
    ]
    cases = [{"body": body} for body in bodies]
    cases += [
        {"status_code": 201},
        {"elapsed_s": None},
        {"elapsed_s": 0.005},
        {"elapsed_s": 10.5},
    ]
    cases += [
        {"fetched_at": DST_GAP_TIME},
        {"fetched_at": at(15)},
        {"trace_id": NO_TRACE_ID, "fetched_at": at(30)},
    ]
    status_codes = [500, None, 404, 200, 500, 500, 200, None, None, 429, 500]
    cases += [
        {"city": "Gusty", "status_code": code, "fetched_at": at(240 * (n // 2))}
        for n, code in enumerate(status_codes)
    ]
    # The API key in this error message is fake.
    cases += [
        {
            "city": "Nowhere",
            "status_code": None,
            "error": "refused ?appid=made-up&q=a appid= appid=end",
        }
    ]
    cases += [
        {"city": f"Alias {n}", "body": reply(f"Alias {n + 1}")} for n in range(12)
    ]
    cases += [{"trace_id": trace(777)}] * 2
    rows = [
        response(row_id, **overrides)
        for row_id, overrides in zip(count(1, 3), cases, strict=False)
    ] + [response(900)]
    return rows + rows[::5]


def _build_staged_rows() -> list[dict]:
    cases = [(20 + n, {column: None}) for n, column in enumerate(READING)]
    cases += [
        (500 + n, {column: None})
        for n, column in enumerate([*READING, "created_at", "trace_id"])
    ]
    cases += [
        (None, {}),
        (None, {"city": None}),
        (10, {"description": "snow grains"}),
        (11, {"trace_id": None}),
    ]
    cases += [
        (600, {}),
        (600, {"humidity": 61}),
        (600, {"humidity": 300}),
        (601, {}),
        (601, {"country": None}),
    ]
    cases += [
        (602, {"city": "🌊" * 255}),
        (603, {"city": "x" * 256, "trace_id": " " * 256, "pressure": None}),
    ]
    cases += [(604, {"country": "x" * 256, "created_at": DST_GAP_TIME})] + [
        (605, {})
    ] * 12
    return [
        make_staged_row(line_id, row_id, **overrides)
        for line_id, (row_id, overrides) in enumerate(cases)
    ]


def _build_replica_records() -> list[dict]:
    replicated = [
        (row["id"], to_json(row))
        for row in _build_observations()[:-6]
        if row["id"] != 8
    ]
    corruptions = [
        {"humidity": "60", "city": 7},
        {"humidity": 60.0, "temperature": 36},
        {"id": 2**63, "description": {"text": "rain"}},
        {"visibility": ABSENT, "is_daytime": 1},
        {"city": None, "trace_id": ABSENT},
        {"trace_id": 7, "created_at": ABSENT},
        {"temperature": 22.0},
        {"units": "metric", "origin": {"city": "Relay"}, "gust": None},
        {"visibility": 2**32},
        {"visibility": 2**32 - 1, "origin": {"city": "Relay"}, "remarks": [1], "ID": 1},
    ]
    timestamps = ["2025-02-10 12:00:00", "2025-02-30T00:00:00", "2025-02-10T24:00:00"]
    timestamps += ["2025-02-10", "2025-02-10T12:00:00Z", "soon"]
    corruptions += [{"created_at": timestamp} for timestamp in timestamps]
    corrupted = [
        (row_id, to_json(make_observation(row_id) | overrides))
        for row_id, overrides in enumerate(corruptions, start=9)
    ]
    escaped_payload = (
        to_json(make_observation(-50, description="rain"))
        .replace("rain", "r\\u0061in")
        .replace("Vel", "\\u0056el")
    )
    records = (
        replicated
        + replicated[:2]
        + corrupted
        + list(enumerate(INVALID_JSON_OBJECTS, start=30))
        + [(-50, escaped_payload)]
    )
    rows = [
        make_replica_record(raw_id, source_id, payload)
        for raw_id, (source_id, payload) in enumerate(records)
    ]
    return [
        (
            row | {"stream_namespace": None, "sync_id": 2}
            if row["raw_id"] % 7 == 0
            else row
        )
        for row in rows
    ]


def _build_logs() -> list[dict]:
    def make_summary(**overrides: object) -> str:
        return "sync summary: " + to_json(
            {"status": "completed", "startTime": 1710037800000} | overrides
        )

    stream_stats = {
        "streamName": "readings",
        "stats": {"recordsCommitted": 3, "bytesCommitted": 1.5},
    }
    stage_metrics = {
        "a.b c": {"elapsedTimeInNanos": 7, "executionCount": 2},
        "idle": {"executionCount": 0},
        "odd": None,
    }
    messages = [
        (1, make_summary(status="failed", streamStats=[stream_stats])),
        (
            1,
            make_summary(
                endTime=1710037803000, recordsSynced=7, performanceMetrics=stage_metrics
            ).replace(",", ",\n  "),
        ),
        (
            2,
            make_summary(
                endTime=1710037800000,
                recordsSynced="7",
                streamStats=[stream_stats, stream_stats, {}],
            ),
        ),
        (
            3,
            make_summary(
                status=7, totalStats={"sourceReadStartTime": 5, "sourceReadEndTime": 9}
            ),
        ),
        (4, make_summary()[:-1]),
        (4, "gave up waiting for the " + make_summary()),
        (
            None,
            make_summary(
                performanceMetrics={
                    "read": {"elapsedTimeInNanos": "7", "executionCount": 1.0}
                }
            ),
        ),
        *((sync_id, 'sync failure: {"kind": "write"}') for sync_id in (1, 1, 4, None)),
        *(
            (3, f"sync failure: {text}")
            for text in ('{"kind": 7}', '{"kind": "cut', "")
        ),
    ]
    rows = [
        {
            "log_id": log_id,
            "sync_id": sync_id,
            "entry": f"2025-02-10 12:00:00 replicator INFO {message}",
        }
        for log_id, (sync_id, message) in enumerate(messages)
    ]
    rows += [
        {
            "log_id": 90,
            "sync_id": 5,
            "entry": "2025-02-30 12:00:00 replicator ERROR sync failure: {}",
        }
    ]
    rows += [{"log_id": 91, "sync_id": 6, "entry": ""}]
    return rows + rows[::2]


def _spans() -> list[dict]:
    parents = {
        "root": None,
        "orphan": "lost",
        "under orphan": "orphan",
        "own parent": "own parent",
    }
    parents |= {
        "ring 0": "ring 2",
        "ring 1": "ring 0",
        "ring 2": "ring 1",
        "under ring": "ring 1",
    }
    parents |= {f"deep {n}": f"deep {n - 1}" if n else "root" for n in range(20)}
    parents |= {f"wide {n}": "root" for n in range(10)}
    attributes = [
        None,
        [],
        [{"attr_key": "error", "attr_value": "true"}],
        [{"attr_key": "error", "attr_value": None}],
    ]
    start_event = {"event_name": "request begun", "event_at": at(1)}
    events = [
        None,
        [],
        [start_event, start_event],
        [start_event | {"event_at": None}, start_event | {"event_name": None}],
        [None, start_event],
    ]
    rows = [
        {
            "span_id": span_id,
            "trace_id": trace(1),
            "parent_span_id": parent,
            "span_name": ("weather_request", "db_connection")[n % 2],
            "started_at": at(3600 * n),
            "ended_at": at(3600 * n + (n + 4) % 5 - 1),
            "span_attributes": attributes[n % 4],
            "span_events": events[n % 5],
        }
        for n, (span_id, parent) in enumerate(parents.items())
    ]
    return rows + rows[:3] + [rows[-1] | {"trace_id": trace(2)}]


def tables() -> dict[str, list[dict]]:
    """Return the edge-case rows, keyed by table name."""
    cities = ["Velmorra", "Velmorra", "Gusty", "Nowhere", "Alias 3", *EDGE_CASE_NAMES]
    return {
        "locations": [
            {"location_id": n, "poller_id": 1, "city": city}
            for n, city in enumerate(cities)
        ],
        "responses": _build_responses(),
        "observations": _build_observations(),
        "staged_observations": _build_staged_rows(),
        "raw_records": _build_replica_records(),
        "sync_logs": _build_logs(),
        "spans": _spans(),
    }
