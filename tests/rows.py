"""Helpers for building small test tables. All names, IDs and measurements are synthetic."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
from pyarrow import parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from skytally.schemas import TABLES, to_ddl
from skytally.sources.table import Table

START_TIME = datetime(2025, 2, 10, 12)

ABSENT = object()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    TABLES["spans"]["span_attributes"]: pa.list_(
        pa.struct({"attr_key": pa.string(), "attr_value": pa.string()})
    ),
    TABLES["spans"]["span_events"]: pa.list_(
        pa.struct({"event_name": pa.string(), "event_at": pa.timestamp("us")})
    ),
}


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START_TIME`."""
    return START_TIME + timedelta(seconds=seconds)


def trace(number: int) -> str:
    """Return a 32-character hex trace ID derived from `number`."""
    return f"{abs(number):032x}"


def to_json(values: dict) -> str:
    """Serialize `values` to compact JSON, omitting keys whose value is `ABSENT`."""
    fields = {key: value for key, value in values.items() if value is not ABSENT}
    return json.dumps(
        fields,
        separators=(",", ":"),
        default=lambda ts: ts.isoformat(timespec="microseconds"),
    )


def make_observation(number: int, **changes: object) -> dict:
    """Build a valid observation with ID `number`, overriding the defaults with `changes`."""
    return {
        "id": number,
        "city": "Velmorra",
        "country": "XA",
        "latitude": 4.15,
        "longitude": 9.24,
        "temperature": 21.5,
        "feels_like": 22.25,
        "humidity": 60,
        "pressure": 1012,
        "wind_speed": 3.5,
        "wind_direction": 180,
        "description": "few clouds",
        "visibility": 10000,
        "is_daytime": True,
        "created_at": START_TIME,
        "trace_id": trace(number),
    } | changes


def make_staged_row(line_id: int, number: int | None, **changes: object) -> dict:
    """Build a staged observation row with ID `number`."""
    return {
        "line_id": line_id,
        **make_observation(number or 0, **changes),
        "id": number,
    }


def reply(name: object = "Velmorra", **changes: object) -> str:
    """Build a complete JSON response body, overriding top-level keys with `changes`."""
    defaults = {
        "coord": {"lon": 9.24, "lat": 4.15},
        "weather": [{"description": "few clouds"}],
        "main": {"temp": 21.5, "feels_like": 22.25, "pressure": 1012, "humidity": 60},
        "visibility": 10000,
        "wind": {"speed": 3.5, "deg": 180},
        "sys": {"country": "XA", "sunrise": 1739166000},
        "name": name,
    }
    return to_json(defaults | changes)


def response(number: int, **changes: object) -> dict:
    """Build a successful response row for request ID `number`, fetched that many seconds after `START_TIME`."""
    return {
        "request_id": number,
        "city": "Velmorra",
        "trace_id": trace(number),
        "fetched_at": at(number),
        "status_code": 200,
        "elapsed_s": 0.25,
        "error": None,
        "body": reply(),
    } | changes


def make_replica_record(
    raw_id: int, source_id: int, payload: object = ABSENT, **changes: object
) -> dict:
    """Build a replica record whose `payload` defaults to `make_observation(source_id, **changes)` as JSON."""
    return {
        "raw_id": raw_id,
        "sync_id": 1,
        "stream_namespace": "public",
        "stream_name": "readings",
        "source_id": source_id,
        "extracted_at": at(600 + raw_id),
        "payload": (
            to_json(make_observation(source_id, **changes))
            if payload is ABSENT
            else payload
        ),
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table from `rows` using the schema of `table_name`."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: _ARROW_TYPES[sql_type]
                for column, sql_type in TABLES[table_name].items()
            }
        ),
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of `table_name`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(TABLES[table_name])
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table to a Parquet file in `folder` and return the directory path."""
    folder.mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        parquet.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect `columns` into a sorted list: scalars for one column, tuples for several."""
    return sorted(
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    )


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, forcing a retry by failing each task's first attempt after it emits all its batches."""

    def yield_then_fail_once(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise MemoryError

    return df.coalesce(2).mapInArrow(yield_then_fail_once, df.schema)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping_at_commit(path: Path, after: bool = False) -> Iterator[None]:
    """Raise `SimulatedCrash` just before a commit to the table at `path`, or just after it if `after` is set."""
    original_commit = Table.commit

    def crashing_commit(table: Table, *args: object, **kwargs: object) -> list[str]:
        if not table.path.endswith(str(path)):
            return original_commit(table, *args, **kwargs)
        if after:
            original_commit(table, *args, **kwargs)
        raise SimulatedCrash

    with patch.object(Table, "commit", crashing_commit):
        yield
