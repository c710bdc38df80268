"""Arithmetic on `timestamp_ntz` columns that is independent of the session time zone.

`date_trunc`, `date_format` and `timestampdiff` convert naive timestamps through the session time zone,
which shifts them around daylight saving transitions. These helpers use interval arithmetic instead.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Using 0001-01-01 as the origin keeps period numbers positive, even for timestamps before 1970.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def as_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def timestamp_lit(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{as_utc(value).isoformat(' ')}'")


def seconds(count: float) -> Column:
    """Return an interval literal of `count` seconds."""
    return F.expr(f"INTERVAL '{count:.6f}' SECOND")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return F.call_function(
        "div", _to_column(end) - _to_column(start), seconds(0.000001)
    )


def period_number(timestamp: Column | str, period_seconds: float) -> Column:
    """Return the index of the fixed-length period containing `timestamp`. Periods are aligned to midnight."""
    return F.call_function(
        "div", _to_column(timestamp) - F.expr(_ORIGIN), seconds(period_seconds)
    )


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate `timestamp` to the start of its fixed-length period."""
    return F.expr(_ORIGIN) + seconds(period_seconds) * period_number(
        timestamp, period_seconds
    )


def date_of(timestamp: Column | str) -> Column:
    """Return the calendar date of `timestamp`."""
    return _to_column(timestamp).cast("date")


def year_month(timestamp: Column | str) -> Column:
    """Return the year and month of `timestamp` as a yyyymm integer."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format `timestamp` as yyyy-MM-ddTHH:mm:ss.ffffff. The output is fixed-width, so it sorts chronologically."""
    text = _to_column(timestamp).cast("string")
    whole_seconds = F.overlay(F.substring(text, 1, 19), F.lit("T"), 11)
    return F.concat(whole_seconds, F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse `text` as a timestamp; null unless it is a valid date and a full time separated by 'T' or a space."""
    pattern = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?\z"
    return F.when(
        _to_column(text).rlike(pattern), _to_column(text).try_cast("timestamp_ntz")
    )


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, or null if outside the years 1 to 9999."""
    millis = _to_column(millis)
    return F.when(
        millis.between(*_EPOCH_MILLIS_RANGE),
        timestamp_lit(datetime(1970, 1, 1)) + seconds(0.001) * millis,
    )


def to_zoned_timestamp(timestamp: Column | str) -> Column:
    """Convert a UTC `timestamp_ntz` to a time-zone-aware `timestamp`, the only type that watermarks support."""
    return F.timestamp_micros(
        micros_between(timestamp_lit(datetime(1970, 1, 1)), timestamp)
    )
