"""Types and helpers shared by the typed and raw reports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.conditions import DEFAULT_THRESHOLDS, Thresholds
from skytally.operators.latest import latest_by
from skytally.schemas import PLACE_KEYS


@dataclass(frozen=True)
class ReportCriteria:
    """Report parameters. `start` and `end` are both inclusive, with microsecond precision."""

    city: str
    start: datetime = datetime.min
    end: datetime = datetime.max
    thresholds: Thresholds = DEFAULT_THRESHOLDS
    limit: int = 10


@dataclass(frozen=True)
class ReportResult:
    """All rows that match a query, and the subset shown in the report.

    When the matches are a plain filter on `condition`, several queries can count their matches in a single pass.
    """

    matches: DataFrame
    report: DataFrame
    condition: Column | None = None


ReportQuery = Callable[[DataFrame, ReportCriteria], ReportResult]


def unlimited_result(matches_df: DataFrame) -> ReportResult:
    """Return a result whose report includes every matching row."""
    return ReportResult(matches_df, matches_df)


def first(
    matches_df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    columns: Sequence[str] = ("*",),
) -> ReportResult:
    """Return the top `limit` rows by `order_by`, a total ordering. A per-partition top-N avoids a global sort."""
    return ReportResult(
        matches_df, matches_df.orderBy(*order_by).limit(limit).selectExpr(*columns)
    )


def count_rows(df: DataFrame) -> ReportResult:
    """Return the row count as a single-row report."""
    return unlimited_result(df.agg(F.count("*").alias("n_rows")))


def get_top_places(df: DataFrame, measurement: str, limit: int) -> ReportResult:
    """Return the top places by maximum `measurement`, breaking ties by city, then country, ascending."""
    max_by_place_df = df.groupBy(*PLACE_KEYS).agg(
        F.max(measurement).alias(f"max_{measurement}")
    )
    return first(max_by_place_df, [F.desc(f"max_{measurement}"), *PLACE_KEYS], limit)


def get_latest_per_city(
    df: DataFrame, order_by: Sequence[Column | str], columns: Sequence[str]
) -> ReportResult:
    """Return `columns` from each city's latest row according to `order_by`, plus a `row_num` that is always 1."""
    candidates_df = df.select(
        "city", *map(F.expr, columns), F.struct(*order_by).alias("_recency")
    )
    return unlimited_result(
        latest_by(candidates_df, ["city"], ["_recency"]).selectExpr(
            "* EXCEPT (_recency)", "1L AS row_num"
        )
    )
