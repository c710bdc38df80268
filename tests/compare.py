"""Helpers for comparing DataFrames with DuckDB results or expected rows, and for inspecting query plans."""

import re
from collections.abc import Iterable, Sequence
from math import isclose, isnan
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from skytally.session import temporary_settings

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `sql` in DuckDB on the tables in `data_dir` and return the schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        result = connection.sql(sql)
        types = [str(sql_type).lower() for sql_type in result.types]
        columns = [
            (name, _SPARK_TYPE_NAMES.get(dtype, dtype))
            for name, dtype in zip(result.columns, types, strict=True)
        ]
        return columns, result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point error in sums cannot reorder the rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.9e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return isclose(found, expected, rel_tol=1e-11, abs_tol=1e-12) or (
            isnan(found) and isnan(expected)
        )
    return found == expected


def assert_rows_equal(
    found: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    found, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (found, expected)
    )
    for found_row, expected_row in zip(found, expected, strict=False):
        rows_match = len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {found_row}, expected {expected_row} ({len(found)} and {len(expected)} rows)"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_sql(found: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the result of `sql`."""
    columns, rows = run_sql(sql, data_dir)
    assert found.dtypes == columns, f"found {found.dtypes}, expected {columns}"
    assert_rows_equal(found, rows)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of `explain` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def find_unscalable_operators(df: DataFrame) -> list[str]:
    """Return the cross joins, row-at-a-time Python UDFs and single-partition windows in the query plan."""
    operator_pattern = r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Window .*\n.*Sort .*\n.*SinglePartition"
    return re.findall(operator_pattern, get_query_plan(df, "simple"))


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows its Parquet scans read after data skipping."""
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = df.select("*")
        executed_df.collect()
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
