"""Publish all standard reports in one run, each to its own directory."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.reports import raw, typed
from skytally.reports.questions import (
    ReportResult,
    ReportCriteria,
    ReportQuery,
    unlimited_result,
)
from skytally.reports.shortlists import select_candidates
from skytally.session import run_concurrently
from skytally.sources.table import Table


def _publish_reports(
    df: DataFrame,
    queries: Mapping[str, ReportQuery],
    criteria: ReportCriteria,
    target: str,
    candidates: Mapping[str, DataFrame] | None = None,
) -> dict[str, ReportResult]:
    """Overwrite each report's table and return the results, with each report read back from storage.

    A report with an entry in `candidates` is computed from those prefiltered rows instead of all of `df`.
    """
    spark = df.sparkSession

    def publish_report(name: str) -> ReportResult:
        result = queries[name](df, criteria)
        result_to_write = (
            queries[name](candidates[name], criteria)
            if name in (candidates or ())
            else result
        )
        table = Table(spark, f"{target}/{name}")
        written_df = table.read(table.replace(result_to_write.report))
        return (
            unlimited_result(written_df)
            if result.matches is result.report
            else replace(result, report=written_df)
        )

    results = run_concurrently(
        spark, *(partial(publish_report, name) for name in queries)
    )
    return dict(zip(queries, results, strict=True))


def _sizes(source_df: DataFrame, results: Mapping[str, ReportResult]) -> DataFrame:
    """Count the rows matched and written per report. A seed row of zeros keeps empty reports in the output."""
    count_dfs = [
        source_df.sparkSession.range(1).select(
            F.explode(F.lit(list(results))), F.lit(0), F.lit(0)
        )
    ]
    count_exprs = {
        name: F.count_if(result.condition)
        for name, result in results.items()
        if result.condition is not None
    }
    if count_exprs:
        agg_df = source_df.agg(
            F.map_from_arrays(
                F.lit(list(count_exprs)), F.array(*count_exprs.values())
            ).alias("counts")
        )
        count_dfs.append(agg_df.select(F.explode("counts"), F.lit(0)))
    for name, result in results.items():
        if result.matches is result.report:
            count_dfs.append(result.report.selectExpr(f"'{name}'", "1", "1"))
        else:
            count_dfs.append(result.report.selectExpr(f"'{name}'", "0", "1"))
            if name not in count_exprs:
                count_dfs.append(result.matches.selectExpr(f"'{name}'", "1", "0"))
    union_df = reduce(DataFrame.union, count_dfs).toDF("report", "matched", "written")
    return union_df.groupBy("report").agg(
        F.sum("matched").alias("rows_matched"), F.sum("written").alias("rows_written")
    )


def publish_typed(
    observations: DataFrame, criteria: ReportCriteria, target: str
) -> DataFrame:
    """Write the typed reports under `target` and return the matched and written row counts for each.

    Each report runs its own scan with column pruning and predicate pushdown, which is cheaper than a shared copy.
    """
    return _sizes(
        observations, _publish_reports(observations, typed.QUESTIONS, criteria, target)
    )


def publish_raw(records: DataFrame, criteria: ReportCriteria, target: str) -> DataFrame:
    """Write the raw reports under `target` and return the matched and written row counts for each.

    JSON parsing dominates the cost, so it is done once, for the report that extracts every record.
    The other ten reports read that report's files, which store `raw_id` as a hidden tiebreaker column.
    Nine of them share two scans, and the row count reads no columns.
    """
    spark = records.sparkSession
    parsed_df = raw.parsed(records)
    extract_table = Table(spark, f"{target}/{raw.EXTRACT_REPORT}")
    paths = extract_table.commit(
        extract_table.stage(parsed_df, hidden=["raw_id"]), retire=extract_table.paths
    )
    other_queries = {
        name: query
        for name, query in raw.REPORT_QUERIES.items()
        if name != raw.EXTRACT_REPORT
    }
    extracted_df = spark.read.schema(parsed_df.schema).parquet(*paths)
    results = _publish_reports(
        extracted_df,
        other_queries,
        criteria,
        target,
        select_candidates(extracted_df, criteria),
    )
    return _sizes(
        records, results | {raw.EXTRACT_REPORT: unlimited_result(extract_table.read())}
    )
