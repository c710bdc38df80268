"""Subcommands for running queries and publishing reports."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from skytally.analysis.summaries import publish_daily_summary
from skytally.catalog import get_query_registry
from skytally.cli import arguments
from skytally.cli.arguments import (
    OUTPUT,
    SOURCE,
    TARGET,
    THRESHOLDS,
    Commands,
    option,
    required_option,
    time_option,
)
from skytally.plans.chains import run_end_to_end
from skytally.plans.publish import publish_raw, publish_typed
from skytally.replication import bare_replica
from skytally.reports import views
from skytally.reports.questions import ReportCriteria
from skytally.schemas import OBSERVATIONS
from skytally.sources.datasets import read_for_parsing
from skytally.sources.table import filter_day_range, read_dated, read_table
from skytally.warehouse.layout import read_warehouse

commands = Commands()

_DATA_DIR = required_option(
    "--data-dir", "the folder that holds each table as <name> or <name>.parquet"
)


@commands(
    option(
        "name",
        "one of %(choices)s",
        choices=sorted(get_query_registry()),
        metavar="NAME",
    ),
    _DATA_DIR,
    OUTPUT,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory without modifying it."""
    arguments.write_or_show(get_query_registry()[args.name](spark, args.data_dir), args)


@commands(
    option(
        "statement", "Spark SQL over the tables, raw_readings and the json_* functions"
    ),
    _DATA_DIR,
    OUTPUT,
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run an ad hoc SQL statement against a data directory."""
    views.register_views(spark, args.data_dir)
    views.register_json_functions(spark)
    arguments.write_or_show(spark.sql(args.statement), args)


@commands(
    SOURCE,
    option("--where", "a SQL condition for the rows to keep", default="true"),
    OUTPUT,
)
def show(spark: SparkSession, args: Namespace) -> None:
    """Show any table written by a job, or export it as plain Parquet."""
    arguments.write_or_show(read_table(spark, args.source).filter(args.where), args)


_REPORTS = (
    required_option("--target", "the folder under which each report gets a table"),
    required_option("--city", "the city of the single-city report"),
    time_option("--start", "the first moment of the time frame", default=datetime.min),
    time_option(
        "--end",
        "the last moment of the time frame; a bare date means its midnight",
        default=datetime.max,
    ),
    option(
        "--limit",
        "the rows of a ranking (default %(default)s)",
        type=int,
        default=ReportCriteria.limit,
    ),
    *THRESHOLDS,
)


def _build_criteria(args: Namespace) -> ReportCriteria:
    return ReportCriteria(
        args.city, args.start, args.end, arguments.thresholds(args), args.limit
    )


@commands(
    SOURCE,
    required_option(
        "--replica",
        "a table of one JSON column; use `adopt` to start it from another tool's files",
    ),
    required_option("--json-column", "the name of that column"),
    *_REPORTS,
)
def take_over_replica(spark: SparkSession, args: Namespace) -> None:
    """Append new operational rows to a replica that has no replication metadata, and publish its reports."""
    bare_replica.append_new_rows(
        read_table(spark, args.source, OBSERVATIONS), args.replica, args.json_column
    )
    records = bare_replica.to_raw_records(
        read_table(spark, args.replica), args.json_column
    )
    publish_raw(records, _build_criteria(args), args.target).show()


@commands(
    option("layer", "what --source is", choices=("operational", "raw", "warehouse")),
    SOURCE,
    option("--json-column", "of a raw source, read this column alone"),
    *_REPORTS,
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish all eleven standard reports, overwriting the previous versions."""
    criteria = _build_criteria(args)
    if args.layer == "raw" and args.json_column:
        records = bare_replica.to_raw_records(
            read_table(spark, args.source), args.json_column
        )
        report_sizes = publish_raw(records, criteria, args.target)
    elif args.layer == "raw":
        report_sizes = publish_raw(
            read_for_parsing(spark, args.source, "raw_records"), criteria, args.target
        )
    elif args.layer == "warehouse":
        report_sizes = publish_typed(
            read_warehouse(spark, args.source), criteria, args.target
        )
    else:
        report_sizes = publish_typed(
            read_dated(spark, args.source, OBSERVATIONS), criteria, args.target
        )
    report_sizes.show()


@commands(
    SOURCE,
    TARGET,
    time_option("--since", "summarise only this day and later ones"),
    *THRESHOLDS,
)
def daily_summary(spark: SparkSession, args: Namespace) -> None:
    """Write the daily weather summary per place, overwriting the dates it covers."""
    start_date = (args.since or datetime.min).date()
    recent_df = filter_day_range(
        read_dated(spark, args.source, OBSERVATIONS), start_date
    ).filter(f"date(created_at) >= '{start_date}'")
    publish_daily_summary(recent_df, args.target, arguments.thresholds(args))


@commands(
    SOURCE,
    required_option(
        "--target", "the folder for the operational table, quarantine, replica and log"
    ),
    OUTPUT,
)
def end_to_end(spark: SparkSession, args: Namespace) -> None:
    """Ingest landed responses, replicate them, and report the latest weather per city."""
    arguments.write_or_show(
        run_end_to_end(read_for_parsing(spark, args.source, "responses"), args.target),
        args,
    )
