"""Subcommands for monitoring the pollers and auditing the replica."""

from argparse import Namespace

from pyspark.sql import SparkSession

from skytally.cli.arguments import (
    LOG,
    OUTPUT,
    QUARANTINE,
    SOURCE,
    TARGET,
    Commands,
    write_or_show,
    option,
    required_option,
)
from skytally.monitoring import spans
from skytally.monitoring.metrics import render_prometheus_metrics
from skytally.replication import audit, log_reports
from skytally.replication.current import append_valid_records
from skytally.replication.repair import repair
from skytally.replication.run_log import read_log
from skytally.replication.sync import Replication
from skytally.schemas import OBSERVATIONS, RESPONSES
from skytally.sources.datasets import read_for_parsing
from skytally.sources.table import read_table

commands = Commands()

_REPLICA = required_option("--replica", "the raw replica of --source")

_LOG_REPORTS = {
    "runs": log_reports.run_report,
    "stages": log_reports.stage_timings,
    "failures": log_reports.failure_report,
}


@commands(SOURCE, _REPLICA, OUTPUT)
def reconcile(spark: SparkSession, args: Namespace) -> None:
    """List the ids of records that differ between the operational table and its replica."""
    observations = read_table(spark, args.source, OBSERVATIONS)
    write_or_show(
        audit.reconcile(
            observations, read_for_parsing(spark, args.replica, "raw_records")
        ),
        args,
    )


@commands(SOURCE, _REPLICA, LOG)
def repair_replica(spark: SparkSession, args: Namespace) -> None:
    """Resend rows that are missing, corrupt or stale in the replica."""
    repair(
        read_table(spark, args.source, OBSERVATIONS),
        Replication(args.replica, args.log),
    )


@commands(SOURCE, TARGET, QUARANTINE)
def screen_replica(spark: SparkSession, args: Namespace) -> None:
    """Quarantine malformed replica records and append the valid ones to the target unchanged."""
    append_valid_records(
        read_for_parsing(spark, args.source, "raw_records"),
        args.target,
        args.quarantine,
    )


@commands(option("report", "what to list", choices=tuple(_LOG_REPORTS)), LOG, OUTPUT)
def sync_report(spark: SparkSession, args: Namespace) -> None:
    """Report on the replication runs in a log directory."""
    write_or_show(_LOG_REPORTS[args.report](read_log(spark, args.log)), args)


@commands(SOURCE)
def metrics(spark: SparkSession, args: Namespace) -> None:
    """Print the request counter and response-time histogram of landed responses in Prometheus text format."""
    print(render_prometheus_metrics(read_table(spark, args.source, RESPONSES)), end="")


@commands(SOURCE, required_option("--url", "the address that was polled"), OUTPUT)
def request_spans(spark: SparkSession, args: Namespace) -> None:
    """Build a trace span for each request in the landing table."""
    write_or_show(
        spans.build_request_spans(
            read_for_parsing(spark, args.source, "responses"), args.url
        ),
        args,
    )
