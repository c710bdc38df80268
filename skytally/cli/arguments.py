"""Subcommand registration and shared command-line options."""

import os
from argparse import Namespace
from collections.abc import Callable
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.conditions import Thresholds
from skytally.ingest.poller import SWEEP_SECONDS
from skytally.sources.jdbc import Database
from skytally.streaming.runner import StreamOptions

# Secrets come from the environment, since arguments show up in process lists and logs.
DATABASE_PASSWORD_ENV_VAR = "SKYTALLY_DATABASE_PASSWORD"

Option = tuple[str, dict]
Job = Callable[[SparkSession, Namespace], None]


def option(name: str, help_text: str, **kwargs: object) -> Option:
    """Define a command-line argument. `kwargs` are passed to `ArgumentParser.add_argument`."""
    return name, {"help": help_text, **kwargs}


def required_option(name: str, help_text: str, **kwargs: object) -> Option:
    """Define a required option."""
    return option(name, help_text, required=True, **kwargs)


def time_option(name: str, help_text: str, **kwargs: object) -> Option:
    """Define an option that takes an ISO date or timestamp, in UTC unless it includes an offset."""
    return option(
        name, help_text, type=datetime.fromisoformat, metavar="TIME", **kwargs
    )


class Commands:
    """Decorator that registers a function as a subcommand of the same name, using its docstring as help text."""

    def __init__(self) -> None:
        self._jobs: list[tuple[Job, tuple[Option, ...]]] = []

    def __call__(self, *options: Option) -> Callable[[Job], Job]:
        def register(job: Job) -> Job:
            self._jobs.append((job, options))
            return job

        return register

    def add_to(self, subparsers) -> None:
        """Add the registered jobs to the subparsers of an `argparse` parser."""
        for job, options in self._jobs:
            parser = subparsers.add_parser(
                job.__name__.replace("_", "-"),
                help=job.__doc__,
                description=job.__doc__,
            )
            parser.set_defaults(run=job)
            for name, kwargs in options:
                parser.add_argument(name, **kwargs)


SOURCE = required_option("--source", "the table or Parquet files to read")
TARGET = required_option("--target", "the table to write; created if absent")
QUARANTINE = required_option(
    "--quarantine", "the table for rejected rows and their reasons"
)
LOG = required_option("--log", "the folder of replication summaries and failures")
DOUBLE_WRITE = option(
    "--double-write", "follow each reading with an untraced copy", action="store_true"
)
LOAD_TIME = time_option(
    "--load-time", "the time for rows that have none; now by default"
)
OUTPUT = option(
    "--output",
    "a new folder for the whole result as Parquet; without it the first rows are shown",
)

THRESHOLDS = tuple(
    option(
        f"--{field.name.replace('_', '-')}",
        "threshold (default %(default)s)",
        type=field.type,
        default=field.default,
    )
    for field in fields(Thresholds)
)

DATABASE = (
    option(
        "--jdbc-user",
        f"the database user, whose password is read from ${DATABASE_PASSWORD_ENV_VAR}",
    ),
    option("--connections", "how many tasks may use the database at once", type=int),
)

STREAM = (
    required_option(
        "--checkpoint",
        "the stream's own folder; start with the same one to go on after a stop",
    ),
    option(
        "--every",
        f"seconds between batches; {SWEEP_SECONDS} unless the job says otherwise",
        type=int,
    ),
    option("--once", "work off what has arrived, then stop", action="store_true"),
    option(
        "--batches-per-merge",
        "look after the stream's tables this often (default %(default)s)",
        type=int,
        default=StreamOptions.batches_per_merge,
    ),
)


def thresholds(args: Namespace) -> Thresholds:
    """Build `Thresholds` from the parsed `THRESHOLDS` options."""
    return Thresholds(
        **{field.name: getattr(args, field.name) for field in fields(Thresholds)}
    )


def database_from_args(args: Namespace) -> Database:
    """Build a `Database` from `--jdbc-url` and the parsed `DATABASE` options."""
    credentials = {
        "user": args.jdbc_user,
        "password": os.environ.get(DATABASE_PASSWORD_ENV_VAR),
    }
    return Database(
        args.jdbc_url,
        {name: value for name, value in credentials.items() if value},
        args.connections,
    )


def stream_options_from_args(
    args: Namespace, interval_s: int = SWEEP_SECONDS
) -> StreamOptions:
    """Build `StreamOptions` from the parsed `STREAM` options, with `interval_s` as the default trigger interval."""
    interval_s = interval_s if args.every is None else args.every
    return StreamOptions(
        args.checkpoint, None if args.once else interval_s, args.batches_per_merge
    )


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write the DataFrame as Parquet if `--output` is set; otherwise show its first rows."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)
