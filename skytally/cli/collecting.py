"""Subcommands that ingest data into the operational table."""

import os
from argparse import ArgumentTypeError, Namespace

from pyspark.sql import DataFrame, SparkSession

from skytally.cli import arguments
from skytally.cli.arguments import (
    DOUBLE_WRITE,
    QUARANTINE,
    SOURCE,
    STREAM,
    TARGET,
    Commands,
    option,
    required_option,
)
from skytally.ingest import loading, poller, staged
from skytally.schemas import LOCATIONS, STAGED_OBSERVATIONS
from skytally.sources.datasets import read_for_parsing
from skytally.sources.table import read_table
from skytally.sources.weather_service import WeatherService
from skytally.streaming.ingestion import start_polling

SERVICE_KEY_VARIABLE = "SKYTALLY_SERVICE_KEY"

commands = Commands()


def _read_key_from_env(variable: str) -> str:
    if not os.environ.get(variable):
        raise ArgumentTypeError(f"the weather service needs a key; set ${variable}")
    return os.environ[variable]


_POLLING = (
    option("--locations", "the table of cities to ask for"),
    option(
        "--city",
        "a city to ask for, in place of --locations; may be repeated",
        action="append",
    ),
    required_option("--url", "the address of the weather service"),
    option(
        "--key-variable",
        "the environment variable that holds the service key (default %(default)s)",
        dest="key",
        metavar="NAME",
        type=_read_key_from_env,
        default=SERVICE_KEY_VARIABLE,
    ),
    option(
        "--connections",
        "how many requests may be in flight; one per core by default",
        type=int,
    ),
    required_option("--landing", "the table in which every attempt lands"),
)


def _build_service(args: Namespace) -> WeatherService:
    return WeatherService(args.url, args.key, connections=args.connections)


def _build_locations_df(spark: SparkSession, args: Namespace) -> DataFrame:
    if bool(args.locations) == bool(args.city):
        raise SystemExit("give either --locations or --city")
    if args.locations:
        return read_table(spark, args.locations, LOCATIONS)
    return spark.createDataFrame(
        list(enumerate(args.city, start=1)), "location_id bigint, city string"
    )


@commands(*_POLLING)
def fetch(spark: SparkSession, args: Namespace) -> None:
    """Poll each listed city once and write all responses, including failures, to the landing table."""
    poller.poll_to_landing(
        _build_locations_df(spark, args), _build_service(args), args.landing
    )


@commands(*_POLLING, TARGET, QUARANTINE, DOUBLE_WRITE)
def poll(spark: SparkSession, args: Namespace) -> None:
    """Poll each listed city once and ingest the valid responses."""
    tables = (args.landing, args.target, args.quarantine)
    poller.run_sweep(
        _build_locations_df(spark, args),
        _build_service(args),
        *tables,
        double_write=args.double_write,
    )


@commands(*_POLLING, TARGET, QUARANTINE, DOUBLE_WRITE, *STREAM)
def stream_poll(spark: SparkSession, args: Namespace) -> None:
    """Poll each listed city continuously and ingest the valid responses."""
    tables = (args.landing, args.target, args.quarantine)
    options = arguments.stream_options_from_args(args)
    query = start_polling(
        spark,
        lambda: _build_locations_df(spark, args),
        _build_service(args),
        *tables,
        options,
        double_write=args.double_write,
    )
    query.awaitTermination()


@commands(SOURCE, TARGET, QUARANTINE, DOUBLE_WRITE)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Append landed responses that are not yet in the operational table."""
    responses = read_for_parsing(spark, args.source, "responses")
    loading.ingest(
        responses, args.target, args.quarantine, double_write=args.double_write
    )


@commands(SOURCE, TARGET, QUARANTINE)
def upsert_staged(spark: SparkSession, args: Namespace) -> None:
    """Validate staged corrections and late-arriving readings, and upsert them into the operational table."""
    changes = staged.apply_staged(
        read_table(spark, args.source, STAGED_OBSERVATIONS),
        args.target,
        args.quarantine,
    )
    changes.groupBy("change_kind").count().show()
