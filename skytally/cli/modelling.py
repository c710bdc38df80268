"""Subcommands for model training and batch inference."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from skytally.cli.arguments import (
    OUTPUT,
    SOURCE,
    Commands,
    write_or_show,
    option,
    required_option,
    time_option,
)
from skytally.functions.times import timestamp_lit, utc_now
from skytally.models import feels_like, nowcast, rain
from skytally.models.linear import LinearModel
from skytally.schemas import OBSERVATIONS
from skytally.sources.table import read_table

commands = Commands()

_KIND = option(
    "kind", "what the model predicts", choices=("rain", "feels-like", "nowcast")
)


@commands(
    _KIND,
    SOURCE,
    required_option("--model", "a new file for the model"),
    time_option(
        "--before", "learn only from readings before this time; now by default"
    ),
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on the operational table and save it."""
    cutoff = args.before or utc_now()
    observations = read_table(spark, args.source, OBSERVATIONS).filter(
        F.col("created_at") < timestamp_lit(cutoff)
    )
    if args.kind == "rain":
        model = rain.train(rain.usable_readings(observations))
    elif args.kind == "feels-like":
        model = feels_like.train(feels_like.filter_valid_readings(observations))
    else:
        model = nowcast.train(nowcast.build_hourly_history(observations), cutoff)
    model.save(spark, args.model)


@commands(
    _KIND,
    SOURCE,
    required_option("--model", "the file that training wrote"),
    time_option("--since", "use only readings from this time on", default=datetime.min),
    OUTPUT,
)
def predict(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model to the operational table."""
    model = LinearModel.load(spark, args.model)
    observations = read_table(spark, args.source, OBSERVATIONS).filter(
        F.col("created_at") >= timestamp_lit(args.since)
    )
    if args.kind == "rain":
        predictions = rain.with_rain_probability(
            rain.usable_readings(observations), model
        )
    elif args.kind == "feels-like":
        predictions = feels_like.with_prediction(
            feels_like.filter_valid_readings(observations), model
        )
    else:
        predictions = nowcast.with_forecast(
            nowcast.build_hourly_history(observations), model
        )
    write_or_show(predictions, args)
