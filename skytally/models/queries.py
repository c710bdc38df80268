"""Train and apply models on a data directory. Forecasts are evaluated on held-out rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import timestamp_lit
from skytally.models import anomalies, climate, feels_like, nowcast, rain
from skytally.models.linear import LinearModel
from skytally.schemas import PLACE_KEYS
from skytally.sources.datasets import load
from skytally.sources.scratch import checkpoint, new_scratch_path

TRAINING_END = datetime(2025, 1, 1)


def rain_classifier(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train and save the rain model, then predict the probability of rain for each held-out reading."""
    readings = rain.usable_readings(load(spark, data_dir, "observations"))
    is_holdout = F.col("created_at") >= timestamp_lit(training_end)
    model_path = f"{new_scratch_path(spark, 'rain')}/model.json"
    rain.train(readings.filter(~is_holdout)).save(spark, model_path)
    scored = rain.with_rain_probability(
        readings.filter(is_holdout), LinearModel.load(spark, model_path)
    )
    return scored.select("id", "is_rainy", "rain_probability")


def impute_feels_like(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the feels-like temperature where it is missing, and on all held-out readings for validation."""
    readings = feels_like.filter_valid_readings(load(spark, data_dir, "observations"))
    is_holdout = F.col("created_at") >= timestamp_lit(training_end)
    model = feels_like.train(readings.filter(~is_holdout))
    predictions = feels_like.with_prediction(
        readings.filter(is_holdout | F.col("is_missing")), model
    )
    return predictions.select("id", "is_missing", "feels_like", "predicted_feels_like")


def temperature_nowcast(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Forecast each place's mean temperature for the next hour, alongside the actual value."""
    history = checkpoint(
        nowcast.build_hourly_history(load(spark, data_dir, "observations"))
    )
    holdout_df = history.filter(F.col("hour_start") >= timestamp_lit(training_end))
    forecast = nowcast.with_forecast(holdout_df, nowcast.train(history, training_end))
    return forecast.select(
        *PLACE_KEYS,
        "hour_start",
        "avg_temperature",
        "next_temperature",
        "predicted_next",
    )


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group places with similar weather into six clusters."""
    return climate.cluster_places(load(spark, data_dir, "observations"))


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's anomaly score relative to its place, season and hour."""
    observations = load(spark, data_dir, "observations")
    return anomalies.score_readings(observations, anomalies.fit_normals(observations))
