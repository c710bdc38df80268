"""Evaluate the models on held-out data."""

from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyarrow import parquet

from skytally.models import anomalies, queries, sql
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.rows import make_df, make_observation, collect_sorted, write_tables

MEAN_COLUMNS = ["avg_temperature", "avg_humidity", "avg_wind_speed"]

PREDICTION_COLUMNS = {
    queries.rain_classifier: "rain_probability",
    queries.impute_feels_like: "predicted_feels_like",
    queries.temperature_nowcast: "predicted_next",
}


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def relative_mae(actual, predicted, baseline):
    return (predicted - actual).abs().mean() / (baseline - actual).abs().mean()


def test_rain_classifier_meets_auc_threshold(spark, large_dir):
    labeled_pdf = (
        queries.rain_classifier(spark, large_dir)
        .where("is_rainy IS NOT NULL")
        .toPandas()
    )
    n_rainy = labeled_pdf.is_rainy.sum()
    n_dry = (~labeled_pdf.is_rainy).sum()
    rank_sum = labeled_pdf.rain_probability.rank()[labeled_pdf.is_rainy].sum()
    assert (rank_sum - n_rainy * (n_rainy + 1) / 2) / (n_rainy * n_dry) >= 0.85
    assert labeled_pdf.rain_probability.between(0, 1).all()


def test_feels_like_imputation_beats_temperature_baseline(spark, large_dir):
    labeled_df = queries.impute_feels_like(spark, large_dir).where("NOT is_missing")
    temperature_df = spark.read.parquet(f"{large_dir}/observations.parquet").select(
        "id", "temperature"
    )
    joined_pdf = labeled_df.join(temperature_df, "id").toPandas()
    assert (
        relative_mae(
            joined_pdf.feels_like,
            joined_pdf.predicted_feels_like,
            joined_pdf.temperature,
        )
        <= 0.7
    )


def test_nowcast_beats_persistence_baseline(spark, large_dir):
    hourly_pdf = (
        queries.temperature_nowcast(spark, large_dir)
        .where("next_temperature IS NOT NULL")
        .toPandas()
    )
    assert len(hourly_pdf) >= 200
    assert (
        relative_mae(
            hourly_pdf.next_temperature,
            hourly_pdf.predicted_next,
            hourly_pdf.avg_temperature,
        )
        <= 0.9
    )


@pytest.mark.parametrize("query", PREDICTION_COLUMNS)
def test_every_eligible_row_gets_finite_prediction(spark, sample_dir, query):
    predictions_df = query(spark, sample_dir)
    assert_matches_sql(
        predictions_df.drop(PREDICTION_COLUMNS[query]),
        getattr(sql, f"{query.__name__.upper()}_ROWS"),
        sample_dir,
    )
    assert np.isfinite(collect_sorted(predictions_df, PREDICTION_COLUMNS[query])).all()


@pytest.mark.parametrize("query", PREDICTION_COLUMNS)
def test_future_rows_do_not_leak_into_predictions(spark, tmp_path, sample_dir, query):
    rows = parquet.read_table(f"{sample_dir}/observations.parquet").to_pylist()
    timestamps = sorted(
        row["created_at"]
        for row in rows
        if row["created_at"] and row["created_at"] >= queries.TRAINING_END
    )
    cutoff = timestamps[len(timestamps) // 2].replace(minute=0, second=0, microsecond=0)
    truncated_dir = write_tables(
        tmp_path,
        observations=[
            row for row in rows if not row["created_at"] or row["created_at"] < cutoff
        ],
    )
    truncated_df = query(spark, truncated_dir).drop("next_temperature")
    join_keys = [
        name
        for name in ("id", "city", "country", "hour_start")
        if name in truncated_df.columns
    ]
    assert truncated_df.count() > 0
    assert_rows_equal(
        query(spark, sample_dir)
        .join(truncated_df.select(*join_keys), join_keys)
        .select(*truncated_df.columns),
        truncated_df,
    )


@pytest.mark.parametrize("training_rows", [0, 1, 4])
@pytest.mark.parametrize("query", PREDICTION_COLUMNS)
def test_predictions_are_finite_with_little_or_no_training_data(
    spark, tmp_path, query, training_rows
):
    rows = [
        make_observation(hour, created_at=datetime(2024, 6, 1, hour))
        for hour in range(training_rows)
    ]
    rows += [make_observation(10, wind_speed=float("nan"), longitude=float("inf"))]
    rows += [make_observation(11, city="", wind_speed=-1e300)]
    predictions = collect_sorted(
        query(spark, write_tables(tmp_path, observations=rows)),
        PREDICTION_COLUMNS[query],
    )
    assert len(predictions) == 2 and np.isfinite(predictions).all()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clusters_are_compact_and_non_empty(spark, data_root, scale):
    clusters_pdf = queries.climate_clusters(spark, str(data_root / scale)).toPandas()
    points = (
        (clusters_pdf[MEAN_COLUMNS] - clusters_pdf[MEAN_COLUMNS].mean())
        / clusters_pdf[MEAN_COLUMNS].std(ddof=0)
    ).to_numpy()
    assert set(clusters_pdf.cluster_no) == set(range(6))
    centroids = np.array(
        [
            points[clusters_pdf.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(6)
        ]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters_pdf.cluster_no).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(clusters_pdf)), clusters_pdf.cluster_no].sum()
        <= 0.5 * (points**2).sum()
    )


@pytest.mark.parametrize(
    "temperatures",
    [[20], [20, 20, 30], [-80, 59, 20, 20.001, 20.002, 20.003] + [20] * 100],
)
def test_one_cluster_per_distinct_point_when_at_most_k_distinct_points(
    spark, tmp_path, temperatures
):
    rows = [
        make_observation(i, city=f"City {i}", temperature=temperature)
        for i, temperature in enumerate(temperatures)
    ]
    clusters_df = queries.climate_clusters(
        spark, write_tables(tmp_path, observations=rows)
    )
    assignments = set(collect_sorted(clusters_df, "avg_temperature", "cluster_no"))
    assert (
        len(assignments)
        == len({cluster for _, cluster in assignments})
        == len(set(temperatures))
    )


def test_no_empty_clusters_when_most_points_are_identical(spark, tmp_path):
    temperatures = [20.0] * 300 + [20 + 10.0**exponent for exponent in range(-5, 2)]
    rows = [
        make_observation(i, city=f"City {i}", temperature=temperature)
        for i, temperature in enumerate(temperatures)
    ]
    clusters_df = queries.climate_clusters(
        spark, write_tables(tmp_path, observations=rows)
    )
    assert set(collect_sorted(clusters_df, "cluster_no")) == set(range(6))


def test_anomalies_are_relative_to_location_season_and_hour(spark):
    rng = Random(1)

    def make_reading(reading_id, city, month, hour, temperature, **overrides):
        timestamp = datetime(2024, month, 1, hour) + timedelta(days=reading_id % 25)
        return make_observation(
            reading_id,
            city=city,
            created_at=timestamp,
            temperature=temperature,
            **overrides,
        )

    baselines = [
        ("Cold", 1, 3, -20),
        ("Cold", 1, 15, -8),
        ("Cold", 7, 15, 25),
        ("Warm", 1, 15, 38),
    ]
    train_rows = [
        make_reading(i, *baselines[i % 4][:3], rng.gauss(baselines[i % 4][3], 1))
        for i in range(1200)
    ]
    train_rows.append(make_reading(1200, "Cold", 1, 15, 265.15))
    normals = anomalies.fit_normals(make_df(spark, "observations", train_rows))

    test_rows = [make_reading(i, *baseline) for i, baseline in enumerate(baselines)]
    test_rows += [make_reading(4, "Cold", 1, 15, 25), make_reading(5, "Cold", 1, 3, -8)]
    test_rows += [make_reading(6, "Cold", 1, 15, -8, pressure=101200)]
    test_rows.append(make_reading(7, "Unknown", 1, 15, 20))
    scores = (
        anomalies.score_readings(make_df(spark, "observations", test_rows), normals)
        .orderBy("id")
        .collect()
    )
    assert [row.is_anomalous for row in scores] == [False] * 4 + [True] * 3 + [None]
    assert [row.main_factor for row in scores[4:7]] == [
        "temperature",
        "temperature",
        "pressure",
    ]


@pytest.mark.usefixtures("at_scale")
def test_every_reading_gets_finite_anomaly_score(spark, awkward_dir):
    scores_pdf = queries.reading_anomaly_scores(spark, awkward_dir).toPandas()
    assert sorted(scores_pdf.id) == sorted(
        parquet.read_table(f"{awkward_dir}/observations.parquet")["id"].to_pylist()
    )
    assert np.isfinite(scores_pdf.anomaly_score).all()
