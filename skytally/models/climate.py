"""K-means clustering of places with similar weather."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.conditions import is_plausible
from skytally.models.linear import is_finite
from skytally.schemas import PLACE_KEYS
from skytally.sources.scratch import checkpoint

_MEAN_COLUMNS = {
    f"avg_{measurement}": measurement
    for measurement in ("temperature", "humidity", "wind_speed")
}

# A standard deviation below this is floating-point error from averaging identical values.
_MIN_STDDEV = 1e-12


def _standardised_features(places: DataFrame) -> list[Column]:
    """Scale each feature to zero mean and unit variance across places. Constant or non-finite values become 0."""
    features = [F.when(is_finite(F.col(name)), F.col(name)) for name in _MEAN_COLUMNS]
    moments = places.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (
            F.coalesce((feature - mean) / stddev, F.lit(0.0))
            if (stddev or 0) > _MIN_STDDEV
            else F.lit(0.0)
        )
        for feature, (mean, stddev) in zip(features, moments, strict=True)
    ]


def _fit_kmeans(points: DataFrame, n_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with more initialisation steps if duplicate points leave a cluster empty."""
    for attempt, init_steps in enumerate((2, 2 * n_clusters, 4 * n_clusters)):
        kmeans = KMeans(
            k=n_clusters,
            seed=seed + attempt,
            initSteps=init_steps,
            maxIter=50,
            tol=0.02,
        )
        model = kmeans.setPredictionCol("cluster_no").fit(points)
        if all(model.summary.clusterSizes):
            break
    return model


def cluster_places(
    observations: DataFrame, n_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Return each place's mean temperature, humidity and wind speed, with its k-means `cluster_no`."""
    places = checkpoint(
        observations.filter(is_plausible("temperature", "humidity"))
        .groupBy(*PLACE_KEYS)
        .agg(
            *(
                F.avg(measurement).alias(name)
                for name, measurement in _MEAN_COLUMNS.items()
            )
        )
    )
    points = places.withColumn("point", F.array(*_standardised_features(places)))
    distinct_points = sorted(
        row.point for row in points.select("point").distinct().take(n_clusters + 1)
    )
    if len(distinct_points) <= n_clusters:
        position = F.array_position(
            F.lit(distinct_points).cast("array<array<double>>"), F.col("point")
        )
        return points.select(
            *places.columns, (position - 1).cast("int").alias("cluster_no")
        )
    points = points.withColumn("features", array_to_vector(F.col("point")))
    return (
        _fit_kmeans(points, n_clusters, seed)
        .transform(points)
        .select(*places.columns, "cluster_no")
    )
