"""Spatial comparison and clustering of sites. A site is a distinct latitude and longitude, regardless of place name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.analysis.summaries import dated
from skytally.functions.conditions import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    has_position,
    is_extreme,
)
from skytally.functions.times import period_start
from skytally.operators.latest import latest_by
from skytally.operators.proximity import SITE, cluster_sites, with_neighbour_stats
from skytally.operators.skew import lookup_join


def compare_neighbour_temperatures(
    observations: DataFrame, radius_km: float = 50
) -> DataFrame:
    """Return each site's latest temperature per hour, with statistics for the other sites within `radius_km`."""
    keys = [*SITE, "hour_start"]
    readings = dated(observations.filter(has_position())).select(
        *SITE,
        period_start("created_at", 3600).alias("hour_start"),
        "temperature",
        "created_at",
        "id",
    )
    hourly_readings = latest_by(readings, keys, ["created_at", "id"]).select(
        *keys, "temperature"
    )
    return with_neighbour_stats(hourly_readings, "hour_start", "temperature", radius_km)


def find_extreme_regions(
    observations: DataFrame,
    radius_km: float = 30,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Cluster each day's extreme weather sites into connected components, identified by their southernmost site."""
    extreme_readings = dated(
        observations.filter(is_extreme(thresholds) & has_position())
    )
    sites = extreme_readings.groupBy("created_date", *SITE).agg(
        F.count("*").alias("n_rows")
    )
    clustered_sites = cluster_sites(sites, "created_date", radius_km)
    regions = (
        clustered_sites.groupBy("component")
        .agg(F.min(F.struct(*SITE)).alias("head"), F.count("*").alias("region_sites"))
        .selectExpr(
            "component",
            *(f"head.{axis} AS region_{axis}" for axis in SITE),
            "region_sites",
        )
    )
    return lookup_join(
        clustered_sites, regions, ["component"], "inner", spread_by=SITE
    ).drop("component")
