"""Find stale, misspelt or redundant entries in the pollers' city lists."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import micros_between, timestamp_lit
from skytally.ingest.replies import extract_resolved_names
from skytally.monitoring.requests import deduplicate_requests
from skytally.operators.components import connected_components
from skytally.operators.skew import lookup_join


def compute_freshness(
    locations: DataFrame, responses: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each listed city's request counts, latest status, and time from its last success to `as_of`."""
    request_stats = (
        deduplicate_requests(responses, "city", "fetched_at", "status_code")
        .groupBy("city")
        .agg(
            F.count("*").alias("n_requests"),
            F.expr("count_if(status_code = 200) AS n_answered"),
            F.expr(
                "max_by(status_code, struct(fetched_at, request_id)) AS last_status"
            ),
            F.expr("max(if(status_code = 200, fetched_at, NULL)) AS last_answered_at"),
        )
    )
    return (
        locations.groupBy("city")
        .agg(F.count("*").alias("n_listed"))
        .join(request_stats, "city", "left")
        .fillna({"n_requests": 0, "n_answered": 0})
        .withColumn(
            "age_seconds",
            micros_between("last_answered_at", timestamp_lit(as_of)) / 1e6,
        )
    )


def find_alias_groups(responses: DataFrame) -> DataFrame:
    """Group requested and resolved city names into connected components, each labelled with its smallest name."""
    edges = (
        extract_resolved_names(responses)
        .filter("city != '' AND name != ''")
        .toDF("a", "b")
        .distinct()
    )
    members = connected_components(edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    joined = lookup_join(members, groups, ["component"], "inner", spread_by=["node"])
    return joined.selectExpr("node AS city_name", "group_name", "group_size")
