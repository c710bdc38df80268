"""Select the candidate records for several raw reports, sharing scans of the parsed data between them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions import conditions
from skytally.operators.latest import latest_by
from skytally.reports.questions import ReportCriteria
from skytally.reports.raw import RECENCY_ORDER
from skytally.schemas import PLACE_KEYS
from skytally.sources.scratch import checkpoint

_REPORT_COLUMNS = [
    *PLACE_KEYS,
    "temperature",
    "humidity",
    "wind_speed",
    "description",
    *RECENCY_ORDER,
]

# Up to this threshold, Spark applies a window's top-N limit within each task before the shuffle.
_WINDOW_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def _get_candidates_by_place(df: DataFrame) -> dict[str, DataFrame]:
    """Return the latest record per place, substituting the place's maximum measurements for the ranking reports."""
    max_aliases = {name: f"highest_{name}" for name in ("temperature", "wind_speed")}
    max_aggs = (F.max(name).alias(alias) for name, alias in max_aliases.items())
    latest = checkpoint(
        latest_by(df.select(*_REPORT_COLUMNS), PLACE_KEYS, RECENCY_ORDER, *max_aggs)
    )
    maxima = latest.withColumns(
        {name: F.col(alias) for name, alias in max_aliases.items()}
    )
    return {
        "raw_latest_per_city": latest,
        "raw_latest_report": latest,
        "raw_hottest": maxima,
        "raw_windiest": maxima,
    }


def _get_latest_candidates(
    df: DataFrame, criteria: ReportCriteria
) -> dict[str, DataFrame]:
    """Return the latest records per combination of matched filters, a superset of the latest records per filter."""
    if criteria.limit > int(df.sparkSession.conf.get(_WINDOW_LIMIT_SETTING)):
        return {}
    filters = {
        "raw_city_history": F.col("city") == criteria.city,
        "raw_rainy": conditions.is_rainy(),
        "raw_clear_sky": conditions.is_clear_sky(),
        "raw_extreme": conditions.is_extreme(criteria.thresholds),
        "raw_heatwave": conditions.is_heatwave(criteria.thresholds),
    }
    matches = (
        df.select(*_REPORT_COLUMNS, "pressure", "visibility")
        .withColumns(filters)
        .filter(" OR ".join(filters))
    )
    rank = F.row_number().over(
        Window.partitionBy(*filters).orderBy(*map(F.desc, RECENCY_ORDER))
    )
    latest = matches.withColumn("rank", rank).filter(F.col("rank") <= criteria.limit)
    # Five filters give at most 31 combinations, so the result fits in one partition regardless of input size.
    return dict.fromkeys(
        filters, checkpoint(latest.drop("rank", *filters).repartition(1))
    )


def select_candidates(
    parsed_df: DataFrame, criteria: ReportCriteria
) -> dict[str, DataFrame]:
    """Map report names to candidate rows that yield the same report as `parsed_df`. Match counts are not preserved."""
    return _get_candidates_by_place(parsed_df) | _get_latest_candidates(
        parsed_df, criteria
    )
