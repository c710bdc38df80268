"""Multi-stage jobs that read a data directory, write to a scratch directory and return their output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.plans.chains import load_then_transform, run_end_to_end
from skytally.plans.publish import publish_raw, publish_typed
from skytally.reports.queries import DEFAULT_CRITERIA
from skytally.reports.questions import ReportCriteria
from skytally.sources.datasets import load, load_for_parsing
from skytally.sources.scratch import new_scratch_path
from skytally.warehouse.layout import read_warehouse
from skytally.warehouse.queries import LOAD_TIME


def replies_to_latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest API responses, sync them to the raw replica, and return the latest weather per city."""
    return run_end_to_end(
        load_for_parsing(spark, data_dir, "responses"),
        new_scratch_path(spark, "end-to-end"),
    )


def sync_post_transform(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load the raw replica's records and then build the typed monthly warehouse from them."""
    records = load_for_parsing(spark, data_dir, "raw_records")
    return read_warehouse(
        spark,
        load_then_transform(records, new_scratch_path(spark, "transform"), load_time),
    )


def publish_typed_reports(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Publish all eleven reports on the operational table and return their matched and written row counts."""
    return publish_typed(
        load(spark, data_dir, "observations"),
        criteria,
        new_scratch_path(spark, "reports"),
    )


def publish_raw_reports(
    spark: SparkSession, data_dir: str, criteria: ReportCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Publish all eleven reports on the raw replica and return their matched and written row counts."""
    return publish_raw(
        load_for_parsing(spark, data_dir, "raw_records"),
        criteria,
        new_scratch_path(spark, "reports"),
    )
