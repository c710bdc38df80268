"""Pipelines from landed API responses to the replica, and from the replica to the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame

from skytally.ingest.loading import ingest
from skytally.replication.current import current_versions, validate_and_quarantine
from skytally.replication.sync import FULL, INCREMENTAL, Replication, sync
from skytally.reports import raw
from skytally.sources.datasets import read_for_parsing
from skytally.sources.scratch import materialise
from skytally.warehouse.loading import load_snapshot


def run_end_to_end(responses: DataFrame, root: str) -> DataFrame:
    """Ingest landed API responses, replicate them, and return the latest weather per city from the replica.

    The `observations`, `quarantine`, `replica` and `sync_log` tables are stored under `root`. Each stage
    loads only the rows missing from its target, so an interrupted run can safely be restarted.
    """
    spark = responses.sparkSession
    ingest(responses, f"{root}/observations", f"{root}/quarantine")
    sync(
        spark,
        f"{root}/observations",
        Replication(f"{root}/replica", f"{root}/sync_log"),
        INCREMENTAL,
    )
    return raw.latest_per_city(
        read_for_parsing(spark, f"{root}/replica", "raw_records")
    ).report


def load_then_transform(records: DataFrame, root: str, load_time: datetime) -> str:
    """Load replica records and, only if the load succeeds, rebuild the warehouse from the committed rows.

    The `raw`, `malformed`, `out_of_range`, `warehouse` and `sync_log` tables are stored under `root`. The
    latest valid record is used for each source row. Returns the warehouse path.
    """
    config = Replication(
        f"{root}/raw", f"{root}/sync_log", cursor="raw_id", as_json=False
    )
    committed_df = sync(records.sparkSession, records, config, FULL).rows
    current_df = materialise(
        current_versions(validate_and_quarantine(committed_df, f"{root}/malformed")),
        "current",
    )
    load_snapshot(
        current_df.withColumnRenamed("source_id", "id"),
        f"{root}/warehouse",
        f"{root}/out_of_range",
        load_time,
    )
    return f"{root}/warehouse"
