"""Repair a raw replica without a full sync.

Cursor-based syncs only pick up new ids. Rows that are missing from the replica, arrived malformed, or were
updated at the source after replication would otherwise stay incorrect until the next full sync.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.skew import broadcast_if_small
from skytally.replication.audit import reconcile
from skytally.replication.sync import APPEND, Replication, SyncResult, sync
from skytally.sources.datasets import read_for_parsing
from skytally.sources.scratch import checkpoint

REPAIRABLE_FINDINGS = ("missing", "malformed", "different")


def repair(observations: DataFrame, config: Replication) -> SyncResult:
    """Resync rows whose latest replica record is missing, malformed or stale, as a separate logged sync.

    Existing records are kept and the cursor does not advance. The new records take precedence as they arrive later.
    """
    if config.where is not None or config.transform or not config.as_json:
        raise ValueError("only a plain JSON replica can be compared with its source")
    spark = observations.sparkSession
    findings_df = reconcile(
        observations, read_for_parsing(spark, config.target, "raw_records")
    )
    ids_to_repair = checkpoint(
        findings_df.filter(F.col("finding").isin(*REPAIRABLE_FINDINGS)).select("id")
    )
    return sync(
        spark,
        observations.join(broadcast_if_small(ids_to_repair), "id", "left_semi"),
        config,
        APPEND,
    )
