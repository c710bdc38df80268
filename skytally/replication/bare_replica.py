"""Support for replicas populated by another tool, which have a single JSON string column and no sync metadata."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from skytally.operators.skew import ensure_parallelism
from skytally.replication import payloads
from skytally.schemas import OBSERVATIONS
from skytally.sources.table import Table

_CURSOR = "cursor"


def to_raw_records(replica_df: DataFrame, column: str) -> DataFrame:
    """Convert the JSON strings in `column` to raw report input. The payload doubles as the `raw_id` tiebreaker."""
    return ensure_parallelism(
        replica_df.select(replica_df[f"`{column}`"].alias("payload"))
    ).withColumn("raw_id", F.col("payload"))


def append_new_rows(
    observations: DataFrame, replica_path: str, column: str
) -> DataFrame:
    """Append the operational rows whose id exceeds the replica's maximum id, and return them as read back.

    The table at `replica_path` may include files written by the other tool. Its payloads are parsed only on the
    first run; after that the maximum id is committed as a cursor with the appended rows. An unparseable id
    is treated as 0.
    """
    table = Table(
        observations.sparkSession, replica_path, {column: "string"}
    ).must_exist()
    if (cursor := table.marks.get(_CURSOR)) is None:
        cursor = (
            payloads.extract(to_raw_records(table.read(), column), ["id"])
            .agg(F.max("id"))
            .first()[0]
        )
    new_df = (
        observations if cursor is None else observations.filter(F.col("id") > cursor)
    )
    metrics = Observation()
    observed_df = new_df.observe(
        metrics, F.greatest(F.max("id"), F.lit(cursor)).alias(_CURSOR)
    )
    staged = table.stage(
        observed_df.select(payloads.encode(OBSERVATIONS).alias(column))
    )
    return table.read(table.commit(staged, marks=metrics.get))
