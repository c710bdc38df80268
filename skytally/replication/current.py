"""Quarantine malformed replica records and merge the valid ones into a current-state table."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.latest import latest_by
from skytally.replication.payloads import PAYLOAD, validate
from skytally.schemas import RAW_RECORDS
from skytally.sources.merge import (
    merge_with_reducer,
    quarantine_rejects,
    insert_if_absent,
)
from skytally.sources.scratch import checkpoint, materialise
from skytally.sources.table import Table


def _quarantine_malformed(validated_df: DataFrame, quarantine_path: str) -> Table:
    """Quarantine malformed records with their original payloads. Replayed records are not duplicated."""
    return quarantine_rejects(
        validated_df.filter("reason IS NOT NULL").select(
            *RAW_RECORDS, "reason", "bad_fields"
        ),
        quarantine_path,
        "raw_id",
    )


def append_valid_records(
    records: DataFrame, target_path: str, quarantine_path: str
) -> None:
    """Quarantine malformed records and append the valid ones, unchanged, to the raw table at `target_path`."""
    quarantine_table = _quarantine_malformed(validate(records), quarantine_path)
    # Any record not in quarantine is valid, so an anti join avoids parsing the payloads again.
    valid_df = records.join(
        quarantine_table.read().select("raw_id"), "raw_id", "left_anti"
    )
    insert_if_absent(
        Table(records.sparkSession, target_path), valid_df, "raw_id", drawn_from=records
    )


def validate_and_quarantine(
    records: DataFrame, quarantine_path: str, *, in_stream: bool = False
) -> DataFrame:
    """Quarantine malformed records and return the valid ones as typed versions of their source rows."""
    validated_df = validate(records).withColumn(
        "payload", F.expr("if(reason IS NULL, NULL, payload)")
    )
    # Parquet is smaller and allows column pruning, but only checkpoints are released during a long-running stream.
    validated_df = (
        checkpoint(validated_df)
        if in_stream
        else materialise(validated_df, "validated")
    )
    _quarantine_malformed(validated_df, quarantine_path)
    return validated_df.filter("reason IS NULL").select(
        "source_id", "raw_id", *(name for name in PAYLOAD if name != "id")
    )


def current_versions(versions: DataFrame) -> DataFrame:
    """Return the most recently delivered version of each source row."""
    return latest_by(versions, ["source_id"], ["raw_id"])


def upsert_batch(
    records: DataFrame,
    target_path: str,
    quarantine_path: str,
    marks: Mapping | None = None,
) -> None:
    """Upsert a batch of replica records into the typed table at `target_path`.

    The valid record with the highest `raw_id` is kept, so batches can be replayed or arrive out of order.
    `marks` identifies the micro-batch when called from a streaming query.
    """
    versions = validate_and_quarantine(records, quarantine_path, in_stream=bool(marks))
    merge_with_reducer(
        Table(records.sparkSession, target_path),
        versions,
        ["source_id"],
        current_versions,
        marks=marks,
    )


def merge_backlog(
    records: DataFrame, target_path: str, quarantine_path: str, num_batches: int
) -> None:
    """Merge a backlog in `num_batches` sequential batches of similar size, so a failure loses only one batch's work."""
    quantiles = (
        records.approxQuantile(
            "raw_id", [n / num_batches for n in range(1, num_batches)], 0.01
        )
        if num_batches > 1
        else []
    )
    raw_id = F.col("raw_id")
    for low, high in pairwise([None, *map(int, quantiles), None]):
        batch_df = records if low is None else records.filter(raw_id > low)
        upsert_batch(
            batch_df if high is None else batch_df.filter(raw_id <= high),
            target_path,
            quarantine_path,
        )
