"""Ingestion jobs and checks over a data directory. Jobs write to a scratch directory and return their output."""

from pyspark.sql import DataFrame, SparkSession

from skytally.ingest import replies
from skytally.ingest.double_writes import add_double_writes, deduplicate_double_writes
from skytally.ingest.loading import ingest
from skytally.ingest.staged import validate_and_append, apply_staged, find_violations
from skytally.operators.ordering import with_global_row_number
from skytally.operators.skew import broadcast_if_small
from skytally.schemas import OBSERVATIONS, READING
from skytally.sources.datasets import clone_table, load, load_for_parsing
from skytally.sources.scratch import new_scratch_path
from skytally.sources.table import read_table


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each request: accepted, or the rejection reason."""
    return replies.classify_outcomes(load_for_parsing(spark, data_dir, "responses"))


def reply_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each response field is present, null, or missing and silently defaulted."""
    return replies.compute_field_coverage(
        load_for_parsing(spark, data_dir, "responses")
    )


def stamp_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each accepted response into a reading with its request timestamp and trace id."""
    return replies.flatten(load_for_parsing(spark, data_dir, "responses"))


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each accepted response into the thirteen reading columns, with defaults for missing fields."""
    return stamp_rows(spark, data_dir).select("request_id", *READING)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous sequential ids to the accepted readings, ordered by request time."""
    return with_global_row_number(
        stamp_rows(spark, data_dir), ["created_at", "request_id"], "id"
    ).select(*OBSERVATIONS)


def double_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a double-writing poller: return each accepted reading followed by its untraced copy."""
    return add_double_writes(assign_ids(spark, data_dir))


def append_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows that already have ids into a new operational table, enforcing its constraints."""
    scratch_dir = new_scratch_path(spark, "append")
    return validate_and_append(
        load(spark, data_dir, "observations"),
        f"{scratch_dir}/observations",
        f"{scratch_dir}/quarantine",
    )


def ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed responses into a new operational table, quarantining invalid ones."""
    scratch_dir = new_scratch_path(spark, "ingest")
    return ingest(
        load_for_parsing(spark, data_dir, "responses"),
        f"{scratch_dir}/observations",
        f"{scratch_dir}/quarantine",
    )


def resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest the landed responses missing from the operational table."""
    scratch_dir = new_scratch_path(spark, "resume")
    target = clone_table(spark, data_dir, "observations", f"{scratch_dir}/observations")
    return ingest(
        load_for_parsing(spark, data_dir, "responses"),
        target,
        f"{scratch_dir}/quarantine",
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, not-null and length constraints that each staged row violates."""
    return find_violations(load(spark, data_dir, "staged_observations"))


def upsert_staged_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged corrections and late readings, and return the operational table with each row's change type."""
    scratch_dir = new_scratch_path(spark, "upsert")
    target = clone_table(spark, data_dir, "observations", f"{scratch_dir}/observations")
    changes_df = apply_staged(
        load(spark, data_dir, "staged_observations"),
        target,
        f"{scratch_dir}/quarantine",
    )
    labelled_df = read_table(spark, target).join(
        broadcast_if_small(changes_df), "id", "left"
    )
    return labelled_df.fillna({"change_kind": "unchanged"})


def collapse_double_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operational table without the untraced copies that have a matching original."""
    return deduplicate_double_writes(load(spark, data_dir, "observations"))
