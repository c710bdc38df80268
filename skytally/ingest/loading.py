"""Append landed responses to the operational table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skytally.ingest.double_writes import add_double_writes
from skytally.ingest.replies import OK, reading_columns, screen
from skytally.operators.ordering import with_row_number_no_shuffle
from skytally.operators.skew import exclude_existing_keys
from skytally.schemas import OBSERVATIONS
from skytally.sources.merge import insert_if_absent
from skytally.sources.table import Table

LAST_ID = "last_id"

_IS_ACCEPTED = f"outcome = '{OK}'"
_REQUEST_ORDER = ["fetched_at", "request_id"]


def open_observations(spark: SparkSession, path: str) -> Table:
    """Open the operational table at `path`."""
    return Table(spark, path, OBSERVATIONS, dated_by="created_at")


def last_id(table: Table) -> int:
    """Return the maximum id in an operational table, or 0 if empty. Only tables with adopted files require a scan."""
    if LAST_ID in table.marks or not table.paths:
        return table.marks.get(LAST_ID, 0)
    return table.read().agg(F.max("id")).first()[0] or 0


def validate_for_storage(responses: DataFrame) -> DataFrame:
    """Validate responses and keep only the columns needed for storage, so valid response bodies are never shuffled."""
    evidence_expr = (
        f"if({_IS_ACCEPTED}, NULL, struct(city, status_code, error, body)) AS evidence"
    )
    return screen(responses).selectExpr(
        "request_id", "trace_id", "fetched_at", "outcome", "delivered", evidence_expr
    )


def store_requests(
    requests: DataFrame,
    target: str,
    quarantine: str,
    *,
    double_write: bool = False,
    marks: Mapping | None = None,
) -> DataFrame:
    """Append accepted `requests` to `target` and rejected ones to `quarantine`.

    `requests` must already be validated and deduplicated; they are computed once and never shuffled. Ids
    continue without gaps, ordered by request time within each partition. With `double_write`, each reading is
    followed by an untraced copy. `marks` identifies a streaming micro-batch; a table that has already committed
    that batch is skipped. Returns the appended rows, read back from the table.
    """
    spark = requests.sparkSession
    table = open_observations(spark, target)
    quarantine_table = Table(spark, quarantine)
    first_id = last_id(table) + 1
    numbered_df = with_row_number_no_shuffle(
        requests, _REQUEST_ORDER, "id", first_id, where=_IS_ACCEPTED
    )

    # Write the quarantine first: if the run fails between the two writes, the readings are uncommitted and get retried.
    if not quarantine_table.has_reached(marks):
        rejected_df = numbered_df.filter(f"NOT {_IS_ACCEPTED}").selectExpr(
            "request_id", "trace_id", "fetched_at", "outcome AS reason", "evidence.*"
        )
        if marks:
            quarantine_table.append(rejected_df, marks)
        else:
            insert_if_absent(quarantine_table, rejected_df, "request_id")
    if table.has_reached(marks):
        return table.read([])

    created_at = F.col("fetched_at").alias("created_at")
    accepted_df = numbered_df.filter(_IS_ACCEPTED).select(
        "id", *reading_columns(), created_at, "trace_id"
    )
    if double_write:
        accepted_df = add_double_writes(accepted_df, first_id)
    return append_rows(table, accepted_df, marks, after_id=first_id - 1)


def append_rows(
    table: Table,
    df: DataFrame,
    marks: Mapping | None = None,
    after_id: int | None = None,
) -> DataFrame:
    """Append already validated rows, record the new `last_id` in the same commit, and return the rows read back."""
    after_id = last_id(table) if after_id is None else after_id
    write_metrics = Observation()
    staged = table.stage(
        df.observe(
            write_metrics, F.greatest(F.max("id"), F.lit(after_id)).alias(LAST_ID)
        )
    )
    return table.read(
        table.commit(staged, marks={**(marks or {}), **write_metrics.get})
    )


def ingest(
    responses: DataFrame, target: str, quarantine: str, *, double_write: bool = False
) -> DataFrame:
    """Ingest responses whose trace id is not yet in the operational table at `target`, creating the table if needed.

    Handles both the initial load and catch-up after downtime, and is idempotent for the same responses.
    Only responses missing from the table are parsed. Ids are assigned in request time order.
    Returns the appended rows, read back from the table.
    """
    table = open_observations(responses.sparkSession, target)
    if table.paths:
        responses = exclude_existing_keys(
            responses, table.read(), "trace_id", "request_id"
        )
    requests = validate_for_storage(responses).distinct()
    # Range-partition by outcome first so that the sparse rejected rows end up in few files.
    partitioned_df = requests.repartitionByRange(F.expr(_IS_ACCEPTED), *_REQUEST_ORDER)
    return store_requests(partitioned_df, target, quarantine, double_write=double_write)
