"""Validate staged rows against the operational table's constraints, and append or upsert the valid ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.rules import violates_any_rule, violated_rules
from skytally.ingest.loading import LAST_ID, append_rows, last_id, open_observations
from skytally.operators.latest import latest_by
from skytally.operators.skew import broadcast_if_small, lookup_join
from skytally.replication import payloads
from skytally.schemas import MAX_NAME_LENGTH, OBSERVATIONS, READING
from skytally.sources.merge import quarantine_rejects, upsert, filter_to_incoming_range
from skytally.sources.scratch import checkpoint

# Parquet does not enforce constraints, so the table's row-level rules are defined here.
ROW_RULES = {f"null:{column}": f"{column} IS NULL" for column in ("id", *READING)} | {
    f"too_long:{column}": f"coalesce(length({column}), 0) > {MAX_NAME_LENGTH}"
    for column in ("city", "country", "trace_id")
}


def find_violations(staged: DataFrame) -> DataFrame:
    """Return each staged row with its constraint violations, including duplicate ids."""
    duplicate_ids = (
        staged.groupBy("id").agg(F.count("id").alias("_lines")).filter("_lines > 1")
    )
    # Evaluate the row-level rules first so the other columns can be pruned before the join.
    row_violations = staged.select(
        "line_id", "id", violated_rules(ROW_RULES).alias("_own")
    )
    return (
        lookup_join(
            row_violations, duplicate_ids, ["id"], "left", spread_by=["line_id"]
        )
        .withColumn(
            "violations",
            F.expr(
                "concat_ws(',', if(_lines > 1, 'duplicate:id', NULL), nullif(_own, ''))"
            ),
        )
        .select("line_id", "id", "violations")
        .withColumn("n_violations", F.regexp_count("violations", F.lit(":")))
    )


def validate_and_append(df: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Append rows with preassigned ids, enforcing the table's constraints, and return them as read back.

    Rows already in the table are skipped, so reruns are idempotent. Rows that violate a rule or conflict with another
    row's id are quarantined with their `violations`. If several new rows share an id, the latest is stored.
    """
    table = open_observations(df.sparkSession, target)
    df = df.select(*OBSERVATIONS)
    valid = df.filter(~violates_any_rule(ROW_RULES))
    existing = filter_to_incoming_range(table.read(), df, "id")
    # Shuffle only the ids to find the rows that need a full comparison; there are usually few.
    id_counts = valid.select("id").union(existing.select("id")).groupBy("id").count()
    duplicate_ids = checkpoint(id_counts.filter("count > 1").select("id"))
    incoming_conflicts, existing_conflicts = (
        checkpoint(
            lookup_join(
                side, duplicate_ids, ["id"], "left_semi", ["trace_id"]
            ).distinct()
        )
        for side in (valid, existing)
    )
    latest = latest_by(
        incoming_conflicts.join(existing_conflicts, "id", "left_anti"),
        ["id"],
        ["created_at", "trace_id", *READING],
    )
    duplicates = incoming_conflicts.subtract(
        existing_conflicts.unionByName(latest)
    ).withColumn("violations", F.lit("duplicate:id"))
    rejected = (
        df.filter(violates_any_rule(ROW_RULES))
        .withColumn("violations", violated_rules(ROW_RULES))
        .unionByName(duplicates)
    )
    quarantine_rejects(
        rejected.withColumn("digest", F.sha2(payloads.encode(OBSERVATIONS), 256)),
        quarantine,
        "digest",
    )
    return append_rows(
        table,
        lookup_join(
            valid, duplicate_ids, ["id"], "left_anti", ["trace_id"]
        ).unionByName(latest),
    )


def apply_staged(staged: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Upsert the last valid staged row for each id into the operational table, and quarantine invalid rows.

    Returns the `id` and `change_kind` ("inserted" or "updated") of each changed row. Rows identical to
    the existing row are skipped, so a rerun commits nothing.
    """
    spark = staged.sparkSession
    invalid = staged.filter(violates_any_rule(ROW_RULES)).withColumn(
        "violations", violated_rules(ROW_RULES)
    )
    quarantine_rejects(invalid, quarantine, "line_id")

    table = open_observations(spark, target)
    latest = checkpoint(
        latest_by(
            staged.filter(~violates_any_rule(ROW_RULES)), ["id"], ["line_id"]
        ).select(*OBSERVATIONS)
    )
    # Semi-join on id first so the comparison does not shuffle the rest of the table.
    existing = (
        filter_to_incoming_range(table.read(), latest, "id")
        .join(broadcast_if_small(latest.select("id")), "id", "left_semi")
        .select("id", F.struct(*OBSERVATIONS).alias("_stored"))
    )
    changes = checkpoint(
        latest.join(existing, "id", "left")
        .filter(~F.struct(*OBSERVATIONS).eqNullSafe(F.col("_stored")))
        .selectExpr(
            "* EXCEPT (_stored)",
            "if(_stored IS NULL, 'inserted', 'updated') AS change_kind",
        )
    )
    max_id = changes.agg(F.max("id")).first()[0]
    if max_id is not None:
        upsert(
            table,
            changes.drop("change_kind"),
            ["id"],
            marks={LAST_ID: max(max_id, last_id(table))},
        )
    return changes.select("id", "change_kind")
