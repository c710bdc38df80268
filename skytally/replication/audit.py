"""Raw replica audits: volume, source reconciliation, replication lag and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions import strict_json
from skytally.functions.times import date_of, micros_between
from skytally.operators.percentiles import exact_percentiles
from skytally.replication.payloads import PAYLOAD, validate, with_is_object

STREAM = ["stream_namespace", "stream_name"]


def compute_volume_by_stream(records: DataFrame) -> DataFrame:
    """Count records and UTF-8 bytes per stream and in total. Payloads that aren't JSON objects count as filtered out."""
    filters = {
        "emitted": "true",
        "committed": "is_object",
        "filtered_out": "NOT is_object",
    }
    units = {"records": "1", "bytes": "coalesce(octet_length(payload), 0)"}
    metrics = {
        f"{unit}_{status}": f"sum(if({filters[status]}, {units[unit]}, 0))"
        for unit in units
        for status in filters
    }
    streams_df = (
        with_is_object(records)
        .groupBy(*STREAM)
        .agg(*(F.expr(sql).alias(name) for name, sql in metrics.items()))
    )
    # The total reuses the per-stream shuffle, so payloads are parsed only once.
    total_df = streams_df.selectExpr(
        "'total' AS scope", *(f"coalesce(sum({name}), 0) AS {name}" for name in metrics)
    )
    return streams_df.selectExpr("'stream' AS scope", "*").unionByName(
        total_df, allowMissingColumns=True
    )


def _row_hash() -> Column:
    """Return a 64-bit hash of all fields except `id`. A typed row and its parsed payload hash to the same value."""
    exprs = [
        name if name == "created_at" else f"cast({name} AS {PAYLOAD[name]})"
        for name in PAYLOAD
        if name != "id"
    ]
    return F.expr(f"xxhash64({', '.join(exprs)}, created_at IS NULL, trace_id IS NULL)")


def reconcile(observations: DataFrame, records: DataFrame) -> DataFrame:
    """Return each id that differs between the replica and its source, with the first finding that applies.

    - "extra": the id exists only in the replica.
    - "pending": the id is beyond the replica's cursor.
    - "missing": the cursor has passed the id, but the replica has no record for it.
    - "malformed": the latest record fails validation.
    - "different": the latest record's values differ from the source.
    - "repeated": the id was delivered more than once.

    Rows are compared by hash, so only ids and hashes are shuffled.
    """
    source_df = observations.select("id", _row_hash().alias("expected"))
    replica_df = (
        validate(records)
        .groupBy(F.col("source_id").alias("id"))
        .agg(
            F.count("*").alias("n_copies"),
            F.max_by(F.when(F.col("reason").isNull(), _row_hash()), "raw_id").alias(
                "found"
            ),
        )
    )
    cursor = records.agg(F.max("source_id")).scalar()
    finding = (
        F.when(F.col("expected").isNull(), "extra")
        .when(
            F.col("n_copies").isNull(),
            F.when(F.col("id") <= cursor, "missing").otherwise("pending"),
        )
        .when(F.col("found").isNull(), "malformed")
        .when(F.col("found") != F.col("expected"), "different")
        .when(F.col("n_copies") > 1, "repeated")
    )
    return (
        source_df.join(replica_df, "id", "full")
        .select(
            "id",
            finding.alias("finding"),
            F.coalesce("n_copies", F.lit(0)).alias("n_copies"),
        )
        .filter("finding IS NOT NULL")
    )


def count_deliveries_by_id(records: DataFrame) -> DataFrame:
    """Return the replica record count and earliest extraction time for each source `id`."""
    return records.groupBy(F.col("source_id").alias("id")).agg(
        F.count("*").alias("n_records"),
        F.min("extracted_at").alias("first_extracted_at"),
    )


def compute_lag_by_day(observations: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the replicated row count and exact replication lag percentiles per day."""
    lag_df = (
        observations.filter("created_at IS NOT NULL")
        .join(count_deliveries_by_id(records), "id", "left")
        .select(
            "id",
            date_of("created_at").alias("created_date"),
            micros_between("created_at", "first_extracted_at").alias("lag_us"),
        )
    )
    percentiles = {"p50_lag_us": 50, "p95_lag_us": 95, "max_lag_us": 100}
    daily_df = exact_percentiles(lag_df, ["created_date"], "lag_us", "id", percentiles)
    return daily_df.withColumnRenamed("n_values", "n_replicated")


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """List each top-level payload key and JSON type per stream, with its record count and first/last seen times."""
    strict_json.allow_duplicate_keys(records.sparkSession)
    return (
        records.selectExpr(
            "stream_name",
            "extracted_at",
            f"explode({strict_json.parse_variant_map('payload')})",
        )
        .withColumn("tag", F.expr(strict_json.type_tag("value")))
        .selectExpr(
            "stream_name",
            "key AS field_name",
            f"{strict_json.json_type('tag')} AS json_type",
            "extracted_at",
        )
        .groupBy("stream_name", "field_name", "json_type")
        .agg(
            F.count("*").alias("n_records"),
            F.min("extracted_at").alias("first_seen_at"),
            F.max("extracted_at").alias("last_seen_at"),
        )
        .withColumn("is_known", F.col("field_name").isin(*PAYLOAD))
    )
