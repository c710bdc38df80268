"""Warehouse schema, validation rules and file layout."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.rules import violates_any_rule, violated_rules
from skytally.functions.times import timestamp_lit, year_month, period_start
from skytally.schemas import READING
from skytally.sources.table import Table

MONTH = "month"
SORT_COLUMNS = [MONTH, "country", "city", "created_at"]

# Spark has no unsigned integers, so these columns use the next wider signed type with an explicit upper bound.
UNSIGNED_MAXIMA = {
    "humidity": 255,
    "pressure": 65_535,
    "wind_direction": 65_535,
    "visibility": 4_294_967_295,
}

WAREHOUSE_SCHEMA = READING | {
    "temperature": "float",
    "feels_like": "float",
    "humidity": "smallint",
    "wind_speed": "float",
    "visibility": "bigint",
    "created_at": "timestamp_ntz",
    "trace_id": "string",
    MONTH: "int",
}

# Internal column holding the id of a backfilled row, which keeps backfills idempotent.
BACKFILL_ID = "backfill_id"

_REJECTION_RULES = {
    f"null:{column}": f"{column} IS NULL"
    for column in READING
    if column != "visibility"
} | {
    f"out_of_range:{column}": f"{column} < 0 OR {column} > {maximum}"
    for column, maximum in UNSIGNED_MAXIMA.items()
}


def open_warehouse(spark: SparkSession, path: str) -> Table:
    """Return the warehouse table at `path`."""
    return Table(
        spark, path, WAREHOUSE_SCHEMA | {BACKFILL_ID: "bigint"}, partition_by=MONTH
    )


def read_warehouse(spark: SparkSession, path: str) -> DataFrame:
    """Read the warehouse at `path`. Filtering on `month` enables partition pruning."""
    return Table(spark, path).read().select(*WAREHOUSE_SCHEMA)


def with_month(df: DataFrame, load_time: datetime) -> DataFrame:
    """Fill null `created_at` values with `load_time`, truncate to seconds and add the `month` partition column."""
    timestamped_df = df.withColumn(
        "created_at",
        period_start(F.coalesce("created_at", timestamp_lit(load_time)), 1),
    )
    return timestamped_df.withColumn(MONTH, year_month("created_at"))


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rows that fail warehouse validation, unchanged, with the violated rules in a `reason` column."""
    return df.filter(violates_any_rule(_REJECTION_RULES)).withColumn(
        "reason", violated_rules(_REJECTION_RULES)
    )


def conform(df: DataFrame, load_time: datetime) -> DataFrame:
    """Return the valid rows with defaults applied, cast to the warehouse schema and keeping their `id`."""
    valid_df = with_month(
        df.filter(~violates_any_rule(_REJECTION_RULES).eqNullSafe(True)), load_time
    ).fillna({"visibility": 0})
    return valid_df.selectExpr(
        "id",
        *(
            f"cast({column} AS {sql_type})"
            for column, sql_type in WAREHOUSE_SCHEMA.items()
        ),
    )


def range_partition_and_sort(
    df: DataFrame, tiebreak: Column, num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort rows so that each month's files are sorted and do not overlap.

    Range boundaries follow the data distribution, so a large month or city is spread over as many tasks as it needs.
    `tiebreak` distinguishes rows with the same place and second, so that even those can be split across partitions.
    Spark chooses `num_partitions` by default.
    """
    partition_args = [num_partitions] if num_partitions else []
    partitioned_df = df.withColumn("_tiebreak", tiebreak).repartitionByRange(
        *partition_args, *SORT_COLUMNS, "_tiebreak"
    )
    return partitioned_df.drop("_tiebreak").sortWithinPartitions(*SORT_COLUMNS)
