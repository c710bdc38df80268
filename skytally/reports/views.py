"""Temporary views and functions for ad hoc Spark SQL queries."""

from pyspark.sql import SparkSession

from skytally.functions.strict_json import (
    allow_duplicate_keys,
    extract_key,
    coalesce_default,
)
from skytally.reports import raw
from skytally.schemas import TABLES
from skytally.sources import files
from skytally.sources.datasets import dataset_path, load

JSON_FUNCTIONS = {
    "json_string": "string",
    "json_number": "double",
    "json_integer": "bigint",
    "json_boolean": "boolean",
}


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table in `data_dir` as a temporary view, and the parsed replica as `raw_readings`."""
    for name in TABLES:
        if files.exists(spark, dataset_path(spark, data_dir, name)):
            load(spark, data_dir, name).createOrReplaceTempView(name)
            if name == "raw_records":
                raw.parsed(spark.table(name)).createOrReplaceTempView("raw_readings")


def register_json_functions(spark: SparkSession) -> None:
    """Register `json_string(payload, key)` and the other typed JSON extraction functions.

    As in the reports, missing or invalid values default to '', 0 or false.
    """
    allow_duplicate_keys(spark)
    for name, sql_type in JSON_FUNCTIONS.items():
        body = coalesce_default(extract_key("doc", "field", sql_type), sql_type)
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(doc string, field string) RETURN {body}"
        )
