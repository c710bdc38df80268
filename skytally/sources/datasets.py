"""Read tables from a data directory, where each is stored under its name with an optional `.parquet` suffix."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.skew import ensure_parallelism
from skytally.schemas import TABLES, UNIQUE_KEYS
from skytally.sources import files
from skytally.sources.table import Table, read_dated, read_table


def dataset_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the path of a table in `data_dir`."""
    path = f"{str(data_dir).rstrip('/')}/{table_name}"
    return f"{path}.parquet" if files.exists(spark, f"{path}.parquet") else path


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table from `data_dir` with its declared schema."""
    return read_table(
        spark, dataset_path(spark, data_dir, table_name), TABLES[table_name]
    )


def load_dated(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table like `load`, including `DAY_COLUMN` if available for use with `filter_day_range`."""
    return read_dated(
        spark, dataset_path(spark, data_dir, table_name), TABLES[table_name]
    )


def read_for_parsing(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read `path` with the schema of `table_name`, ensuring a partition per core for JSON parsing."""
    return ensure_parallelism(
        read_table(spark, path, TABLES[table_name]), UNIQUE_KEYS.get(table_name, ())
    )


def load_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table from `data_dir` using `read_for_parsing`."""
    return read_for_parsing(
        spark, dataset_path(spark, data_dir, table_name), table_name
    )


def clone_table(
    spark: SparkSession, data_dir: str, table_name: str, target_path: str
) -> str:
    """Shallow-clone a table to `target_path`, so that a job can be tested without modifying the original."""
    return (
        Table(spark, target_path, TABLES[table_name])
        .adopt(dataset_path(spark, data_dir, table_name))
        .path
    )
