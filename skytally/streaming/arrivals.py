"""Parquet file stream sources, including replay of a stored table as a file stream."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from skytally.schemas import to_ddl
from skytally.session import parallelism
from skytally.sources import files
from skytally.sources.scratch import new_scratch_path
from skytally.sources.table import read_table

_ROWS_PER_TASK = 10_000


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in `path`, oldest first, using an explicit schema."""
    reader = spark.readStream.schema(to_ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))


def replay(
    spark: SparkSession, path: str, schema: Mapping[str, str], num_batches: int
) -> DataFrame:
    """Stream all rows at `path` in about `num_batches` micro-batches, to backfill a streaming job.

    A flat directory with enough files is streamed in place. Any other input is first split into files in the
    scratch directory, in storage order and without a shuffle.
    """
    entries = files.list_entries(spark, path)
    if len(entries) < num_batches or any(entry.is_folder for entry in entries):
        df = read_table(spark, path, schema)
        rows_per_batch = max(ceil(df.count() / num_batches), 1)
        num_tasks = min(ceil(rows_per_batch / _ROWS_PER_TASK), parallelism(spark))
        path = new_scratch_path(spark, "replay")
        df.write.option("maxRecordsPerFile", ceil(rows_per_batch / num_tasks)).parquet(
            path
        )
        entries = files.list_entries(spark, path)
    return read_file_stream(spark, path, schema, ceil(len(entries) / num_batches))
