"""Input and output conventions shared by all document operators.

A document table has an integer `doc_id` and a `text`. Null text is treated as empty. There are two kinds of
operator:

- *Annotating* operators return every input row once, with its other columns, even if its id is null or duplicated.
  An input column with the same name as a result column is replaced; no other names can collide.
- *Id-based* operators work on the output of `deduplicate_by_id` and ignore all other columns.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.skew import broadcast_if_small
from skytally.session import parallelism
from skytally.sources import files
from skytally.sources.datasets import dataset_path
from skytally.sources.scratch import materialise
from skytally.sources.table import read_table

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents", key: str = "doc_id"
) -> DataFrame:
    """Read a table from `data_dir`, repartitioning by `key` if it is too small to give every core a split."""
    path = dataset_path(spark, data_dir, name)
    df = read_table(spark, path)
    cores = parallelism(spark)
    return (
        df.repartition(cores, key)
        if files.size(spark, path) < cores * _MIN_SPLIT_BYTES
        else df
    )


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any two rows share an id. Reads only the id column."""
    return not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one (`doc_id`, `text`) row per non-null id, keeping the lexicographically greatest text.

    Only ids are shuffled unless there are duplicates.
    """
    df = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).filter("doc_id IS NOT NULL")
    return (
        df.groupBy("doc_id").agg(F.max("text").alias("text"))
        if has_duplicate_ids(df)
        else df
    )


def row_key(*extra_cols: Column) -> Column:
    """Build the non-null join key `key`, which is equal for rows with the same id, text and `extra_cols`."""
    content_hash = F.xxhash64(sanitize_text(), *extra_cols)
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), content_hash.alias("content")
    ).alias("key")


def wrap_rows(docs: DataFrame, *temp_cols: Column) -> DataFrame:
    """Nest each input row in a `row` struct to avoid column name collisions, and add `temp_cols` alongside it."""
    return docs.select(F.struct("*").alias("row"), *temp_cols)


def unwrap_rows(wrapped_df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Undo `wrap_rows`. Each column in `results` replaces the input column of the same name or is appended."""
    input_cols = [
        (name, F.col("row")[name]) for name in wrapped_df.schema["row"].dataType.names
    ]
    columns = dict(
        {
            name.lower(): (name, column)
            for name, column in [*input_cols, *results.items()]
        }.values()
    )
    # Apply the final names last so that an input column is not confused with a temporary column of the same name.
    return wrapped_df.select(
        *(column.alias(f"_{i}") for i, column in enumerate(columns.values()))
    ).toDF(*columns)


def join_annotations(
    docs: DataFrame, key: Column, annotations: DataFrame, results: Mapping[str, Column]
) -> DataFrame:
    """Left join `annotations` to `docs` and add `results`, computed from `row` and the joined columns.

    `annotations` must be unique on `row_key`. If it is small enough to broadcast, the texts are not shuffled.
    """
    return unwrap_rows(
        wrap_rows(docs, key).join(
            broadcast_if_small(materialise(annotations, "findings")), "key", "left"
        ),
        results,
    )
