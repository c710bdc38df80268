"""Synthetic test data and helpers for the corpus operator tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "row",
    "key",
    "count",
    "size",
    "line",
    "site",
    "scan",
    "verdict",
    "shard",
    "kind",
    "_salt",
    "_block",
    "a.b",
)


def prose(seed: int, length: int, vocabulary: int = 5000) -> str:
    """Generate a text of `length` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace up to `n_edits` random words in `text` with words that occur nowhere else."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "ONE",
    "Two words",
    "  Éé É ǅ İ ß no\xa0break 漢字\u3000😀 e\u0301 \u0301x\x00y\x1fz\x85 ",
    "a ~ b~ ~~ <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> it's 12,5 ΟΔΟΣ",
    "same line\nsame line\n\n \n\nsame line\r\nsame line ",
    "la " * 3000,
    prose(1, 40_000),
)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text[, lang[, source]])` rows."""
    full_rows = [
        (*row, *("en", "site")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENT_COLUMNS).coalesce(partitions)


def with_clashing_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `CLASHING_COLUMNS` and `extra_columns` to `docs`, each with its own name as a literal value."""
    return docs.withColumns(
        {name: F.lit(name) for name in (*CLASHING_COLUMNS, *extra_columns)}
    )


def has_clashing_columns(row) -> bool:
    """Return whether the `CLASHING_COLUMNS` added by `with_clashing_columns` are unchanged in `row`."""
    return all(row[name] == name for name in CLASHING_COLUMNS)


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read all rows of a small Parquet table in `data_dir` into memory."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_texts(data_dir: str) -> dict[int, str]:
    """Return the document texts in `data_dir`, keyed by `doc_id`."""
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir)}
