"""Per-language text likelihoods from a naive Bayes model over hashed byte trigrams of a text's letters."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.llm.batches import split_batches
from skytally.llm.documents import sanitize_text
from skytally.sources.scratch import materialise

UNDETERMINED = "und"

_BUCKET_BITS = 16
_SMOOTHING = 0.01
_LETTER_OR_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


class TextModel(NamedTuple):
    """The `languages` (`UNDETERMINED` first) and the `log_odds` per trigram bucket and language, relative to uniform."""

    languages: list[str]
    log_odds: np.ndarray


def language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag such as `en-GB`, or an empty string if there is none."""
    code = F.lower(
        F.regexp_extract(tag.cast("string"), r"\A\s*([A-Za-z]{2,8})(?![A-Za-z])", 1)
    )
    return F.coalesce(F.nullif(code, F.lit(UNDETERMINED)), F.lit(""))


def _hash_trigrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's trigram hash buckets, after lowercasing its words and surrounding each with single spaces."""
    for text in pc.utf8_lower(texts).cast(pa.binary()):
        words = text.as_py().translate(_LETTER_OR_SPACE).split()
        codes = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.uint32)
        trigrams = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
        yield trigrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for language in pc.unique(batch["language"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            buckets, counts = np.unique(
                np.concatenate(list(_hash_trigrams(texts))).astype(np.int32),
                return_counts=True,
            )
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "count": counts,
                }
            )


def _sample_per_language(
    df: DataFrame, row_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample the `sample_size` lowest-hash ids per language. Only about twice that many are ranked, at any scale."""
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(2**53)) / 2**53
    row_count = F.map_from_arrays(
        F.lit(list(row_counts)).cast("array<string>"), F.lit(list(row_counts.values()))
    )[F.col("language")]
    row_number = F.row_number().over(
        Window.partitionBy("language").orderBy(hash_fraction, "doc_id")
    )
    candidates_df = (
        df.select("doc_id", "language")
        .filter(hash_fraction * row_count < 2 * sample_size + 50)
        .distinct()
    )
    return (
        candidates_df.withColumn("turn", row_number)
        .filter(F.col("turn") <= sample_size)
        .drop("turn")
    )


def fit_text_model(
    labelled_df: DataFrame,
    label_col: str = "lang",
    rows_per_language: int = 1000,
    max_languages: int | None = None,
) -> TextModel:
    """Fit the model on a hash-based sample of at most `rows_per_language` full texts per labelled language.

    Rows without an id or a label are ignored. If none remain, the model contains only `UNDETERMINED`. The model
    uses 256 KiB per language. Raises `ValueError` if `max_languages` is set and the data has more languages.
    """
    df = labelled_df.select(
        "doc_id",
        language_code(F.col(label_col)).alias("language"),
        sanitize_text().alias("text"),
    )
    df = df.filter("doc_id IS NOT NULL AND language != ''")
    row_counts = dict(df.groupBy("language").count().collect())
    if max_languages is not None and len(row_counts) > max_languages:
        raise ValueError(
            f"{label_col} names {len(row_counts)} languages, but max_languages is {max_languages}"
        )
    languages = sorted(row_counts)
    sample_keys_df = materialise(
        _sample_per_language(df, row_counts, rows_per_language), "language-sample"
    )
    sample_df = df.join(
        F.broadcast(sample_keys_df), sample_keys_df.columns, "left_semi"
    )
    deduplicated_df = sample_df.groupBy(*sample_keys_df.columns).agg(
        F.max("text").alias("text")
    )
    partial_counts_df = deduplicated_df.mapInArrow(
        _count_trigrams, "language string, bucket int, count bigint"
    )
    totals = (
        partial_counts_df.groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((1 << _BUCKET_BITS, 1 + len(languages)))
    language_indices = (
        1 + pc.index_in(totals["language"], pa.array(languages, pa.string())).to_numpy()
    )
    counts[totals["bucket"].to_numpy(), language_indices] = totals["count"].to_numpy()
    # `UNDETERMINED` has a uniform trigram distribution, so it scores highest when no known language fits.
    counts[:, 0] = 1
    odds = (1 - _SMOOTHING) * counts / np.maximum(
        counts.mean(axis=0), 1e-12
    ) + _SMOOTHING
    return TextModel([UNDETERMINED, *languages], np.log(odds).astype(np.float32))


def log_likelihoods(spark: SparkSession, model: TextModel, text: Column) -> Column:
    """Return a non-null text's log likelihood in each of the model's languages, up to a shared additive constant."""
    log_odds_bc = spark.sparkContext.broadcast(model.log_odds)

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for buckets in _hash_trigrams(texts):
            unique_buckets, counts = np.unique(buckets, return_counts=True)
            # Each byte appears in three trigrams, so divide by 3 to count it only once.
            scores.append(
                counts @ log_odds_bc.value[unique_buckets].astype(np.float64) / 3
            )
        return pa.array(scores, pa.list_(pa.float64()))

    return score(text)
