"""Queries that run each corpus operator on the full tables of a data directory and return easily comparable results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.boilerplate import remove_boilerplate
from skytally.llm.decontamination import find_contamination
from skytally.llm.documents import read_texts
from skytally.llm.encoding import resolve_tokenizer_path
from skytally.llm.jaccard import jaccard_join
from skytally.llm.language import identify_languages, is_identified
from skytally.llm.licenses import find_licenses
from skytally.llm.packing import pack_by_retrieval
from skytally.llm.pii import SURROGATE_KEY_ENV_VAR, replace_personal_data
from skytally.llm.quality import COUNT_METRICS, apply_quality_rules
from skytally.llm.text_likelihood import fit_text_model
from skytally.llm.token_files import read_token_files, write_token_files
from skytally.llm.web_pages import pages_to_documents
from skytally.sources.datasets import dataset_path
from skytally.sources.scratch import new_scratch_path
from skytally.sources.table import read_table

TOKENIZER_FILE = "word_bpe_49k.json"

# This key is public, so surrogates generated with it are for demonstration only.
_DEMO_SURROGATE_KEY = "trial"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 on four-word shingles."""
    return jaccard_join(read_texts(spark, data_dir), width=4, threshold=0.85).groups


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 4,096-token sequences, with a checksum of its token ids."""
    chunks_df = pack_by_retrieval(
        read_texts(spark, data_dir), resolve_tokenizer_path(TOKENIZER_FILE), end_id=2
    )
    packing_cols = "doc_tokens", "sequence_id", "offset", "seed_id", "score"
    return chunks_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), *packing_cols
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with boilerplate (lines shared by many sources) removed."""
    return remove_boilerplate(read_texts(spark, data_dir)).select(
        "doc_id", "text", "n_removed_lines"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count metrics and failed rules. `base_failed` flags very short or repetitive texts."""
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    flag_cols = base_failed.alias("base_failed"), (F.col("kept") & ~base_failed).alias(
        "kept"
    )
    return apply_quality_rules(read_texts(spark, data_dir)).select(
        "doc_id", *COUNT_METRICS, *flag_cols, "failed_rules"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and raw page, using a text model fitted on a sample of the documents.

    Each row has either a `doc_id` or a `page_id`. A page's markup and URL serve as additional signals, in the same
    way as a document's `lang` and `source`.
    """
    docs_df = read_texts(spark, data_dir)
    pages_df = pages_to_documents(read_texts(spark, data_dir, "pages", "page_id"))
    model = fit_text_model(docs_df)
    page_languages_df = identify_languages(pages_df, model).withColumnRenamed(
        "doc_id", "page_id"
    )
    combined_df = identify_languages(docs_df, model).unionByName(
        page_languages_df, allowMissingColumns=True
    )
    prediction_cols = "language", "confidence", is_identified().alias("kept")
    return combined_df.select(
        "doc_id", "page_id", F.col("lang").alias("declared"), *prediction_cols
    )


def texts_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, using the key in `SKYTALLY_SURROGATE_KEY`."""
    key = os.environ.get(SURROGATE_KEY_ENV_VAR, _DEMO_SURROGATE_KEY).encode()
    replaced_df = replace_personal_data(read_texts(spark, data_dir), key)
    return replaced_df.select(
        "doc_id",
        "text",
        F.size("surrogates").cast("bigint").alias("n_replaced"),
        "surrogates",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the locations of the matches."""
    return find_licenses(read_texts(spark, data_dir)).select(
        "doc_id", "licenses", "license_matches"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word 10-gram overlap with the benchmark, a digest of the matched items, and the spans."""
    benchmark_df = read_table(spark, dataset_path(spark, data_dir, "benchmark"))
    return find_contamination(read_texts(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token ids, then read back each document's offset and a checksum of its ids."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_texts(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(TOKENIZER_FILE),
        end_id=1,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
