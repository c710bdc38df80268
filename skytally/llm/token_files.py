"""Write a corpus as bit-packed token ids ordered by `doc_id`, and read it back.

    corpus_dir/part-00000-0000-<attempt>.tokens    one file per `doc_id` range; see `token_format`
    corpus_dir/manifest/                           Parquet: the committed files and their offsets in the corpus

Each task attempt writes its own files. The manifest is written last and lists only the files from attempts that
Spark accepted, so a lost executor leaves at most an orphaned file that is never read.
Executors access the directory through PyArrow file systems: a shared mount, HDFS, S3 or GCS.
"""

from collections.abc import Iterator
from itertools import chain, pairwise
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.batches import split_batches
from skytally.llm.documents import deduplicate_by_id
from skytally.llm.encoding import (
    Encoder,
    ids_to_binary,
    binary_to_ids,
    read_tokenizer_definition,
    broadcast_encoder,
)
from skytally.llm.token_format import TokenReader, TokenWriter
from skytally.operators.ordering import with_running_totals
from skytally.sources import files
from skytally.sources.scratch import materialise

FILE_BYTES = 256 << 20

_INDEX_ENTRY_BYTES = 16
_FILE_COLUMNS = ("file", "first_doc_id", "last_doc_id", "n_docs", "n_tokens")
_TEXT_BYTES_PER_BATCH = 8 << 20
_IDS_PER_BATCH = 1 << 20


def _resolve_path(base_uri: str, file_name: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(f"{base_uri}/{file_name}", safe=":/@"))


def write_token_files(
    docs_df: DataFrame,
    corpus_dir: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each text with the vocabulary at `tokenizer_path`, append `end_id`, and write the ids to `corpus_dir`.

    Ids use the minimum bit width that fits the whole vocabulary and `end_id`. A task rolls over to a new file once
    the current one reaches `file_bytes`, which bounds the index that a writer or reader holds in memory. Raises
    `FileExistsError` if `corpus_dir` holds a completed corpus; the directory can be reused after a failed run.

    A null or empty text is encoded as just `end_id`, and long texts are never truncated. Rows are deduplicated by
    `doc_id`, keeping the lexicographically greatest text. Rows with a null id are dropped and other columns are
    ignored. Empty input produces an empty manifest.
    """
    if file_bytes < 1:
        raise ValueError("file_bytes must be positive")
    spark = docs_df.sparkSession
    base_uri = files.qualify_path(spark, corpus_dir)
    if files.exists(spark, f"{base_uri}/manifest"):
        raise FileExistsError(f"{base_uri} holds a corpus already")
    bit_width = max(
        Encoder(read_tokenizer_definition(tokenizer_path)).greatest_id(), end_id, 1
    ).bit_length()
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def write_file(file_index: int, chunks: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        file_name = f"part-{TaskContext.get().partitionId():05d}-{file_index:04d}-{uuid4().hex}.tokens"
        file_system, path = _resolve_path(base_uri, file_name)
        file_system.create_dir(path.rpartition("/")[0])
        with file_system.open_output_stream(path) as stream:
            writer, remaining_bytes = TokenWriter(stream, bit_width), file_bytes
            while remaining_bytes > 0 and (chunk := next(chunks, None)) is not None:
                token_ids, offsets = binary_to_ids(
                    get_encoder().encode(chunk["text"], end_id)
                )
                writer.add(chunk["doc_id"].to_numpy(), token_ids, offsets)
                remaining_bytes -= (
                    len(token_ids) * bit_width // 8
                    + chunk.num_rows * _INDEX_ENTRY_BYTES
                )
            summary = writer.finish()
        return pa.record_batch(
            [[value] for value in (file_name, *summary)], _FILE_COLUMNS
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A file can exceed `file_bytes` by its last chunk, so keep chunks well below that size.
        chunks = split_batches(batches, min(_TEXT_BYTES_PER_BATCH, file_bytes // 8 + 1))
        for file_index, first_chunk in enumerate(chunks):
            yield write_file(file_index, chain([first_chunk], chunks))

    sorted_df = (
        deduplicate_by_id(docs_df)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    schema = ", ".join(
        f"{name} {'string' if name == 'file' else 'bigint'}" for name in _FILE_COLUMNS
    )
    files_df = materialise(sorted_df.mapInArrow(write_partition, schema), "token-files")
    offsets_df = with_running_totals(files_df, ["first_doc_id"], {"end": "n_tokens"})
    manifest_df = offsets_df.select(
        *_FILE_COLUMNS,
        (F.col("end") - F.col("n_tokens")).alias("start"),
        F.lit(bit_width).alias("bits"),
    )
    manifest_df.write.parquet(f"{base_uri}/manifest")


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each `file`'s `first_doc_id`, `last_doc_id`, `n_docs`, `n_tokens`, `start` (token offset) and `bits`."""
    return spark.read.parquet(f"{corpus_dir}/manifest")


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read one row per document in `corpus_dir`: `doc_id`, `start` (token offset in the corpus), `n_tokens` and `ids`.

    `ids` are little-endian unsigned 32-bit integers. Each file is read by a single task, in batches of bounded size.
    """
    base_uri = files.qualify_path(spark, corpus_dir)

    def read_file(file_name: str, file_offset: int) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_path(base_uri, file_name)
        with file_system.open_input_file(path) as stream:
            reader = TokenReader(stream)
            batch_starts = np.flatnonzero(
                np.diff(reader.starts[:-1] // _IDS_PER_BATCH, prepend=-1)
            )
            for start, end in pairwise([*batch_starts, len(reader.doc_ids)]):
                offsets = reader.starts[start : end + 1]
                token_ids = ids_to_binary(
                    reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                columns = [
                    reader.doc_ids[start:end],
                    file_offset + offsets[:-1],
                    np.diff(offsets),
                    token_ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from read_file(entry["file"], entry["start"])

    manifest_df = read_manifest(spark, corpus_dir).select("file", "start")
    repartitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_document(spark: SparkSession, corpus_dir: str, doc_id: int) -> np.ndarray:
    """Read one document's token ids, loading only its file's index and its own bytes. Raises `KeyError` if absent."""
    matching_files_df = read_manifest(spark, corpus_dir).filter(
        F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
    )
    if (entry := matching_files_df.first()) is None:
        raise KeyError(doc_id)
    file_system, path = _resolve_path(
        files.qualify_path(spark, corpus_dir), entry["file"]
    )
    with file_system.open_input_file(path) as stream:
        return TokenReader(stream).document(doc_id)
