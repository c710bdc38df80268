"""Round-trip tests for encoding, bit packing and token files against the reference tokenizer."""

import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from skytally.llm import encoding, queries, token_format
from skytally.llm.encoding import (
    Encoder,
    read_tokenizer_definition,
    resolve_tokenizer_path,
)
from skytally.llm.token_files import (
    read_document,
    read_manifest,
    read_token_files,
    write_token_files,
)
from skytally.llm.token_format import TokenReader, TokenWriter, pack, unpack
from skytally.session import temporary_settings
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_texts,
    with_clashing_columns,
)


def reference_token_ids(
    texts, eos_id: int, tokenizer_file: str = queries.TOKENIZER_FILE
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoded.ids, eos_id], "<u4").tobytes() for encoded in encodings]


def reference_token_layout(
    texts: dict[int, str | None],
) -> list[tuple[int, int, int, bytes]]:
    ids = reference_token_ids([texts[doc_id] for doc_id in sorted(texts)], 1)
    lengths = [len(id_bytes) // 4 for id_bytes in ids]
    return list(
        zip(sorted(texts), accumulate(lengths, initial=0), lengths, ids, strict=False)
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder = Encoder(read_tokenizer_definition(resolve_tokenizer_path(name)))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    fragments = st.sampled_from(
        [" ", "\n", "\t", "\x1c", "\xa0", "\u0301", "~", "'s", "Σ", "<|endoftext|>"]
    )

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(fragments | st.text(max_size=4), max_size=12).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def check_matches_reference(texts):
        actual = encoder.encode(pa.array(texts, pa.string()), 7).to_pylist()
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected

    check_matches_reference()


@pytest.mark.parametrize("added", [[], ["the"], ["the."]])
def test_fast_path_for_alphabetic_words_matches_reference_tokenizer(added):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    tokenizer.add_tokens(added)
    encoder = Encoder(tokenizer.to_str())
    assert encoder._by_model == (not added)

    @settings(max_examples=200, deadline=None)
    @given(
        st.lists(
            st.text(encoding._LETTERS) | st.text("theTÉß'.,?×", max_size=6), max_size=20
        ).map(" ".join)
    )
    def check_matches_reference(text):
        actual = np.frombuffer(encoder.encode(pa.array([text]), 7)[0].as_py(), "<u4")
        assert actual.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            7,
        ]

    check_matches_reference()


def test_encoder_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(encoding, "_MEMORY_BYTES", 2000)
    encoder = Encoder(
        read_tokenizer_definition(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    )
    texts = [prose(seed, 300, vocabulary=400) for seed in range(6)]
    assert [
        encoder.encode(pa.array([text]), 1)[0].as_py() for text in texts
    ] == reference_token_ids(texts, 1)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_round_trips_at_exact_bit_width(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 23), 2**bits - 1
    ).astype("<u4")
    packed = pack(ids, bits)
    assert packed == sum(
        int(token_id) << bits * i for i, token_id in enumerate(ids)
    ).to_bytes(3 * bits, "little")
    assert unpack(packed, bits).tolist() == ids.tolist()


def test_pack_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8], "<u4"), 3)


def test_reader_supports_arbitrary_range_reads(monkeypatch):
    monkeypatch.setattr(token_format, "BLOCK_IDS", 20)
    ids = np.arange(1000, 1070, dtype="<u4")
    stream = io.BytesIO()
    writer = TokenWriter(stream, 11)
    writer.add(np.array([3, 5]), ids[:45], np.array([0, 1, 45]))
    writer.add(np.array([9]), ids[45:], np.array([0, 25]))
    assert writer.finish() == (3, 9, 3, 70)
    reader = TokenReader(stream)
    assert all(
        np.array_equal(reader.ids(start, end), ids[start:end])
        for start in range(71)
        for end in range(start, 71)
    )
    assert reader.document(5).tolist() == ids[1:45].tolist()
    with pytest.raises(KeyError):
        reader.document(4)
    with pytest.raises(ValueError, match="no whole token file"):
        TokenReader(io.BytesIO(stream.getvalue()[:-1]))


def test_query_matches_reference_tokenizer(spark, sample_dir):
    index_df = queries.token_file_index(spark, sample_dir)
    assert index_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert_rows_equal(
        index_df,
        [
            (*location, zlib.crc32(ids))
            for *location, ids in reference_token_layout(read_texts(sample_dir))
        ],
    )


def test_edge_case_rows_round_trip_across_files_ignoring_orphaned_file(
    spark, at_scale, tmp_path
):
    texts = dict(enumerate(EDGE_CASE_TEXTS, -3))
    output_dir = str(tmp_path / "two words")
    docs = documents(
        spark,
        [
            *reversed(texts.items()),
            (0, "one"),
            (2, "A lesser text"),
            (None, "nameless"),
        ],
    )
    Path(output_dir).mkdir()
    Path(output_dir, "part-00000-lost.tokens").write_bytes(b"cut off")
    write_token_files(
        with_clashing_columns(docs, "start"),
        output_dir,
        resolve_tokenizer_path(queries.TOKENIZER_FILE),
        1,
    )
    assert_rows_equal(
        [
            (*location, bytes(ids))
            for *location, ids in read_token_files(spark, output_dir).collect()
        ],
        reference_token_layout(texts),
    )
    manifest = read_manifest(spark, output_dir).collect()
    assert len(manifest) > 3 and {entry.bits for entry in manifest} == {16}
    assert (
        read_document(spark, output_dir, 4).tobytes()
        == reference_token_ids([texts[4]], 1)[0]
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            docs, output_dir, resolve_tokenizer_path(queries.TOKENIZER_FILE), 1
        )


def test_single_task_writes_multiple_files_of_bounded_size(spark, tmp_path):
    texts = {doc_id: prose(doc_id, doc_id % 20) for doc_id in range(300)}
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(
            documents(spark, texts.items()),
            str(tmp_path),
            resolve_tokenizer_path(queries.TOKENIZER_FILE),
            1,
            3000,
        )
    sizes = [path.stat().st_size for path in tmp_path.glob("part-00000-*.tokens")]
    assert len(sizes) > 4 and max(sizes) < 4500
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)), reference_token_layout(texts)
    )
    assert (
        read_document(spark, str(tmp_path), 199).tobytes()
        == reference_token_ids([texts[199]], 1)[0]
    )


def test_output_is_complete_after_task_retries(spark, at_scale, tmp_path, monkeypatch):
    def fail_first_attempt(writer, finish=TokenWriter.finish):
        assert TaskContext.get().attemptNumber() > 0
        return finish(writer)

    monkeypatch.setattr(TokenWriter, "finish", fail_first_attempt)
    texts = {doc_id: prose(doc_id, 9) for doc_id in range(20)}
    write_token_files(
        documents(spark, texts.items()),
        str(tmp_path),
        resolve_tokenizer_path(queries.TOKENIZER_FILE),
        1,
    )
    assert (
        len(list(tmp_path.glob("*.tokens")))
        == 2 * read_manifest(spark, str(tmp_path)).count()
    )
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)), reference_token_layout(texts)
    )


def test_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(queries.TOKENIZER_FILE),
        1,
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
