"""Tests for retrieval-based packing: each token is packed once, windows are full, and neighbours are ranked by BM25."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from math import log

import numpy as np
import pytest

from skytally.llm import queries
from skytally.llm.encoding import resolve_tokenizer_path
from skytally.llm.packing import assemble_sequences, pack_by_retrieval
from tests.compare import assert_rows_equal
from tests.llm.test_tokens import reference_token_ids
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_texts,
    with_clashing_columns,
)


def pack(docs, **options):
    return pack_by_retrieval(
        docs, resolve_tokenizer_path(queries.TOKENIZER_FILE), 2, **options
    )


def validate_and_get_lengths(pieces: list, texts: dict[int, str | None]) -> list[int]:
    """Assert that the pieces cover each document and sequence without gaps or overlaps; return the sequence lengths."""
    expected = dict(zip(texts, reference_token_ids(texts.values(), 2), strict=True))
    by_doc = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        ids = expected[piece.doc_id][4 * piece.start : 4 * (piece.start + piece.length)]
        assert (
            piece.ids == ids if "ids" in piece else piece.ids_crc32 == zlib.crc32(ids)
        )
        assert piece.length > 0 and 4 * piece.doc_tokens == len(expected[piece.doc_id])
        by_doc[piece.doc_id].append((piece.start, piece.length))
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))

    def contiguous_length(spans: list[tuple[int, int]]) -> int:
        starts, lengths = zip(*sorted(spans), strict=True)
        assert starts == tuple(accumulate(lengths[:-1], initial=0))
        return sum(lengths)

    assert {doc: 4 * contiguous_length(spans) for doc, spans in by_doc.items()} == {
        doc: len(i) for doc, i in expected.items()
    }
    return [contiguous_length(spans) for spans in by_sequence.values()]


def brute_force_scores(texts: dict[int, str], seed_id: int) -> dict[int, float]:
    """Return the BM25 score of every other document, using all terms of the seed document as the query."""
    term_freqs = {doc_id: Counter(text.split()) for doc_id, text in texts.items()}
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    avg_len = np.mean([tf.total() for tf in term_freqs.values()])
    idf = {
        term: log(
            1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        for term in term_freqs[seed_id]
    }

    def score(tf: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_len)
        return sum(
            weight * tf[term] * 2.2 / (tf[term] + length_norm)
            for term, weight in idf.items()
        )

    return {doc_id: score(tf) for doc_id, tf in term_freqs.items() if doc_id != seed_id}


def test_query_packs_all_tokens_and_pads_at_most_one_sequence(spark, sample_dir):
    pieces_df = queries.packed_pieces(spark, sample_dir)
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    assert pieces_df.dtypes[:7] == [(name, "bigint") for name in columns]
    assert set(
        sorted(validate_and_get_lengths(pieces_df.collect(), read_texts(sample_dir)))[
            1:
        ]
    ) == {4096}


def test_windows_group_by_topic_across_shards_regardless_of_partitioning(
    spark, at_scale
):
    texts = {
        doc_id: prose(doc_id, 60, vocabulary=20).replace("w", "abcdef"[doc_id % 6])
        for doc_id in range(240)
    }
    pieces = pack(
        documents(spark, texts.items()), window=512, shard_bytes=40_000
    ).collect()
    lengths = validate_and_get_lengths(pieces, texts)
    assert max(lengths) == 512 and 1 < sum(length < 512 for length in lengths) <= 3
    assert (
        np.mean(
            [piece.doc_id % 6 == piece.seed_id % 6 for piece in pieces if piece.offset]
        )
        > 0.85
    )
    assert_rows_equal(
        pack(
            documents(spark, reversed(texts.items()), 1), window=512, shard_bytes=40_000
        ),
        pieces,
    )


def test_window_is_filled_in_bm25_score_order(spark):
    texts = {
        doc_id: prose(doc_id, 4 + doc_id % 9, vocabulary=60) for doc_id in range(40)
    }
    term_freqs = {doc_id: Counter(text.split()) for doc_id, text in texts.items()}
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    avg_len = np.mean([tf.total() for tf in term_freqs.values()])

    def score(tf: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_len)
        idf = {
            term: log(1 + (40 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            for term in term_freqs[0]
        }
        return sum(
            weight * tf[term] * 2.2 / (tf[term] + length_norm)
            for term, weight in idf.items()
        )

    seed, *neighbours = (
        pack(documents(spark, texts.items())).orderBy("offset").collect()
    )
    assert (seed.doc_id, seed.score) == (0, None)
    assert [piece.score for piece in neighbours] == pytest.approx(
        [score(term_freqs[p.doc_id]) for p in neighbours], rel=1e-5
    )
    assert neighbours == sorted(
        neighbours, key=lambda piece: (-piece.score, piece.doc_id)
    )


def test_long_seed_uses_all_terms_as_query(spark):
    texts = {
        doc_id: prose(doc_id, 40 if doc_id else 400, vocabulary=600)
        for doc_id in range(30)
    }
    assert len(set(texts[0].split())) > 250
    expected = brute_force_scores(texts, 0)
    _, *neighbours = (
        pack(documents(spark, texts.items()), window=1 << 14)
        .orderBy("offset")
        .collect()
    )
    assert [piece.doc_id for piece in neighbours] == sorted(
        expected, key=lambda doc_id: -expected[doc_id]
    )
    assert {piece.doc_id: piece.score for piece in neighbours} == pytest.approx(
        expected, rel=1e-5
    )


@pytest.mark.parametrize("hits_run_out", [False, True])
def test_neighbours_are_top_ranked_across_all_shards(spark, monkeypatch, hits_run_out):
    if hits_run_out:
        monkeypatch.setattr("skytally.llm.packing._LEAST_DEPTH", 2)
    texts = {
        doc_id: prose(doc_id, 10 + doc_id % 19, vocabulary=150) for doc_id in range(90)
    }
    pieces = pack(
        documents(spark, texts.items()), window=1024, shard_bytes=12_000
    ).collect()
    validate_and_get_lengths(pieces, texts)
    windows = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        windows[piece.sequence_id].append(piece)
    scores = {
        seed_id: brute_force_scores(texts, seed_id)
        for seed_id in {piece.seed_id for piece in pieces}
    }
    remaining_pieces = Counter(piece.doc_id for piece in pieces)

    def is_best_available(piece) -> bool:
        seed_scores = scores[piece.seed_id]
        best = max(
            score for doc_id, score in seed_scores.items() if remaining_pieces[doc_id]
        )
        return (piece.score, seed_scores[piece.doc_id]) == pytest.approx(
            (best, best), rel=1e-5
        )

    # Some interleaving of the windows must exist in which none skips a higher-scoring document that is still available.
    for _ in pieces:
        ready = [
            queue
            for queue in windows.values()
            if queue and (queue[0].offset == 0 or is_best_available(queue[0]))
        ]
        assert ready
        remaining_pieces[ready[0].pop(0).doc_id] -= 1


def test_edge_case_rows_and_many_duplicates(spark):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *["the same text"] * 300]))
    docs = documents(
        spark, [*texts.items(), (3, "one"), (5, "A lesser text"), (None, "nameless")]
    )
    pieces = pack(
        with_clashing_columns(docs, "offset"), window=64, shard_bytes=20_000
    ).collect()
    assert max(validate_and_get_lengths(pieces, texts)) == 64
    assert (
        max(
            Counter(
                piece.sequence_id >> 31 for piece in pieces if not piece.start
            ).values()
        )
        < 80
    )


def test_sequences_are_assembled_and_padded(spark):
    pieces = pack(documents(spark, [(1, "a b c"), (2, None), (3, "a b")]), window=5)
    a, b, c, eos = np.frombuffer(reference_token_ids(["a b c"], 2)[0], "<u4").tolist()
    actual = [
        (*row[:4], np.frombuffer(row.ids, "<u4").tolist())
        for row in assemble_sequences(pieces, 9, 5).collect()
    ]
    assert_rows_equal(
        actual,
        [
            (0, 5, [1, 3], [0, 4], [a, b, c, eos, a]),
            (1, 3, [3, 2], [0, 2], [b, eos, eos, 9, 9]),
        ],
    )


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_empty_input_or_empty_texts(spark, texts):
    assert sum(
        validate_and_get_lengths(pack(documents(spark, texts.items())).collect(), texts)
    ) == len(texts)
