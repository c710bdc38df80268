"""Tests for cross-shard search: scores match BM25, and each task processes a bounded part of the corpus at a time."""

import mmap
import weakref
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm import bm25, retrieval
from skytally.llm.batches import split_words
from skytally.llm.bm25 import Index, Queries
from skytally.sources.scratch import materialise
from tests.llm.test_packing import brute_force_scores, validate_and_get_lengths, pack
from tests.llm.texts import documents, prose


def build_search(
    spark, texts: list[str], docs_per_shard: int
) -> retrieval.NeighbourSearch:
    """Build a search with all shards in one partition, so that a single task reads them."""
    indexes = [
        Index.of(
            np.array(ids), split_words(pa.array([texts[doc_id] for doc_id in ids]))
        ).to_bytes()
        for ids in batched(range(len(texts)), docs_per_shard)
    ]
    shards = materialise(
        spark.createDataFrame(pa.table({"index": indexes})).coalesce(1), "shards"
    ).coalesce(1)
    return retrieval.NeighbourSearch(
        shards, np.arange(len(texts)), np.mean([len(text.split()) for text in texts])
    )


@pytest.mark.parametrize("block_docs", [90, 270])
def test_filtered_shards_are_batched_and_scored_exactly(spark, monkeypatch, block_docs):
    class BlockSizeChecker(retrieval._Leaders):
        def add(self, queries, positions, scores):
            if len(positions) != block_docs:
                raise ValueError(f"{len(positions)} documents were scored at once")
            super().add(queries, positions, scores)

    monkeypatch.setattr(retrieval, "_Leaders", BlockSizeChecker)
    monkeypatch.setattr(retrieval, "_BLOCK_DOCS", block_docs, raising=False)
    texts = [
        f"{prose(doc_id, 9, vocabulary=12)} {prose(doc_id, doc_id % 50, 3000)}"
        for doc_id in range(360)
    ]
    unused = np.arange(360) % 4 > 0
    hits = build_search(spark, texts, 8).neighbours(
        list(range(200)), [20] * 200, unused
    )
    for seed in range(0, 200, 4):
        scores = brute_force_scores(dict(enumerate(texts)), seed)
        top_scores = sorted(
            (score for doc_id, score in scores.items() if unused[doc_id]), reverse=True
        )[:20]
        assert hits[seed]["score"].tolist() == pytest.approx(top_scores)
        assert [
            scores[position] for position in hits[seed]["place"] if unused[position]
        ] == pytest.approx(top_scores)


def make_trilingual_texts(count: int) -> list[str]:
    """Generate texts that cycle through three vocabularies. All share the most frequent word; some mix vocabularies."""
    texts = [
        prose(doc_id, 20 + doc_id % 30, vocabulary=30).replace("w", "abc"[doc_id % 3])
        for doc_id in range(count)
    ]
    return [
        f"{'de ' * 9}{text} {prose(doc_id, doc_id % 7, 3000)} {'' if doc_id % 10 else texts[doc_id - 1][:12]}"
        for doc_id, text in enumerate(texts)
    ]


def test_seeds_are_grouped_by_vocabulary_despite_shared_most_frequent_term():
    doc_ids = np.arange(150)
    index = Index.of(doc_ids, split_words(pa.array(make_trilingual_texts(150))))
    queries, order = Queries.grouped([terms for _, terms in index.terms_of(doc_ids)])
    groups = [group.tolist() for group in np.split(order, queries.bounds[1:-1])]
    assert sorted(groups) == [doc_ids[language::3].tolist() for language in range(3)]


def test_scores_are_exact_within_and_across_languages(spark):
    texts = make_trilingual_texts(150)
    hits = build_search(spark, texts, 40).neighbours(
        list(range(150)), [150] * 150, np.ones(150, bool)
    )
    for seed in range(0, 150, 5):
        scores = {
            position: score
            for position, score in hits[seed].tolist()
            if position != seed
        }
        assert scores == pytest.approx(brute_force_scores(dict(enumerate(texts)), seed))
        assert list(scores) == sorted(
            scores, key=lambda position: (-scores[position], position)
        )


def test_term_shared_by_all_languages_skips_posting_list_traversal(spark, monkeypatch):
    class PostingLengthChecker(bm25._Chunks):
        def __init__(self, lengths, postings, width):
            if lengths.max() > 50:
                raise ValueError(
                    f"a list of {lengths.max()} postings was left to follow"
                )
            super().__init__(lengths, postings, width)

    monkeypatch.setattr(bm25, "_Chunks", PostingLengthChecker)
    texts = make_trilingual_texts(150)
    hits = build_search(spark, texts, 40).neighbours(
        list(range(150)), [150] * 150, np.ones(150, bool)
    )
    for seed in range(3):
        scores = {
            position: score
            for position, score in hits[seed].tolist()
            if position != seed
        }
        assert scores == pytest.approx(brute_force_scores(dict(enumerate(texts)), seed))


def test_search_does_not_reread_indexes_for_term_counts(spark, monkeypatch):
    read_indexes = retrieval._indexes
    n_reads = spark.sparkContext.accumulator(0)

    def read_and_count(batches):
        for index in read_indexes(batches):
            n_reads.add(1)
            yield index

    texts = [prose(doc_id, 30, vocabulary=90) for doc_id in range(50)]
    search = build_search(spark, texts, 10)
    monkeypatch.setattr(retrieval, "_indexes", read_and_count)
    (hits,) = search.neighbours([0], [49], np.arange(50) > 0)
    assert dict(hits.tolist()) == pytest.approx(
        brute_force_scores(dict(enumerate(texts)), 0)
    )
    # Each of the five indexes is read once to look up the seed's terms and once for scoring.
    assert n_reads.value == 2 * 5


def test_shards_of_one_large_partition_are_split_across_tasks(spark, monkeypatch):
    read_indexes = retrieval._indexes

    def read_with_doc_limit(batches):
        indexes = list(read_indexes(batches))
        if (n_docs := sum(len(index.doc_ids) for index in indexes)) > 240 // 4:
            raise ValueError(f"one task searched {n_docs} documents")
        yield from indexes

    monkeypatch.setattr(retrieval, "_indexes", read_with_doc_limit)
    texts = {doc_id: prose(doc_id, 60) for doc_id in range(240)}
    validate_and_get_lengths(
        pack(
            documents(spark, texts.items(), 1), window=1024, shard_bytes=4000
        ).collect(),
        texts,
    )


def test_hits_are_garbage_collected_before_next_search(spark, monkeypatch):
    neighbours = retrieval.NeighbourSearch.neighbours
    hit_refs = []
    live_counts = []

    def search_and_track_hits(*args):
        live_counts.append(sum(ref() is not None for ref in hit_refs))
        hit_refs.extend(map(weakref.ref, hits := neighbours(*args)))
        return hits

    monkeypatch.setattr(retrieval.NeighbourSearch, "neighbours", search_and_track_hits)
    pack(
        documents(spark, [(doc_id, prose(doc_id, 10)) for doc_id in range(8)]),
        window=128,
    )
    assert len(live_counts) > 1 and not any(live_counts)


def test_task_reads_indexes_in_bounded_batches(spark, monkeypatch):
    read_indexes = retrieval._indexes

    def read_with_size_limit(batches):
        for batch in batches:
            if batch.nbytes > 2 << 20:
                raise ValueError(f"{batch.num_rows} indexes arrived at once")
            yield from read_indexes([batch])

    monkeypatch.setattr(retrieval, "_indexes", read_with_size_limit)
    texts = [prose(doc_id % 11, 40_000, vocabulary=10**9) for doc_id in range(12)]
    (hits,) = build_search(spark, texts, 1).neighbours([0], [1], np.arange(12) > 0)
    assert hits["place"].tolist() == [11]


def test_search_returns_freed_worker_memory_to_os(spark, monkeypatch):
    release_memory = retrieval.release_memory
    released_bytes = spark.sparkContext.accumulator(0)

    def resident_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    def fragment_heap_and_release() -> None:
        # Live allocations fragment the heap, so the allocator cannot return the freed memory on its own.
        live_buffers = [b"x" * (50_000 + n) for n in range(2000)][::-50]
        rss_before = resident_bytes()
        release_memory()
        released_bytes.add(rss_before - resident_bytes())
        live_buffers.clear()

    monkeypatch.setattr(retrieval, "release_memory", fragment_heap_and_release)
    (hits,) = build_search(spark, ["a b", "c", "a"], 2).neighbours(
        [0], [1], np.arange(3) > 0
    )
    assert hits["place"].tolist() == [2]
    assert released_bytes.value > 80 << 20
