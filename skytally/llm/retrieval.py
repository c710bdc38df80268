"""Exact BM25 search over a whole corpus: broadcast a batch of queries to every shard, then merge the top-k hits.

A document is identified by its position in the sorted array of all document ids (the `place` field of a hit).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import lengths_to_offsets, release_memory
from skytally.llm.bm25 import (
    ScoringBlock,
    Candidates,
    CorpusStatistics,
    Index,
    Queries,
    find_terms,
)
from skytally.session import parallelism, temporary_settings
from skytally.sources.scratch import SHUFFLE_CLEANUP_SETTINGS, materialise

_HIT = np.dtype([("place", "<i8"), ("score", "<f8")])

# Shards are scored in blocks of up to roughly this size, so a query's terms are looked up once per block.
_BLOCK_POSTINGS, _BLOCK_DOCS = 1 << 20, 1 << 13

# Each index takes megabytes. At Spark's default batch sizes, the JVM and Python would each hold dozens in memory.
_SMALL_BATCHES = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}
_ARRAYS_PER_BATCH = 256


def _indexes(batches: Iterable[pa.RecordBatch]) -> Iterator[Index]:
    return (
        Index.from_bytes(serialized.as_py())
        for batch in batches
        for serialized in batch["index"]
    )


def _scores(
    shards: Iterable[Candidates], queries: Queries
) -> Iterator[tuple[range, np.ndarray, Iterator[np.ndarray]]]:
    """Yield `ScoringBlock.scores` for all candidates in size-bounded blocks, freeing each before reading the next."""
    buffered, n_postings, n_docs = [], 0, 0
    for shard in shards:
        buffered.append(shard)
        n_postings = n_postings + len(shard.postings)
        n_docs = n_docs + len(shard.places)
        if n_postings >= _BLOCK_POSTINGS or n_docs >= _BLOCK_DOCS:
            yield from ScoringBlock(buffered, queries).scores()
            buffered, n_postings, n_docs = [], 0, 0
    if buffered:
        yield from ScoringBlock(buffered, queries).scores()


def _pairs_to_batches(
    pairs: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(pairs, _ARRAYS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(
            [{"key": key, "array": array.tobytes()} for key, array in chunk]
        )


def _rows_to_pairs(
    rows: pa.RecordBatch | pa.Table, dtype: np.dtype
) -> Iterator[tuple[int, np.ndarray]]:
    arrays = (np.frombuffer(array.as_buffer(), dtype) for array in rows["array"])
    return zip(rows["key"].to_pylist(), arrays, strict=True)


def _balanced_split_conf(shards_df: DataFrame) -> dict[str, str]:
    """Return Spark settings that give each core an equal share of the files in `shards_df`, plus at most one file.

    Spark sorts files by size, so coalescing its default splits would give one straggler task all the largest files.
    """
    files_df = shards_df.select("_metadata.file_path", "_metadata.file_size").distinct()
    total_bytes, max_file_bytes = (
        files_df.agg(F.sum("file_size"), F.max("file_size")).fillna(1).first()
    )
    return {
        "spark.sql.files.maxPartitionBytes": str(
            total_bytes // parallelism(shards_df.sparkSession) + max_file_bytes
        ),
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "0",
    }


def _vocabulary(shards_df: DataFrame) -> DataFrame:
    """Return each term's `hash` and its corpus-wide document frequency (`holders`)."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in _indexes(batches):
            yield pa.record_batch(
                {
                    "hash": index.hashes.view(np.int64),
                    "holders": index.holders.astype(np.int64),
                }
            )

    terms_df = shards_df.mapInArrow(extract_terms, "hash bigint, holders bigint")
    return (
        terms_df.groupBy("hash")
        .agg(F.sum("holders").alias("holders"))
        .sortWithinPartitions("hash")
    )


def _top_k_threshold(scores: np.ndarray, k: int) -> float:
    """Return the minimum score needed to rank in the top `k`."""
    return np.partition(scores, -k)[-k] if len(scores) > k else 0.0


def _top_k_indices(positions: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` hits, in any order. Ties are broken by lowest document position."""
    (indices,) = (scores >= _top_k_threshold(scores, k)).nonzero()
    return (
        indices
        if len(indices) <= k
        else indices[np.lexsort((positions[indices], -scores[indices]))[:k]]
    )


def _sort_hits(hits: np.ndarray) -> np.ndarray:
    """Sort hits by descending score, then by document position."""
    return hits.take(np.lexsort((hits["place"], -hits["score"])))


class _Leaders:
    """Running top-k hits per query. A hit scoring below the query's entry in `_floors` cannot enter its top k."""

    def __init__(self, limits: np.ndarray):
        self._depths = limits.tolist()
        self._starts = lengths_to_offsets(2 * limits).tolist()
        self._places, self._scores = np.empty(self._starts[-1], np.int64), np.empty(
            self._starts[-1]
        )
        self._ends = self._starts[:-1]
        self._floors = [0.0] * len(limits)

    def add(
        self, queries: range, positions: np.ndarray, scores: Iterable[np.ndarray]
    ) -> None:
        for query, query_scores in zip(queries, scores, strict=True):
            start = self._starts[query]
            cursor = self._ends[query]
            k = self._depths[query]
            if cursor == start:
                self._floors[query] = _top_k_threshold(query_scores, k)
            (hit_indices,) = (query_scores >= self._floors[query]).nonzero()
            hit_positions = positions[hit_indices]
            hit_scores = query_scores[hit_indices]
            if cursor + len(hit_indices) > start + 2 * k:
                hit_positions = np.concatenate(
                    [self._places[start:cursor], hit_positions]
                )
                hit_scores = np.concatenate([self._scores[start:cursor], hit_scores])
                top_indices = _top_k_indices(hit_positions, hit_scores, k)
                cursor = start
                hit_positions = hit_positions[top_indices]
                hit_scores = hit_scores[top_indices]
                self._floors[query] = hit_scores.min()
            self._ends[query] = end = cursor + len(hit_positions)
            self._places[cursor:end], self._scores[cursor:end] = (
                hit_positions,
                hit_scores,
            )

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        for query, k in enumerate(self._depths):
            query_slice = slice(self._starts[query], self._ends[query])
            top_indices = query_slice.start + _top_k_indices(
                self._places[query_slice], self._scores[query_slice], k
            )
            hits = np.empty(len(top_indices), _HIT)
            hits["place"], hits["score"] = (
                self._places[top_indices],
                self._scores[top_indices],
            )
            yield query, hits


class NeighbourSearch:
    """BM25 neighbour search over `shards_df`, whose materialised `index` column covers the ascending `doc_ids`."""

    def __init__(
        self, shards_df: DataFrame, doc_ids: np.ndarray, avg_doc_length: float
    ):
        self._context = shards_df.sparkSession.sparkContext
        self._doc_ids = doc_ids
        self._shards = shards_df.coalesce(parallelism(shards_df.sparkSession))
        self._corpus = self._context.broadcast((doc_ids, avg_doc_length))
        self._settings = (
            SHUFFLE_CLEANUP_SETTINGS | _SMALL_BATCHES | _balanced_split_conf(shards_df)
        )
        with temporary_settings(shards_df.sparkSession, self._settings):
            self._vocabulary = materialise(
                _vocabulary(self._shards), "vocabulary"
            ).coalesce(parallelism(shards_df.sparkSession))

    def _fetched(
        self, df: DataFrame, dtype: np.dtype
    ) -> Iterator[tuple[int, np.ndarray]]:
        with temporary_settings(df.sparkSession, self._settings):
            return _rows_to_pairs(df.toArrow(), dtype)

    def _queries(self, seeds: list[int]) -> tuple[Broadcast, np.ndarray]:
        """Return the broadcast queries for the seed documents, and each query's index into `seeds`."""
        seed_ids = self._doc_ids[seeds]

        def lookup_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for index in _indexes(batches):
                yield from _pairs_to_batches(index.terms_of(seed_ids))

        terms_by_doc = dict(
            self._fetched(
                self._shards.mapInArrow(lookup_terms, "key bigint, array binary"),
                np.uint64,
            )
        )
        queries, seed_indices = Queries.grouped(
            [terms_by_doc[doc_id] for doc_id in seed_ids.tolist()]
        )
        return self._context.broadcast(tuple(queries)), seed_indices

    def _frequencies(self, queries_bc: Broadcast) -> np.ndarray:
        def lookup_frequencies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hashes = Queries(*queries_bc.value).hashes
            for batch in batches:
                matches, term_indices = find_terms(
                    batch["hash"].to_numpy().view(np.uint64), hashes
                )
                yield pa.record_batch(
                    {"term": term_indices, "holders": batch["holders"].filter(matches)}
                )

        # Every seed term appears in the vocabulary exactly once.
        counts = self._vocabulary.mapInArrow(
            lookup_frequencies, "term bigint, holders bigint"
        ).toArrow()
        return counts["holders"].to_numpy()[np.argsort(counts["term"].to_numpy())]

    def neighbours(
        self, seeds: list[int], limits: list[int], unused_mask: np.ndarray
    ) -> list[np.ndarray]:
        """Return the `place` and `score` of each seed's top unused documents, up to its limit, by descending score.

        Documents that share no term with the seed rank last, with a score of 0.
        """
        queries_bc, seed_indices = self._queries(seeds)
        corpus_bc, limits = self._corpus, np.take(limits, seed_indices)
        request_bc = self._context.broadcast(
            (self._frequencies(queries_bc), np.packbits(unused_mask))
        )

        def find_candidates(
            batches: Iterator[pa.RecordBatch], hashes: np.ndarray
        ) -> Iterator[Candidates]:
            (doc_ids, avg_doc_length), (doc_frequencies, packed_mask) = (
                corpus_bc.value,
                request_bc.value,
            )
            statistics = CorpusStatistics.of(
                len(doc_ids), avg_doc_length, doc_frequencies
            )
            is_unused = np.unpackbits(packed_mask).view(bool)
            for index in _indexes(batches):
                positions = np.searchsorted(doc_ids, index.doc_ids)
                if (is_eligible := is_unused[positions]).any():
                    yield index.candidates(hashes, statistics, positions, is_eligible)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            release_memory()
            top_hits = _Leaders(limits)
            queries = Queries(*queries_bc.value)
            for query_range, positions, scores in _scores(
                find_candidates(batches, queries.hashes), queries
            ):
                top_hits.add(query_range, positions, scores)
            yield from _pairs_to_batches(top_hits)

        def merge_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            merged = defaultdict(lambda: np.empty(0, _HIT))
            for batch in batches:
                for query, partial_hits in _rows_to_pairs(batch, _HIT):
                    hits = np.frombuffer(
                        merged[query].tobytes() + partial_hits.tobytes(), _HIT
                    )
                    merged[query] = hits.take(
                        _top_k_indices(hits["place"], hits["score"], limits[query])
                    )
            yield from _pairs_to_batches(
                (query, _sort_hits(hits)) for query, hits in merged.items()
            )

        partial_hits_df = self._shards.mapInArrow(
            search_partition, "key bigint, array binary"
        )
        by_query_df = partial_hits_df.repartition("key").coalesce(
            parallelism(partial_hits_df.sparkSession)
        )
        hits_by_query = dict(
            self._fetched(
                by_query_df.mapInArrow(merge_hits, partial_hits_df.schema), _HIT
            )
        )
        queries_bc.destroy()
        request_bc.destroy()
        return [hits_by_query[query] for query in np.argsort(seed_indices).tolist()]
