"""Retrieval-based packing of documents into training sequences, so that related texts share a context window.

Each window starts with a seed document and is filled greedily with the seed's top unused BM25 neighbours
(Staniszewski et al., "Structured Packing in LLM Training Improves Long Context Utilization", 2023). The neighbour
that overflows the window is split, and its remainder seeds the next window of the same *chain*.

A single pass tokenizes the texts and builds index shards within each partition. Many chains are then extended
together: their seeds are sent to all shards as one batch of queries, and the windows consume the merged hits in
turn. A window whose hits were all used by other windows queries again for more, so each neighbour is the best
unused document in the whole corpus. Scoring runs on the executors and costs O(seeds * documents). The driver
assigns hits to windows, which requires three numbers per document in memory.

Once the remaining tokens are just enough to fill the open windows, chains end and remainders become candidates
like any unused document, so that few windows need padding.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skytally.llm.batches import release_memory, split_batches, split_words
from skytally.llm.bm25 import Index
from skytally.llm.documents import deduplicate_by_id
from skytally.llm.encoding import Encoder, binary_to_ids, broadcast_encoder
from skytally.llm.retrieval import NeighbourSearch
from skytally.operators.skew import broadcast_if_small
from skytally.sources.scratch import new_scratch_path

WINDOW = 4096
SHARD_BYTES = 8 << 20

# A sequence id holds the chain number in its high bits and the position within the chain in this many low bits.
_SEQUENCE_BITS = 31

_ROW_BYTES = 256

# Each search extends a chain by one window, so more chains mean fewer searches.
_WINDOWS_PER_CHAIN, _MOST_CHAINS = 8, 4096

# Approximate limits on hits and seed tokens per search. Chains over the limit are deferred to the next search.
_SEARCH_HITS, _SEARCH_TOKENS = 1 << 21, 1 << 24
_LEAST_DEPTH = 128

# Buffer pieces as Arrow batches before writing, since Python tuples use several times as much memory.
_PIECES_PER_BATCH = 1 << 12
_BATCHES_PER_WRITE = 32

_DOC_STATS_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "doc_tokens", "bytes", "n_words", "shard")
    ]
    + [(name, pa.binary()) for name in ("ids", "index")]
)
_PLAN_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "sequence_id", "offset", "seed_id")
    ]
    + [("score", pa.float64())]
)


def _build_stats_batch(count: int, **columns) -> pa.RecordBatch:
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(count, field.type))
            for field in _DOC_STATS_SCHEMA
        ],
        _DOC_STATS_SCHEMA,
    )


def _encode_and_index(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row per document with its sizes and token `ids`, and a row per `shard` of the task with its `index`."""
    for shard, batch in enumerate(split_batches(batches, shard_bytes)):
        words = split_words(batch["text"])
        index = Index.of(batch["doc_id"].to_numpy(), words)
        ids = encoder.encode(batch["text"], end_id, words)
        sizes = {
            "doc_tokens": np.diff(binary_to_ids(ids)[1]).astype(np.int64),
            "n_words": index.n_words,
        }
        yield _build_stats_batch(
            batch.num_rows,
            doc_id=batch["doc_id"],
            bytes=batch["bytes"],
            ids=ids,
            **sizes,
        )
        yield _build_stats_batch(1, shard=[shard], index=[index.to_bytes()])


def _stored(doc_stats: DataFrame) -> DataFrame:
    """Materialise `doc_stats` as Parquet, with one file per index so that search tasks are evenly balanced."""
    path = new_scratch_path(doc_stats.sparkSession, "census")
    doc_stats.write.parquet(path, partitionBy="shard")
    return doc_stats.sparkSession.read.schema(doc_stats.schema).parquet(path)


@dataclass
class _SequenceChain:
    """A chain of consecutive sequences.

    `filled` is the token count of the current window. `sequence_id` is None until the first `seed` is placed.
    """

    seed: int
    sequence_id: int | None = None
    filled: int = 0
    depth: int = _LEAST_DEPTH


class _PackingPlanner:
    """Assigns document pieces to sequences using lengths and search hits. At most `max_padded` need padding."""

    def __init__(
        self, doc_ids: np.ndarray, lengths: np.ndarray, window: int, max_padded: int
    ):
        self._doc_ids = doc_ids
        self._lengths = lengths
        self._left = lengths.copy()
        self._window = window
        self._most_padded = max_padded
        # The number of additional windows that can be filled completely, and the number currently open.
        self._fillable = int(lengths.sum()) // window
        self._open = 0
        self._n_chains = min(
            max(max_padded, self._fillable // _WINDOWS_PER_CHAIN), _MOST_CHAINS
        )
        self._first_ids = count(0, 1 << _SEQUENCE_BITS)

    def _openable(self) -> int:
        return max(self._fillable, self._most_padded - self._open, 0)

    def _lay(
        self, chain: _SequenceChain, doc_index: int, score: float | None
    ) -> Iterator[tuple]:
        """Append the document's remaining tokens to `chain` and yield the resulting pieces."""
        while self._left[doc_index] and (chain.filled or self._openable()):
            if not chain.filled:
                chain.seed, score = doc_index, None
                self._fillable, self._open = self._fillable - 1, self._open + 1
            start = self._lengths[doc_index] - self._left[doc_index]
            length = min(self._left[doc_index], self._window - chain.filled)
            yield self._doc_ids[
                doc_index
            ], start, length, chain.sequence_id, chain.filled, self._doc_ids[
                chain.seed
            ], score
            self._left[doc_index] -= length
            chain.filled = (chain.filled + length) % self._window
            if not chain.filled:
                chain.sequence_id, self._open = chain.sequence_id + 1, self._open - 1

    def _fill(self, chain: _SequenceChain, hits: np.ndarray) -> Iterator[tuple]:
        """Append the seed's hits to `chain` until the current window is full or the hits are exhausted."""
        if chain.sequence_id is None:
            chain.sequence_id = next(self._first_ids)
            yield from self._lay(chain, chain.seed, None)
        sequence_id = chain.sequence_id
        n_consumed = len(hits)
        for rank in np.flatnonzero(self._left[hits["place"]]).tolist():
            if not chain.filled or chain.sequence_id != sequence_id:
                n_consumed = rank
                break
            yield from self._lay(chain, *hits[rank].item())
        chain.depth = max(_LEAST_DEPTH, 3 * n_consumed)

    def pieces(self, search: NeighbourSearch) -> Iterator[tuple]:
        """Yield all pieces as tuples matching `_PLAN_SCHEMA`."""
        chains: list[_SequenceChain] = []
        while n_unused := np.count_nonzero(unused := self._left > 0):
            chains += map(
                _SequenceChain,
                np.flatnonzero(unused)[
                    : min(self._n_chains - len(chains), self._openable())
                ],
            )
            seeds = [chain.seed for chain in chains]
            depths = [min(chain.depth, n_unused) for chain in chains]
            within_budget = (np.cumsum(depths) <= _SEARCH_HITS) & (
                np.cumsum(self._lengths[seeds]) <= _SEARCH_TOKENS
            )
            n_queries = max(1, np.count_nonzero(within_budget))
            hits_per_seed = search.neighbours(
                seeds[:n_queries], depths[:n_queries], unused
            )
            for chain, hits in zip(chains[:n_queries], hits_per_seed, strict=True):
                yield from self._fill(chain, hits)
            chains = [
                chain
                for chain in chains[n_queries:] + chains[:n_queries]
                if chain.filled
            ]
            # Free these hits before the next search to limit peak memory.
            del hits_per_seed, hits
            release_memory()


def _build_plan_batches(pieces: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    for rows in batched(pieces, _PIECES_PER_BATCH):
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=_PLAN_SCHEMA)


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Encode each text with the vocabulary file `tokenizer`, append `end_id`, and pack all tokens into sequences.

    Returns one row per document piece: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`,
    `sequence_id`, `offset` in the sequence, `seed_id` (the sequence's first document), the BM25 `score` against
    that seed, and the token `ids` as little-endian unsigned 32-bit integers. The score is null for the seed itself
    and 0 for documents used only as filler. Sequences have `window` tokens, except for at most one per
    `shard_bytes` of corpus.

    Null or empty text encodes to just `end_id`, and long texts span multiple sequences. Score ties go to the lowest
    id, so the result does not depend on partitioning. Rows are deduplicated by id, keeping the maximum text. Rows
    with a null id are dropped and other columns are ignored. Empty input gives empty output.
    """
    spark = docs.sparkSession
    texts = deduplicate_by_id(docs)
    sized_texts = texts.withColumn(
        "bytes", F.octet_length("text").cast("bigint") + _ROW_BYTES
    )
    get_encoder = broadcast_encoder(spark, tokenizer)
    schema = from_arrow_schema(_DOC_STATS_SCHEMA)
    doc_stats = _stored(
        sized_texts.mapInArrow(
            lambda batches: _encode_and_index(
                batches, get_encoder(), end_id, shard_bytes
            ),
            schema,
        )
    )
    encoded_docs = doc_stats.where("shard IS NULL")
    token_counts = (
        encoded_docs.select("doc_id", "doc_tokens").toArrow().sort_by("doc_id")
    )
    doc_ids, lengths = (column.to_numpy() for column in token_counts.columns)
    n_shards, mean_words = encoded_docs.agg(
        F.ceil(F.sum("bytes") / shard_bytes), F.avg("n_words")
    ).first()
    search = NeighbourSearch(
        doc_stats.where("shard IS NOT NULL").select("index"), doc_ids, mean_words
    )
    plan_path = new_scratch_path(spark, "plan")
    spark.createDataFrame(_PLAN_SCHEMA.empty_table()).write.parquet(plan_path)
    pieces = _PackingPlanner(doc_ids, lengths, window, n_shards or 0).pieces(search)
    for batches in batched(_build_plan_batches(pieces), _BATCHES_PER_WRITE):
        spark.createDataFrame(
            pa.Table.from_batches(batches).combine_chunks()
        ).write.parquet(plan_path, mode="append")
    docs_with_plan = encoded_docs.join(
        broadcast_if_small(spark.read.parquet(plan_path)), "doc_id"
    )
    ids = F.expr("substring(ids, 4 * start + 1, 4 * length)").alias("ids")
    return docs_with_plan.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "seed_id",
        "score",
        ids,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return a row per `sequence_id` with `n_tokens`, piece `doc_ids` and `offsets`, and `ids` padded to `window`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded_ids = F.rpad(ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))).alias(
        "ids"
    )
    piece_columns = F.col("pieces.doc_id").alias("doc_ids"), F.col(
        "pieces.offset"
    ).alias("offsets")
    return sequences.select("sequence_id", "n_tokens", *piece_columns, padded_ids)
