"""Per-shard inverted index and BM25 scoring (Robertson and Zaragoza, 2009)."""

import io
import string
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytally.llm.batches import TokenizedTexts, hash_strings, lengths_to_offsets

_K1, _B = 1.2, 0.75

# Weights are quantized to this step so their sums are exact and independent of the term order in a shard.
_WEIGHT_STEP = 2.0**-30

# Approximate cost of traversing one posting, relative to one cell of a matrix multiplication.
_POSTING_COST = 100
_MATRIX_CELLS, _SCORE_CELLS = 1 << 22, 1 << 20
_QUERIES_AT_ONCE = 256

# Number of postings whose weights fill one CPU cache line.
_CHUNK_POSTINGS = 8

# Number of most frequent terms used to cluster queries, and the cosine similarity above which clusters are merged.
_TELLING_TERMS, _MOST_ALIKE = 512, 0.5
_MOST_GROUPS, _GROUPING_STEPS = 64, 4

# A posting is packed into one integer: the quantized weight (below 2**36), then this many low bits for the column.
_COLUMN_BITS = 27
_COLUMN_MASK = (1 << _COLUMN_BITS) - 1


class CorpusStatistics(NamedTuple):
    """Corpus-wide BM25 statistics: the mean document length and the `idf` of each query term."""

    mean_words: float
    idf: np.ndarray

    @classmethod
    def of(
        cls, n_docs: int, mean_words: float, doc_freqs: np.ndarray
    ) -> "CorpusStatistics":
        """Compute the statistics from the terms' document frequencies."""
        return cls(mean_words, np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)))


class Postings(NamedTuple):
    """Distinct (`term`, `doc`) pairs in sorted order, with their `count`. The term `hashes` are sorted ascending."""

    term: np.ndarray
    doc: np.ndarray
    count: np.ndarray
    hashes: np.ndarray


def _cluster_queries(terms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a cluster label per query, grouping queries that share frequent terms (e.g. those in one language).

    Uses spherical k-means, dropping centroids that are similar to one with a larger norm. Affects performance only.
    """
    is_frequent = terms < _TELLING_TERMS
    query_matrix = np.zeros((len(lengths), _TELLING_TERMS), np.float32)
    query_matrix[
        np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[is_frequent],
        terms[is_frequent],
    ] = 1
    cluster_sums = query_matrix[
        np.random.default_rng(0).permutation(len(query_matrix))[:_MOST_GROUPS]
    ]
    for _ in range(_GROUPING_STEPS):
        norms = np.linalg.norm(cluster_sums, axis=1).clip(1)
        centroids = (cluster_sums / norms[:, None])[np.argsort(-norms)]
        centroids = centroids[
            ~np.tril(centroids @ centroids.T > _MOST_ALIKE, -1).any(axis=1)
        ]
        labels = np.argmax(query_matrix @ centroids.T, axis=1)
        cluster_sums = (labels == np.unique(labels)[:, None]) @ query_matrix
    return labels


class Queries(NamedTuple):
    """Clustered queries. Query i has the term ids `terms[starts[i]:starts[i + 1]]`.

    `numbers` holds the term id for each of the sorted `hashes`. Frequent terms get the lowest ids, for cache locality.
    `bounds` delimits groups of similar queries, and `askers` holds each group's distinct terms and their query counts.
    """

    hashes: np.ndarray
    numbers: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    bounds: list[int]
    askers: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def grouped(
        cls, query_hashes: Sequence[np.ndarray]
    ) -> tuple["Queries", np.ndarray]:
        """Cluster queries given as arrays of distinct term hashes. Return them with the permutation applied to them."""
        encoded = pa.array(np.concatenate(query_hashes)).dictionary_encode()
        lengths = np.array(list(map(len, query_hashes)))
        hashes = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        term_ids = np.argsort(np.argsort(-np.bincount(codes), kind="stable")).astype(
            np.int32
        )
        labels = _cluster_queries(terms := term_ids[codes], lengths)
        order = np.argsort(labels, kind="stable")
        bounds = lengths_to_offsets(np.unique(labels, return_counts=True)[1])
        terms_by_query = np.split(terms, lengths.cumsum())
        starts = lengths_to_offsets(lengths[order])
        group_term_counts = []
        terms = np.concatenate([np.sort(terms_by_query[query]) for query in order])
        for begin, end in pairwise(starts[bounds]):
            group_terms = np.flatnonzero(counts := np.bincount(terms[begin:end]))
            group_term_counts.append(
                (group_terms.astype(np.int32), _downcast(counts[group_terms]))
            )
        hash_order = np.argsort(hashes)
        return (
            cls(
                hashes[hash_order],
                term_ids[hash_order],
                terms,
                starts,
                bounds.tolist(),
                group_term_counts,
            ),
            order,
        )


def build_postings(words: TokenizedTexts) -> Postings:
    """Build postings from words, normalized to terms by lowercasing and stripping surrounding punctuation."""
    terms = pc.ascii_trim(
        pc.utf8_lower(words.vocabulary), string.punctuation
    ).dictionary_encode()
    hashes, term_ids = np.unique(hash_strings(terms.dictionary), return_inverse=True)
    doc_bits = len(words.offsets).bit_length()
    pair_type = np.int32 if len(hashes) << doc_bits < 2**31 else np.int64
    pairs = (
        (term_ids.astype(pair_type) << doc_bits)
        .take(terms.indices.to_numpy())
        .take(words.indices)
    )
    pairs |= np.repeat(
        np.arange(len(words.offsets) - 1, dtype=np.int32), np.diff(words.offsets)
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    term = (pairs >> doc_bits).astype(np.int32)
    doc = (pairs & (1 << doc_bits) - 1).astype(np.int32)
    return Postings(term, doc, counts.astype(np.float32), hashes)


def find_terms(
    term_hashes: np.ndarray, sorted_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `term_hashes` found in `sorted_hashes`, and the matches' positions in `sorted_hashes`."""
    positions = np.searchsorted(sorted_hashes, term_hashes)
    found = positions < len(sorted_hashes)
    found[found] = sorted_hashes[positions[found]] == term_hashes[found]
    return found, positions[found]


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


class _PostingLists:
    """Posting lists with the given `lengths`, stored contiguously.

    Each list is exposed to Arrow as one binary value, so it is copied in bulk rather than posting by posting.
    """

    def __init__(self, lengths: np.ndarray, postings: np.ndarray):
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths) * postings.itemsize),
            pa.py_buffer(postings),
        ]
        self.lengths = lengths
        self._values = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)

    def postings(self, list_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated postings of the given lists."""
        selected = pc.array_take(
            self._values, pa.array(list_ids), memory_pool=pa.system_memory_pool()
        )
        return np.frombuffer(selected.buffers()[2], np.int64)


class _Chunks:
    """Posting lists with the given `lengths` over `width` columns, decoded once and split into fixed-size chunks.

    Each list's last chunk is padded with zero weights, so a query can copy and sum whole chunks without masking.
    """

    def __init__(self, lengths: np.ndarray, postings: np.ndarray, width: int):
        self._width = width
        self._sizes = -(-lengths // _CHUNK_POSTINGS)
        self._firsts = lengths_to_offsets(self._sizes)
        # Spread the padding across columns, since repeated additions to one column would stall on a data dependency.
        padding_columns = (np.arange(_CHUNK_POSTINGS) % width).astype(
            np.min_scalar_type(width)
        )
        self._columns = np.tile(padding_columns, (self._firsts[-1], 1))
        self._weights = np.zeros(self._columns.shape)
        run_lengths = np.column_stack([lengths, -lengths % _CHUNK_POSTINGS])
        is_posting = np.tile([True, False], len(run_lengths)).repeat(
            run_lengths.ravel()
        )
        self._columns.ravel()[is_posting] = postings & _COLUMN_MASK
        self._weights.ravel()[is_posting] = postings >> _COLUMN_BITS
        self._weights *= _WEIGHT_STEP

    def sums(self, list_ids: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """For each i, yield the weights of the lists `list_ids[starts[i]:starts[i + 1]]`, summed by column."""
        offsets = lengths_to_offsets(sizes := self._sizes.take(list_ids))
        shifts = (
            self._firsts.take(list_ids)
            - offsets[:-1]
            + offsets[starts[:-1]].repeat(np.diff(starts))
        )
        positions = np.arange(np.diff(offsets[starts]).max())
        for begin, end in pairwise(starts.tolist()):
            chunk_ids = shifts[begin:end].repeat(sizes[begin:end])
            chunk_ids += positions[: len(chunk_ids)]
            columns = self._columns.take(chunk_ids, 0, mode="clip")
            weights = self._weights.take(chunk_ids, 0, mode="clip")
            yield np.bincount(columns.ravel(), weights.ravel(), self._width)


class _WeightMatrix(NamedTuple):
    """Dense `weights` for a range of `columns`. `lines` holds each row's index among the tile's common terms."""

    lines: np.ndarray
    columns: slice
    weights: np.ndarray


class _QueryTile(NamedTuple):
    """A `group` of queries, its `common` terms with their query counts (`askers`), and its `rare` terms.

    `columns` spans the documents in which the common terms are concentrated. That range and those before and after it
    each get a dense matrix of the terms frequent enough there, as some words are also common in other languages. Dense
    weights are summed by matrix multiplication and the rest by traversing posting lists. Both give identical sums.
    """

    group: range
    common: np.ndarray
    askers: np.ndarray
    rare: np.ndarray
    columns: slice

    def _split(
        self, lists: _PostingLists, width: int
    ) -> tuple[list[_WeightMatrix], np.ndarray, np.ndarray]:
        """Return the dense matrices, and the lengths and postings of the sparse remainder (common terms, then rare)."""
        postings = lists.postings(self.common)
        lengths = lists.lengths[self.common].astype(np.int64)
        posting_columns = (postings & _COLUMN_MASK).astype(np.int32)
        offsets = lengths_to_offsets(lengths)
        matrices = []
        is_remaining = np.ones(len(postings), bool)
        for start, stop in pairwise(
            sorted({0, self.columns.start, self.columns.stop, width})
        ):
            selected = np.flatnonzero(
                (posting_columns >= start) & (posting_columns < stop)
            )
            doc_freqs = np.diff(np.searchsorted(selected, offsets))
            is_dense = self.askers * doc_freqs * _POSTING_COST > len(self.group) * (
                stop - start
            )
            dense_terms = np.flatnonzero(is_dense)
            selected = selected[is_dense.repeat(doc_freqs)]
            weights = np.zeros((len(dense_terms), stop - start))
            cells = (np.arange(len(dense_terms)) * (stop - start) - start).repeat(
                doc_freqs[dense_terms]
            ) + posting_columns.take(selected)
            weights.ravel()[cells], is_remaining[selected] = (
                postings.take(selected) >> _COLUMN_BITS
            ) * _WEIGHT_STEP, False
            lengths[dense_terms] -= doc_freqs[dense_terms]
            matrices.append(_WeightMatrix(dense_terms, slice(start, stop), weights))
        postings = np.concatenate(
            [postings.compress(is_remaining), lists.postings(self.rare)]
        )
        return matrices, np.concatenate([lengths, lists.lengths[self.rare]]), postings

    def scores(
        self, lists: _PostingLists, width: int, queries: Queries
    ) -> Iterator[np.ndarray]:
        matrices, lengths, postings = self._split(lists, width)
        chunks = _Chunks(lengths, postings, width)
        n_common = len(self.common)
        del lengths, postings
        term_to_list = np.full(len(lists.lengths), -1, np.int32)
        term_to_list[np.concatenate([self.common, self.rare])] = np.arange(
            n_common + len(self.rare)
        )
        buffer = np.empty(
            (
                min(_QUERIES_AT_ONCE, len(self.group), max(_SCORE_CELLS // width, 1)),
                width,
            )
        )
        for batch_start in self.group[:: len(buffer)]:
            starts = queries.starts[
                batch_start : min(batch_start + len(buffer), self.group.stop) + 1
            ]
            matched = np.flatnonzero(
                (list_ids := term_to_list.take(queries.terms[starts[0] : starts[-1]]))
                >= 0
            )
            list_ids, starts, batch_scores = (
                list_ids.take(matched),
                np.searchsorted(matched, starts - starts[0]),
                buffer[: len(starts) - 1],
            )
            common = np.flatnonzero(list_ids < n_common)
            query_matrix = np.zeros((len(batch_scores), n_common), bool)
            query_matrix[
                np.arange(len(batch_scores)).repeat(
                    np.diff(np.searchsorted(common, starts))
                ),
                list_ids.take(common),
            ] = True
            for dense_terms, columns, weights in matrices:
                np.matmul(
                    query_matrix.take(dense_terms, 1).astype(np.float64),
                    weights,
                    out=batch_scores[:, columns],
                )
            for row, sparse_scores in zip(
                batch_scores, chunks.sums(list_ids, starts), strict=True
            ):
                yield np.add(row, sparse_scores, out=row)


class Candidates(NamedTuple):
    """Documents to score, identified by `places`, with a posting list for each query hash indexed by `terms`.

    `lengths` holds the list lengths. Each of the `postings` packs a BM25 weight and the document's index in `places`.
    """

    places: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray
    postings: np.ndarray


class ScoringBlock:
    """Candidates from several shards, merged and tiled for `queries`. Clears `parts` to avoid holding two copies."""

    def __init__(self, parts: list[Candidates], queries: Queries):
        offsets = lengths_to_offsets([len(part.places) for part in parts])[:-1]
        parts[:] = [
            part._replace(postings=part.postings + offset)
            for part, offset in zip(parts, offsets, strict=True)
        ]
        doc_positions, terms, lengths, postings = map(
            np.concatenate, zip(*parts, strict=True)
        )
        parts.clear()
        postings = _PostingLists(lengths, postings).postings(
            np.argsort(terms := queries.numbers.take(terms))
        )
        lengths = np.bincount(terms, lengths, len(queries.hashes)).astype(np.int32)
        self._queries = queries
        self._width = len(doc_positions)
        self._lists = _PostingLists(lengths, postings)
        groups = [range(begin, end) for begin, end in pairwise(queries.bounds)]
        tiles, savings = zip(*map(self._tile, groups, queries.askers), strict=True)
        # Assign each document to the tile where it saves the most work, or order it before all tiles if it saves none.
        assignments = np.argmax([np.zeros(len(doc_positions)), *savings], axis=0)
        order = np.argsort(assignments, kind="stable")
        ends = np.bincount(assignments, minlength=len(groups) + 1).cumsum().tolist()
        column_shifts = np.argsort(order) - np.arange(len(doc_positions))
        self._places = doc_positions[order]
        self._lists = _PostingLists(
            lengths, column_shifts.take(postings & _COLUMN_MASK) + postings
        )
        self._tiles = [
            tile._replace(columns=slice(*bounds))
            for tile, bounds in zip(tiles, pairwise(ends), strict=True)
        ]

    def _tile(
        self, group: range, term_counts: tuple[np.ndarray, np.ndarray]
    ) -> tuple[_QueryTile, np.ndarray]:
        """Return the group's tile, with no columns yet, and the work saved by assigning each document to it."""
        doc_freqs = self._lists.lengths
        matched = np.flatnonzero(doc_freqs.take(term_counts[0]) > 0)
        terms, query_counts = (array.take(matched) for array in term_counts)
        visits = np.multiply(query_counts, doc_freqs.take(terms), dtype=np.int64)
        # Estimate the width of the dense matrix from the document frequency of the term with the most posting visits.
        estimated_width = int(doc_freqs[terms[visits.argmax()]]) if len(terms) else 0
        common = np.flatnonzero(visits * _POSTING_COST > estimated_width * len(group))
        common = common[
            np.argsort(-visits[common])[
                : _MATRIX_CELLS // max(self._width, 4 * _QUERIES_AT_ONCE)
            ]
        ]
        tile = _QueryTile(
            group,
            terms[common],
            query_counts[common],
            np.delete(terms, common),
            slice(0, 0),
        )
        posting_columns = self._lists.postings(tile.common) & _COLUMN_MASK
        saved_visits = np.bincount(
            posting_columns, np.repeat(tile.askers, doc_freqs[tile.common]), self._width
        )
        return tile, saved_visits * _POSTING_COST - len(common) * len(group)

    def scores(self) -> Iterator[tuple[range, np.ndarray, Iterator[np.ndarray]]]:
        """Yield (query group, all document positions, per-query scores). Later scores overwrite earlier arrays."""
        for tile in self._tiles:
            yield tile.group, self._places, tile.scores(
                self._lists, self._width, self._queries
            )


class Index(NamedTuple):
    """A shard's inverted index. `holders` is each term's document frequency; `doc` and `count` are grouped by term."""

    doc_ids: np.ndarray
    n_words: np.ndarray
    hashes: np.ndarray
    holders: np.ndarray
    doc: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, doc_ids: np.ndarray, words: TokenizedTexts) -> "Index":
        """Build an index from document ids and their tokenized texts."""
        term, doc, count, hashes = build_postings(words)
        doc_freqs = np.bincount(term, minlength=len(hashes))
        return cls(
            doc_ids,
            np.diff(words.offsets),
            hashes,
            *map(_downcast, (doc_freqs, doc, count)),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Index":
        """Deserialize an index written by `to_bytes`."""
        stream = io.BytesIO(data)
        return cls(*(np.load(stream) for _ in cls._fields))

    def to_bytes(self) -> bytes:
        """Serialize the index to a single binary value."""
        stream = io.BytesIO()
        for array in self:
            np.save(stream, array)
        return stream.getvalue()

    def terms_of(self, doc_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the id and term hashes of each requested document that is in this shard."""
        doc_mask = np.isin(self.doc_ids, doc_ids)
        selected = np.flatnonzero(doc_mask.take(self.doc))
        hashes = self.hashes[
            np.searchsorted(lengths_to_offsets(self.holders), selected, "right") - 1
        ]
        docs = self.doc[selected]
        hashes = hashes[np.argsort(docs, kind="stable")]
        starts = lengths_to_offsets(np.bincount(docs, minlength=len(doc_mask)))
        for doc in np.flatnonzero(doc_mask).tolist():
            yield int(self.doc_ids[doc]), hashes[starts[doc] : starts[doc + 1]]

    def candidates(
        self,
        query_hashes: np.ndarray,
        corpus: CorpusStatistics,
        doc_positions: np.ndarray,
        doc_mask: np.ndarray,
    ) -> Candidates:
        """Return the documents in `doc_mask` by `doc_positions`, with BM25 weights for the sorted `query_hashes`."""
        (is_queried, hash_indices), term_to_hash_index = find_terms(
            self.hashes, query_hashes
        ), np.full(len(self.hashes), -1, np.int32)
        term_to_hash_index[is_queried] = hash_indices
        term = np.repeat(term_to_hash_index, self.holders)
        selected = np.flatnonzero((term >= 0) & doc_mask.take(self.doc))
        term = term.take(selected)
        doc = self.doc.take(selected).astype(np.int64)
        count = self.count.take(selected)
        starts = np.flatnonzero(np.diff(term, prepend=np.int32(-1)) != 0)
        terms = term.take(starts)
        lengths = np.diff(starts, append=len(term)).astype(np.int32)
        length_norm = _K1 * (1 - _B + _B * self.n_words / (corpus.mean_words or 1))
        scaled_weights = (
            corpus.idf[terms].repeat(lengths)
            * count
            * ((_K1 + 1) / _WEIGHT_STEP)
            / (length_norm.take(doc) + count)
        )
        postings = np.ceil(scaled_weights, out=scaled_weights).astype(
            np.int64
        ) << _COLUMN_BITS | (np.cumsum(doc_mask) - doc_mask).take(doc)
        return Candidates(doc_positions[doc_mask], terms, lengths, postings)
