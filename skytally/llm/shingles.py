"""Per-task logic of the Jaccard join: building shingle sets and finding similar pairs (links) within one tile.

A *token* is a shingle hash with its frequency class in the high bits, so tokens sort rarest first.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytally.llm.batches import hash_strings, mix_hashes, split_batches, split_words

HASH_BITS = 57

LINK_TYPE = pa.struct({"a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64()})


class SimilarityConfig(NamedTuple):
    """Two texts match if their sets of `width`-word shingles have a Jaccard similarity of at least `threshold`."""

    width: int
    threshold: Fraction
    orders: int

    def holds(self, shared: int, size: int, other_size: int) -> bool:
        """Return whether sets of the given sizes with `shared` shingles in common meet the threshold."""
        return self.threshold.denominator * shared >= self.threshold.numerator * (
            size + other_size - shared
        )

    def reached_sql(self, shared: str, union: str) -> str:
        """Return a SQL predicate for whether the ratio of `shared` to `union` shingles meets the threshold."""
        return f"{self.threshold.denominator}L * ({shared}) >= {self.threshold.numerator}L * ({union})"

    def slack(self, size: int) -> int:
        """Return how many of a set's shingles a match may lack. The prefix length in any ordering is this plus one."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.denominator
        )

    def slack_sql(self, size: str) -> str:
        """Return a SQL expression that computes `slack` for a column."""
        return f"(bigint({size}) * {(1 - self.threshold).numerator} DIV {(1 - self.threshold).denominator})"


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes. A text with at least one word but fewer than `width` has one."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that a short one still fills a single shingle.
    padded = np.insert(
        hash_strings(words.vocabulary)[words.indices],
        np.repeat(words.offsets[1:], width),
        0,
    )
    shingles = padded[: len(padded) - width + 1]
    for offset in range(1, width):
        shingles = mix_hashes(shingles) + padded[offset : offset + len(shingles)]
    shingles = (shingles >> (64 - HASH_BITS)).astype(np.int64)
    starts = words.offsets[:-1] + width * np.arange(len(lengths))
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    sorted_hashes = (
        np.sort(shingles[start : start + count])
        for start, count in zip(starts, counts, strict=True)
    )
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_hashes
    ]


def postings(
    batches: Iterator[pa.RecordBatch], width: int, fraction: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield a row per document and distinct `shingle` in the lowest `fraction` of hashes, with the full set `size`."""
    for batch in split_batches(batches):
        shingle_sets = _shingle_sets(batch["text"], width)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets], np.int32)
        shingles = np.concatenate(shingle_sets)
        mask = shingles < int(fraction * 2**HASH_BITS)
        rows = np.repeat(np.arange(len(shingle_sets)), sizes)[mask]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "size": sizes[rows],
                "shingle": shingles[mask],
            }
        )


def _rank_tokens(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return the tokens' sort keys in a global ordering. Orderings all put rare classes first but differ within one."""
    if order == 0:
        return tokens
    return tokens >> HASH_BITS << HASH_BITS | mix_hashes(tokens, order) >> (
        64 - HASH_BITS
    )


class _PrefixIndex:
    """Inverted index for one global ordering, mapping each token to a bitset of the documents whose prefix has it."""

    def __init__(self, order: int):
        self._order = order
        self._holders: dict[int, int] = {}

    def meet(self, tokens: np.ndarray, prefix_length: int, doc_bit: int) -> int:
        """Return the bitset of documents whose prefix overlaps that of `tokens`, and index it under `doc_bit`."""
        matches = 0
        for token in np.sort(_rank_tokens(tokens, self._order))[
            :prefix_length
        ].tolist():
            doc_bitset = self._holders.get(token, 0)
            matches |= doc_bitset
            self._holders[token] = doc_bitset | doc_bit
        return matches


def _to_bitsets(token_sets: list[np.ndarray]) -> list[int]:
    """Encode each set as an integer bitset, with one bit per token that occurs in at least two sets."""
    tokens, counts = np.unique(np.concatenate(token_sets), return_counts=True)
    bit_positions = np.where(counts > 1, np.cumsum(counts > 1), 0)
    n_bits, bitsets = bit_positions.max() + 1, []
    for token_set in token_sets:
        bits = np.zeros(n_bits, bool)
        bits[bit_positions[np.searchsorted(tokens, token_set)]] = True
        bitsets.append(int.from_bytes(np.packbits(bits[1:]).tobytes()))
    return bitsets


def find_tile_links(
    tile: pa.Table, similarity: SimilarityConfig, all_links: bool = False
) -> pa.Table:
    """Return enough verified links (`a`, `b`, `jaccard`) to span the connected components of a tile.

    Each document with `probes` set is compared with the earlier `indexed` ones. A candidate must share a prefix
    token under every ordering, and is verified only while it is in a different `component`, so a tile of
    near-duplicates costs one verification per document. With `all_links`, components are not merged.
    """
    tile = tile.sort_by([("indexed", "descending"), ("doc_id", "ascending")])
    doc_ids, sizes, components, is_probe, is_indexed = (
        tile[name].to_pylist()
        for name in ("doc_id", "size", "component", "probes", "indexed")
    )
    token_sets = [tokens.values.to_numpy().view(np.uint64) for tokens in tile["tokens"]]
    bitsets = _to_bitsets(token_sets)
    indexes = [_PrefixIndex(order) for order in range(similarity.orders)]
    parents = {}
    members = dict.fromkeys(components, 0)
    links = []

    def find_root(component: int) -> int:
        while component in parents:
            component = parents[component]
        return component

    for i, tokens in enumerate(token_sets):
        # Shingles unique to this document sort first in every ordering. They count towards the prefix but aren't stored.
        prefix_length = similarity.slack(sizes[i]) + 1 - (sizes[i] - len(tokens))
        candidates = -1 if is_probe[i] else 0
        for index in indexes:
            candidates &= index.meet(tokens, prefix_length, is_indexed[i] << i)
        root = find_root(components[i])
        members[root] |= 1 << i
        while candidates := candidates & ~members[root]:
            j = candidates.bit_length() - 1
            candidates ^= 1 << j
            shared = (bitsets[i] & bitsets[j]).bit_count()
            if similarity.holds(shared, sizes[i], sizes[j]):
                links.append(
                    (
                        *sorted([doc_ids[i], doc_ids[j]]),
                        shared / (sizes[i] + sizes[j] - shared),
                    )
                )
                if all_links:
                    continue
                smaller_root, root = sorted(
                    [root, find_root(components[j])],
                    key=lambda c: members[c].bit_count(),
                )
                parents[smaller_root] = root
                members[root] |= members.pop(smaller_root)
    return pa.Table.from_struct_array(pa.array(links, LINK_TYPE))
