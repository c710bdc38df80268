"""Arrow and NumPy helpers for processing a task's texts in bounded memory."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

_ROW_OVERHEAD_BYTES = 64


def broadcast_per_worker(
    spark: SparkSession, build: Callable, source: object
) -> Callable:
    """Broadcast `source` and return a task function that returns `build(source)`, cached per Python worker.

    Unlike task functions, broadcasts do not pickle this package's classes by value, so `source` must not contain any.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build


def release_memory() -> None:
    """Return freed memory to the OS. Python workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizer allocate through malloc, and glibc retains freed heap memory until it is trimmed.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def split_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with about `text_bytes` in the `text` column. Texts are never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        split_points = np.flatnonzero(
            np.diff(cumulative_bytes // text_bytes, prepend=-1)
        )
        for start, stop in pairwise([*split_points, batch.num_rows]):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    raw = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def mix_hashes(hashes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded permutation of the 64-bit integers to each hash, using the SplitMix64 constants."""
    values = hashes + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ (values >> 31)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text i has `vocabulary[indices[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    empty_positions = np.flatnonzero(indices == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(indices, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )
