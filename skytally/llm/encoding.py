"""Encode texts as token ids inside Spark tasks, using a `tokenizers` vocabulary file.

Ids are serialised as little-endian unsigned 32-bit integers, one binary value per text.
"""

import os
from collections.abc import Callable, Sequence
from itertools import batched, product
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from skytally.llm.batches import TokenizedTexts, broadcast_per_worker, split_words

FOLDER_VARIABLE = "TOKENIZER_DIR"

ID_TYPE = np.dtype("<u4")

_MEMORY_BYTES = 64 << 20
_WORDS_PER_CALL = 256
_PLAIN_WORDS_PER_CALL = 2048
_SPACING_PROBE = " It's 12  3\tcafé ,\n\nword\v\f\rx ... . 's "
_SEPARATOR = "~"

# A plain word is Latin-1 letters plus at most one trailing punctuation mark. The probe covers every adjacent pair.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_MARKS = ".,;:!?"
_PLAIN_WORD = f"^[{_LETTERS}]+[{_MARKS}]?$"
_PLAIN_PROBE = [
    *map("".join, product(_LETTERS, ["", *_MARKS])),
    *(letter.join(_LETTERS) for letter in _LETTERS),
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get(FOLDER_VARIABLE)
    if not folder:
        raise ValueError(f"set {FOLDER_VARIABLE} to the folder that holds {name}")
    return os.path.join(folder, name)


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `ids` at `offsets` and return each slice as one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * ID_TYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def binary_to_ids(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Invert `ids_to_binary` without copying the ids. `runs` must not be a sliced array."""
    _, byte_offsets, data = runs.buffers()
    id_offsets = (
        np.frombuffer(byte_offsets, np.int32, len(runs) + 1) // ID_TYPE.itemsize
    )
    return np.frombuffer(data, ID_TYPE, id_offsets[-1]), id_offsets


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )


class Encoder:
    """Tokenizer wrapper with padding, truncation and special tokens disabled.

    If the tokenizer drops whitespace and never merges across it, a text's ids are the concatenated ids of its words.
    Each distinct word is then encoded once and kept in a bounded cache, which is several times faster. If it also
    uses an end-of-word suffix and preprocesses plain words character by character, those go directly to its model.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._separator = self._ids(_SEPARATOR)
        self._by_word = self._keeps_words_apart()
        self._model = Tokenizer(self._tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()
        self._ends_word = self._word_endings()
        self._spellings = {
            ord(char): " " * (char in _MARKS) + self._spelling(char)
            for char in _LETTERS + _MARKS
        }
        self._by_model = self._spells_letter_by_letter()
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def greatest_id(self) -> int:
        """Return the maximum token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def _ids(self, text: str) -> np.ndarray:
        return _encode_text(self._tokenizer, text)

    def _keeps_words_apart(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        per_word_ids = np.concatenate(
            [self._ids(word) for word in _SPACING_PROBE.split()]
        )
        whitespace_free = all(
            token.content.split() == [token.content] for token in added_tokens
        )
        return (
            whitespace_free
            and len(self._separator) == 1
            and np.array_equal(per_word_ids, self._ids(_SPACING_PROBE))
        )

    def _word_endings(self) -> np.ndarray:
        """Return a boolean mask, indexed by id, of the tokens that have the end-of-word suffix."""
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        mask = np.zeros(max(vocabulary.values()) + 1, bool)
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return mask

    def _spelling(self, char: str) -> str:
        """Return a character after normalisation and pre-tokenization, as the model receives it."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalised = char if normalizer is None else normalizer.normalize_str(char)
        return (
            normalised
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalised))
        )

    def _spells_letter_by_letter(self) -> bool:
        probe = " ".join(_PLAIN_PROBE)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not self._ends_word.any() or any(
            set(token.content) <= set(_LETTERS + _MARKS) for token in added_tokens
        ):
            return False
        return np.array_equal(
            _encode_text(self._model, probe.translate(self._spellings)),
            self._ids(probe),
        )

    def _one_by_one(self, texts: Sequence[str], end: bytes = b"") -> pa.Array:
        return pa.array(
            [self._ids(text).tobytes() + end for text in texts], pa.binary()
        )

    def _at_once(self, words: Sequence[str]) -> pa.Array:
        """Encode separator-delimited words in one call, or individually if any word produces the separator's id."""
        ids = self._ids(f" {_SEPARATOR} ".join([*words, ""]))
        ends = np.flatnonzero(ids == self._separator[0])
        if len(ends) != len(words):
            return self._one_by_one(words)
        return ids_to_binary(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _straight(self, words: Sequence[str]) -> pa.Array:
        """Encode plain words directly with the model, bypassing the tokenizer's regexes and the separator."""
        ids = _encode_text(self._model, " ".join(words).translate(self._spellings))
        ends = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        word_offsets = np.cumsum([0, *(1 + (word[-1] in _MARKS) for word in words)])
        return (
            ids_to_binary(ids, ends[word_offsets])
            if len(ends) == word_offsets[-1] + 1
            else self._at_once(words)
        )

    def _recall(self, vocabulary: pa.Array) -> pa.Array:
        """Return the ids of each distinct word in `vocabulary`, encoding and caching any cache misses."""
        if self._known.nbytes + self._known_ids.nbytes > _MEMORY_BYTES:
            # Evict the newer half of the cache, since common words tend to be seen early.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        vocab_indices = pc.index_in(self._known, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            vocabulary.take(misses), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        use_fast_path = is_plain & self._by_model
        cached_words = [self._known]
        cached_ids = [self._known_ids]
        strategies = (use_fast_path, self._straight, _PLAIN_WORDS_PER_CALL), (
            ~use_fast_path,
            self._at_once,
            _WORDS_PER_CALL,
        )
        for mask, encode, batch_size in strategies:
            new_indices = misses[mask]
            cache_indices[new_indices] = sum(map(len, cached_words)) + np.arange(
                len(new_indices)
            )
            cached_words.append(vocabulary.take(new_indices).cast(pa.string()))
            cached_ids += map(
                encode,
                batched(cached_words[-1].to_numpy(zero_copy_only=False), batch_size),
            )
        self._known, self._known_ids = pa.concat_arrays(cached_words), pa.concat_arrays(
            cached_ids
        )
        return self._known_ids.take(cache_indices)

    def encode(
        self, texts: pa.Array, end_id: int, words: TokenizedTexts | None = None
    ) -> pa.Array:
        """Encode each non-null text and append `end_id`. Pass `words` if the texts are already split."""
        end = np.array([end_id], ID_TYPE).tobytes()
        if not self._by_word:
            return self._one_by_one(texts.to_pylist(), end)
        vocabulary, indices, offsets = words or split_words(texts)
        encoded_words = pa.concat_arrays([self._recall(vocabulary), pa.array([end])])
        # Otherwise Arrow holds on to the memory of old cache copies long after the task has finished.
        pa.default_memory_pool().release_unused()
        ids, id_offsets = binary_to_ids(
            encoded_words.take(np.insert(indices, offsets[1:], len(vocabulary)))
        )
        return ids_to_binary(ids, id_offsets[offsets + np.arange(len(offsets))])


def read_tokenizer_definition(path: str) -> str:
    """Read a vocabulary file. The file only needs to exist on the driver."""
    return Path(path).read_text(encoding="utf-8")


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast the vocabulary file at `path` and return a function that tasks call to get their worker's `Encoder`."""
    return broadcast_per_worker(spark, Encoder, read_tokenizer_definition(path))
