"""Benchmark decontamination with an Aho-Corasick automaton (Aho and Corasick, 1975).

All test questions and answers are normalised and added to one automaton. Each document is normalised the same way and
scanned once, regardless of the number of items, and matches are mapped back to offsets in the original text. The
automaton is built once per Python worker, and no text is shuffled.

Using overlapping windows as patterns would store every word ten times. Instead, each item is split into consecutive
half-window patterns, so that every window contains a full pattern, and each match is extended word by word along the
item. For a pattern shared by many items, such as "which of the following is", the surrounding windows are looked up
directly, so the cost of a match does not depend on how many items share it.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from math import ceil

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skytally.llm.arrays import let
from skytally.llm.batches import broadcast_per_worker
from skytally.llm.documents import (
    join_annotations,
    row_key,
    sanitize_text,
    unwrap_rows,
    wrap_rows,
)

WINDOW = 10

# Bytes of benchmark text per automaton. The automaton needs about 60 times as much memory in each Python worker.
AUTOMATON_BYTES = 8 << 20

# Maximum number of items to extend a match along. More frequent patterns use a window lookup.
_CROWD = 16

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_LOWER_CASE_OR_SPACE = bytes(
    byte if _WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()

_SPAN = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_SCAN = pa.struct(
    [
        ("n_words", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN)),
    ]
)

# (item index, word offset within the item, pattern length in words)
_PatternLocation = tuple[int | None, int, int]


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_LOWER_CASE_OR_SPACE).split()


def _join_padded(words: Sequence[bytes]) -> str:
    """Join words with a space around each, so patterns match whole words only. Each byte becomes one character."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _agreeing(ours: Sequence[bytes], theirs: Sequence[bytes]) -> int:
    """Return the length of the common prefix of two word sequences."""
    mismatches = (
        i
        for i, (left, right) in enumerate(zip(ours, theirs, strict=False))
        if left != right
    )
    return next(mismatches, min(len(ours), len(theirs)))


class _BenchmarkScanner:
    """Aho-Corasick scanner over benchmark items, given as (id, UTF-8 text) pairs."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int):
        self._window = window
        self._items = [(item_id, _tokenize(text)) for item_id, text in items]
        patterns: dict[str, list[_PatternLocation]] = {}
        for item_index, (_, words) in enumerate(self._items):
            length = (window + 1) // 2 if len(words) > window else len(words)
            for offset in range(0, len(words) - length + 1, length) if words else ():
                patterns.setdefault(
                    _join_padded(words[offset : offset + length]), []
                ).append((item_index, offset, length))
        self._automaton = ahocorasick.Automaton()
        self._crowded_windows: dict[bytes, list[str | None]] = {}
        for pattern, locations in patterns.items():
            self._automaton.add_word(
                pattern,
                self._thinned(locations) if len(locations) > _CROWD else locations,
            )
        self._automaton.make_automaton()

    def _windows_around(
        self, words: list[bytes], offset: int, length: int
    ) -> Iterator[tuple[int, bytes]]:
        """Yield the start and text of each window that contains the `length` words starting at `offset`."""
        for start in range(
            max(offset + length - self._window, 0),
            min(offset, len(words) - self._window) + 1,
        ):
            yield start, b" ".join(words[start : start + self._window])

    def _thinned(self, locations: list[_PatternLocation]) -> list[_PatternLocation]:
        """Index the windows around a frequent pattern and collapse the locations that need extending into a sentinel."""
        full_item_locations = []
        for item_index, offset, length in locations:
            item_id, words = self._items[item_index]
            if length == len(words):
                full_item_locations.append((item_index, offset, length))
            else:
                for _, window in self._windows_around(words, offset, length):
                    self._crowded_windows.setdefault(window, []).append(item_id)
        return [*full_item_locations, (None, 0, length)]

    def _hits(self, words: list[bytes]) -> Iterator[tuple[int, int, str | None]]:
        """Yield (start, end, item id) for word ranges that match a window of an item, covering all occurrences."""
        normalised = _join_padded(words)
        end = 0
        scan_pos = 0
        for last_space, locations in (
            self._automaton.iter(normalised) if len(self._automaton) else ()
        ):
            end = end + normalised.count(" ", scan_pos, last_space)
            scan_pos = last_space
            for item_index, offset, length in locations:
                if item_index is None:
                    for start, window in self._windows_around(
                        words, end - length, length
                    ):
                        item_ids = self._crowded_windows.get(window, ())
                        yield from (
                            (start, start + self._window, item_id)
                            for item_id in item_ids
                        )
                    continue
                item_id, item_words = self._items[item_index]
                first = end - length
                needed = min(self._window, len(item_words)) - length
                doc_before = words[max(first - needed, 0) : first]
                item_before = item_words[max(offset - needed, 0) : offset]
                n_before = _agreeing(doc_before[::-1], item_before[::-1])
                n_after = _agreeing(
                    words[end : end + needed],
                    item_words[offset + length : offset + length + needed],
                )
                if n_before + n_after >= needed:
                    yield first - n_before, end + n_after, item_id

    def scan(
        self, text: bytes
    ) -> tuple[int, list[str], list[tuple[int, int, int, int]]]:
        """Return the word count, matched item ids and maximal spans of matched words for a UTF-8 text."""
        words = _tokenize(text)
        item_ids, hit_mask = set(), bytearray(len(words))
        for first, end, item_id in self._hits(words):
            item_ids.add(item_id)
            hit_mask[first:end] = b"x" * (end - first)
        if not item_ids:
            return len(words), [], []
        word_offsets = [word.span() for word in _WORD.finditer(text.decode())]
        runs = (run.span() for run in re.finditer(b"x+", hit_mask))
        spans = [
            (first, end, word_offsets[first][0], word_offsets[end - 1][1])
            for first, end in runs
        ]
        return len(words), sorted(item_ids - {None}), spans


def _build_scan_column(items: DataFrame, window: int) -> Column:
    """Build the `scan` column. `items` is collected to the driver, so the caller must check its size first."""
    encoded_items = [(item_id, text.encode()) for item_id, text in items.collect()]
    get_scanner = broadcast_per_worker(
        items.sparkSession, lambda rows: _BenchmarkScanner(rows, window), encoded_items
    )

    @F.arrow_udf(from_arrow_type(_SCAN))
    def scan(texts: pa.Array) -> pa.Array:
        scan_text = get_scanner().scan
        return pa.array([scan_text(text.as_py()) for text in texts], _SCAN)

    # Mark the UDF non-deterministic so the optimiser does not evaluate it again for a filter on its result.
    return scan.asNondeterministic()(sanitize_text().cast("binary")).alias("scan")


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans by sorting starts and ends separately and splitting at each gap."""

    def merge(bounds: Column) -> Column:
        opens, closes = bounds["opens"], bounds["closes"]

        def is_boundary(i: Column) -> Column:
            return F.coalesce(
                F.get(opens, i)["first_word"] > F.get(closes, i - 1)["end_word"],
                F.lit(True),
            )

        def build_span(first: Column, last: Column) -> Column:
            sources = {
                "first_word": first,
                "end_word": last,
                "start": first,
                "end": last,
            }
            return F.struct(
                *(source[name].alias(name) for name, source in sources.items())
            )

        run_starts = F.filter(opens, lambda _, i: is_boundary(i))
        run_ends = F.filter(closes, lambda _, i: is_boundary(i + 1))
        return F.zip_with(run_starts, run_ends, build_span)

    ends = F.transform(
        spans,
        lambda span: F.struct(
            span["end_word"].alias("end_word"), span["end"].alias("end")
        ),
    )
    return let(
        F.struct(
            F.sort_array(spans).alias("opens"), F.sort_array(ends).alias("closes")
        ),
        merge,
    )


def _result_columns(n_words: Column, items: Column, spans: Column) -> dict[str, Column]:
    n_hit = F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return {
        "n_words": n_words,
        "n_hit": n_hit,
        "items": items,
        "spans": spans,
        "contaminated": F.size(spans) > 0,
    }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Find spans that match `window` consecutive words of a benchmark item, or all words of a shorter item.

    `benchmark` has `item_id` and `text`; pass a question and its answers as rows with the same id. Matching ignores
    ASCII case, punctuation and whitespace. Adds `n_words`, `n_hit` (words covered by any match), `items` (matched
    ids as sorted strings), `contaminated`, and `spans`: the runs of matched words as `first_word` and `end_word`, and
    as `start` and `end` in code points of the original text, with exclusive ends. A benchmark larger than
    `automaton_bytes` is sharded across several automata, with one pass each; the result is the same.

    Null and empty texts have no words, in either input. An item with a null id still matches but is not listed. Each
    row is evaluated independently, even if it is a duplicate or has a null id. Empty input gives empty output, and an
    empty benchmark matches nothing. Other columns pass through unless a result column has the same name.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    n_shards = ceil(
        (items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1)
        / automaton_bytes
    )
    if n_shards == 1:
        scanned = wrap_rows(docs, _build_scan_column(items, window))
        return unwrap_rows(
            scanned, _result_columns(*(F.col("scan")[field.name] for field in _SCAN))
        )
    shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    shard_scans = (
        docs.select(row_key(), _build_scan_column(items.where(shard == i), window))
        for i in range(n_shards)
    )
    combined = (
        reduce(DataFrame.union, shard_scans)
        .groupBy("key")
        .agg(
            F.max("scan.n_words").alias("n_words"),
            F.sort_array(
                F.array_distinct(F.flatten(F.collect_set("scan.items")))
            ).alias("items"),
            F.flatten(F.collect_set("scan.spans")).alias("spans"),
        )
    )
    annotations = combined.withColumn("spans", _merge_spans(F.col("spans")))
    return join_annotations(
        docs,
        row_key(),
        annotations,
        _result_columns(*(F.col(field.name) for field in _SCAN)),
    )
