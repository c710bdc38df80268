"""Test automaton-based contamination detection against a brute-force n-gram search."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm import decontamination, queries
from skytally.llm.decontamination import (
    AUTOMATON_BYTES,
    _BenchmarkScanner,
    find_contamination,
)
from tests.compare import assert_rows_equal, get_query_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    has_clashing_columns,
    prose,
    read_rows,
    read_texts,
    with_clashing_columns,
)


def find_words(text: str | None) -> list[re.Match]:
    return list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def reference_decontaminate(
    texts: list[str | None], items: list[tuple], window: int
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = [word[0] for word in find_words(text)]
        for i in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[i : i + window])].add(item_id)
    results = []
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for text in texts:
        word_matches = find_words(text)
        words, hit_positions, matched_ids = (
            [word[0] for word in word_matches],
            set(),
            set(),
        )
        for length in lengths:
            for i in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[i : i + length])):
                    hit_positions.update(range(i, i + length))
                    matched_ids |= ids - {None}
        runs = zip(
            sorted(i for i in hit_positions if i - 1 not in hit_positions),
            sorted(i for i in hit_positions if i + 1 not in hit_positions),
        )
        spans = [
            (first, last + 1, word_matches[first].start(), word_matches[last].end())
            for first, last in runs
        ]
        results.append(
            (len(words), len(hit_positions), sorted(map(str, matched_ids)), spans)
        )
    return results


def make_benchmark_df(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id bigint, text string")


SMALL_VOCAB_TEXTS = st.builds(
    prose, st.integers(), st.integers(0, 60), st.integers(1, 3)
)


@settings(max_examples=1000, deadline=None)
@given(SMALL_VOCAB_TEXTS, st.lists(SMALL_VOCAB_TEXTS, max_size=4), st.integers(1, 11))
def test_scanner_matches_reference_for_any_window_size(text, items, window):
    scanner = _BenchmarkScanner(
        [(str(item_id), item.encode()) for item_id, item in enumerate(items)], window
    )
    ((n_words, _, ids, spans),) = reference_decontaminate(
        [text], list(enumerate(items)), window
    )
    assert scanner.scan(text.encode()) == (n_words, ids, spans)


def test_shared_prefix_match_is_not_extended_for_every_item(monkeypatch):
    prefix = "Which of the following is"
    extension_calls = []
    original_fn = decontamination._agreeing
    monkeypatch.setattr(
        decontamination,
        "_agreeing",
        lambda *args: extension_calls.append(args) or original_fn(*args),
    )
    items = [(str(seed), f"{prefix} {prose(seed, 12)}") for seed in range(2000)] + [
        ("short", prefix)
    ]
    text = (
        f"{prefix} unclear? " * 50 + f"{prefix} {prose(7, 5)}. {prefix} {prose(8, 4)}"
    )
    ((n_words, _, ids, spans),) = reference_decontaminate([text], items, 10)
    scanner = _BenchmarkScanner(
        [(item_id, item.encode()) for item_id, item in items], 10
    )
    assert scanner.scan(text.encode()) == (n_words, ids, spans) and ids == [
        "7",
        "short",
    ]
    assert len(extension_calls) < n_words


def test_query_matches_reference(spark, sample_dir):
    texts = read_texts(sample_dir)
    items = [tuple(row.values()) for row in read_rows(sample_dir, "benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, ids, _) in zip(
            texts, reference_decontaminate(list(texts.values()), items, 10), strict=True
        )
    ]
    assert any(contaminated for *_, contaminated in expected)
    assert_rows_equal(
        queries.benchmark_contamination(spark, sample_dir).drop("spans"), expected
    )


@pytest.mark.parametrize("automaton_bytes", [AUTOMATON_BYTES, 150])
def test_edge_cases_with_single_or_multiple_automata(spark, automaton_bytes):
    items = [(seed + 7, prose(seed, 2 + seed, vocabulary=4)) for seed in range(6)]
    items += [
        (1, None),
        (2, "?!"),
        (3, "Éé, É"),
        (3, "two WORDS"),
        (3, "two WORDS"),
        (None, "one"),
        (100, "la la"),
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "😀 —Two words— 😀 (TWO...words)", "words two"]),
        (3, "one"),
        (None, "la-la"),
    ]
    rows += [
        (5, prose(seed, 50, vocabulary=4).replace(" ", ", ", 9)) for seed in range(20)
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "items", "spans")
    actual = find_contamination(
        docs_df, make_benchmark_df(spark, items), 4, automaton_bytes
    ).collect()
    expected = [
        (*row, *result)
        for row, result in zip(
            rows, reference_decontaminate([text for _, text in rows], items, 4)
        )
    ]
    assert_rows_equal(
        [
            (r.doc_id, r.text, r.n_words, r.n_hit, r.items, list(map(tuple, r.spans)))
            for r in actual
        ],
        expected,
    )
    assert all(map(has_clashing_columns, actual))


def test_filtering_result_evaluates_udf_once_without_shuffle(spark):
    clean_df = find_contamination(
        documents(spark, [(1, "a")]), make_benchmark_df(spark, [(1, "a")])
    ).filter("NOT contaminated")
    plan = get_query_plan(clean_df, "simple")
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_documents_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert result_df.first()[5:] == (2, 0, [], [], False)
