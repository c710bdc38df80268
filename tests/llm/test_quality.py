"""Tests for quality rules against a Python reference, handcrafted low-quality texts and labeled data."""

import re
from collections import Counter

import pytest

from skytally.llm import queries
from skytally.llm.quality import COUNT_METRICS, QualityRule, apply_quality_rules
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

HIGH_QUALITY_TEXT = " ".join(f"the river{n} runs{n} past{n}" for n in range(12))


def reference_quality_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_query_matches_reference_counts_and_labels(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert result_df.dtypes[:6] == [
        (name, "bigint") for name in ("doc_id", *COUNT_METRICS)
    ]
    rows = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in read_texts(sample_dir).items():
        counts = reference_quality_counts(text)
        assert rows[doc_id][1:7] == (
            *counts,
            counts[0] < 10 or 5 * counts[4] > counts[0],
        )
        assert not (rows[doc_id].kept and rows[doc_id].base_failed)
    labeled_rows = [
        (label["quality"], rows[label["doc_id"]])
        for label in read_rows(sample_dir, "labels")
    ]
    good_kept = [
        row.kept for quality, row in labeled_rows if quality and not row.base_failed
    ]
    bad_kept = [row.kept for quality, row in labeled_rows if not quality]
    assert sum(good_kept) > 0.98 * len(good_kept) and sum(bad_kept) < 0.1 * len(
        bad_kept
    )


def test_each_rule_rejects_violating_text(spark):
    violations = {
        "n_words": "the text is too short",
        "mean_word_length": HIGH_QUALITY_TEXT.replace("river", "r" * 60),
        "symbol_ratio": HIGH_QUALITY_TEXT.replace("past", "#past"),
        "letter_word_ratio": HIGH_QUALITY_TEXT.replace("past", "1").replace(
            "runs", "200"
        ),
        "capital_word_ratio": HIGH_QUALITY_TEXT.upper(),
        "stop_word_ratio": HIGH_QUALITY_TEXT.replace("the", "some"),
        "repeat_word_ratio": f"{HIGH_QUALITY_TEXT} {HIGH_QUALITY_TEXT}",
        "dup_line_ratio": HIGH_QUALITY_TEXT + "\nagain" * 4,
        "bullet_line_ratio": f"- {HIGH_QUALITY_TEXT}",
        "ellipsis_line_ratio": f"{HIGH_QUALITY_TEXT}...",
    }
    result_df = apply_quality_rules(
        documents(spark, enumerate([HIGH_QUALITY_TEXT, *violations.values()]))
    ).orderBy("doc_id")
    assert [(row.kept, row.failed_rules) for row in result_df.collect()] == [
        (True, []),
        *((False, [rule]) for rule in violations),
    ]


def test_edge_case_rows(spark):
    repetitive_texts = [prose(seed, 5 + seed, vocabulary=2) for seed in range(40)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *repetitive_texts, EDGE_CASE_TEXTS[-1] * 2]),
        (3, "one"),
        (None, HIGH_QUALITY_TEXT, None, None),
    ]
    actual = apply_quality_rules(
        with_clashing_columns(documents(spark, rows), "KEPT", "n_words")
    ).collect()
    expected = [(doc_id, *reference_quality_counts(text)) for doc_id, text, *_ in rows]
    assert_rows_equal(
        [(row.doc_id, *(row[name] for name in COUNT_METRICS)) for row in actual],
        expected,
    )
    assert all(map(has_clashing_columns, actual)) and [
        row.doc_id for row in actual if row.kept
    ] == [None]


def test_thresholds_are_inclusive_and_unknown_metrics_are_rejected(spark):
    docs = documents(spark, [(1, "a"), (2, "a b"), (3, "a b c")])
    assert_rows_equal(
        apply_quality_rules(docs, [QualityRule("n_words", 2, 2)])
        .filter("kept")
        .select("doc_id"),
        [(2,)],
    )
    assert apply_quality_rules(docs, []).filter("kept").count() == 3
    with pytest.raises(ValueError, match="no measure"):
        apply_quality_rules(docs, [QualityRule("beauty")])


def test_plan_is_projection_without_shuffle_or_python_udfs(spark, sample_dir):
    result_df = apply_quality_rules(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    assert not re.search("Exchange|Python|Arrow|Generate", get_query_plan(result_df))
    assert apply_quality_rules(documents(spark, [])).isEmpty()
