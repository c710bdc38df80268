"""Heuristic quality filters: threshold rules compiled into a single projection of built-in functions.

There are no shuffles or Python UDFs, so the cost is that of reading and splitting the texts.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import let, index_range, total
from skytally.llm.documents import sanitize_text, unwrap_rows, wrap_rows

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW = 5

# The most common function words in English, French, German and Spanish.
STOP_WORDS = """
    a and are as at be by for from have in is it of on that the this to was with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    auf das dem den der die ein eine für im ist mit nicht sich und von zu
    con del el es las los no para por se una y
""".split()


class QualityRule(NamedTuple):
    """Requires the metric `measure` to be within [`least`, `most`] for texts with at least `from_words` words."""

    measure: str
    least: float = 0.0
    most: float = float("inf")
    from_words: int = 0


# Adapted from Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training Gopher", 2021.
RULES = (
    QualityRule("n_words", least=10),
    QualityRule("mean_word_length", least=2.5, most=12),
    QualityRule("symbol_ratio", most=0.1),
    QualityRule("letter_word_ratio", least=0.7),
    QualityRule("capital_word_ratio", most=0.5),
    QualityRule("stop_word_ratio", least=0.04, from_words=30),
    QualityRule("repeat_word_ratio", most=0.2),
    QualityRule("dup_line_ratio", most=0.5),
    QualityRule("bullet_line_ratio", most=0.9),
    QualityRule("ellipsis_line_ratio", most=0.3),
)

COUNT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "letter_word_ratio": ("n_letter_words", "n_words"),
    "capital_word_ratio": ("n_capital_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

METRICS = (*COUNT_METRICS, *_RATIO_METRICS)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. A hash check lets most texts skip the sort."""
    starts = index_range(F.size(words) - (_REPEAT_WINDOW - 1))

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["words"] == F.get(sorted_ngrams, i - 1)["words"]) | (
                ngram["words"] == F.get(sorted_ngrams, i + 1)["words"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        return total(
            F.transform(
                dup_starts,
                lambda start, i: F.least(
                    F.get(dup_starts, i + 1) - start, F.lit(_REPEAT_WINDOW)
                ),
            )
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*ngram_at(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        ),
    )
    all_distinct = let(
        hashes, lambda values: F.size(F.array_distinct(values)) == F.size(values)
    )
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )


def _filter_matching(strings: Column, pattern: str) -> Column:
    return F.filter(strings, lambda x: x.rlike(pattern))


def _compute_counts(text: Column, stop_words: Sequence[str]) -> Column:
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )

    def build_counts(words: Column, lines: Column, no_lowercase: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_letter_words": F.size(words)
            - F.size(no_lowercase)
            + F.size(_filter_matching(no_lowercase, r"\p{L}")),
            "n_capital_words": F.size(_filter_matching(no_lowercase, r"\p{Lu}{2}")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: F.ltrim(line).substr(1, 1).isin(*"-*•‣◦"))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    def count_from_words(words: Column) -> Column:
        non_blank_lines = _filter_matching(F.split(text, "\n"), _WORD)
        words_without_lowercase = _filter_matching(words, r"\A\P{Ll}*+\z")
        return let(
            non_blank_lines,
            lambda lines: let(
                words_without_lowercase,
                lambda no_lowercase: build_counts(words, lines, no_lowercase),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(_WORD), 0), count_from_words)


def _evaluate_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    metrics = {name: counts[name] for name in COUNT_METRICS}
    metrics |= {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in _RATIO_METRICS.items()
    }

    def check_rule(rule: QualityRule) -> Column:
        out_of_range = ~metrics[rule.measure].between(rule.least, rule.most)
        return F.when(
            out_of_range & (counts["n_words"] >= rule.from_words), rule.measure
        )

    failed_rules = F.array_compact(
        F.array(*map(check_rule, rules)).cast("array<string>")
    )
    return F.struct(
        *(value.alias(name) for name, value in metrics.items()),
        failed_rules.alias("failed_rules"),
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add all `METRICS` for each full text, `failed_rules` (as metric names), and `kept` (true if no rule failed).

    Words are split on ASCII whitespace, and blank lines are ignored. Null or empty text scores 0 on every metric
    and so fails the length rule. Thresholds are inclusive. Each row is evaluated independently, regardless of its
    id or any duplicates. Empty input gives empty output. Other columns are preserved unless a result column
    overwrites them.
    """
    if unknown_metrics := {rule.measure for rule in rules} - set(METRICS):
        raise ValueError(
            f"there is no measure called {', '.join(sorted(unknown_metrics))}"
        )
    counts = let(sanitize_text(), lambda text: _compute_counts(text, stop_words))
    rows = wrap_rows(
        docs,
        let(counts, lambda doc_counts: _evaluate_rules(doc_counts, rules)).alias(
            "verdict"
        ),
    )
    result_columns = {
        name: F.col("verdict")[name] for name in (*METRICS, "failed_rules")
    }
    return unwrap_rows(
        rows, result_columns | {"kept": F.size("verdict.failed_rules") == 0}
    )
