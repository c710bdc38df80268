"""Tests for MinHash LSH license detection against a brute-force comparison of every template and window."""

import re
from math import ceil, log2

import pytest

from skytally.llm import queries
from skytally.llm.license_templates import TEMPLATES, LicenseTemplate
from skytally.llm.licenses import ROWS_PER_BAND, bands_needed, find_licenses
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    has_clashing_columns,
    prose,
    read_texts,
    with_clashing_columns,
)


def get_shingles(text: str | None) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:], strict=False))


TEMPLATE_SHINGLES = [
    (template.license, set(get_shingles(template.text))) for template in TEMPLATES
]


def exhaustively(text: str | None) -> list[tuple]:
    shingles, best = get_shingles(text), []
    shingle_set = set(shingles)
    for name, template in TEMPLATE_SHINGLES:
        stride, matches = 2 ** ceil(log2(1.25 * len(template))), []
        positions = (
            [i for i, shingle in enumerate(shingles) if shingle in template]
            if template & shingle_set
            else []
        )
        for window in {i // stride - shift for i in positions for shift in (0, 1)}:
            in_window = [i for i in positions if 0 <= i - window * stride < 2 * stride]
            containment = len({shingles[i] for i in in_window}) / len(template)
            matches += [
                (-containment, in_window[0], in_window[-1] + 3, name, containment)
            ] * (containment >= 0.8)
        best += [min(matches)[1:]] if matches else []
    return sorted(
        a
        for a in best
        if not any(b[0] < a[1] and a[0] < b[1] and b[3] > a[3] for b in best)
    )


def test_query_matches_brute_force(spark, sample_dir):
    actual = {
        row.doc_id: row for row in queries.license_notices(spark, sample_dir).collect()
    }
    expected = {
        doc_id: exhaustively(text) for doc_id, text in read_texts(sample_dir).items()
    }
    assert {
        doc_id: list(map(tuple, row.license_matches)) for doc_id, row in actual.items()
    } == expected
    detected_licenses = {name for row in actual.values() for name in row.licenses}
    assert detected_licenses == {
        "Apache-2.0",
        "CC-BY-NC-4.0",
        "GPL-3.0",
        "MIT",
        "all-rights-reserved",
    }


def test_detects_every_template_at_any_offset_and_after_small_edits(spark, at_scale):
    exact = [
        f"{prose(n, n)} {template.text.upper()} {prose(-n, 9)}"
        for n, template in enumerate(TEMPLATES)
    ]
    texts = [
        *exact,
        *(
            f"{prose(n, 2 * n)} {replace_random_words(t.text, n, 1 + n % 2)}"
            for n, t in enumerate(TEMPLATES)
        ),
    ]
    texts.append(" ".join(template.text for template in TEMPLATES))
    actual = (
        find_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.licenses for row in actual[: len(exact)]] == [
        [template.license] for template in TEMPLATES
    ]
    assert [list(map(tuple, row.license_matches)) for row in actual] == list(
        map(exhaustively, texts)
    )


def test_band_count_is_minimal_for_target_false_negative_rate():
    min_similarity = 0.8 / 5.2
    bands = bands_needed(0.8, 1e-6)
    assert (
        (1 - min_similarity**ROWS_PER_BAND) ** bands
        <= 1e-6
        < (1 - min_similarity**ROWS_PER_BAND) ** (bands - 1)
    )


def test_edge_case_rows(spark):
    notices = {
        "All rights\n * reserved. Released under the MIT licence": [
            "all-rights-reserved"
        ],
        "Released under the MIT License. Licensed under the ISC License.": [
            "ISC",
            "MIT",
        ],
        f"{EDGE_CASE_TEXTS[-1]} Tous droits RÉSERVÉS": ["all-rights-reserved"],
        "All rights reserved. " * 5000: ["all-rights-reserved"],
    }
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((doc_id, text) for doc_id in (1, 1, None) for text in notices),
    ]
    actual = find_licenses(
        with_clashing_columns(documents(spark, rows), "matches", "licenses")
    ).collect()
    assert_rows_equal(
        [(row.doc_id, row.licenses) for row in actual],
        [(i, notices.get(text, [])) for i, text in rows],
    )
    assert all(map(has_clashing_columns, actual))


def test_accepts_empty_input_and_rejects_short_template(spark):
    assert find_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 3 words"):
        find_licenses(documents(spark, []), [LicenseTemplate("MIT", "MIT License")])
