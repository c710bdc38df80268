"""Tests that PII surrogates preserve type, format, uniqueness and coreference. All names and numbers are fictitious."""

import hmac
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from skytally.llm import queries, surrogates
from skytally.llm.name_lists import GIVEN_NAMES
from skytally.llm.pii import replace_personal_data
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    has_clashing_columns,
    read_texts,
    with_clashing_columns,
)

KEY = b"made up for the test"


def parts_of(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.surrogates]


def replaced(spark, texts: list[str], key: bytes = KEY) -> list:
    return (
        replace_personal_data(documents(spark, enumerate(texts)), key)
        .orderBy("doc_id")
        .collect()
    )


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    )


def luhn_checksum(number: str) -> int:
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def test_query_replaces_all_injected_pii_and_preserves_other_text(spark, sample_dir):
    pii_regex = re.compile(
        r"[\w.]+@[\w.]*\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b(?:\d{1,3}\.){3}\d{1,3}\b"
    )
    texts, pairs = read_texts(sample_dir), set()
    actual = queries.texts_with_surrogates(spark, sample_dir).collect()
    for row in actual:
        assert pii_regex.split(row.text) == pii_regex.split(texts[row.doc_id])
        pairs |= set(
            zip(pii_regex.findall(texts[row.doc_id]), parts_of(row), strict=True)
        )
    originals, replacements = map(set, zip(*pairs, strict=True))
    assert (
        len(actual) == len(texts)
        and 40 < len(pairs) == len(originals) == len(replacements)
        and not originals & replacements
    )


def test_preserves_formats_and_maps_variants_to_same_surrogate(spark):
    variants = {
        "email": ["Jo.Doe7@Mail.example.org", "jo.doe7@mail.example.org"],
        "phone": ["+1 (202) 555-0143", "202.555.0143", "+12025550143"],
        "card": ["4111 1111 1111 1111", "4111111111111111"],
        "ssn": ["000-12-3456"],
        "ip_address": ["192.0.2.41"],
    }
    rows = replaced(
        spark, [f"😀 {', or '.join(texts)}." for texts in variants.values()]
    )
    for (kind, texts), row in zip(variants.items(), rows, strict=True):
        assert [span.kind for span in row.surrogates] == [kind] * len(texts)
        assert list(map(shape, parts_of(row))) == list(map(shape, texts)) and not set(
            parts_of(row)
        ) & set(texts)
        assert (
            len({re.sub(r"\W", "", part.lower())[-10:] for part in parts_of(row)}) == 1
        )
    email, phone, card, _, ip_address = (parts_of(row)[0] for row in rows)
    assert (
        email.endswith(".org")
        and phone.startswith("+1 ")
        and card[0] == "4"
        and luhn_checksum(card) == 0
    )
    assert all(int(octet) < 256 for octet in ip_address.split("."))


def test_names_preserve_gender_script_and_coreference(spark):
    texts = [
        "Vantor left. Maria Vantor met Dr. John O'Quill, and Mrs Vantor smiled.",
        "Ольга Выдумова и Иван Выдумов",
    ]
    latin, cyrillic = map(parts_of, replaced(spark, texts))
    assert latin[0] == latin[2] == latin[5] != "Vantor" and shape(latin[4]) == "A'Aaaaa"
    names = {"Latin": (latin[1], latin[3]), "Cyrillic": (cyrillic[0], cyrillic[2])}
    for script, (female_name, male_name) in names.items():
        assert (
            female_name in GIVEN_NAMES[script, "female"].split()
            and male_name in GIVEN_NAMES[script, "male"].split()
        )
    assert re.fullmatch(
        "[А-Я][а-я]{4}ова [А-Я][а-я]{4}ов", f"{cyrillic[1]} {cyrillic[3]}"
    )
    assert not {*latin, *cyrillic} & set(" ".join(texts).split())


def test_surrogates_stay_unique_despite_collisions(spark, at_scale, monkeypatch):
    monkeypatch.setattr(surrogates, "_EXACT_ATTEMPTS", 2)
    names = ["".join(letters) for letters in product("BCDFGHKL", "aeiou")]
    first, second = map(
        parts_of, replaced(spark, [" ".join(f"Mr {name}" for name in names)] * 2)
    )
    assert (
        first == second
        and len(set(first)) == len(names)
        and not set(first) & set(names)
    )
    assert min(map(len, first)) == 2 < max(map(len, first))


def test_surrogates_are_deterministic_per_key(spark):
    texts = ["write to someone@example.org"]
    assert (
        replaced(spark, texts)
        == replaced(spark, texts)
        != replaced(spark, texts, b"another")
    )
    for key in (KEY, KEY * 9):
        assert spark.range(1).select(surrogates._hmac_sha256(key, F.lit("é"))).first()[
            0
        ] == (hmac.digest(key, "é".encode(), "sha256").hex())
    with pytest.raises(ValueError, match="key"):
        replaced(spark, texts, b"")


def test_edge_case_rows(spark):
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        "version 1.2.3.4.5 of 2024-01-02 cost 3.14159265358979 in Johnstown, not 300.1.1.1",
    ]
    rows = [
        *enumerate(non_pii_texts),
        *[(1, "a@b.example")] * 2,
        (None, "x a@b.example " * 3000),
    ]
    actual = replace_personal_data(
        with_clashing_columns(documents(spark, rows), "surrogates"), KEY
    ).collect()
    (surrogate,) = {part for row in actual for part in parts_of(row)}
    assert_rows_equal(
        [row[:2] for row in actual],
        [(i, text and text.replace("a@b.example", surrogate)) for i, text in rows],
    )
    assert all(map(has_clashing_columns, actual))


def test_empty_input(spark):
    assert replaced(spark, []) == []
