"""Tests for the trigram-indexed secret scan against brute-force regex matching. All credentials are fake."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm import queries
from skytally.llm.trigram_index import search
from skytally.llm.trigram_queries import Query, build_trigram_query

PLANTED_SECRETS = {
    "assign": '😀 Api_Key\' :  "not/a+real=one"',
    "access": "xAKIA" + "MADEUP" * 2,
    "hex": "0123456789abcdef" * 2,
    "github": "ghp_" + "x" * 36,
    "gitlab": "glpat-" + "x" * 20,
    "slack": "xoxb-" + "0" * 10,
    "stripe": "sk_test_" + "x" * 16,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer": "BEARER " + "x" * 24,
    "url_password": "https://user:madeup@host.invalid/",
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nxxxx\n-----END RSA PRIVATE KEY-----",
}

NEAR_MISSES = (
    "token=1234567",
    "token=token: abcdefghij",
    "AKIA" + "X" * 11,
    "a" * 31,
    "to\N{KELVIN SIGN}en=12345678",
)


def matches_query(text: str, query: Query | str) -> bool:
    if isinstance(query, str):
        return query in text.encode().lower().decode()
    return (all if query.needs_all else any)(
        matches_query(text, subquery) for subquery in query.parts
    )


REGEX_PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "b", "ab", "Bca", "[ab]", "[a-c]", "[^a]", ".", r"\b", "(?=a)", "é"]
    ),
    lambda child: st.tuples(child, child, child).map("".join)
    | st.tuples(child, child).map(lambda pair: f"({pair[0]}|{pair[1]})")
    | st.tuples(child, st.sampled_from(["?", "*", "+", "{2}", "{3,}"])).map(
        lambda pair: f"(?:{pair[0]}){pair[1]}"
    ),
    max_leaves=6,
)


@settings(max_examples=500, deadline=None)
@given(
    REGEX_PATTERNS, st.lists(st.text("abBcé ", max_size=9), min_size=20, max_size=20)
)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(f"(?i){pattern}")
    assert all(
        matches_query(text, query)
        for text in texts
        if re.search(f"(?ia){pattern}", text)
    )
