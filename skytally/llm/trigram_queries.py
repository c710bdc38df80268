"""Convert a regular expression to a Boolean trigram query that every matching text satisfies.

Based on Cox, "Regular Expression Matching with a Trigram Index", 2012. Trigrams are lowercase ASCII. Patterns are
parsed with Python's regex parser; syntax that it rejects or interprets differently from Java yields `MATCH_ALL`.
"""

import re
import warnings
from collections.abc import Iterable
from re import _constants as op
from re import _parser
from typing import NamedTuple

# A subpattern is expanded into exact strings only if it matches at most this many.
_MAX_EXACT_STRINGS = 12

# Java interprets these differently from Python: nested character classes and vertical whitespace.
_UNSUPPORTED_SYNTAX = re.compile(r"\[(?:\\.|[^]\\])*\[|\\v")


class Query(NamedTuple):
    """The AND of `parts` if `needs_all` is set, otherwise their OR. Each part is a trigram or a subquery."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = Query(True, ())


def _and_query(parts: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(part for part in dict.fromkeys(parts) if part != MATCH_ALL)
    )


def _or_query(parts: Iterable[Query]) -> Query:
    alternatives = tuple(dict.fromkeys(parts))
    return MATCH_ALL if MATCH_ALL in alternatives else Query(False, alternatives)


def _query_from_strings(strings: set[str]) -> Query:
    return _or_query(
        _and_query(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(strings)
    )


def _within_limit(strings: set[str]) -> set[str] | None:
    return strings if len(strings) <= _MAX_EXACT_STRINGS else None


def _cross_concat(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    return (
        _within_limit({prefix + suffix for prefix in prefixes for suffix in suffixes})
        if prefixes and suffixes
        else None
    )


def _union_alternatives(alternatives: list[set[str] | None]) -> set[str] | None:
    return None if None in alternatives else _within_limit(set().union(*alternatives))


def _spellings(nodes: Iterable[tuple]) -> set[str] | None:
    """Return the lowercased strings a sequence of parsed nodes can match, or None if they cannot be enumerated."""
    strings = {""}
    for node in nodes:
        match node:
            case op.LITERAL, code if code < 128:
                node_strings = {chr(code).lower()}
            case op.RANGE, (low, high) if high < 128:
                node_strings = {chr(code).lower() for code in range(low, high + 1)}
            case op.IN, members:
                node_strings = _union_alternatives(
                    [_spellings([member]) for member in members]
                )
            case op.BRANCH, (_, branches):
                node_strings = _union_alternatives(
                    [_spellings(branch) for branch in branches]
                )
            case op.SUBPATTERN, (*_, body):
                node_strings = _spellings(body)
            case op.MAX_REPEAT | op.MIN_REPEAT, (0, 1, body):
                node_strings = _union_alternatives([{""}, _spellings(body)])
            case op.AT | op.ASSERT | op.ASSERT_NOT, _:
                node_strings = {""}
            case _:
                node_strings = None
        strings = _cross_concat(strings, node_strings)
    return strings


def _query_from_node(node: tuple) -> Query:
    match node:
        case op.BRANCH, (_, branches):
            return _or_query(map(_query_from_nodes, branches))
        case op.SUBPATTERN, (*_, body):
            return _query_from_nodes(body)
        case op.MAX_REPEAT | op.MIN_REPEAT | op.POSSESSIVE_REPEAT, (
            min_repeats,
            _,
            body,
        ):
            return _query_from_nodes([*body] * min(min_repeats, 3))
    return MATCH_ALL


def _query_from_nodes(nodes: Iterable[tuple]) -> Query:
    """Build a query that requires, for each maximal run of enumerable nodes, the trigrams of one of its strings."""
    clauses, run_strings = [], {""}
    for node in nodes:
        node_strings = _spellings([node])
        if extended := _cross_concat(run_strings, node_strings):
            run_strings = extended
        else:
            clauses += [
                _query_from_strings(run_strings),
                MATCH_ALL if node_strings else _query_from_node(node),
            ]
            run_strings = node_strings or {""}
    return _and_query([*clauses, _query_from_strings(run_strings)])


def build_trigram_query(pattern: str) -> Query:
    """Return the query a text must satisfy to match `pattern`, or `MATCH_ALL` if no trigram is required."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _query_from_nodes(_parser.parse(pattern, re.ASCII))
    except (re.error, ValueError, FutureWarning):
        return MATCH_ALL
