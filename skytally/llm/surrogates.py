"""Choosing a surrogate for each distinct personal value, with built-in functions alone.

A proposal is drawn from HMAC-SHA256 of the value and an attempt number, so nobody without the key can test a guess.
It is accepted unless it is a real value of the corpus or another value has claimed it; the losers draw again.
"""

import hashlib
import hmac
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import let, total
from skytally.llm.name_lists import ALPHABETS, GIVEN_NAMES, SURNAME_ENDINGS
from skytally.operators.skew import broadcast_if_small
from skytally.sources.scratch import materialise

# After so many collisions a format counts as crowded, and each further attempt may be one character longer.
_EXACT_ATTEMPTS = 6
_MAX_ATTEMPTS = 64


def split_chars(text: Column) -> Column:
    """The code points of a text."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _hmac_sha256(key: bytes, message: Column) -> Column:
    """HMAC-SHA256 as in RFC 2104, in hex."""
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    return F.sha2(
        F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))),
        256,
    )


def _seeded_randint(seed: Column, turn: Column, choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, turn), F.lit(choices)).cast("int")


def _scramble(text: Column, seed: Column) -> Column:
    """`text` with each digit, vowel and consonant drawn anew from its own kind and script."""

    def replaced(char: Column, at: Column) -> Column:
        alphabet = F.coalesce(
            *(F.when(char.rlike(kind), letters) for kind, letters in ALPHABETS.items()),
            char,
        )
        return let(
            alphabet,
            lambda letters: F.substr(
                letters, 1 + _seeded_randint(seed, at, F.length(letters)), F.lit(1)
            ),
        )

    return F.array_join(F.transform(split_chars(text), replaced), "")


def _luhn_checksum(digits: Column) -> Column:
    """The Luhn sum of a number modulo 10, which is 0 for a valid card."""

    def term(char: Column, at: Column) -> Column:
        digit = char.cast("int")
        return (
            F.when(at % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return total(F.transform(split_chars(F.reverse(digits)), term)) % 10


def _surrogate_ip_address(value: Column, seed: Column, same_shape: bool) -> Column:
    def octet(old: Column, at: Column) -> Column:
        least, choices = (
            F.lit(table)[F.length(old) - 1] for table in ([0, 10, 100], [10, 90, 156])
        )
        return (
            least + _seeded_randint(seed, at, choices)
            if same_shape
            else _seeded_randint(seed, at, 256)
        ).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), octet), ".")


def _surrogate_given_name(value: Column, key: bytes) -> Column:
    """The next name of the same script and gender in a keyed cycle. Two names never share their successor."""
    names, successors = [], []
    for listed in GIVEN_NAMES.values():
        cycle = sorted(
            listed.lower().split(),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        names += cycle
        successors += cycle[1:] + cycle[:1]
    return F.map_from_arrays(
        *(F.split(F.lit(" ".join(side)), " ") for side in (names, successors))
    )[value]


def _generate_candidates(values: DataFrame, key: bytes, attempt: int) -> DataFrame:
    """A `surrogate` for each `kind` and `value`. What shows the type of a value but not its owner is kept."""
    kind = F.col("kind")
    value = F.col("value")
    seed = F.col("seed")
    extra = max(attempt + 1 - _EXACT_ATTEMPTS, 0)
    # A card keeps the digit of its industry, an address its top-level domain and a surname its gender.
    parts = (
        F.when(kind == "card", r"\A(.)(.*)().\z")
        .when(kind == "email", r"\A()(.*)(\.[^.]*)\z")
        .when(
            kind == "surname",
            rf"\A()(..+?)({'|'.join(map(re.escape, SURNAME_ENDINGS))}|)\z",
        )
        .otherwise(r"\A()(.*)()\z")
    )
    head, body, tail = (
        F.regexp_extract_all(value, parts, group)[0] for group in (1, 2, 3)
    )
    filler = F.when(kind.isin("email", "surname"), ("ba" * extra)[:extra]).otherwise(
        "0" * extra
    )
    seeded = values.withColumn(
        "seed", _hmac_sha256(key, F.concat_ws(":", kind, F.lit(str(attempt)), value))
    )
    drawn = seeded.withColumn(
        "drawn", F.concat(head, _scramble(F.concat(filler, body), seed), tail)
    )
    check_digit = F.pmod(
        _luhn_checksum(value) - _luhn_checksum(F.concat("drawn", F.lit("0"))), F.lit(10)
    ).cast("string")
    surrogate = (
        F.when(kind == "given_name", _surrogate_given_name(value, key))
        .when(
            kind == "ip_address",
            _surrogate_ip_address(value, seed, same_shape=not extra),
        )
        .when(kind == "card", F.concat("drawn", check_digit))
        .otherwise(F.col("drawn"))
    )
    return drawn.select("kind", "value", surrogate.alias("surrogate"))


def assign_surrogates(values: DataFrame, key: bytes) -> DataFrame:
    """A `surrogate` for each row of stored, distinct `kind` and `value`, such that no two of a kind share one.

    None is a value of the input, but for given names, which come from a short list and so change places instead.
    Where values claim the same surrogate, the least gets it.
    """
    taken = values.filter("kind != 'given_name'").selectExpr(
        "kind", "value AS surrogate"
    )
    pending = values
    accepted = []
    claim = ["kind", "surrogate"]
    for attempt in range(_MAX_ATTEMPTS):
        claims = materialise(
            _generate_candidates(pending, key, attempt)
            .groupBy(*claim)
            .agg(F.min("value").alias("value")),
            "claims",
        )
        refused = taken.join(
            broadcast_if_small(claims.select(*claim)), claim, "left_semi"
        )
        granted = claims.join(refused, claim, "left_anti")
        outcomes = materialise(
            pending.join(granted, ["kind", "value"], "left"), "surrogates"
        )
        accepted.append(outcomes.filter("surrogate IS NOT NULL"))
        pending = outcomes.filter("surrogate IS NULL").drop("surrogate")
        if pending.isEmpty():
            return reduce(DataFrame.union, accepted)
        taken = taken.union(accepted[-1].select(*claim))
    raise RuntimeError(
        f"the corpus leaves too few free values of the kind {pending.first().kind}"
    )
