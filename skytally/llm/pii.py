"""PII pseudonymisation with realistic surrogates, without Python UDFs.

Each mention is normalised to a canonical value: a phone number to its trailing digits, an email address to lower
case. Each distinct value in the corpus is mapped to one surrogate of the same type (see `surrogates`), which is
then formatted like the original mention. Two mentions therefore share a surrogate if and only if they had the same
canonical value.

Intermediate tables in the checkpoint directory contain raw PII, and query plans contain material derived from the
secret key. Apply the same access controls to that directory and the Spark logs as to the corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import let, part_end_offsets
from skytally.llm.documents import join_annotations, row_key, sanitize_text
from skytally.llm.name_lists import GIVEN_NAMES, TITLES
from skytally.llm.surrogates import assign_surrogates, split_chars
from skytally.operators.skew import lookup_join
from skytally.sources.scratch import materialise

SURROGATE_KEY_ENV_VAR = "SKYTALLY_SURROGATE_KEY"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names.split())
_SURNAME = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_EMAIL = (
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
)

# Listed in order of precedence.
_NUMERIC_PATTERNS = {
    "ip_address": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ssn": r"(?<!\d-)\d{3}-\d{2}-\d{4}(?!-\d)",
    "card": r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}(?![.-]\d)",
}

_PATTERNS_BY_KIND = {"email": _EMAIL, **_NUMERIC_PATTERNS, "given_name": _GIVEN_NAME}
_STANDALONE_PII = rf"{_EMAIL}|(?=[+(\d])(?:{'|'.join(_NUMERIC_PATTERNS.values())})|(?=\p{{Lu}})(?:{_GIVEN_NAME})"
_NAME_PREFIX = rf"{_GIVEN_NAME}|(?:{'|'.join(TITLES)})\.?"
_PREFIXED_SURNAME = rf"(?=\p{{Lu}}){_WORD_START}(?:{_NAME_PREFIX}) (?!(?:{_NAME_PREFIX}){_WORD_END})({_SURNAME}){_WORD_END}"

# Phone numbers are identified by this many trailing digits, so they match with or without dialling prefixes.
_PHONE_DIGITS = 9


def _build_mention_pattern(text: Column) -> Column:
    """Build a document's PII regex. A word seen after a given name or title is matched as a surname throughout."""
    surnames = F.sort_array(
        F.array_distinct(F.regexp_extract_all(text, F.lit(_PREFIXED_SURNAME), 1)),
        asc=False,
    )
    return F.concat(
        F.concat_ws("|", F.lit(f"{_WORD_START}(?:{_STANDALONE_PII}"), surnames),
        F.lit(f"){_WORD_END}"),
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return a row per mention: document `key`, index (`turn`), `kind`, raw text (`spelling`) and canonical `value`."""
    matches = F.posexplode(
        F.regexp_extract_all(
            sanitize_text(), _build_mention_pattern(sanitize_text()), 0
        )
    ).alias("turn", "spelling")
    mention, kind = F.col("spelling"), F.col("kind")
    kind_cases = (
        F.when(mention.rlike(rf"\A(?:{pattern})\z"), name)
        for name, pattern in _PATTERNS_BY_KIND.items()
    )
    national_number = F.regexp_replace(mention, r"\A\+(?:\d{1,3}(?=\D)|\d\d)|\D", "")
    canonical_value = (
        F.when(kind == "phone", F.right(national_number, F.lit(_PHONE_DIGITS)))
        .when(kind.isin("card", "ssn"), F.regexp_replace(mention, r"\D", ""))
        .otherwise(F.lower(mention))
    )
    mentions = docs.select(row_key(), "text").select("key", matches)
    return mentions.withColumn(
        "kind", F.coalesce(*kind_cases, F.lit("surname"))
    ).withColumn("value", canonical_value)


def _apply_digit_format(mention: Column, n_replaced: Column, digits: Column) -> Column:
    """Replace the last `n_replaced` digits of `mention` with `digits`, keeping separators and appending any extras."""
    old_digits = F.regexp_replace(mention, r"\D", "")
    new_digits = split_chars(
        F.concat(F.left(old_digits, F.length(old_digits) - n_replaced), digits)
    )
    return F.array_join(
        F.zip_with(
            F.split(mention, r"\d"),
            new_digits,
            lambda sep, digit: F.concat_ws("", sep, digit),
        ),
        "",
    )


def _match_case(mention: Column, surrogate: Column) -> Column:
    def copy_case(old_char: Column, new_char: Column) -> Column:
        return F.when(old_char != F.lower(old_char), F.upper(new_char)).otherwise(
            new_char
        )

    return F.array_join(
        F.zip_with(split_chars(mention), split_chars(surrogate), copy_case), ""
    )


def _apply_replacements(text: Column, replacements: Column) -> Column:
    """Return a struct of the rewritten `text` and the `spans` of the replacements within it."""
    parts = replacements["replacement"]

    def build_span(entry: Column, end: Column) -> Column:
        start = end - F.length(entry["replacement"])
        return F.struct(
            entry["kind"].alias("kind"), start.alias("start"), end.alias("end")
        )

    def interleave(gaps: Column) -> Column:
        new_text = F.array_join(
            F.zip_with(gaps, parts, lambda gap, part: F.concat_ws("", gap, part)), ""
        )
        return F.struct(
            new_text.alias("text"),
            F.zip_with(replacements, part_end_offsets(gaps, parts), build_span).alias(
                "spans"
            ),
        )

    return let(F.split(text, _build_mention_pattern(text)), interleave)


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII throughout `text` and add `surrogates` with each replacement's `kind`, `start` and `end`.

    Detects email addresses, IPv4 addresses, card, phone and US social security numbers, known given names, and
    surnames that follow a given name or title somewhere in the text. Surrogates preserve format, case, script, the
    gender of names and the Luhn validity of card numbers. They are deterministic for a given `key` and corpus, and
    only grow in length when a format is running out of distinct values.

    Text without PII, including null or empty text, is unchanged. If two kinds match at the same position, the order
    above sets precedence. Every row is processed, regardless of its id or any duplicates. Empty input gives empty
    output. Other columns are preserved unless a result column overwrites them.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    mentions = materialise(_extract_mentions(docs), "mentions")
    surrogates = assign_surrogates(
        materialise(mentions.select("kind", "value").distinct(), "personal-values"), key
    )
    mention = F.col("spelling")
    surrogate = F.col("surrogate")
    formatted_number = _apply_digit_format(mention, F.length("value"), surrogate)
    replacement = F.when(
        F.col("kind").isin("card", "phone", "ssn"), formatted_number
    ).otherwise(_match_case(mention, surrogate))
    sorted_replacements = F.sort_array(
        F.collect_set(F.struct("turn", "kind", replacement.alias("replacement")))
    ).alias("replacements")
    annotations = (
        lookup_join(mentions, surrogates, ["kind", "value"], "inner", ["key"])
        .groupBy("key")
        .agg(sorted_replacements)
    )
    rewritten = F.when(
        F.col("replacements").isNotNull(),
        _apply_replacements(sanitize_text("row.text"), F.col("replacements")),
    )
    result_columns = {
        "text": F.coalesce(rewritten["text"], "row.text"),
        "surrogates": F.coalesce(rewritten["spans"], F.array()),
    }
    return join_annotations(docs, row_key(), annotations, result_columns)
