"""An inverted index from trigrams to documents, built and searched with built-in functions alone.

Posting lists are cut into blocks of consecutive ids. No list is then longer than a block, however common its
trigram, and a query is answered block by block, all over the cluster.
"""

from collections.abc import Collection, Mapping
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.documents import sanitize_text
from skytally.llm.trigram_queries import Query

_BLOCK_BITS = 12


def posting_id(doc_id: str = "doc_id") -> Column:
    """The id under which a row is indexed. Rows may share one: that only makes more candidates."""
    return F.coalesce(F.col(doc_id).cast("bigint"), F.lit(0)).alias("doc_id")


def _build_trie_regex(texts: list[str]) -> str:
    """A pattern for sorted ASCII texts of one length, in which those that begin alike share a branch."""
    if not texts[0]:
        return ""
    branches = groupby(texts, key=lambda text: text[0])
    return (
        "(?:"
        + "|".join(
            rf"\x{ord(head):02x}{_build_trie_regex([t[1:] for t in rest])}"
            for head, rest in branches
        )
        + ")"
    )


def _build_trigram_regex(trigrams: Collection[str] | None) -> str:
    """A pattern that consumes nothing and so captures overlapping trigrams. Its classes rule out most places fast."""
    if not trigrams:
        return r"(?=([\x00-\x7f]{3}))"
    places = (
        "".join(rf"\x{ord(char):02x}" for char in sorted(set(chars)))
        for chars in zip(*trigrams, strict=True)
    )
    return f"(?i)(?={''.join(f'[{chars}]' for chars in places)})(?=({_build_trie_regex(sorted(trigrams))}))"


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Per `trigram` and `block`, the `postings`: the ids of the texts that hold the trigram, in either case.

    An index of all ASCII trigrams is worth storing, to search it again whenever there is a new rule. One that
    serves a single search needs only the `trigrams` of its queries.
    """
    found = F.array_distinct(
        F.regexp_extract_all(sanitize_text(), F.lit(_build_trigram_regex(trigrams)), 1)
    )
    entries = docs.select(posting_id(), F.explode(found).alias("trigram"))
    lists = entries.groupBy(
        F.lower("trigram").alias("trigram"),
        F.shiftright("doc_id", _BLOCK_BITS).alias("block"),
    )
    return lists.agg(F.sort_array(F.collect_set("doc_id")).alias("postings"))


def _matching_postings(query: Query | str) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.col("lists")[query], F.array())
    return reduce(
        F.array_intersect if query.needs_all else F.array_union,
        map(_matching_postings, query.parts),
    )


def search(index: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Each `doc_id` that satisfies some of the queries, none of which is `ANYTHING`, with the keys of those `met`."""
    wanted = index.filter(
        F.col("trigram").isin(
            sorted(set().union(*(query.trigrams() for query in queries.values())))
        )
    )
    lists = F.map_from_entries(F.collect_list(F.struct("trigram", "postings"))).alias(
        "lists"
    )
    answers = (
        F.struct(F.lit(key).alias("query"), _matching_postings(query).alias("ids"))
        for key, query in queries.items()
    )
    hits = wanted.groupBy("block").agg(lists).select(F.inline(F.array(*answers)))
    return (
        hits.withColumn("doc_id", F.explode("ids"))
        .groupBy("doc_id")
        .agg(F.collect_set("query").alias("met"))
    )
