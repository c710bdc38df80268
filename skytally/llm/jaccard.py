"""Exact Jaccard self-join on word shingles, using prefix filters under multiple global orderings.

Under any global ordering of the shingles, two sufficiently similar sets share a token among their first few, the
prefix. A candidate pair must do so under every ordering, and only pairs that pass all filters are verified
(Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013). The steps are:

1. Every ordering starts with the shingles unique to one document. A document whose prefix contains only those has
   no match, which prunes most of a corpus. The remaining documents are deduplicated by exact text.
2. Shingles are counted, and every ordering puts rare ones first, which keeps common passages out of prefixes.
3. All documents with a given prefix token under the first ordering join a *family*, keyed by their minimum id. Every
   candidate pair then falls within some family, and a set is shuffled once per family instead of once per pair. A
   document is excluded if too many shingles precede the token, so pages that share a template but differ too much
   are never compared.
4. Families are split into tiles of bounded size, where the filters are intersected and candidates are verified.
   A large family is first linked within its blocks. Only members left outside its largest component are then
   compared against all blocks, so the cost of a large near-duplicate group is linear in its size.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skytally.llm.arrays import index_range
from skytally.llm.documents import deduplicate_by_id
from skytally.llm.shingles import (
    HASH_BITS,
    LINK_TYPE,
    SimilarityConfig,
    postings,
    find_tile_links,
)
from skytally.operators.components import connected_components
from skytally.operators.skew import broadcast_if_small, lookup_join, salted_join
from skytally.sources.scratch import materialise

# Target number of tokens per block. A tile consists of one or two blocks.
BLOCK_TOKENS = 1 << 18

# Minimum weight of a set, in tokens. This also bounds the number of members per block.
_LEAST_WEIGHT = 256

# Shingles that occur in at most this many documents are never treated as hot keys.
_NEVER_HOT = 100


class NearDuplicates(NamedTuple):
    """Result of the Jaccard self-join.

    `groups` has one row per document: `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected
    component. `links` (`a` < `b`, `jaccard`) contains enough verified pairs to connect every group. Exact duplicates
    are represented by their minimum id, and each other copy has a single row in `links`, pairing it with that id.
    """

    groups: DataFrame
    links: DataFrame


def _build_postings(
    texts: DataFrame, width: int, sample_fraction: Fraction = Fraction(1)
) -> DataFrame:
    return texts.mapInArrow(
        lambda batches: postings(batches, width, sample_fraction),
        "doc_id bigint, size int, shingle bigint",
    )


def _find_isolated_docs(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `doc_id` and `size` of documents that have too many unique shingles to match any other document.

    The check only needs a sample of the shingles: a hash range that fills about two prefixes. Any isolated document
    it misses simply goes through the full join.
    """
    sample_fraction = min(2 * (1 - similarity.threshold) + Fraction(1, 50), 1)
    by_shingle = _build_postings(texts, similarity.width, sample_fraction).groupBy(
        "shingle"
    )
    shingle_stats = by_shingle.agg(
        F.max("doc_id").alias("doc_id"),
        F.max("size").alias("size"),
        F.count("*").alias("holders"),
    )
    unique_counts = shingle_stats.where("holders = 1").groupBy("doc_id", "size").count()
    return unique_counts.where(f"count > {similarity.slack_sql('size')}").drop("count")


def _build_token_sets(shingles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each candidate document's `size`, its shared `tokens` under the first ordering, and their `prefix`."""
    shared_shingles = materialise(
        shingles.groupBy("shingle").count().where("count > 1"), "shingle-counts"
    )
    frequent_keys = shared_shingles.where(F.col("count") > _NEVER_HOT)
    with_counts = salted_join(
        shingles,
        shared_shingles,
        ["shingle"],
        "inner",
        ["doc_id"],
        census=frequent_keys,
        weight="count",
    )
    frequency_bucket = F.least(
        F.floor(3 * F.log2("count")), F.lit(2 ** (63 - HASH_BITS) - 1)
    )
    token = F.shiftleft(frequency_bucket, HASH_BITS) + F.col("shingle")
    sets = with_counts.groupBy("doc_id", "size").agg(
        F.sort_array(F.collect_list(token)).alias("tokens")
    )
    prefix_length = F.expr(
        f"int({similarity.slack_sql('size')}) + 1 - (size - size(tokens))"
    )
    return sets.where(prefix_length > 0).withColumn(
        "prefix", F.slice("tokens", 1, prefix_length)
    )


def _assign_families(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `family`, `doc_id`, `weight` and the minimum `place` for each family that a document belongs to.

    `place` is a token's position: the number of shingles before it. Shingles before the first token that two sets
    share count only towards their union (the positional filter of Xiao et al., 2008), so a token's earliest position
    in any set bounds the similarity of every pair for which it is the first shared token.
    """
    exploded = sets.selectExpr(
        "doc_id",
        "size",
        "size - size(tokens) AS own",
        "posexplode(prefix) AS (turn, token)",
    )
    prefix_postings = exploded.selectExpr(
        "doc_id", "size", "token", "own + turn AS place"
    )
    token_stats = prefix_postings.groupBy("token").agg(
        F.min("doc_id").alias("family"),
        F.min("place").alias("earliest"),
        F.count("*").alias("count"),
    )
    shared_tokens = materialise(token_stats.where("count > 1"), "prefix-tokens")
    frequent_keys = shared_tokens.where(F.col("count") > _NEVER_HOT)
    joined = salted_join(
        prefix_postings,
        shared_tokens,
        ["token"],
        "inner",
        ["doc_id"],
        census=frequent_keys,
        weight="count",
    )
    candidates = joined.where(
        similarity.reached_sql(shared="size - place", union="bigint(size) + earliest")
    )
    weight = F.greatest("size", F.lit(_LEAST_WEIGHT)).alias("weight")
    return candidates.groupBy("family", "doc_id", weight).agg(
        F.min("place").alias("place")
    )


def _block_count(block_tokens: int) -> Column:
    return F.least(F.ceil(F.sum("weight") / block_tokens), F.count("*")).cast("int")


def _block(blocks: str, seed: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", seed), F.col(blocks)).cast("int")


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build single-block tiles. A large family is hash-partitioned with two seeds so that links connect its blocks.

    The family's `hub`, the member with the least content beyond what they all share, may be the only match for every
    other member, so it is replicated to every block of the first partitioning.
    """
    seeded = members.withColumn(
        "row", F.explode(index_range(F.least("blocks", F.lit(2))))
    )
    all_blocks = index_range(F.col("blocks"))
    own_block = F.array(_block("blocks", F.col("row")))
    target_blocks = F.when(F.expr("doc_id = hub AND row = 0"), all_blocks).otherwise(
        own_block
    )
    roles = {
        "component": F.col("doc_id"),
        "probes": F.lit(True),
        "indexed": F.lit(True),
    }
    return seeded.withColumn("column", F.explode(target_blocks)).withColumns(roles)


def _build_cross_block_tiles(
    members: DataFrame, labels: DataFrame, block_tokens: int
) -> DataFrame:
    """Build tiles pairing each block of outliers (members outside a family's largest component) with every block."""
    labelled = members.join(labels, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    component_sizes = labelled.groupBy("family", "component").count()
    largest = component_sizes.groupBy("family").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    with_largest = materialise(
        lookup_join(labelled, largest, ["family"], "inner", ["doc_id"]),
        "large-families",
    )
    is_outlier = F.col("component") != F.col("largest")
    outlier_blocks = (
        with_largest.where(is_outlier)
        .groupBy("family")
        .agg(_block_count(block_tokens).alias("stray_blocks"))
    )
    unresolved = lookup_join(
        with_largest, outlier_blocks, ["family"], "inner", ["doc_id"]
    )
    probe_side = unresolved.where(is_outlier).withColumns(
        {"row": _block("stray_blocks", F.lit(2)), "probes": F.lit(True)}
    )
    index_side = unresolved.withColumns(
        {"column": _block("blocks", F.lit(0)), "probes": F.lit(False)}
    )
    tiles = probe_side.withColumn(
        "column", F.explode(index_range(F.col("blocks")))
    ).unionByName(
        index_side.withColumn("row", F.explode(index_range(F.col("stray_blocks"))))
    )
    return tiles.withColumn("indexed", ~F.col("probes"))


def _build_block_pair_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing each block of a family with itself and with every later block."""
    own_block = _block("blocks", F.lit(0))
    other_block = F.col("other")
    tile_coords = {
        "row": F.least(own_block, other_block),
        "column": F.greatest(own_block, other_block),
    }
    roles = {
        "component": F.col("doc_id"),
        "probes": own_block <= other_block,
        "indexed": own_block >= other_block,
    }
    return members.withColumn(
        "other", F.explode(index_range(F.col("blocks")))
    ).withColumns(tile_coords | roles)


def _link(
    tiles: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    every_link: bool = False,
) -> DataFrame:
    assignments = tiles.select(
        "family", "row", "column", "doc_id", "component", "probes", "indexed"
    )
    by_tile = assignments.join(sets.drop("prefix"), "doc_id").groupBy(
        "family", "row", "column"
    )
    links = by_tile.applyInArrow(
        lambda tile: find_tile_links(tile, similarity, every_link),
        from_arrow_type(LINK_TYPE),
    )
    return materialise(links, "links")


def _labels(links: DataFrame) -> DataFrame:
    return connected_components(links).withColumnRenamed("node", "doc_id")


def _count_links(representatives: DataFrame, links: DataFrame) -> DataFrame:
    """Return `n_links` per representative `doc_id`: its exact duplicates plus all copies of the texts it links to."""
    edges = links.selectExpr("stack(2, a, b, b, a) AS (doc_id, partner)")
    copy_counts = representatives.where("copies > 1").selectExpr(
        "doc_id AS partner", "copies"
    )
    neighbour_counts = lookup_join(
        edges, copy_counts, ["partner"], "left", ["doc_id"]
    ).selectExpr("doc_id", "coalesce(copies, 1)")
    counts = representatives.selectExpr("doc_id", "copies - 1 AS n_links").union(
        neighbour_counts
    )
    return counts.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))


def _find_components(
    sets: DataFrame, similarity: SimilarityConfig, block_tokens: int, every_link: bool
) -> tuple[DataFrame, DataFrame]:
    """Return a `component` label for each linked `doc_id` in the materialised `sets`, along with the links."""
    families = materialise(_assign_families(sets, similarity), "families")
    hub = F.min(F.struct("place", "weight", "doc_id"))["doc_id"].alias("hub")
    family_stats = families.groupBy("family").agg(
        _block_count(block_tokens).alias("blocks"), hub
    )
    members = lookup_join(
        families, family_stats.where("blocks > 1"), ["family"], "left", ["doc_id"]
    ).fillna({"blocks": 1})
    links = _link(
        (
            _build_block_pair_tiles(members)
            if every_link
            else _build_intra_block_tiles(members)
        ),
        sets,
        similarity,
        every_link,
    )
    labels = _labels(links)
    large_families = members.where("blocks > 1")
    if every_link or large_families.isEmpty():
        return labels, links
    cross_links = _link(
        _build_cross_block_tiles(large_families, labels, block_tokens), sets, similarity
    )
    return (
        labels if cross_links.isEmpty() else _labels(links.union(cross_links))
    ), links.union(cross_links)


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    block_tokens: int = BLOCK_TOKENS,
    every_link: bool = False,
) -> NearDuplicates:
    """Group near-duplicate documents into connected components by Jaccard similarity.

    Words are split on ASCII whitespace, with A to Z lowercased. Two documents are linked if the Jaccard similarity
    of their distinct `width`-word shingles is at least `threshold`. The arithmetic is exact, so ties are included.
    Shingles are compared by hash. Neither the number of `orders` nor `block_tokens` affects the groups.

    With `every_link`, `links` contains all links between distinct texts, and `groups` gains `n_links`, the number of
    documents each one links to, including exact duplicates. The cost is then quadratic in the size of a group.

    A text with fewer than `width` words is a single shingle. A text that is null or has no words has no shingles and
    is never linked. Rows are deduplicated by id, keeping the lexicographically greatest text. Rows with a null id are
    dropped and other columns are ignored. Empty input gives empty output.
    """
    if not 0 < threshold <= 1 or min(width, orders) < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and width and orders must be positive"
        )
    similarity = SimilarityConfig(
        width, Fraction(threshold).limit_denominator(10**6), orders
    )
    texts = deduplicate_by_id(docs)
    digests = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    all_docs = materialise(
        digests.join(_find_isolated_docs(texts, similarity), "doc_id", "left"), "loners"
    )
    by_digest = all_docs.where("size IS NULL").groupBy("digest")
    representatives = materialise(
        by_digest.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")),
        "texts",
    )
    candidates = texts.join(
        broadcast_if_small(representatives.select("doc_id")), "doc_id", "left_semi"
    )
    shingles = materialise(_build_postings(candidates, width), "shingles")
    labels, links = _find_components(
        materialise(_build_token_sets(shingles, similarity), "sets"),
        similarity,
        block_tokens,
        every_link,
    )
    links = links.distinct()
    count_cols = ["n_links"] if every_link else []
    min_ids = labels.groupBy("component").agg(F.min("doc_id").alias("least"))
    linked_docs = lookup_join(labels, min_ids, ["component"], "inner", ["doc_id"])
    text_stats = representatives.join(
        shingles.select("doc_id", "size").distinct(), "doc_id"
    ).join(linked_docs, "doc_id", "left")
    if every_link:
        text_stats = text_stats.join(_count_links(representatives, links), "doc_id")
    digest_results = text_stats.selectExpr(
        "digest", "size AS shared_size", "doc_id AS first", "least", *count_cols
    )
    doc_results = lookup_join(all_docs, digest_results, ["digest"], "left", ["doc_id"])
    groups = doc_results.selectExpr(
        "doc_id",
        "bigint(coalesce(size, shared_size, 0)) AS n_shingles",
        "least(least, first, doc_id) AS component_id",
        *(f"coalesce({name}, 0) AS {name}" for name in count_cols),
    )
    duplicate_links = doc_results.where("first < doc_id").select(
        "first", "doc_id", F.lit(1.0)
    )
    return NearDuplicates(groups, links.union(duplicate_links))
