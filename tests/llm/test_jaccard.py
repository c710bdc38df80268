"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from skytally.llm import jaccard, queries, sql
from skytally.llm.jaccard import jaccard_join
from skytally.llm.shingles import SimilarityConfig, find_tile_links
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    read_texts,
    with_clashing_columns,
)


def shingle_set(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_clusters(
    texts: dict[int, str | None], width: int, threshold_pct: int
) -> list[tuple[int, int, int]]:
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and clusters[a] is not clusters[b]
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id])) for doc_id in texts
    ]


def test_query_matches_brute_force(spark, sample_dir):
    result_df = queries.near_duplicates(spark, sample_dir)
    assert_matches_sql(result_df, sql.NEAR_DUPLICATES, sample_dir)
    assert_rows_equal(result_df, brute_force_clusters(read_texts(sample_dir), 4, 85))


def test_large_clusters_at_threshold_stay_connected_across_blocks(spark, at_scale):
    base_text = prose(2, 70)
    passage = prose(3, 60)
    chain_words = prose(4, 400).split()
    texts = [replace_random_words(base_text, seed, 1 + seed % 2) for seed in range(60)]
    texts += [f"{passage} {prose(100 + seed, 2 + seed)}" for seed in range(25)]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 9)] + [
        prose(5, 30)
    ] * 40
    random.Random(6).shuffle(texts)
    expected = brute_force_clusters(dict(enumerate(texts)), 5, 80)
    assert 10 < len({component for *_, component in expected}) < 100
    groups_df, links_df = jaccard_join(
        documents(spark, enumerate(texts)), block_tokens=1500
    )
    assert_rows_equal(groups_df, expected)
    assert links_df.count() < 3 * len(texts)


@pytest.mark.parametrize("with_bare_template", [False, True])
def test_templated_pages_just_below_threshold_avoid_pairwise_comparison(
    spark, monkeypatch, with_bare_template
):
    template = prose(8, 104)
    tile_row_counts = []
    original_link = jaccard._link

    def link_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_link(tiles_df, *args)

    monkeypatch.setattr(jaccard, "_link", link_spy)
    texts = [
        f"{template} {prose(200 + seed, 15 + seed % 10)}" for seed in range(120)
    ] + [template] * with_bare_template
    expected = brute_force_clusters(dict(enumerate(texts)), 5, 80)
    assert len({component for *_, component in expected}) == (
        1 if with_bare_template else len(texts)
    )
    assert_rows_equal(
        jaccard_join(documents(spark, enumerate(texts)), block_tokens=1500).groups,
        expected,
    )
    assert sum(tile_row_counts) <= (3 * len(texts) if with_bare_template else 0)


@pytest.mark.parametrize(("width", "percent", "orders"), [(1, 50, 4), (2, 100, 1)])
def test_small_vocabularies_with_many_ties(spark, width, percent, orders):
    texts = {
        seed - 20: prose(seed, 1 + seed % 7, vocabulary=40 // width**3)
        for seed in range(80)
    }
    groups_df = jaccard_join(
        documents(spark, texts.items()), width, percent / 100, orders
    ).groups
    assert_rows_equal(groups_df, brute_force_clusters(texts, width, percent))


def test_edge_cases_and_pair_exactly_at_threshold(spark):
    words = prose(7, 23, vocabulary=10**9).split()
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, "", replace_random_words(EDGE_CASE_TEXTS[-1], 1, 300)]
        )
    )
    texts |= {50: " ".join(words), 51: " ".join(words[:20]), 52: " ".join(words[4:])}
    docs_df = documents(
        spark, [*texts.items(), (3, "one"), (5, "A lesser text"), (None, "one")]
    )
    expected = brute_force_clusters(texts, 4, 85)
    assert expected[-3:] == [(50, 20, 50), (51, 17, 50), (52, 16, 52)]
    groups_df, links_df = jaccard_join(
        with_clashing_columns(docs_df, "component_id"), 4, 0.85
    )
    assert_rows_equal(groups_df, expected)
    assert_rows_equal(links_df.filter("a != 10"), [(3, 4, 1.0), (50, 51, 0.85)])


def test_every_link_option_lists_and_counts_links(spark):
    base_text = prose(9, 70)
    chain_words = prose(10, 200).split()
    texts = [
        replace_random_words(base_text, seed, 1 + seed % 2) for seed in range(40)
    ] + [base_text.upper(), prose(11, 30), None, "", ""]
    texts += (
        [" ".join(chain_words[i : i + 100]) for i in range(0, 100, 5)]
        + [base_text] * 3
        + [prose(12, 30)] * 2
    )
    random.Random(13).shuffle(texts)
    shingle_sets = [shingle_set(text, 5) for text in texts]
    overlaps = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
    )
    pairs = [
        (a, b, overlap / union)
        for a, b, overlap, union in overlaps
        if overlap and 5 * overlap >= 4 * union
    ]
    canonical_ids = [texts.index(text) for text in texts]
    groups_df, links_df = jaccard_join(
        documents(spark, enumerate(texts)), block_tokens=1500, every_link=True
    )
    assert_rows_equal(
        links_df,
        [
            (a, b, similarity)
            for a, b, similarity in pairs
            if canonical_ids[a] == a and canonical_ids[b] in (a, b)
        ],
    )
    expected = brute_force_clusters(dict(enumerate(texts)), 5, 80)
    assert_rows_equal(
        groups_df,
        [(*row, sum(row[0] in pair[:2] for pair in pairs)) for row in expected],
    )
    assert len(pairs) > 2 * len(texts)


def test_empty_input(spark):
    assert all(df.isEmpty() for df in jaccard_join(documents(spark, [])))


class CountingThreshold(SimilarityConfig):
    verified = 0

    def holds(self, *sizes: int) -> bool:
        CountingThreshold.verified += 1
        return super().holds(*sizes)


def count_verifications(token_sets: list[list[int]], orders: int) -> int:
    ids = list(range(len(token_sets)))
    flags = [True] * len(token_sets)
    columns = {
        "doc_id": ids,
        "size": [len(tokens) for tokens in token_sets],
        "tokens": [sorted(tokens) for tokens in token_sets],
    }
    CountingThreshold.verified = 0
    tile = pa.table(columns | {"component": ids, "probes": flags, "indexed": flags})
    find_tile_links(tile, CountingThreshold(5, Fraction(4, 5), orders))
    return CountingThreshold.verified


def test_more_token_orders_reduce_verifications():
    token_sets = [random.Random(seed).sample(range(300), 20) for seed in range(200)]
    assert (
        count_verifications(token_sets, 1)
        > 2 * count_verifications(token_sets, 2)
        > 4 * count_verifications(token_sets, 4)
    )


def test_near_duplicates_need_one_verification_each():
    assert count_verifications([[*range(50), 100 + i] for i in range(200)], 3) == 199
