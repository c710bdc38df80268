"""Test boilerplate removal against a reference that uses exact distinct site counts per line."""

from collections import defaultdict

from skytally.llm import queries, sql
from skytally.llm.boilerplate import MIN_SITES, remove_boilerplate
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    has_clashing_columns,
    read_rows,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "n_removed_lines")


def reference_remove_boilerplate(rows: list[tuple], min_sites: int) -> list[tuple]:
    sites_by_line = defaultdict(set)
    for _, text, _, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(" \t\v\f\r")].add(site)
    boilerplate_lines = {
        line
        for line, sites in sites_by_line.items()
        if line and len(sites - {None}) >= min_sites
    }
    cleaned_rows = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        content_lines = [
            line for line in lines if line.strip(" \t\v\f\r") not in boilerplate_lines
        ]
        cleaned_rows.append(
            (doc_id, text and "\n".join(content_lines), len(lines) - len(content_lines))
        )
    return cleaned_rows


def test_query_matches_reference(spark, sample_dir):
    expected = reference_remove_boilerplate(
        [tuple(row.values())[:4] for row in read_rows(sample_dir)], MIN_SITES
    )
    assert sum(n_removed for *_, n_removed in expected) > 100
    result_df = queries.texts_without_boilerplate(spark, sample_dir)
    assert_rows_equal(result_df, expected)
    assert_matches_sql(result_df, sql.TEXTS_WITHOUT_BOILERPLATE, sample_dir)


def test_low_precision_sketches_are_corrected_near_threshold(spark, at_scale):
    site_counts = [5, *range(190, 211), 900]
    lines_by_site = {
        site: [f"on {n_sites} sites" for n_sites in site_counts if site < n_sites]
        for site in range(900)
    }
    rows = [
        (site, "\n".join([f"own {site}", *lines]), "en", f"site{site}")
        for site, lines in lines_by_site.items()
    ]
    result_df = remove_boilerplate(documents(spark, rows), min_sites=200, sketch_bits=6)
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS), reference_remove_boilerplate(rows, 200)
    )


def test_keep_first_retains_line_in_lowest_doc_id(spark):
    docs_df = documents(
        spark,
        [
            (7, "story\nfooter", "en", "a"),
            (4, "story", "en", "b"),
            (None, "footer", "en", "c"),
        ],
    )
    result_df = remove_boilerplate(docs_df, min_sites=2, keep_first=True)
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS),
        [(7, "footer", 1), (4, "story", 0), (None, "", 1)],
    )


def test_edge_cases(spark):
    rows = [(doc_id, text, None, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(20, " same line\n\none", "en", "b")] * 2 + [
        (20, "other\nsame line", "en", "")
    ]
    rows += [
        (None, "Two words\nsame line", "en", None),
        (21, "same line\nmine\n" * 30_000, "en", "a"),
    ]
    result_df = remove_boilerplate(
        with_clashing_columns(documents(spark, rows), "removed", "n_removed_lines"),
        min_sites=2,
    )
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS), reference_remove_boilerplate(rows, 2)
    )
    assert all(map(has_clashing_columns, result_df.collect()))


def test_empty_input(spark):
    assert remove_boilerplate(documents(spark, [])).isEmpty()
