"""Tests for language identification: held-out accuracy and the influence of each signal."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from skytally.llm import queries
from skytally.llm.documents import read_texts
from skytally.llm.language import PRIOR_STRENGTH, identify_languages
from skytally.llm.text_likelihood import fit_text_model
from skytally.llm.web_pages import pages_to_documents
from tests.compare import assert_rows_equal
from tests.llm.texts import documents, has_clashing_columns, with_clashing_columns

ENGLISH = "the white whale"
GERMAN = "der graue zwerg"
EITHER = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    return fit_text_model(
        documents(
            spark,
            [(1, f"{ENGLISH} {EITHER}", "EN-us"), (2, f"{GERMAN} {EITHER}", "de")],
        )
    )


def predict_languages(spark, model, rows) -> dict:
    return {
        row.doc_id: row[-2:]
        for row in identify_languages(documents(spark, rows), model).collect()
    }


def test_held_out_accuracy_using_text_only(spark, sample_dir):
    docs = read_texts(spark, sample_dir)
    text_model = fit_text_model(docs.filter("doc_id % 2 = 0"), rows_per_language=40)
    predictions = identify_languages(
        docs.filter("doc_id % 2 = 1"), text_model, address=None, declared=None
    )
    assert predictions.agg(F.avg(F.expr("int(language = lang)"))).first()[0] > 0.98


def test_model_includes_rarest_of_many_languages(spark):
    # The language codes and their texts are synthetic.
    codes = ["".join(letters) for letters in product("abcdef", repeat=3)]
    docs = documents(
        spark, [(n, f"{code} " * 20, code) for n, code in enumerate(codes + codes[:-1])]
    )
    text_model = fit_text_model(docs)
    assert text_model.languages == ["und", *codes]
    assert (
        identify_languages(docs, text_model, address=None, declared=None)
        .filter("language != lang")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="216 languages"):
        fit_text_model(docs, max_languages=215)


def test_query_covers_documents_and_pages(spark, sample_dir):
    metrics = (
        "count(doc_id)",
        "count(page_id)",
        "avg(int(kept))",
        "avg(int(language = declared))",
    )
    n_docs, n_pages, kept_rate, match_rate = (
        queries.languages(spark, sample_dir).selectExpr(*metrics).first()
    )
    assert (n_docs, n_pages) == (1000, 250) and kept_rate > 0.99 and match_rate > 0.98


def test_metadata_resolves_ambiguous_text_but_does_not_override_clear_text(
    spark, at_scale, model
):
    rows = [(100 + n, ENGLISH, None, f"https://a.english.test/{n}") for n in range(30)]
    rows += [(200 + n, GERMAN, None, f"https://a.german.test/{n}") for n in range(30)]
    cases = [
        ("de", EITHER, "de-AT", None),
        ("en", EITHER, "en", None),
        ("de", EITHER, None, "http://user@shop.example.DE:80/a.uk"),
        ("en", EITHER, None, "shop.example.co.uk"),
        ("de", EITHER, None, "https://a.german.test/"),
        ("en", EITHER, None, "https://never-seen.english.test/"),
        ("en", f"{ENGLISH} " * 5, "de", "https://a.german.test/"),
    ]
    actual = predict_languages(
        spark,
        model,
        [*rows, *((doc_id, *case[1:]) for doc_id, case in enumerate(cases))],
    )
    assert [actual[doc_id][0] for doc_id in range(len(cases))] == [
        case[0] for case in cases
    ]
    assert min(confidence for _, confidence in actual.values()) > 0.8


def test_prior_uses_hierarchical_leave_one_out_smoothing(spark, model):
    actual = predict_languages(
        spark,
        model,
        [(1, EITHER, None, "a.test"), (2, f"{ENGLISH} " * 9, None, "a.test")],
    )
    p_en = p_other = 1 / 3
    for _ in ("corpus", "test", "a.test"):
        p_en, p_other = (
            (n + PRIOR_STRENGTH * p) / (1 + PRIOR_STRENGTH)
            for n, p in ((1, p_en), (0, p_other))
        )
    assert actual[1] == ("en", pytest.approx(p_en / (p_en + p_other), abs=0.005))


def test_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3"),
        (4, "совсем другой язык " * 3),
        (5, f"{GERMAN} " * 50_000),
    ]
    rows += [
        (None, GERMAN, None, None),
        (6, ENGLISH, "??", ""),
        (6, ENGLISH, "??", ""),
        (6, GERMAN, "xx", "..."),
    ]
    docs = with_clashing_columns(documents(spark, rows), "host", "language", "declared")
    actual = identify_languages(docs, model).collect()
    expected = zip(
        [row[0] for row in rows], "und und und und de de en en de".split(), strict=True
    )
    assert_rows_equal([(row.doc_id, row.language) for row in actual], expected)
    assert all(map(has_clashing_columns, actual))
    assert predict_languages(spark, model, [(1, EITHER, None, None)])[1] == (
        "de",
        pytest.approx(0.5, abs=0.001),
    )


def test_empty_and_unlabeled_input(spark):
    unlabeled_model = fit_text_model(documents(spark, [(1, ENGLISH, None)]))
    assert predict_languages(spark, unlabeled_model, [(1, ENGLISH)]) == {
        1: ("und", 1.0)
    }
    assert predict_languages(spark, fit_text_model(documents(spark, [])), []) == {}


def test_extracts_text_and_declared_language_from_pages(spark):
    pages = [
        (
            1,
            "u",
            "<HTML class=x Lang='de-AT'><nav>menu</nav><script>a='</p>'</script><p>one&amp;two<!-- c --></p>",
        ),
        (
            2,
            None,
            '<meta content="fr" http-equiv="Content-Language">three<style>never closed',
        ),
        (3, "u", None),
    ]
    actual = pages_to_documents(
        spark.createDataFrame(pages, "page_id bigint, url string, html string")
    ).collect()
    expected = [(1, ["one", "two"], "de"), (2, ["three"], "fr"), (3, [], None)]
    assert_rows_equal(
        [(row.doc_id, (row.text or "").split(), row.lang) for row in actual], expected
    )
