"""End-to-end tests for the corpus CLI commands. The email address and key are fake."""

import shlex

import pytest

from skytally import cli
from skytally.llm import queries
from skytally.llm.cli import main
from skytally.llm.encoding import resolve_tokenizer_path
from skytally.llm.pii import SURROGATE_KEY_ENV_VAR
from tests.llm.texts import documents

SAMPLE_TEXT = "Write to someone@example.org for the password: not-a-real-one\nAll rights reserved."


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _master, _settings: spark)
    docs_df = documents(
        spark, [(1, SAMPLE_TEXT, "en", "a"), (2, SAMPLE_TEXT, "en", "b")], partitions=1
    )
    docs_df.withColumn("item_id", docs_df.doc_id).write.parquet(str(tmp_path / "docs"))

    def run_command(template: str, output: str = "out") -> None:
        command = template.format(
            folder=tmp_path, vocabulary=resolve_tokenizer_path(queries.TOKENIZER_FILE)
        )
        main(
            [
                *shlex.split(command),
                "--source",
                str(tmp_path / "docs"),
                "--output",
                str(tmp_path / output),
            ]
        )

    return run_command


@pytest.mark.parametrize(
    ("line", "part", "expected"),
    [
        ("languages --labelled {folder}/docs", "", "language = 'en'"),
        ("quality", "", "n_words = 10"),
        ("dedupe-lines --min-sites 2 --keep-first", "", "(text = '') = (doc_id = 2)"),
        ("near-duplicates", "groups", "component_id = 1"),
        ("near-duplicates --every-link", "groups", "n_links = 1"),
        ("contamination --benchmark {folder}/docs", "", "contaminated"),
        ("licenses", "", "licenses[0] = 'all-rights-reserved'"),
        (
            "pack --tokenizer {vocabulary} --end-id 2 --pad-id 0 --window 32",
            "",
            "length(ids) = 128",
        ),
        ("tokens --tokenizer {vocabulary} --end-id 70000", "manifest", "bits = 17"),
    ],
)
def test_command_writes_expected_output(spark, tmp_path, run, line, part, expected):
    run(line)
    assert (
        spark.read.parquet(str(tmp_path / "out" / part))
        .selectExpr(f"every({expected})")
        .first()[0]
    )


def test_secrets_scan_uses_saved_index(spark, tmp_path, run):
    run("trigram-index", "index")
    run("secrets --index {folder}/index")
    assert spark.read.parquet(str(tmp_path / "out")).first().secrets == [
        ("assign", 37, 61)
    ]


def test_surrogates_command_requires_key(spark, tmp_path, run, monkeypatch):
    monkeypatch.delenv(SURROGATE_KEY_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="key"):
        run("surrogates")
    monkeypatch.setenv(SURROGATE_KEY_ENV_VAR, "made up")
    run("surrogates")
    assert "someone" not in spark.read.parquet(str(tmp_path / "out")).first().text
