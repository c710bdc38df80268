"""CLI commands for the corpus operators. Each reads a document table and writes its full result to a new directory."""

import os
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skytally import cli
from skytally.cli.arguments import SOURCE, Commands, option, required_option
from skytally.llm import boilerplate, decontamination, packing
from skytally.llm.jaccard import jaccard_join
from skytally.llm.language import identify_languages
from skytally.llm.licenses import find_licenses
from skytally.llm.pii import SURROGATE_KEY_ENV_VAR, replace_personal_data
from skytally.llm.quality import apply_quality_rules
from skytally.llm.secret_scan import find_secrets
from skytally.llm.text_likelihood import fit_text_model
from skytally.llm.token_files import write_token_files
from skytally.llm.trigram_index import build_index
from skytally.llm.web_pages import pages_to_documents
from skytally.sources.table import read_table

commands = Commands()

_IO_OPTIONS = (SOURCE, required_option("--output", "a new folder for the result"))
_TOKENIZER_OPTIONS = (
    required_option("--tokenizer", "a vocabulary file of the tokenizers library"),
    required_option("--end-id", "the id that follows each document", type=int),
)


def _read_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, args.source)


@commands(
    *_IO_OPTIONS,
    required_option("--labelled", "documents whose `lang` the text model is fitted on"),
    option(
        "--pages",
        "the source holds raw pages: page_id, url and html",
        action="store_true",
    ),
)
def languages(spark: SparkSession, args: Namespace) -> None:
    """Add each document's detected language and confidence score."""
    docs = _read_documents(spark, args)
    model = fit_text_model(read_table(spark, args.labelled))
    identify_languages(
        pages_to_documents(docs) if args.pages else docs, model
    ).write.parquet(args.output)


@commands(*_IO_OPTIONS)
def quality(spark: SparkSession, args: Namespace) -> None:
    """Add each document's quality metrics and the rules it fails."""
    apply_quality_rules(_read_documents(spark, args)).write.parquet(args.output)


@commands(
    *_IO_OPTIONS,
    option(
        "--site",
        "the column that names a document's site (default %(default)s)",
        default="source",
    ),
    option(
        "--min-sites",
        "the sites that make a line boilerplate",
        type=int,
        default=boilerplate.MIN_SITES,
    ),
    option(
        "--keep-first",
        "leave each line in the first document that has it",
        action="store_true",
    ),
)
def dedupe_lines(spark: SparkSession, args: Namespace) -> None:
    """Remove boilerplate lines that appear on many sites."""
    cleaned = boilerplate.remove_boilerplate(
        _read_documents(spark, args), args.site, args.min_sites, args.keep_first
    )
    cleaned.write.parquet(args.output)


@commands(
    *_IO_OPTIONS,
    option(
        "--width", "the words of a shingle (default %(default)s)", type=int, default=5
    ),
    option(
        "--threshold",
        "the least Jaccard similarity (default %(default)s)",
        type=float,
        default=0.8,
    ),
    option(
        "--every-link",
        "list and count all links, not just enough to connect the groups",
        action="store_true",
    ),
)
def near_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Write near-duplicate groups and the links that connect them to the groups and links subdirectories."""
    result = jaccard_join(
        _read_documents(spark, args),
        args.width,
        args.threshold,
        every_link=args.every_link,
    )
    for name, df in result._asdict().items():
        df.write.parquet(f"{args.output}/{name}")


@commands(
    *_IO_OPTIONS,
    required_option("--benchmark", "the test questions and answers: item_id and text"),
    option(
        "--window",
        "the consecutive words that count as a hit",
        type=int,
        default=decontamination.WINDOW,
    ),
)
def contamination(spark: SparkSession, args: Namespace) -> None:
    """Annotate documents with the spans that overlap a benchmark."""
    benchmark = read_table(spark, args.benchmark)
    decontamination.find_contamination(
        _read_documents(spark, args), benchmark, args.window
    ).write.parquet(args.output)


@commands(*_IO_OPTIONS)
def trigram_index(spark: SparkSession, args: Namespace) -> None:
    """Build a trigram index that later secret scans can reuse."""
    index = build_index(_read_documents(spark, args))
    index.sortWithinPartitions("trigram", "block").write.parquet(args.output)


@commands(*_IO_OPTIONS, option("--index", "a stored trigram index of the source"))
def secrets(spark: SparkSession, args: Namespace) -> None:
    """Detect credentials in each document."""
    index = read_table(spark, args.index) if args.index else None
    find_secrets(_read_documents(spark, args), index=index).write.parquet(args.output)


@commands(*_IO_OPTIONS)
def surrogates(spark: SparkSession, args: Namespace) -> None:
    """Replace PII with surrogates, using the secret key in $SKYTALLY_SURROGATE_KEY."""
    replace_personal_data(
        _read_documents(spark, args), os.environ.get(SURROGATE_KEY_ENV_VAR, "").encode()
    ).write.parquet(args.output)


@commands(*_IO_OPTIONS)
def licenses(spark: SparkSession, args: Namespace) -> None:
    """Add the licences declared in each document."""
    find_licenses(_read_documents(spark, args)).write.parquet(args.output)


@commands(
    *_IO_OPTIONS,
    *_TOKENIZER_OPTIONS,
    required_option("--pad-id", "the id that fills up a short sequence", type=int),
    option(
        "--window",
        "the tokens of a sequence (default %(default)s)",
        type=int,
        default=packing.WINDOW,
    ),
)
def pack(spark: SparkSession, args: Namespace) -> None:
    """Pack related documents into fixed-length training sequences."""
    chunks = packing.pack_by_retrieval(
        _read_documents(spark, args), args.tokenizer, args.end_id, args.window
    )
    packing.assemble_sequences(chunks, args.pad_id, args.window).write.parquet(
        args.output
    )


@commands(*_IO_OPTIONS, *_TOKENIZER_OPTIONS)
def tokens(spark: SparkSession, args: Namespace) -> None:
    """Write the corpus as files of bit-packed token ids."""
    write_token_files(
        _read_documents(spark, args), args.output, args.tokenizer, args.end_id
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    cli.main(argv, [commands], __doc__)
