"""Language identification by Bayesian fusion of four signals.

    P(language | all)  ~  P(text | language) * P(declaration | language) * P(TLD | language) * P(language | host)

For long texts the text likelihood dominates, even if the declared language is wrong; short texts rely more on the
other signals. The host prior is learnt from the corpus. Each document's posterior from the first three factors
(its `belief`) is summed per host, per domain suffix and over the whole corpus, and each level is smoothed towards
its parent:

    corpus  ->  org  ->  example.org  ->  blog.example.org

The prior is computed leave-one-out to avoid counting a document twice. Only ids, hosts and one number per language
are shuffled, and sums are partially aggregated before the shuffle, so the job tolerates heavy skew, such as one
host holding a third of the corpus.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import let, total
from skytally.llm.documents import join_annotations, row_key, sanitize_text
from skytally.llm.text_likelihood import (
    UNDETERMINED,
    TextModel,
    language_code,
    log_likelihoods,
)
from skytally.llm.web_pages import extract_host
from skytally.operators.skew import lookup_join
from skytally.sources.scratch import materialise

# Country-code TLDs that have one dominant language.
TLDS_BY_LANGUAGE = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

# Likelihood ratios in favour of the language indicated by the declaration or the TLD, relative to any other.
DECLARED_LANGUAGE_ODDS = 20.0
TLD_ODDS = 6.0

# Pseudo-count: the number of documents at which a level's own data has the same weight as its parent's prior.
PRIOR_STRENGTH = 5.0

# Weight of the uniform distribution mixed into each prior, so that a host cannot override an unambiguous text.
_PRIOR_SMOOTHING = 0.01

_DOMAIN_SUFFIX_DEPTHS = (1, 2, 3)


def _normalise(weights: Column) -> Column:
    return let(
        weights,
        lambda values: let(
            total(values, "double"),
            lambda norm: F.transform(values, lambda w: w / norm),
        ),
    )


def _document_posterior(languages: list[str]) -> Column:
    """Compute the posterior from a row's `likelihoods`, `declared` language and `host` TLD under a uniform prior."""
    tld_pairs = (
        (tld, language)
        for language, tlds in TLDS_BY_LANGUAGE.items()
        for tld in tlds.split()
    )
    tld_language = F.create_map(*map(F.lit, chain(*tld_pairs)))[
        F.regexp_extract("host", r"\.([^.]+)\z", 1)
    ]

    def add_log_odds(
        log_likelihood: Column, language: Column, tld_hint: Column
    ) -> Column:
        declared_odds = F.when(
            language == F.col("declared"), DECLARED_LANGUAGE_ODDS
        ).otherwise(1.0)
        return log_likelihood + F.log(
            declared_odds * F.when(language == tld_hint, TLD_ODDS).otherwise(1.0)
        )

    def stable_exp(log_scores: Column) -> Column:
        return let(
            F.array_max(log_scores),
            lambda max_score: F.transform(log_scores, lambda x: F.exp(x - max_score)),
        )

    log_scores = let(
        tld_language,
        lambda tld_hint: F.zip_with(
            "likelihoods", F.lit(languages), lambda x, y: add_log_odds(x, y, tld_hint)
        ),
    )
    return _normalise(let(log_scores, stable_exp))


def _aggregate_host_levels(beliefs: DataFrame, n_languages: int) -> DataFrame:
    """Sum the beliefs at each of a `host`'s domain `levels`, ordered from the whole corpus to the full host name."""
    belief_sum = F.array(
        *(F.sum(F.col("belief")[i]) for i in range(n_languages))
    ).alias("belief")
    hosts = materialise(beliefs.groupBy("host").agg(belief_sum), "hosts")
    suffixes = F.array(
        F.lit(""),
        *(F.substring_index("host", ".", -depth) for depth in _DOMAIN_SUFFIX_DEPTHS),
        "host"
    )
    host_levels = hosts.withColumn("level", F.explode(F.array_distinct(suffixes)))
    level_sums = lookup_join(
        host_levels.drop("belief"),
        host_levels.groupBy("level").agg(belief_sum),
        ["level"],
        "inner",
        ["host"],
    )
    sorted_levels = F.sort_array(
        F.collect_list(F.struct(F.length("level").alias("depth"), "belief"))
    )
    return level_sums.groupBy("host").agg(sorted_levels["belief"].alias("levels"))


def _posterior(n_languages: int) -> Column:
    def smooth_level(parent_prior: Column, level: Column) -> Column:
        leave_one_out = F.zip_with(
            level,
            "belief",
            lambda level_sum, belief: F.greatest(level_sum - belief, F.lit(0.0)),
        )
        return _normalise(
            F.zip_with(
                leave_one_out,
                parent_prior,
                lambda count, prior: count + PRIOR_STRENGTH * prior,
            )
        )

    uniform = 1 / n_languages
    prior = F.aggregate(
        "levels", F.array_repeat(F.lit(uniform), n_languages), smooth_level
    )
    return _normalise(
        F.zip_with(
            "belief",
            prior,
            lambda belief, p: belief
            * ((1 - _PRIOR_SMOOTHING) * p + _PRIOR_SMOOTHING * uniform),
        )
    )


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    address: str | None = "source",
    declared: str | None = "lang",
) -> DataFrame:
    """Add each document's most likely `language` and a `confidence` from 0 to 1, based on its full text.

    `address` names the URL or host column, and `declared` names the column with the language declared in markup or
    metadata; either may be None. Text that matches none of the model's languages is labelled `und`.

    Null text and text without letters get `und` with confidence 0 and do not contribute to any prior. Null or
    unknown declarations are ignored, and rows without an address use the corpus prior. Ties go to the first
    language in the model. Rows with the same id, text, host and declaration are counted once and get the same
    result. Empty input gives empty output. Other columns are preserved unless a result column overwrites them.
    """
    host = extract_host(F.col(address).cast("string") if address else F.lit(""))
    declared_language = language_code(F.col(declared) if declared else F.lit(""))
    key = row_key(host, declared_language)
    n_languages = len(model.languages)
    likelihoods = log_likelihoods(docs.sparkSession, model, sanitize_text()).alias(
        "likelihoods"
    )
    docs_with_letters = docs.filter(sanitize_text().rlike(r"\p{L}"))
    features = docs_with_letters.select(
        key, host.alias("host"), declared_language.alias("declared"), likelihoods
    )
    beliefs = materialise(
        features.select(
            "key", "host", _document_posterior(model.languages).alias("belief")
        ).distinct(),
        "beliefs",
    )
    beliefs_with_levels = lookup_join(
        beliefs,
        _aggregate_host_levels(beliefs, n_languages),
        ["host"],
        "inner",
        ["key"],
    )
    posteriors = beliefs_with_levels.select(
        "key", _posterior(n_languages).alias("posterior")
    )
    max_posterior = F.array_max("posterior")
    language = F.element_at(
        F.lit(model.languages), F.array_position("posterior", max_posterior).cast("int")
    )
    annotations = posteriors.select(
        "key", language.alias("language"), F.round(max_posterior, 6).alias("confidence")
    )
    defaults = {"language": UNDETERMINED, "confidence": 0.0}
    return join_annotations(
        docs,
        key,
        annotations,
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()},
    )


def is_identified(min_confidence: float = 0.65) -> Column:
    """Return a filter for rows where `identify_languages` found a known language with at least `min_confidence`."""
    return (F.col("language") != UNDETERMINED) & (F.col("confidence") >= min_confidence)
