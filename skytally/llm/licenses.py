"""Licence notice detection using MinHash LSH over sliding windows, without Python UDFs.

Templates are bucketed by `reach`: their length plus slack, rounded up to a power of two. For each bucket, the text
is split into windows of size 2 * `reach` with stride `reach`, so any passage of up to `reach` shingles is fully
contained in one window. Shingles that appear in no template of the bucket are dropped, which leaves containment
unchanged and prunes most windows. LSH banding retrieves candidate templates for the remaining windows, and
candidates are verified by exact shingle containment. Notices repeat throughout a corpus, so windows are
deduplicated before their MinHash signatures are computed.
"""

from collections.abc import Sequence
from math import ceil, log, log1p

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.arrays import let, index_range
from skytally.llm.documents import join_annotations, row_key, sanitize_text
from skytally.llm.license_templates import TEMPLATES, LicenseTemplate
from skytally.operators.skew import broadcast_if_small, lookup_join
from skytally.sources.scratch import materialise

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2

# A passage may be longer than its template by this factor, to allow for inserted names and years.
_WINDOW_SLACK_FACTOR = 1.25


def bands_needed(containment: float, miss_probability: float) -> int:
    """Return the number of LSH bands that caps the false negative rate at `miss_probability` for `containment`.

    A window has fewer than 4 * `_WINDOW_SLACK_FACTOR` times as many shingles as the template, which gives a lower
    bound on their Jaccard similarity J. Each band collides with probability J ** `ROWS_PER_BAND`.
    """
    min_jaccard = containment / (4 * _WINDOW_SLACK_FACTOR + 1 - containment)
    return ceil(log(miss_probability) / log1p(-(min_jaccard**ROWS_PER_BAND)))


def _shingle_hashes(text: Column) -> Column:
    """Hash the shingle starting at each word, ignoring case, punctuation and line breaks."""

    def hash_shingles(words: Column) -> Column:
        starts = index_range(F.size(words) - (SHINGLE_WORDS - 1))
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(words[start + offset] for offset in range(SHINGLE_WORDS))
            ),
        )

    return let(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0), hash_shingles
    )


def _band_keys(n_bands: int) -> Column:
    """Explode to one row per `band`, keyed by a hash of `reach`, the band index and its MinHashes of `shingles`."""

    def band_key(band: Column) -> Column:
        def minhash(row: int) -> Column:
            return F.array_min(
                F.transform(
                    "shingles",
                    lambda shingle: F.xxhash64(shingle, band * ROWS_PER_BAND + row),
                )
            )

        return F.xxhash64("reach", band, *map(minhash, range(ROWS_PER_BAND)))

    return F.explode(F.transform(index_range(F.lit(n_bands)), band_key)).alias("band")


def _build_template_catalogue(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return one row per `template` index with its `license`, distinct `shingles` and `reach`."""
    entries = F.arrays_zip(
        *(
            F.lit([t[i] for t in templates]).alias(name)
            for i, name in enumerate(LicenseTemplate._fields)
        )
    )
    rows = spark.range(1).select(F.posexplode(entries).alias("template", "entry"))
    shingle_sets = rows.select(
        "template",
        "entry.license",
        F.array_distinct(_shingle_hashes(F.col("entry.text"))).alias("shingles"),
    )
    stride = F.pow(2, F.ceil(F.log2(_WINDOW_SLACK_FACTOR * F.size("shingles")))).cast(
        "int"
    )
    catalogue = materialise(shingle_sets.withColumn("reach", stride), "templates")
    if not catalogue.filter("reach IS NULL").isEmpty():
        raise ValueError(f"a template needs at least {SHINGLE_WORDS} words")
    return catalogue


def _build_windows(
    docs: DataFrame, catalogue: DataFrame, containment: float
) -> DataFrame:
    """Return windows with enough template `shingles` to match, plus their positions (`places`) and `content` hash."""
    template_shingles = catalogue.select(
        "reach",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_lookup = template_shingles.groupBy("reach", "shingle").agg(
        F.min("size").alias("smallest")
    )
    doc_shingles = docs.select(row_key(), "text").select(
        "key", F.posexplode(_shingle_hashes(sanitize_text())).alias("word", "shingle")
    )
    matched_shingles = doc_shingles.join(broadcast_if_small(shingle_lookup), "shingle")
    windows = (
        matched_shingles.withColumn(
            "window", F.expr("explode(array(word DIV reach - 1, word DIV reach))")
        )
        .groupBy("key", "reach", "window")
        .agg(
            F.collect_set(F.struct("word", "shingle")).alias("places"),
            F.min("smallest").alias("smallest"),
        )
        .withColumn("shingles", F.sort_array(F.array_distinct("places.shingle")))
    )
    candidate_windows = windows.filter(
        F.size("shingles") / F.col("smallest") >= containment
    )
    return candidate_windows.select(
        "key",
        "reach",
        "places",
        "shingles",
        F.xxhash64("reach", "shingles").alias("content"),
    )


def _find_lsh_candidates(
    windows: DataFrame, catalogue: DataFrame, n_bands: int
) -> DataFrame:
    """Return the distinct (`content`, `template`) pairs that collide in at least one band."""
    window_bands = (
        windows.select("content", "reach", "shingles")
        .distinct()
        .select("content", _band_keys(n_bands))
    )
    template_bands = catalogue.select("template", _band_keys(n_bands))
    return (
        lookup_join(window_bands, template_bands, ["band"], "inner", ["content"])
        .select("content", "template")
        .distinct()
    )


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Drop matches that overlap one with higher containment, since different licences share similar wording."""

    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other["first_word"] < match["end_word"]) & (
            match["first_word"] < other["end_word"]
        )
        return overlaps & (other["containment"] > match["containment"])

    return F.filter(
        matches,
        lambda match: ~F.exists(matches, lambda other: suppresses(other, match)),
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Add the sorted `licenses` detected in each document's full text and the supporting `license_matches`.

    A template matches if a single window contains at least `containment` (inclusive) of its three-word shingles.
    LSH misses such a window with probability at most `miss_probability`. For each template, the match with the
    highest containment is reported, the earliest on a tie, with `first_word`, `end_word` (exclusive), `license`
    and `containment`. Among overlapping matches, only those with the highest containment are kept, including ties.

    Null or empty text has no licences. Every row gets a result, regardless of its id or any duplicates. Empty input
    gives empty output. Other columns are preserved unless a result column overwrites them.
    """
    catalogue = _build_template_catalogue(docs.sparkSession, templates)
    windows = materialise(
        _build_windows(docs, catalogue, containment), "license-windows"
    )
    candidate_pairs = _find_lsh_candidates(
        windows, catalogue, bands_needed(containment, miss_probability)
    )
    template_lookup = broadcast_if_small(
        catalogue.selectExpr("template", "license", "shingles AS wording")
    )
    candidates = lookup_join(
        windows, candidate_pairs, ["content"], "inner", ["key"]
    ).join(template_lookup, "template")
    score = F.size(F.array_intersect("shingles", "wording")) / F.size("wording")
    positions = F.filter(
        "places", lambda occurrence: F.array_contains("wording", occurrence["shingle"])
    )["word"]
    span = F.array_min(positions).alias("first_word"), (
        F.array_max(positions) + SHINGLE_WORDS
    ).alias("end_word")
    match = F.struct(*span, "license", score.alias("containment")).alias("match")
    sort_key = F.struct((-score).alias("lack"), match)
    best_matches = (
        candidates.filter(score >= containment)
        .groupBy("key", "template")
        .agg(F.min(sort_key)["match"].alias("match"))
    )
    matches_by_doc = best_matches.groupBy("key").agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )
    annotations = matches_by_doc.withColumn(
        "matches", _suppress_overlapping_matches(F.col("matches"))
    )
    matches = F.coalesce("matches", F.array())
    result_columns = {
        "licenses": F.sort_array(F.array_distinct(matches["license"])),
        "license_matches": matches,
    }
    return join_annotations(docs, row_key(), annotations, result_columns)
