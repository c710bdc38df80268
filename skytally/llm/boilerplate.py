"""Line-level deduplication that treats lines appearing on many distinct sites as boilerplate.

Distinct sites are counted rather than occurrences, since heavy repetition on one site does not make a line common
across the web. Each task builds a HyperLogLog sketch of the sites per line hash and the aggregation merges them,
so even the most frequent line costs one bounded sketch per task. Exact distinct counts are computed only for lines
whose estimate is too close to the threshold to be reliable.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import let, index_range
from skytally.llm.documents import join_annotations, row_key, sanitize_text
from skytally.operators.skew import lookup_join
from skytally.sources.scratch import materialise

MIN_SITES = 8

# Estimates more than this many standard errors from the threshold are used without an exact count.
_SKETCH_ERROR_MARGIN = 6


def _extract_line_occurrences(docs: DataFrame, site: str) -> DataFrame:
    """Return one narrow row per non-blank line: the document `key`, `line_no`, and the `line` and `site` hashes."""
    site_hash = F.when(F.col(site).isNotNull(), F.xxhash64(site)).alias("site")
    lines = docs.select(
        row_key(), site_hash, F.split(sanitize_text(), "\n").alias("lines")
    )
    exploded = lines.select(
        "key", "site", F.posexplode("lines").alias("line_no", "line")
    )
    trimmed = F.btrim("line", F.lit(" \t\v\f\r"))
    return exploded.filter(trimmed != "").withColumn("line", F.xxhash64(trimmed))


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each `line` in the materialised `occurrences` with at least `min_sites` sites, and its `first_doc_id`."""
    estimates = occurrences.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites"),
        F.min("key.doc_id").alias("first_doc_id"),
    )
    error_margin = 1 + min_sites * _SKETCH_ERROR_MARGIN * 1.04 / sqrt(2**sketch_bits)
    candidates = materialise(
        estimates.filter(F.col("sites") >= min_sites - error_margin), "line-spread"
    )
    is_borderline = F.col("sites") <= min_sites + error_margin
    borderline = lookup_join(
        occurrences,
        candidates.filter(is_borderline).drop("sites"),
        ["line"],
        "inner",
        ["key"],
    )
    exact_counts = borderline.groupBy("line", "first_doc_id").agg(
        F.count_distinct("site").alias("sites")
    )
    return (
        candidates.filter(~is_borderline)
        .unionByName(exact_counts)
        .filter(F.col("sites") >= min_sites)
        .drop("sites")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(index_range(F.size(lines)), line_numbers), lambda i: lines[i]
        )

    return F.array_join(let(F.split(text, "\n"), filter_lines), "\n")


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines shared by at least `min_sites` distinct `site` values from `text`, and add `n_removed_lines`.

    Lines are split on line feeds, trimmed, and compared by 64-bit hash. Blank lines are preserved. With
    `keep_first`, the document with the lowest id keeps each such line, so an article syndicated across many
    sites is not removed from the corpus entirely. Each HyperLogLog sketch has 2 ** `sketch_bits` registers.

    Texts with no removed lines, including null texts, are unchanged; a text with every line removed becomes empty.
    Rows with a null site are cleaned but do not count as a site, and rows with a null id never count as first.
    Duplicate rows do not affect site counts and all get the same result. Empty input gives empty output. Other
    columns pass through unless a result column overwrites them.
    """
    occurrences = materialise(_extract_line_occurrences(docs, site), "lines")
    boilerplate_lines = find_boilerplate_lines(occurrences, min_sites, sketch_bits)
    lines_to_remove = lookup_join(
        occurrences, boilerplate_lines, ["line"], "inner", ["key"]
    )
    if keep_first:
        lines_to_remove = lines_to_remove.filter(
            "key.doc_id IS NULL OR key.doc_id != first_doc_id"
        )
    annotations = lines_to_remove.groupBy("key").agg(
        F.collect_set("line_no").alias("removed")
    )
    removed = F.col("removed")
    result_columns = {
        "text": F.when(removed.isNull(), F.col("row.text")).otherwise(
            _remove_lines(sanitize_text("row.text"), removed)
        ),
        "n_removed_lines": F.coalesce(F.array_size(removed), F.lit(0)).cast("bigint"),
    }
    return join_annotations(docs, row_key(), annotations, result_columns)
