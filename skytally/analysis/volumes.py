"""Cardinality, skew and row distribution statistics for planning how to shard the operational table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.analysis.summaries import dated
from skytally.sources.scratch import checkpoint

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
_TRAILING_DAYS = 30


def estimate_distinct_cities(observations: DataFrame) -> DataFrame:
    """Estimate daily, trailing 30-day and cumulative distinct city counts for each date with data.

    A single scan builds one HyperLogLog sketch per day; longer ranges are unions of the daily sketches.
    """
    # Hash the city first: the sketch ignores empty strings, but '' counts as a city.
    sketch = F.hll_sketch_agg(F.xxhash64("city"), _HLL_LG_CONFIG_K)
    daily_sketches = checkpoint(
        dated(observations)
        .groupBy("created_date")
        .agg(F.count("*").alias("n_rows"), sketch.alias("own"))
    )
    trailing_counts = (
        daily_sketches.selectExpr(
            "own",
            f"explode(sequence(created_date, created_date + {_TRAILING_DAYS - 1})) AS created_date",
        )
        .groupBy("created_date")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("own")).alias("cities_30_days"))
    )
    # Partition the cumulative union by year, seeding each partition with one null-date row per prior year.
    daily_sketches = daily_sketches.withColumn("year", F.year("created_date"))
    prior_year_sketches = (
        daily_sketches.groupBy(F.col("year").alias("earlier"))
        .agg(F.hll_union_agg("own").alias("own"))
        .withColumn("last", daily_sketches.agg(F.max("year")).scalar())
        .withColumn("year", F.explode(F.sequence("earlier", "last")))
        .filter("year > earlier")
    )
    year_window = Window.partitionBy("year").orderBy("created_date")
    cumulative_frame = year_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        daily_sketches.unionByName(
            prior_year_sketches.select("year", "own"), allowMissingColumns=True
        )
        .withColumn(
            "cities_to_date",
            F.hll_sketch_estimate(F.hll_union_agg("own").over(cumulative_frame)),
        )
        .join(trailing_counts, "created_date")
        .withColumn("cities_day", F.hll_sketch_estimate("own"))
        .select(
            "created_date", "n_rows", "cities_day", "cities_30_days", "cities_to_date"
        )
    )


def top_cities_by_row_count(observations: DataFrame, top_n: int = 20) -> DataFrame:
    """Rank the `top_n` cities by row count, alongside the table's total row count.

    Exact counts are cheaper than sketches here: each task shuffles one partial count per city across many
    reducers, whereas a single reducer would have to merge all the sketches.
    """
    # The rollup's grand total has a null city and the highest count, so it sorts first.
    city_counts = (
        observations.groupBy("city")
        .count()
        .rollup("city")
        .agg(F.sum("count").alias("n"))
    )
    ranking = city_counts.orderBy(F.desc("n"), "city").limit(top_n + 1)
    return (
        ranking.selectExpr(
            "sort_array(collect_list(struct(-n AS fewer, city, n))) AS ranking"
        )
        .selectExpr(
            "posexplode(ranking) AS (city_rank, entry)",
            "get(ranking, 0).n AS total_rows",
        )
        .filter("city_rank > 0")
        .selectExpr("city_rank", "entry.city", "entry.n AS est_rows", "total_rows")
    )


def compute_time_boundaries(
    observations: DataFrame, num_shards: int = 16, accuracy: int = 2000
) -> DataFrame:
    """Compute `created_at` boundaries for `num_shards` nearly equal shards, with exact cumulative row counts.

    The first pass computes approximate quantiles with a relative error of 1 / `accuracy`, and the second
    counts the rows up to each boundary. Rows with a null `created_at` are excluded.
    """
    timestamped_df = observations.filter("created_at IS NOT NULL")
    quantiles = F.percentile_approx(
        "created_at", [n / num_shards for n in range(1, num_shards)], accuracy
    )
    boundaries = timestamped_df.agg(quantiles.cast("array<string>")).first()[0] or []
    boundary_literals = [f"TIMESTAMP_NTZ '{boundary}'" for boundary in boundaries] or [
        "cast(NULL AS timestamp_ntz)"
    ]
    count_exprs = ", ".join(
        f"struct({index} AS cut_no, {upper_bound} AS cut_at, count_if(created_at <= {upper_bound}) AS rows_up_to)"
        for index, upper_bound in enumerate(boundary_literals, start=1)
    )
    totals = timestamped_df.selectExpr(
        f"array({count_exprs}) AS cuts", "count(*) AS total_rows"
    )
    return totals.filter("total_rows > 0").selectExpr("inline(cuts)", "total_rows")
