"""Test the operators against brute-force reference results on data with one hot key."""

from itertools import accumulate, groupby
from math import asin, ceil, cos, radians, sin, sqrt
from random import Random

import pytest
from pyspark.sql import functions as F

from skytally.operators import ordering, proximity, skew
from skytally.operators.ancestry import with_top_ancestor
from skytally.operators.asof import asof_join
from skytally.operators.components import connected_components
from skytally.operators.percentiles import exact_percentiles
from skytally.operators.proximity import cluster_sites, with_neighbour_stats
from skytally.operators.runs import find_runs
from skytally.session import temporary_settings
from tests.compare import assert_rows_equal, get_query_plan
from tests.rows import fail_first_task_attempt, collect_sorted

pytestmark = pytest.mark.usefixtures("at_scale")


def make_skewed_series(n_rows, seed=1):
    """Generate (key, time, id, value) rows. Most have key 0, and many of those share the same time."""
    rng = Random(seed)
    return [
        (
            max(0, rng.randint(-9, 5)),
            rng.choice([500, rng.randrange(1000)]),
            row_id,
            rng.randrange(10),
        )
        for row_id in range(n_rows)
    ]


def make_series_df(spark, rows):
    return spark.createDataFrame(rows, "key int, time int, id bigint, value int")


def group_by_label(pairs):
    """Group (member, label) pairs by label and return the set of member groups."""
    groups = {}
    for member, label in pairs:
        groups.setdefault(label, set()).add(member)
    return {frozenset(group) for group in groups.values()}


def reference_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    left = make_series_df(spark, make_skewed_series(600) + [(None, 0, -1, 0)])
    right = spark.createDataFrame(
        [(0, "hot"), (0, "twice"), (1, "cold"), (None, "none")],
        "key bigint, name string",
    )
    assert_rows_equal(
        skew.salted_join(left, right, ["key"], how, ["id"]),
        left.join(right, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    left = spark.range(9000).selectExpr("id", "if(id < 6000, 0, id) AS key")
    joined = skew.salted_join(
        left, spark.range(9000).toDF("key"), ["key"], "inner", ["id"]
    )
    assert (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2500
    )


def test_lookup_join_broadcasts_only_below_size_limit(spark):
    left = spark.range(100).selectExpr("id", "id % 7 AS key")

    def is_broadcast(text_length):
        right = spark.range(7).selectExpr(
            "id AS key", f"repeat('x', {text_length}) AS text"
        )
        joined = skew.lookup_join(left, right, ["key"], "left", ["id"])
        assert joined.columns == ["id", "key", "text"] and joined.count() == 100
        return "Broadcast" in get_query_plan(joined)

    with temporary_settings(spark, {skew.BROADCAST_LIMIT_SETTING: "1000"}):
        assert is_broadcast(10) and not is_broadcast(200)


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000"])
def test_excludes_existing_keys_with_or_without_broadcast(spark, broadcast_bytes):
    rows = make_skewed_series(600) + [(None, 0, -1, 0)]
    incoming_df = make_series_df(spark, rows)
    existing_df = spark.createDataFrame([(0,), (0,), (2,), (None,)], "key int")
    with temporary_settings(spark, {skew.BROADCAST_LIMIT_SETTING: broadcast_bytes}):
        new_df = skew.exclude_existing_keys(incoming_df, existing_df, "key", "id")
    assert_rows_equal(new_df, [row for row in rows if row[0] not in (0, 2)])


def test_global_row_numbers_are_consecutive(spark):
    rows = make_skewed_series(600)
    numbered = ordering.with_global_row_number(
        make_series_df(spark, rows), ["time", "id"], "n", start=2**40
    )
    assert_rows_equal(
        numbered,
        [
            (*row, n)
            for n, row in enumerate(sorted(rows, key=lambda row: row[1:3]), 2**40)
        ],
    )


def test_row_number_no_shuffle_numbers_only_matching_rows(spark):
    df = spark.range(0, 90, numPartitions=9)
    numbered = ordering.with_row_number_no_shuffle(
        df, [F.desc("id")], "n", start=5, where="id % 3 = 0 AND id < 60"
    )
    matching_ids = sorted(range(0, 60, 3), key=lambda row_id: (row_id // 10, -row_id))
    assert_rows_equal(
        numbered,
        [
            (row_id, 5 + matching_ids.index(row_id) if row_id in matching_ids else None)
            for row_id in range(90)
        ],
    )


def test_row_numbers_stay_consecutive_and_stable_after_task_retries(spark):
    numbered = ordering.with_row_number_no_shuffle(
        fail_first_task_attempt(spark.range(50)), [F.rand()], "n"
    )
    assert collect_sorted(numbered, "n") == list(range(1, 51))
    assert collect_sorted(numbered, "id", "n") == collect_sorted(
        numbered.filter("id >= 0"), "id", "n"
    )


def test_running_totals_accumulate_across_blocks(spark):
    rows = make_skewed_series(600)
    totals = ordering.with_running_totals(
        make_series_df(spark, rows), ["id"], {"total": "value"}
    )
    assert_rows_equal(
        totals.select("id", "total"), enumerate(accumulate(row[3] for row in rows))
    )


def test_hot_series_is_split_even_with_tied_times(spark):
    blocks, _ = ordering.split_hot_series(
        make_series_df(spark, make_skewed_series(3000)), ["key"], ["time", "id"]
    )
    assert (
        blocks.groupBy("key", ordering.BLOCK).count().agg(F.max("count")).first()[0]
        < 400
    )


@pytest.mark.parametrize("max_hot_keys", [1, skew.MAX_HOT_KEYS])
def test_runs_are_merged_across_block_boundaries(spark, monkeypatch, max_hot_keys):
    monkeypatch.setattr(ordering, "MAX_HOT_KEYS", max_hot_keys)
    rows = sorted(make_skewed_series(900))
    thresholds = {"always": 0, "mostly": 1, "seldom": 8, "never": 10}
    expected = []
    for key, key_rows in groupby(rows, lambda row: row[0]):
        key_rows = list(key_rows)
        for kind, threshold in thresholds.items():
            run = []
            for row in [*key_rows, (key, None, None, -1)]:
                if run and (row[3] < threshold or row[1] - run[-1][1] > 12):
                    total = sum(run_row[3] for run_row in run)
                    expected.append(
                        (
                            key,
                            kind,
                            run[0][2],
                            run[0][1],
                            run[-1][1],
                            row[1],
                            len(run),
                            total,
                        )
                    )
                    run = []
                if row[3] >= threshold:
                    run.append(row)
    series_df = make_series_df(spark, rows).withColumn(
        "time", F.timestamp_seconds("time")
    )
    conditions = {
        kind: F.col("value") >= threshold for kind, threshold in thresholds.items()
    }
    runs = find_runs(
        series_df,
        ["key"],
        "time",
        "id",
        conditions,
        {"total": (F.sum, F.col("value"))},
        max_gap_s=12,
    )
    epoch_columns = {
        name: F.unix_seconds(name) for name in ("started_at", "ended_at", "next_at")
    }
    assert_rows_equal(runs.withColumns(epoch_columns), expected)


@pytest.mark.parametrize("fact_count", [3, 500])
def test_asof_join_matches_latest_fact_at_or_before_probe_time(spark, fact_count):
    probes = make_skewed_series(400, seed=2)
    facts = make_skewed_series(fact_count, seed=3)
    facts_df = make_series_df(spark, facts).toDF(
        "key", "fact_time", "fact_id", "fact_value"
    )
    joined = asof_join(
        make_series_df(spark, probes),
        facts_df,
        ["key"],
        ("time", "id"),
        ("fact_time", "fact_id"),
    )
    latest_facts = (
        max((f for f in facts if f[0] == p[0] and f[1] <= p[1]), default=[None] * 4)
        for p in probes
    )
    assert_rows_equal(
        joined,
        [(*probe, *fact[1:]) for probe, fact in zip(probes, latest_facts, strict=True)],
    )


def test_percentiles_are_exact(spark):
    rows = make_skewed_series(700) + [(1, None, -1, 0), (9, None, -2, 0)]
    actual = exact_percentiles(
        make_series_df(spark, rows),
        ["key"],
        "time",
        "id",
        {"p1": 1, "p50": 50, "p100": 100},
    )
    expected = []
    for key in {row[0] for row in rows}:
        times = sorted(row[1] for row in rows if row[0] == key and row[1] is not None)
        percentiles = [
            times[ceil(percent * len(times) / 100) - 1] if times else None
            for percent in (1, 50, 100)
        ]
        expected.append(
            (key, sum(row[0] == key for row in rows), len(times), *percentiles)
        )
    assert_rows_equal(actual, expected)


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = Random(1)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, 1001 + n) for n in range(500)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    labels = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    assert len(labels) == len({node for edge in edges for node in edge})
    assert group_by_label(labels) == reference_connected_components(edges)


def test_top_ancestor_in_deep_wide_orphaned_and_cyclic_hierarchies(spark):
    rng = Random(1)
    parents = (
        {n: n - 1 for n in range(1, 200)}
        | {0: None}
        | dict.fromkeys(range(200, 500), 7)
    )
    parents |= {n: rng.randrange(500, 702) for n in range(500, 700)} | {
        800: 801,
        801: 800,
        802: 801,
    }
    expected = []
    for node in parents:
        ancestor, depth = node, 0
        while parents[ancestor] in parents and depth <= len(parents):
            ancestor, depth = parents[ancestor], depth + 1
        expected.append(
            (node, None, None, False)
            if depth > len(parents)
            else (node, ancestor, depth, parents[ancestor] is None)
        )
    nodes_df = spark.createDataFrame(
        [(1, *edge) for edge in parents.items()], "scope int, node int, parent int"
    )
    assert_rows_equal(
        with_top_ancestor(nodes_df, "scope", "node", "parent").drop("scope", "parent"),
        expected,
    )


def haversine_km(a, b):
    lat_a, lon_a, lat_b, lon_b = map(radians, (*a[1:3], *b[1:3]))
    haversine = (
        sin((lat_a - lat_b) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lon_a - lon_b) / 2) ** 2
    )
    return 2 * 6371 * asin(sqrt(haversine))


@pytest.fixture
def sites():
    """Return (day, latitude, longitude, value) rows in and around a dense cluster, across the date line and near a pole."""
    rng = Random(1)
    points = [(rng.gauss(48, 0.02), rng.gauss(11, 0.02)) for _ in range(150)]
    points += [(rng.gauss(48, 0.7), rng.gauss(11, 0.7)) for _ in range(150)]
    points += [(rng.gauss(0, 0.5), rng.gauss(0, 0.5) % 360 - 180) for _ in range(80)]
    points += [(rng.uniform(89.2, 90), rng.uniform(-180, 180)) for _ in range(80)]
    return [
        (rng.randrange(2), *point, float(rng.randrange(20)))
        for point in [*points, (-60.0, 0.0)]
    ]


def make_sites_df(spark, sites):
    return spark.createDataFrame(
        sites, "day int, latitude double, longitude double, value double"
    )


def test_neighbour_stats_match_brute_force(spark, sites):
    expected = []
    for site in sites:
        candidates = [other for other in sites if other != site and other[0] == site[0]]
        values = sorted(
            other[3] for other in candidates if haversine_km(site, other) <= 50
        )
        expected.append(
            (
                *site,
                len(values),
                *(
                    (values[0], values[(len(values) - 1) // 2], values[-1])
                    if values
                    else [None] * 3
                ),
            )
        )
    assert_rows_equal(
        with_neighbour_stats(make_sites_df(spark, sites), "day", "value", 50), expected
    )


def test_site_clusters_match_brute_force(spark, sites):
    clustered = cluster_sites(make_sites_df(spark, sites), "day", 30).collect()
    edges = [
        (a, b)
        for a in sites
        for b in sites
        if a <= b and a[0] == b[0] and haversine_km(a, b) <= 30
    ]
    assert group_by_label(
        (row[:4], row.component) for row in clustered
    ) == reference_connected_components(edges)


def test_comparison_count_grows_subquadratically_with_site_density(spark):
    def count_comparisons(n_sites):
        sites_df = spark.range(n_sites).selectExpr(
            "0 AS day", "0.9 * rand(1) AS latitude", "0.9 * rand(2) AS longitude"
        )
        max_chord = proximity._chord_length(50)
        candidates_df, _ = proximity._split_dense_cells(
            proximity._to_cartesian_points(sites_df, "day", max_chord), "day", max_chord
        )
        return candidates_df.selectExpr("sum(if(_wholly, 1, _size))").first()[0]

    assert count_comparisons(3200) < 10 * count_comparisons(800)
