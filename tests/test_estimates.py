"""Check that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyarrow import parquet

from skytally.analysis.queries import (
    approx_distinct_cities,
    approx_heavy_cities,
    balanced_time_shards,
)
from skytally.monitoring.queries import approx_latency_quantiles
from tests.compare import assert_rows_equal
from tests.rows import at, make_observation, response, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a high-cardinality dataset that forces the sketches to compress.

    The rows cover three calendar years and are skewed: a third of them share one timestamp.
    """
    rng = Random(1)
    timestamps = [
        at(0 if i % 3 == 0 else rng.randrange(80) * 10 * 86400 + i)
        for i in range(40_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        observations=[
            make_observation(i, city=f"City {rng.randrange(30_000)}", created_at=ts)
            for i, ts in enumerate(timestamps)
        ],
        responses=[
            response(i, fetched_at=ts, elapsed_s=rng.lognormvariate(-1, 1))
            for i, ts in enumerate(timestamps)
        ],
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_rows(data_dir, table_name):
    return parquet.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def is_within_rank_error(value, sorted_values, target_rank, tolerance):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_latency_quantiles_are_within_rank_error_bound(spark, data_dir):
    latencies_by_period = {}
    for row in {
        row["request_id"]: row for row in read_rows(data_dir, "responses")
    }.values():
        if None not in (row["status_code"], row["elapsed_s"]):
            for period in ("all", f"{row['fetched_at']:%Y-%m}"):
                latencies_by_period.setdefault(period, []).append(row["elapsed_s"])
    actual = approx_latency_quantiles(spark, data_dir).collect()
    assert sorted(row.period for row in actual) == sorted(latencies_by_period)
    for period, count, *estimates in actual:
        assert count == len(latencies_by_period[period])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert is_within_rank_error(
                estimate,
                sorted(latencies_by_period[period]),
                quantile * count,
                0.002 * count + 1,
            )


def test_distinct_city_counts_are_within_five_percent(spark, data_dir):
    cities_by_day = {}
    for row in read_rows(data_dir, "observations"):
        if row["created_at"]:
            cities_by_day.setdefault(row["created_at"].date(), []).append(row["city"])
    actual = approx_distinct_cities(spark, data_dir).collect()
    assert sorted(row.created_date for row in actual) == sorted(cities_by_day)
    for day, count, *estimates in actual:
        assert count == len(cities_by_day[day])
        for window_start, estimate in zip(
            (day, day - timedelta(29), min(cities_by_day)), estimates, strict=True
        ):
            exact_count = len(
                set().union(
                    *(
                        cities
                        for date, cities in cities_by_day.items()
                        if window_start <= date <= day
                    )
                )
            )
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_heavy_hitter_city_counts_are_exact(spark, data_dir):
    counts = Counter(row["city"] for row in read_rows(data_dir, "observations"))
    top_cities = sorted(counts, key=lambda city: (-counts[city], city))[:20]
    expected = [
        (rank, city, counts[city], counts.total())
        for rank, city in enumerate(top_cities, start=1)
    ]
    assert_rows_equal(approx_heavy_cities(spark, data_dir), expected)


@pytest.mark.usefixtures("in_new_york")
def test_time_shard_boundaries_are_within_rank_error_bound(spark, data_dir):
    timestamps = sorted(
        row["created_at"]
        for row in read_rows(data_dir, "observations")
        if row["created_at"]
    )
    actual = balanced_time_shards(spark, data_dir).collect()
    assert [row.cut_no for row in actual] == list(range(1, 16))
    for cut_no, boundary, cumulative_count, total_count in actual:
        assert (cumulative_count, total_count) == (
            bisect_right(timestamps, boundary),
            len(timestamps),
        )
        assert is_within_rank_error(
            boundary, timestamps, cut_no * total_count / 16, 0.005 * total_count + 1
        )
