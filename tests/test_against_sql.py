"""Compare every registered query that has a SQL equivalent against DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from skytally.catalog import get_query_registry
from skytally.replication.sql import REPLICATED_VALUES, REPLICATED_VALUES_PAST_CURSOR
from skytally.streaming.sql import INGESTED_READINGS
from tests.compare import assert_matches_sql, find_unscalable_operators
from tests.conftest import LARGE_SCALE_CONF, NEW_YORK_TIMEZONE_CONF

QUERIES = get_query_registry()

# Queries with one column whose exact value is unspecified: (column to exclude, reference SQL for the rest).
PARTIALLY_SPECIFIED_QUERIES = {
    "encode_raw": ("payload", REPLICATED_VALUES),
    "sync_full": ("payload", REPLICATED_VALUES),
    "sync_incremental": ("payload", REPLICATED_VALUES_PAST_CURSOR),
    "stream_replicate": ("payload", REPLICATED_VALUES),
    "stream_ingest": ("id", INGESTED_READINGS),
}

APPROXIMATE_QUERIES = [
    "approx_distinct_cities",
    "approx_heavy_cities",
    "approx_latency_quantiles",
    "balanced_time_shards",
]
MODEL_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ == "skytally.models.queries"
]
QUERIES_WITHOUT_SQL = [*APPROXIMATE_QUERIES, *MODEL_QUERIES, "request_spans"]
EXACT_QUERIES = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]


def compare(spark, name, data_dir, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    result_df = QUERIES[name](session, data_dir)
    assert find_unscalable_operators(result_df) == []
    if name in PARTIALLY_SPECIFIED_QUERIES:
        excluded_column, sql = PARTIALLY_SPECIFIED_QUERIES[name]
        result_df = result_df.drop(excluded_column)
    else:
        sql = getattr(
            import_module(QUERIES[name].__module__.replace(".queries", ".sql")),
            name.upper(),
        )
    assert_matches_sql(result_df, sql, data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since each query uses only one core on tables this small."""
    datasets = {
        "sample": (sample_dir, {}),
        "awkward": (awkward_dir, LARGE_SCALE_CONF | NEW_YORK_TIMEZONE_CONF),
        "empty": (empty_dir, {}),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_matches_sql"
    ]
    # The first streaming query would start the callback server lazily, but that is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                compare, spark, case["name"], *datasets[case["tables"]]
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_detects_unscalable_plans(spark):
    df = spark.range(9)
    assert find_unscalable_operators(df.selectExpr("row_number() OVER (ORDER BY -id)"))
    assert find_unscalable_operators(df.join(df.toDF("other")))
