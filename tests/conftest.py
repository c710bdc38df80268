"""Shared fixtures for the Spark session, configuration overrides and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skytally.ingest.loading import append_rows, open_observations
from skytally.operators.components import TASK_EDGES_SETTING
from skytally.operators.skew import BROADCAST_LIMIT_SETTING, HOT_KEY_FLOOR_SETTING
from skytally.schemas import TABLES
from skytally.session import build_session, temporary_settings
from skytally.sources.merge import SMALL_FILE_SETTING
from tests import awkward
from tests.rows import at, make_df, make_observation, write_tables

# Force small inputs through the large-table code paths: hot keys, many blocks, no broadcast joins, and
# merges that look up the affected files.
LARGE_SCALE_CONF = {
    HOT_KEY_FLOOR_SETTING: "1",
    BROADCAST_LIMIT_SETTING: "-1",
    SMALL_FILE_SETTING: "0",
    TASK_EDGES_SETTING: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# A session time zone in which 02:30 on 10 March 2024 falls in the daylight saving gap.
NEW_YORK_TIMEZONE_CONF = {"spark.sql.session.timeZone": "America/New_York"}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task so that tests can inject a failure into the first one.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    with temporary_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def in_new_york(spark: SparkSession) -> Iterator[None]:
    with temporary_settings(spark, NEW_YORK_TIMEZONE_CONF):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, []))


@pytest.fixture(scope="session")
def dated_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with five daily appends of ten observations, then ten with null `created_at`."""
    data_dir = tmp_path_factory.mktemp("dated")
    table = open_observations(spark, data_dir / "observations")
    for day in range(6):
        rows = [
            make_observation(
                10 * day + n, created_at=at(86_400 * day + n) if day < 5 else None
            )
            for n in range(10)
        ]
        append_rows(table, make_df(spark, "observations", rows).coalesce(1))
    return str(data_dir)
