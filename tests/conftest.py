"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from feeledger.operators.scans import MAX_UNSLICED_ROWS_KEY
from feeledger.session import build_session, changed_settings
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables

# Tune the JVM for fast startup, since the suite runs thousands of tiny queries.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
)

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
    # This time zone has a DST gap in March, which must not shift any wall-clock timestamp.
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("feeledger tests", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Force scans to slice even tiny inputs, exercising the code path for large tables."""
    with changed_settings(spark, {MAX_UNSLICED_ROWS_KEY: "0"}):
        yield


def _sample_tables_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    params=["medium_dir", "odd_dir", pytest.param("empty_dir", marks=pytest.mark.slow)]
)
def tables_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over sample, edge-case (with slicing forced) and empty tables."""
    if request.param == "odd_dir":
        request.getfixturevalue("tiny_slices")
    return request.getfixturevalue(request.param)
