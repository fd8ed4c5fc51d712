"""Shared fixtures for the local Spark session and test datasets."""

import os

import pytest

from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.support import LARGE_DATA_SETTINGS
from tickbell.session import build_session, overriding


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        # The optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Return the path to a dataset large enough to evaluate estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed=1))


@pytest.fixture
def as_if_large(spark):
    with overriding(spark, LARGE_DATA_SETTINGS):
        yield
