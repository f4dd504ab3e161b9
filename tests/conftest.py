"""Fixtures for the shared Spark session and the test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.market import write_market_tables
from tests.odd_tables import write_edge_case_tables
from tickloom.operators.ordered import MAX_GROUP_ROWS_SETTING

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The tests run thousands of tiny jobs, so compilation dominates the runtime.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A large, fractional-hour UTC offset exposes results that depend on the time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory. Its ``prices`` table has about 33,000 rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small edge-case tables."""
    data_dir = tmp_path_factory.mktemp("odd tables")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def market_dir(spark, tmp_path_factory) -> str:
    """Return a directory with two years of learnable price data and a feed of subsequent prices."""
    data_dir = tmp_path_factory.mktemp("market")
    write_market_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def tiny_slices(spark):
    """Treat every group with more than three rows as too large for a single task."""
    spark.conf.set(MAX_GROUP_ROWS_SETTING, "3")
    yield
    spark.conf.unset(MAX_GROUP_ROWS_SETTING)
