import os

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tests
from tests import odd_tables
from tests.helpers import settings
from vocalog.operators.joins import BROADCAST_BYTES_SETTING, ROWS_PER_SALT_SETTING

# Pickle test functions by value, like the library's, so that they are shipped to executors with their tasks.
cloudpickle.register_pickle_by_value(tests)

# The tests run thousands of tiny jobs, whose runtime is dominated by code compilation and file creation.
FAST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        # Use a large, fractional UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            returncode=2,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory, tables):
    """Return a directory of tables populated with edge-case rows."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), like=tables)


@pytest.fixture
def shuffle_joins(spark):
    """Force the large-data code paths by disabling broadcast joins and lowering the hot-key salting threshold."""
    with settings(
        spark,
        {
            BROADCAST_BYTES_SETTING: -1,
            ROWS_PER_SALT_SETTING: 5,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out put")
