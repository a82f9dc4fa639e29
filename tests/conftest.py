import os

import pytest
from pyspark.sql import SparkSession

from tasteloom.runtime import BLOCK_SETTING, BROADCAST_SETTING
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import settings

# Tests run thousands of tiny Spark jobs, so startup time matters more than throughput.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
TEST_SPARK_SETTINGS = {
    "spark.default.parallelism": 3,
    "spark.python.sql.dataFrameDebugging.enabled": False,
    "spark.python.unix.domain.socket.enabled": True,
    "spark.sql.codegen.cache.maxEntries": 5000,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.system.home={temp_dir} {TEST_JVM_OPTIONS}",
        )
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config(map=TEST_SPARK_SETTINGS)
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def site_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the smallest site dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tight_limits(spark):
    """Lower the size thresholds so that small tables exercise the shuffle and sharding paths."""
    limits = {
        BROADCAST_SETTING: 400,
        BLOCK_SETTING: 30,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, limits):
        yield
