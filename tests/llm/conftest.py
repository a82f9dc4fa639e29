import pytest

from tests.helpers import settings


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small test data spans multiple partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield
