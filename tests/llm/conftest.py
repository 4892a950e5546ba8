import pytest


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing to keep one task per shuffle partition, as with large tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
