import pytest


@pytest.fixture
def tiny_batches(spark):
    """Shrink the Arrow batch size so that groups and chunks span batch boundaries."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, 7)
    yield
    spark.conf.unset(config_key)
