from __future__ import annotations

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

settings.register_profile("repeatable", derandomize=True, deadline=None, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def scattered(spark) -> SparkSession:
    """Return a session that splits even small inputs across many partitions and Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session
