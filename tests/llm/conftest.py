"""Fixtures that make small inputs exercise the code paths used for large ones."""

import pytest
from pyspark.sql import SparkSession

from wickline.llm import tables


@pytest.fixture
def scattered(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> SparkSession:
    """Return a session with no shuffle partition coalescing, small Arrow batches and almost no broadcasting."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 5)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    return session
