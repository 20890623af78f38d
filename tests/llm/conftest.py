"""Spark session fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from pricetrail.distributed.sizing import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from tests.support.sessions import new_session_with_conf


@pytest.fixture(scope="session")
def scattered(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large inputs: no broadcasts, no partition coalescing and small Arrow batches."""
    conf = {
        BROADCAST_BYTES_SETTING: -1,
        TASK_ROWS_SETTING: 60,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
        "spark.sql.shuffle.partitions": 3,
    }
    return new_session_with_conf(spark, conf)
