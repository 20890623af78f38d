"""Shared Spark session and data directory fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pricetrail.distributed.scratch import cleanup_scratch
from pricetrail.distributed.sizing import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from tests.support.event_log import EventLog
from tests.support.made_up_tables import generate_edge_case_tables, write_tables
from tests.support.sessions import new_session_with_conf, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(str(tmp_path_factory.mktemp("events")))
    yield session
    cleanup_scratch(session)


@pytest.fixture(scope="session")
def events(spark: SparkSession) -> EventLog:
    return EventLog(spark)


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table query plans on small inputs and uses a time zone with DST."""
    conf = {
        TASK_ROWS_SETTING: 60,
        BROADCAST_BYTES_SETTING: -1,
        "spark.sql.session.timeZone": "America/New_York",
    }
    return new_session_with_conf(spark, conf)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
