"""Helpers for creating test Spark sessions and running slow test cases concurrently."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from pricetrail.session import build_session

_SPARK_CONF = {
    "spark.driver.memory": "6g",
    # Tests run thousands of tiny jobs once each, so the optimising JIT compiler would only add overhead.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.eventLog.compress": "false",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.excludedPatterns": "SparkListenerTaskStart,SparkListenerTaskEnd,SparkListenerStageSubmitted",
    "spark.eventLog.rolling.enabled": "false",
    "spark.log.level": "ERROR",
    # Disable artifact isolation so that sessions share generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(event_dir: str) -> SparkSession:
    """Start the local session shared by all tests, using a UTF-8 locale to support non-ASCII report names."""
    os.environ["LC_ALL"] = "C.UTF-8"
    return build_session("local[*]", {**_SPARK_CONF, "spark.eventLog.dir": event_dir})


def new_session_with_conf(
    spark: SparkSession, conf: Mapping[str, object]
) -> SparkSession:
    """Create a session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for name, value in conf.items():
        session.conf.set(name, str(value))
    return session


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable[..., object]
) -> Iterator[dict[str, Future]]:
    """Submit `run_case` with the parameters of each selected test using this fixture; yield futures by test name.

    Small Spark jobs spend most of their time waiting on scheduling, so running several at once is much faster.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {test.name: pool.submit(run_case, **test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)
