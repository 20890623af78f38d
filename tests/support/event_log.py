"""Read plans and metrics from the Spark event log, including those of checkpoints, writes and streaming batches."""

from __future__ import annotations

import json
import threading
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

_PLAN_EVENTS = (
    b"SparkListenerSQLExecutionStart",
    b"SparkListenerSQLAdaptiveExecutionUpdate",
)
_EVENTS = (*_PLAN_EVENTS, b"SparkListenerJobStart", b"SparkListenerStageCompleted")


class EventLog:
    """Track physical plan operators, rows read and stage metrics by job tag."""

    def __init__(self, spark: SparkSession) -> None:
        self._context = spark.sparkContext
        self._file = next(
            Path(self._context.getConf().get("spark.eventLog.dir")).glob("local-*")
        )
        self._position, self._lock = 0, threading.Lock()
        self._execution_labels: dict[int, list[str]] = {}
        self._stage_labels: dict[int, list[str]] = {}
        self._steps: dict[str, set[str]] = defaultdict(set)
        self._rows_read: Counter[str] = Counter()
        self._stages: dict[str, list[Counter[str]]] = defaultdict(list)

    @contextmanager
    def labelled(self, label: str) -> Iterator[None]:
        """Tag the Spark jobs submitted within the block by this thread and any threads it starts."""
        self._context.addJobTag(label)
        try:
            yield
        finally:
            self._context.removeJobTag(label)

    def steps(self, label: str) -> set[str]:
        """Return the names of all physical operators planned under `label`."""
        self._catch_up()
        return self._steps[label]

    def rows_read(self, label: str) -> int:
        """Return the total number of rows read by scans under `label`."""
        self._catch_up()
        return self._rows_read[label]

    def stages(self, label: str) -> list[Counter[str]]:
        """Return each stage's task count (`tasks`) and task metric totals, such as `shuffle.write.bytesWritten`."""
        self._catch_up()
        return self._stages[label]

    def _catch_up(self) -> None:
        self._context._jsc.sc().listenerBus().waitUntilEmpty(300_000)
        with self._lock, self._file.open("rb") as log_file:
            log_file.seek(self._position)
            for line in log_file:
                if not line.endswith(b"\n"):
                    break
                self._position += len(line)
                if line[: line.index(b'"', len('{"Event":"'))].endswith(_EVENTS):
                    self._take(json.loads(line))

    def _take(self, event: dict) -> None:
        if "sparkPlanInfo" in event:
            for label in self._execution_labels.setdefault(
                event["executionId"], event.get("jobTags", [])
            ):
                self._steps[label].update(_iter_plan_node_names(event["sparkPlanInfo"]))
        elif "Stage IDs" in event:
            labels = event["Properties"].get("spark.job.tags", "").split(",")
            self._stage_labels.update(dict.fromkeys(event["Stage IDs"], labels))
        else:
            stage = event["Stage Info"]
            metrics = {
                metric["Name"]: metric["Value"] for metric in stage["Accumulables"]
            }
            totals = {
                name.removeprefix("internal.metrics."): value
                for name, value in metrics.items()
            }
            for label in self._stage_labels.get(stage["Stage ID"], []):
                self._stages[label].append(
                    Counter({**totals, "tasks": stage["Number of Tasks"]})
                )
                self._rows_read[label] += metrics.get(
                    "internal.metrics.input.recordsRead", 0
                )


def _iter_plan_node_names(plan: dict) -> Iterator[str]:
    yield plan["nodeName"]
    for child in plan["children"]:
        yield from _iter_plan_node_names(child)
