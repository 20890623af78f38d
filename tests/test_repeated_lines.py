"""Tests for duplicate detection among mostly unique synthetic lines."""

from __future__ import annotations

import pytest

from pricetrail.distributed.sizing import PARTITION_ROWS_SETTING, TASK_ROWS_SETTING
from pricetrail.operators.quality import find_duplicate_lines
from tests.support.sessions import new_session_with_conf


@pytest.mark.parametrize("copies", [2, 1_000])
def test_duplicate_lines_are_grouped_in_bounded_partitions(spark, events, copies):
    session = new_session_with_conf(
        spark, {PARTITION_ROWS_SETTING: 100, TASK_ROWS_SETTING: 100}
    )
    lines = session.range(3_000, numPartitions=6).selectExpr(
        "id AS line_id",
        "timestamp_ntz'2024-01-01' AS sold_at",
        "date'2024-01-01' AS day_date",
        "'Tea' AS item",
        f"if(id < {copies}, if(id % 2 = 0, 0d, double('-0.0')), id) AS price",
        "1 AS table_no",
        "string(NULL) AS payment",
    )

    with events.labelled(f"repeated-{copies}"):
        groups = (
            find_duplicate_lines(lines)
            .select("first_line_id", "last_line_id", "copies")
            .collect()
        )

    assert groups == [(0, copies - 1, copies)]
    assert max(stage["tasks"] for stage in events.stages(f"repeated-{copies}")) >= 30
