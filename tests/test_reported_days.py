"""Tests for synthetic validity intervals that explode into many daily rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricetrail.distributed.sizing import PARTITION_ROWS_SETTING
from pricetrail.operators.stored_reports import compute_time_weighted_prices
from tests.support.sessions import new_session_with_conf


def test_task_count_scales_with_exploded_interval_days(spark, events):
    reports = (
        new_session_with_conf(spark, {PARTITION_ROWS_SETTING: 1_000})
        .range(200)
        .selectExpr(
            "id AS row_id",
            "string(id div 2) AS item",
            "2d + id % 2 AS price",
            "if(id % 2 = 0, date'2022-01-01', date'2022-12-31') AS valid_from",
            "date'2099-12-31' AS valid_to",
        )
    )

    with events.labelled("long-intervals"):
        totals = (
            compute_time_weighted_prices(reports)
            .agg(F.sum("priced_days"), F.sum("high_price"))
            .first()
        )

    assert totals == (100 * 365, 100 * (11 * 2 + 3))
    explode_stages = [
        stage
        for stage in events.stages("long-intervals")
        if stage["shuffle.read.recordsRead"] == 100 * 13
    ]
    assert explode_stages[-1]["tasks"] >= 100 * 365 / 1_000
