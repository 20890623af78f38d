"""Tests for fitting price spells (periods of stable price) to synthetic reports."""

from __future__ import annotations

from datetime import date

from pricetrail.distributed.sizing import PARTITION_ROWS_SETTING
from pricetrail.models.price_spells import fit_price_spells
from tests.support.made_up_tables import make_dataframe
from tests.support.sessions import new_session_with_conf


def test_weekly_aggregation_task_count_scales_with_reported_days(spark, events):
    session = new_session_with_conf(spark, {PARTITION_ROWS_SETTING: 200})
    reports = session.range(40).selectExpr(
        "id AS row_id",
        "string(id div 2) AS item",
        "2d AS price",
        "if(id % 2 = 0, date'2022-01-03', date'2023-01-02') AS valid_from",
        "date'2099-12-31' AS valid_to",
    )

    with events.labelled("reported-weeks"):
        spells = fit_price_spells(
            reports, make_dataframe(session, "till_lines", [])
        ).collect()

    assert [row[1:] for row in spells] == [
        (2.0, date(2022, 1, 3), date(2023, 1, 2), None)
    ] * 20
    explode_stages = [
        stage
        for stage in events.stages("reported-weeks")
        if stage["shuffle.read.recordsRead"] == 20 * 14
    ]
    assert explode_stages[-1]["tasks"] >= 20 * 365 / 200
