"""Tests for step curve fitting on synthetic sales whose aggregated counts have many rows but a small byte size."""

from __future__ import annotations

import pytest

from pricetrail.distributed.sizing import PARTITION_ROWS_SETTING, TASK_ROWS_SETTING
from pricetrail.models.list_prices import fit_daily_list_prices
from pricetrail.models.price_spells import fit_price_spells
from tests.support.compare import assert_rows_equal
from tests.support.made_up_tables import make_dataframe
from tests.support.sessions import new_session_with_conf

WEEKS = 50
ROWS_PER_TASK = 200

# In the last case, every item exceeds the per-task row limit.
sizes = pytest.mark.parametrize(
    ("items", "task_rows"), [(20, WEEKS), (60, WEEKS), (40, WEEKS - 1)]
)


def make_weekly_sales(spark, num_items, task_rows):
    """Generate one sale per item per week, priced at 2.5 for the first twenty weeks and 3 afterwards."""
    session = new_session_with_conf(
        spark, {PARTITION_ROWS_SETTING: ROWS_PER_TASK, TASK_ROWS_SETTING: task_rows}
    )
    return session.range(num_items * WEEKS).selectExpr(
        "id AS line_id",
        f"timestamp_ntz'2024-01-01 12:00:00' + make_dt_interval(int(id % {WEEKS}) * 7) AS sold_at",
        f"string(id div {WEEKS}) AS item",
        f"if(id % {WEEKS} < 20, 2.5d, 3d) AS price",
        "1 AS table_no",
        "'Cash' AS payment",
    )


def get_max_mean_rows_per_task(stages, row_count):
    """Return the highest mean rows per task among post-aggregation stages that read `row_count` shuffle records."""
    _count_stage, *sort_stages = (
        stage for stage in stages if stage["shuffle.read.recordsRead"] == row_count
    )
    return max(row_count / stage["tasks"] for stage in sort_stages)


@sizes
def test_list_price_task_count_scales_with_item_count(spark, events, items, task_rows):
    lines = make_weekly_sales(spark, items, task_rows)

    with events.labelled(f"curves-{items}"):
        day_counts = (
            fit_daily_list_prices(lines).groupBy("list_price", "other_lines").count()
        )
        assert_rows_equal(day_counts, [(2.5, 0, 20 * items), (3.0, 0, 30 * items)])

    assert (
        get_max_mean_rows_per_task(events.stages(f"curves-{items}"), items * WEEKS)
        <= ROWS_PER_TASK
    )


@sizes
def test_price_spell_task_count_scales_with_item_count(spark, events, items, task_rows):
    lines = make_weekly_sales(spark, items, task_rows)

    with events.labelled(f"spells-{items}"):
        spells = fit_price_spells(
            make_dataframe(lines.sparkSession, "past_reports", []), lines
        )
        durations = (
            spells.selectExpr("price", "datediff(until, since) div 7 AS weeks")
            .groupBy("price", "weeks")
            .count()
        )
        assert_rows_equal(durations, [(2.5, 20, items), (3.0, 29, items)])

    assert (
        get_max_mean_rows_per_task(events.stages(f"spells-{items}"), items * WEEKS)
        <= ROWS_PER_TASK
    )
