"""Tests for the price history rules, using hand-computed cases, and for its query plan."""

from __future__ import annotations

from datetime import date

from pricetrail.distributed.sizing import TASK_ROWS_SETTING
from pricetrail.operators.history import price_history
from pricetrail.queries import histories, low_prices, sales
from pricetrail.sources.tables import read_lines
from tests.support.compare import assert_rows_equal
from tests.support.made_up_tables import NAN, make_dataframe, sale
from tests.support.sessions import new_session_with_conf


def build_price_history(spark, *lines):
    history = price_history(make_dataframe(spark, "till_lines", lines))
    return history.selectExpr(
        "version_no", "price", "string(valid_from)", "string(valid_to)"
    )


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_each_missing_price_starts_a_version_and_null_timestamps_sort_last(spark):
    history = build_price_history(
        spark,
        sale(1, None, "N Btl", 6.0),
        sale(2, "2024-01-01 10:00", "N Btl", 5.0),
        sale(3, "2024-01-02 10:00", "N Btl", NAN),
        sale(4, "2024-01-03 10:00", "N Btl", NAN),
        sale(5, "2024-01-04 10:00", "N Btl", 5.0),
    )

    assert_rows_equal(
        history,
        [
            (1, 5.0, "2024-01-01", "2024-01-01"),
            (2, None, "2024-01-02", "2024-01-02"),
            (3, None, "2024-01-03", "2024-01-03"),
            (4, 5.0, "2024-01-04", "2099-12-31"),
            (5, 6.0, None, "2099-12-31"),
        ],
    )


def test_line_id_breaks_timestamp_ties_and_prices_compare_exactly(spark):
    history = build_price_history(
        spark,
        sale(7, "2024-01-03 10:00", "T Btl", 9.0),
        sale(6, "2024-01-03 10:00", "T Btl", 9.0 + 1e-13),
        sale(8, "2023-12-25 10:00", "Olives", 4.0),
    )

    assert_rows_equal(
        history,
        [
            (1, 9.0 + 1e-13, "2023-12-25", "2024-01-02"),
            (2, 9.0, "2024-01-03", "2099-12-31"),
        ],
    )


def test_tag_cost_and_open_end_are_configurable(spark):
    lines = make_dataframe(
        spark,
        "till_lines",
        [
            sale(1, "2024-01-03", "Ale 0.5l", 5.0),
            sale(2, "2024-01-04", "Ale 015l", 2.0),
        ],
    )

    history = price_history(lines, tag="0.5l", unit_cost=3, open_end=date.max)

    assert_rows_equal(
        history, [("Ale 0.5l", 1, 5.0, 3, date(2024, 1, 3), date.max, "0.5l")]
    )


def test_history_plan_has_one_pruned_scan_one_shuffle_and_one_sort(
    spark, sample_dir, capsys
):
    plan = get_query_plan(histories.price_history(spark, sample_dir), capsys)

    assert [
        plan.count(f") {operator}") for operator in ("Scan parquet", "Exchange", "Sort")
    ] == [1, 1, 1]
    assert "StringContains(item,Btl)" in plan
    assert "payment" not in plan and "day_date" not in plan


def test_blockwise_history_scans_input_only_twice(spark, events, sample_dir):
    session = new_session_with_conf(spark, {TASK_ROWS_SETTING: 4_000})
    lines = read_lines(session, sample_dir)

    with events.labelled("cut-history"):
        price_history(lines).toArrow()

    assert "Union" in events.steps("cut-history")
    assert 2 * lines.count() <= events.rows_read("cut-history") < 2.5 * lines.count()


def test_extract_filters_are_pushed_down(spark, sample_dir, capsys):
    low_price_plan = get_query_plan(
        low_prices.low_price_lines(spark, sample_dir), capsys
    )
    day_plan = get_query_plan(sales.trading_day_lines(spark, sample_dir), capsys)

    assert (
        "EqualTo(item,Drovnash Ember Btl)" in low_price_plan
        and "LessThan(price,80.0)" in low_price_plan
    )
    assert "EqualTo(day_date,2025-05-08)" in day_plan
    assert "Exchange" not in low_price_plan + day_plan
