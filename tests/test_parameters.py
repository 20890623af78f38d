"""Check operators against hand-computed results, using parameters the built-in queries do not cover."""

from __future__ import annotations

from datetime import date

from pricetrail.functions.sales import Exclusions
from pricetrail.models.list_prices import fit_daily_list_prices
from pricetrail.operators.name_variants import find_variant_pairs
from pricetrail.operators.period import Calendar
from pricetrail.operators.rolling import compute_rolling_median_prices
from pricetrail.operators.selection import regular
from pricetrail.operators.series import build_daily_price_series
from pricetrail.operators.sittings import merge_sittings, build_sitting_fragments
from pricetrail.operators.trends import detect_repricings
from tests.support.compare import assert_rows_equal, to_sorted_rows
from tests.support.made_up_tables import make_dataframe, sale


def make_daily_sales(spark, *prices):
    lines = [
        sale(day, f"2024-01-{day:02d}", "Tea", price, table_no=100 * day)
        for day, price in enumerate(prices, 1)
    ]
    return make_dataframe(spark, "till_lines", lines)


def collect_values_by_date(df, column):
    return [value for _, value in to_sorted_rows(df.select("sale_date", column))]


def test_regular_filter_with_custom_or_empty_exclusions(spark):
    lines = make_daily_sales(spark, 1.0, 2.0, 3.0)

    assert regular(lines, Exclusions()).count() == 3
    assert_rows_equal(
        regular(lines, Exclusions(tables=(300,))).select("price"), [(1.0,), (2.0,)]
    )
    assert regular(lines, Exclusions(payments=("Cash",))).isEmpty()


def test_daily_price_series_with_custom_calendar(spark):
    calendar = Calendar(date(2024, 1, 2), date(2024, 1, 5))

    series = build_daily_price_series(
        make_daily_sales(spark, 1.0, 1.0, 2.0), calendar, Exclusions()
    )

    assert collect_values_by_date(series, "price") == [None, 2.0, 2.0, 2.0]


def test_two_day_rolling_median_returns_lower_price(spark):
    medians = compute_rolling_median_prices(
        make_daily_sales(spark, 4.0, 1.0, 9.0, 8.0), window_days=2
    )

    assert collect_values_by_date(medians, "median_price") == [4.0, 1.0, 1.0, 8.0]
    assert collect_values_by_date(medians, "high_lines") == [0, 0, 1, 0]


def test_repricing_detection_with_two_day_hold_period(spark):
    lines = make_daily_sales(spark, 1.0, 1.0, 2.0, 2.0, 3.0, 2.0)

    repricings = detect_repricings(
        lines, hold_days=2, span_days=3, exclusions=Exclusions()
    )

    assert_rows_equal(repricings, [("Tea", date(2024, 1, 3), 1.0, 2.0, 2, 3)])


def test_lower_change_cost_yields_more_change_points(spark):
    lines = make_daily_sales(spark, 1.0, 1.0, 1.0, 2.0, 2.0)

    assert collect_values_by_date(
        fit_daily_list_prices(lines, change_cost=1), "list_price"
    ) == [1.0, 1.0, 1.0, 2.0, 2.0]
    assert (
        collect_values_by_date(
            fit_daily_list_prices(lines, change_cost=3), "list_price"
        )
        == [1.0] * 5
    )


def test_sittings_with_shorter_inactivity_gap(spark):
    lines = make_dataframe(
        spark,
        "till_lines",
        [
            sale(minute, f"2024-01-01 18:{minute}", "Tea", 1.0)
            for minute in (10, 17, 24, 32)
        ],
    )

    sittings = merge_sittings(
        build_sitting_fragments(lines, pause_minutes=7), pause_minutes=7
    )

    assert_rows_equal(
        sittings.selectExpr("minute(started_at)", "line_count"), [(10, 3), (32, 1)]
    )


def test_name_variants_within_edit_distance_three(spark):
    names = ["Lemonade", "Limonad's", "Lemon", "Lime"]
    lines = make_dataframe(
        spark,
        "till_lines",
        [sale(line_id, None, name, 1.0) for line_id, name in enumerate(names)],
    )

    assert_rows_equal(
        find_variant_pairs(lines, max_edits=3).select("item_a", "item_b", "edits"),
        [("Lemonade", "Limonad's", 2), ("Lemon", "Lemonade", 3), ("Lemon", "Lime", 3)],
    )
