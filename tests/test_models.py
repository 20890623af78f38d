"""Check that models recover known patterns from synthetic sales and do not leak holdout data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pricetrail.models.demand import backtest_demand
from pricetrail.models.discounts import infer_discount_rules
from pricetrail.models.list_prices import fit_step_curves, prune_to_span_modes
from pricetrail.models.monthly_fit import fit_monthly_prices
from pricetrail.models.off_menu import score_off_menu_lines
from pricetrail.models.pricing_patterns import cluster_profiles
from pricetrail.models.product_match import score_product_matches
from pricetrail.models.repricing import forecast_with_backtest, forecast_as_of
from pricetrail.operators.dips import find_mistyped_prices
from pricetrail.operators.sketches import (
    estimate_active_menu_sizes,
    find_frequent_item_prices,
)
from pricetrail.operators.trends import compute_item_margins
from pricetrail.sources.tables import read_lines, read_table
from tests.support.compare import assert_rows_equal, to_sorted_rows
from tests.support.expectations import compute_roc_auc
from tests.support.files import read_csv_rows
from tests.support.made_up_tables import make_dataframe, sale

MONDAY = datetime(2024, 1, 1)
EVERY_DAY = "Mon,Tue,Wed,Thu,Fri,Sat,Sun"


def flip_holdout_labels(reviews, id_col, label_col):
    return reviews.withColumn(
        label_col,
        F.when(F.col(id_col) % 5 == 0, 1 - F.col(label_col)).otherwise(
            F.col(label_col)
        ),
    )


def test_off_menu_model_ignores_holdout_labels_and_reports_auc(
    spark, sample_dir, tmp_path
):
    lines = read_lines(spark, sample_dir)
    reviews = read_table(spark, sample_dir, "line_reviews")

    model = score_off_menu_lines(lines, reviews)
    flipped_model = score_off_menu_lines(
        lines, flip_holdout_labels(reviews, "line_id", "off_menu")
    )

    assert_rows_equal(flipped_model.rows, to_sorted_rows(model.reported(str(tmp_path))))
    holdout = to_sorted_rows(
        model.rows.filter("held_out")
        .join(reviews, "line_id")
        .select("score", "off_menu")
    )
    metrics = dict(zip(*read_csv_rows(tmp_path / "Model_Quality")))
    assert float(metrics["held_out_auc"]) == pytest.approx(compute_roc_auc(holdout))


def test_product_match_model_ignores_holdout_labels_and_meets_auc_threshold(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    lines = read_lines(spark, data_dir)
    pairs = read_table(spark, data_dir, "name_reviews")

    model = score_product_matches(pairs, lines)
    flipped_model = score_product_matches(
        flip_holdout_labels(pairs, "pair_id", "same_product"), lines
    )

    assert_rows_equal(flipped_model.rows, to_sorted_rows(model.rows))
    holdout = to_sorted_rows(
        model.rows.filter("held_out")
        .join(pairs, "pair_id")
        .select("score", "same_product")
    )
    assert compute_roc_auc(holdout) >= 0.9


def test_demand_forecast_ignores_holdout_period(spark, sample_dir):
    lines = read_lines(spark, sample_dir)
    holdout_lines = lines.filter(
        F.datediff(lines.agg(F.max("day_date")).scalar(), "day_date") < 28
    )

    baseline, doubled = (
        backtest_demand(df) for df in (lines, lines.unionByName(holdout_lines))
    )

    assert [row[3] for row in to_sorted_rows(doubled.rows)] == pytest.approx(
        [row[3] for row in to_sorted_rows(baseline.rows)]
    )
    assert (
        baseline.quality["forecast_error"] <= 0.8 * baseline.quality["last_week_error"]
    )


def test_demand_forecast_is_robust_to_heavily_duplicated_line(spark, sample_dir):
    lines = read_lines(spark, sample_dir)
    last_training_day = lines.filter(
        F.datediff(lines.agg(F.max("day_date")).scalar(), "day_date") == 28
    ).dropna()
    line_ids = F.explode(F.sequence(F.lit(1), F.lit(30_000)))
    duplicates = (
        last_training_day.orderBy("line_id").limit(1).withColumn("line_id", line_ids)
    )

    metrics = backtest_demand(lines.unionByName(duplicates)).quality

    assert metrics["forecast_error"] == pytest.approx(
        backtest_demand(lines).quality["forecast_error"], rel=0.05
    )


def test_demand_forecast_retains_history_across_long_sales_gap(spark, sample_dir):
    lines = read_lines(spark, sample_dir)
    is_holdout = F.datediff(lines.agg(F.max("day_date")).scalar(), "day_date") < 28
    lines_with_gap = lines.withColumn(
        "day_date", F.date_add("day_date", F.when(is_holdout, 81 * 7).otherwise(0))
    )

    metrics = backtest_demand(lines_with_gap).quality

    assert metrics["forecast_error"] <= 0.8 * metrics["last_week_error"]
    assert metrics["forecast_error"] == pytest.approx(
        backtest_demand(lines).quality["forecast_error"]
    )


def test_isolated_mistyped_price_does_not_become_menu_price(spark):
    sales = [(1, 111.0), (1, 111.0), (2, 11.1), (2, 111.0), (3, 1110.0), (4, 111.0)]
    lines = [
        sale(line_id, datetime(2024, month, 9), "Gin", price)
        for line_id, (month, price) in enumerate(sales)
    ]
    df = make_dataframe(
        spark,
        "till_lines",
        [*lines, sale(9, datetime(2024, 1, 9), "Gin", 37.0, table_no=100)],
    )

    assert_rows_equal(
        find_mistyped_prices(df).select("line_id", "shifted_places"), [(2, -1), (4, 1)]
    )
    assert_rows_equal(
        compute_item_margins(df).select("menu_price", "unit_cost"), [(111.0, 37.0)] * 4
    )


def test_monthly_prices_are_imputed_only_within_connected_months(spark):
    observed = [
        ("A", 1, 10.0),
        ("A", 2, 12.0),
        ("B", 2, 6.0),
        ("B", 3, 9.0),
        ("Apart", 7, 4.0),
    ]
    lines = [
        sale(line_id, datetime(2024, month, 9), item, price)
        for line_id, (item, month, price) in enumerate(observed)
    ]

    fitted = fit_monthly_prices(make_dataframe(spark, "till_lines", lines))

    assert_rows_equal(
        fitted.select("item", F.month("month_start"), "fitted_price"),
        [*observed, ("A", 3, 18.0), ("B", 1, 5.0)],
    )


def test_clustering_recovers_highly_imbalanced_clusters(spark):
    true_cluster = F.when(F.col("id") < 300, F.col("id") % 3 + 1).otherwise(0)
    profiles = spark.range(60_000).select(
        true_cluster.alias("corner"),
        (true_cluster % 2 * 0.9 + F.rand(1) / 20).alias("change_share"),
        (F.floor(true_cluster / 2) * 0.9 + F.rand(2) / 20).alias("top_share"),
    )

    assignments = to_sorted_rows(
        cluster_profiles(profiles).select("cluster_no", "corner").distinct()
    )

    assert [cluster for cluster, _ in assignments] == [0, 1, 2, 3]


def get_synthetic_discount(item, day, hour):
    """Return the item's discount rate at `hour` on business day index `day`. Hours continue past 24 after midnight."""
    rules = {
        "Happy": [(0.3, 17 <= hour < 19)],
        "Night": [(0.5, 23 <= hour < 26 and day % 7 in (4, 5))],
        "Changed": [
            (0.2, 12 <= hour < 15 and day < 70),
            (0.25, 16 <= hour < 18 and day >= 140 and day % 7 < 5),
        ],
        "Tuesday": [(0.1, day % 7 == 1)],
        "Sale": [(0.2, 70 <= day < 112)],
        "Plain": [],
    }
    return next((rate for rate, applies in rules[item.split()[0]] if applies), 0.0)


def test_known_discount_rules_are_recovered_despite_rebates_and_repricing(spark):
    rng, lines = random.Random(5), []
    for item in (
        "Happy 1",
        "Happy 2",
        "Happy 3",
        "Night",
        "Changed",
        "Tuesday",
        "Sale",
        "Plain",
    ):
        for day, hour in ((day, hour) for day in range(210) for hour in range(12, 26)):
            rebate_factor = 0.85 if rng.random() < 0.02 else 1.0
            price = (
                (8.5 if day < 100 else 9.25)
                * (1 - get_synthetic_discount(item, day, hour))
                * rebate_factor
            )
            lines.append(
                sale(
                    len(lines),
                    MONDAY + timedelta(days=day, hours=hour),
                    item,
                    round(price, 2),
                )
            )
    for day, hour in [(3, 13), (10, 17), (30, 21), (50, 18), (60, 14), (61, 22)]:
        price = 10 * (1 - get_synthetic_discount("Happy", day, hour))
        lines.append(
            sale(
                len(lines),
                MONDAY + timedelta(days=day, hours=hour),
                "Happy but rare",
                price,
            )
        )

    rules = infer_discount_rules(make_dataframe(spark, "till_lines", lines)).toArrow()

    assert_rows_equal(
        rules.select(
            [
                "item",
                "rule_no",
                "discount_rate",
                "from_hour",
                "until_hour",
                "weekdays",
                "still_running",
            ]
        ),
        [
            *(
                (f"Happy {suffix}", 1, 0.3, 17, 19, EVERY_DAY, True)
                for suffix in (1, 2, 3, "but rare")
            ),
            ("Night", 1, 0.5, 23, 2, "Fri,Sat", True),
            ("Changed", 1, 0.2, 12, 15, EVERY_DAY, False),
            ("Changed", 2, 0.25, 16, 18, "Mon,Tue,Wed,Thu,Fri", True),
            ("Tuesday", 1, 0.1, 12, 2, "Tue", True),
        ],
    )
    periods = to_sorted_rows(rules.select(["item", "valid_from", "valid_to"]))[:2]
    day_offsets = [
        (day - MONDAY.date()).days for _, *period in periods for day in period
    ]
    assert day_offsets == pytest.approx([0, 69, 140, 207], abs=1)


def test_sparse_items_match_correct_discount_schedule_among_many(spark):
    lines = []
    schedules = [
        (percent, hour) for percent in range(10, 60, 5) for hour in range(10, 20)
    ]
    for index, (percent, hour) in enumerate(schedules):
        days_sold = {f"Busy {index}{suffix}": range(28) for suffix in "abc"} | {
            f"Rare {index}": (2, 16)
        }
        for item, day in (
            (item, day) for item, days in days_sold.items() for day in days
        ):
            for sale_hour, price in ((8, 10.0), (hour, 10 - percent / 10), (22, 10.0)):
                lines.append(
                    sale(
                        len(lines),
                        MONDAY + timedelta(days=day, hours=sale_hour),
                        item,
                        price,
                    )
                )

    rules = infer_discount_rules(make_dataframe(spark, "till_lines", lines)).filter(
        F.col("item").startswith("Rare")
    )

    expected = [
        (f"Rare {index}", percent / 100, hour)
        for index, (percent, hour) in enumerate(schedules)
    ]
    assert_rows_equal(rules.select("item", "discount_rate", "from_hour"), expected)


def test_annual_repricing_is_forecast_from_reports_and_sales(spark):
    reports, lines, expected_dates = [], [], {}
    for index in range(52):
        item, start_date = f"Item {index}", MONDAY + timedelta(weeks=index - 156)
        expected_dates[item] = (start_date + timedelta(weeks=208)).date()
        for week in range(208 - index):
            day, price = start_date + timedelta(weeks=week), 10 * 1.05 ** (week // 52)
            if day < MONDAY:
                reported_price = price * 0.3 if week % 52 in (20, 21) else price
                reports.append(
                    (
                        len(reports),
                        item,
                        reported_price,
                        0,
                        day.date(),
                        day.date() + timedelta(6),
                        "Btl",
                    )
                )
            else:
                lines += [
                    sale(len(lines) + offset, day, item, price) for offset in range(4)
                ]

    model = forecast_with_backtest(
        make_dataframe(spark, "past_reports", reports),
        make_dataframe(spark, "till_lines", lines),
    )

    forecasts = model.rows.collect()
    assert {row.past_changes for row in forecasts} == {3}
    assert [row.expected_change for row in forecasts] == pytest.approx([0.05] * 52)
    assert max(
        abs(row.next_change_date - expected_dates[row.item]) for row in forecasts
    ) <= timedelta(weeks=4)
    assert model.quality["brier_score"] < 0.1 < model.quality["base_rate_brier_score"]
    assert model.quality["size_error"] < 1e-9


def test_backtest_forecast_ignores_future_sales(spark, sample_dir):
    reports = read_table(spark, sample_dir, "past_reports")
    lines = read_lines(spark, sample_dir)
    is_future = F.col("sold_at").cast("date") >= MONDAY.date() + timedelta(weeks=1)
    perturbed_lines = lines.withColumn(
        "price", F.when(is_future, F.col("price") * 3).otherwise(F.col("price"))
    )

    baseline, perturbed = (
        to_sorted_rows(forecast_as_of(reports, df, MONDAY.date()))
        for df in (lines, perturbed_lines)
    )

    assert baseline == perturbed


def test_high_cardinality_prices_are_pruned_before_curve_fitting(spark):
    day = F.explode(
        F.array(F.col("id") % 300, (F.col("id") / 7).cast("long") % 300 + 300)
    ).alias("period")
    noise = spark.range(1_000_000).select(
        day, (F.col("id") + 100.0).alias("price"), F.lit(1).alias("line_count")
    )
    menu_prices = spark.range(600).select(
        "id", F.when(F.col("id") < 250, 5.0).otherwise(6.0), F.lit(2)
    )
    counts = noise.union(menu_prices).withColumn("item", F.lit("Open Item"))

    pruned = prune_to_span_modes(counts)

    assert pruned.count() < 100_000
    curve = fit_step_curves(
        pruned.withColumn("day", F.date_from_unix_date(F.col("period").cast("int"))),
        "day",
    )
    assert_rows_equal(curve.groupBy("list_price").count(), [(5.0, 250), (6.0, 350)])


@pytest.fixture(scope="module")
def long_tail(spark):
    """Return lines with far more (item, price) pairs than a sketch tracks, including three heavy hitters at 1% each."""
    is_heavy_hitter = F.col("id") % 100 < 3
    return spark.range(200_000).select(
        F.date_add(F.lit(date(2024, 1, 1)), (F.col("id") / 1_000).cast("int")).alias(
            "day_date"
        ),
        F.concat(F.lit("Item|"), F.col("id") % 100).alias("item"),
        F.when(is_heavy_hitter, 0.1).otherwise(F.col("id") / 7).alias("price"),
    )


def test_frequent_item_prices_are_detected_in_long_tail_data(long_tail):
    frequent_pairs = to_sorted_rows(find_frequent_item_prices(long_tail))

    assert [row[:2] for row in frequent_pairs] == [
        (f"Item|{index}", 0.1) for index in range(3)
    ]
    assert [row[2] for row in frequent_pairs] == pytest.approx([2_000] * 3, abs=200)


def test_menu_size_estimates_ignore_row_order_and_duplicates(long_tail):
    baseline = to_sorted_rows(estimate_active_menu_sizes(long_tail).drop("line_count"))

    assert_rows_equal(
        estimate_active_menu_sizes(
            long_tail.union(long_tail).repartition(5, "price")
        ).drop("line_count"),
        baseline,
    )
    assert [row[2] for row in baseline[27:]] == pytest.approx(
        [28 * 970 + 3] * 173, rel=0.05
    )
