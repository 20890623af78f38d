"""Expected results for each built-in query: the rows of its SQL or brute-force reference, or else property checks."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
from duckdb import DuckDBPyConnection

from pricetrail.queries.index import result_sql
from tests.support import brute_force
from tests.support.brute_force import COMPLETE_LINE_FILTER
from tests.support.compare import assert_rows_equal, assert_tables_equal, to_sorted_rows


def check_query(name: str, result: pa.Table, db: DuckDBPyConnection) -> None:
    """Assert that `result` is correct for the query `name` on the tables in `db`."""
    if sql := result_sql(name):
        assert_tables_equal(result, db.sql(sql).to_arrow_table())
    elif name in _PROPERTY_CHECKS:
        _PROPERTY_CHECKS[name](result, db)
    else:
        assert_rows_equal(result, getattr(brute_force, name)(db))


def compute_roc_auc(labeled_scores: list[tuple[float, int]]) -> float | None:
    """Return the ROC AUC, counting ties as half, or None if either class has fewer than 50 samples."""
    negatives, positives = (
        np.sort([score for score, label in labeled_scores if label == target])
        for target in (0, 1)
    )
    if min(len(negatives), len(positives)) < 50:
        return None
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.sum() / (2 * len(negatives) * len(positives))


def _check_quantiles(result: pa.Table, db: DuckDBPyConnection) -> None:
    grouped = db.sql(
        "SELECT item, list(price) FROM till_lines WHERE item IS NOT NULL AND isfinite(price) GROUP BY item"
    )
    prices = {item: np.array(values) for item, values in grouped.fetchall()}
    assert_rows_equal(
        result.select(["item", "line_count"]),
        ((item, len(values)) for item, values in prices.items()),
    )
    for item, count, *estimates in to_sorted_rows(result):
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert estimate in prices[item]
            assert (prices[item] < estimate).sum() <= (quantile + 0.01) * count
            assert (prices[item] <= estimate).sum() >= (quantile - 0.01) * count


def _check_menu_sizes(result: pa.Table, db: DuckDBPyConnection) -> None:
    exact = db.sql("""
        WITH sales AS (SELECT * FROM till_lines WHERE item IS NOT NULL AND day_date IS NOT NULL)
        SELECT last_day, count(*), count(DISTINCT item), count(DISTINCT (item, price)) FILTER (isfinite(price))
        FROM (SELECT DISTINCT day_date AS last_day FROM sales) JOIN sales ON day_date BETWEEN last_day - 27 AND last_day
        GROUP BY last_day ORDER BY last_day
        """).fetchall()
    assert_rows_equal(
        result.select(["day_date", "line_count"]), (row[:2] for row in exact)
    )
    for actual, expected in zip(to_sorted_rows(result), exact):
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(actual[2:], expected[2:])
        )


def _check_frequent_pairs(result: pa.Table, db: DuckDBPyConnection) -> None:
    pairs = db.sql(
        "SELECT item, price, count(*) FROM till_lines WHERE item NOTNULL AND isfinite(price) GROUP BY ALL"
    )
    exact = {(item, price): count for item, price, count in pairs.fetchall()}
    estimates = {(item, price): count for item, price, count in to_sorted_rows(result)}
    total = sum(exact.values())
    assert len(estimates) == len(result)
    assert {pair for pair, count in exact.items() if count >= 0.002 * total} <= set(
        estimates
    )
    for pair, estimate in estimates.items():
        assert exact[pair] >= 0.001 * total >= abs(estimate - exact[pair])


def _check_classifier_scores(
    result: pa.Table,
    db: DuckDBPyConnection,
    ids_sql: str,
    labels_sql: str,
    min_auc: float,
) -> None:
    assert_rows_equal(
        result.select([0, 1]),
        ((key, key % 5 == 0) for (key,) in db.sql(ids_sql).fetchall()),
    )
    scores = {key: score for key, _, score in to_sorted_rows(result)}
    assert all(0 <= score <= 1 for score in scores.values())
    held_out = [
        (scores[key], label)
        for key, label in db.sql(labels_sql).fetchall()
        if key % 5 == 0 and key in scores
    ]
    auc = compute_roc_auc(held_out)
    assert auc is None or auc >= min_auc


def _check_off_menu_scores(result: pa.Table, db: DuckDBPyConnection) -> None:
    _check_classifier_scores(
        result,
        db,
        "SELECT line_id FROM till_lines",
        "SELECT line_id, off_menu FROM line_reviews",
        0.87,
    )


def _check_same_product_scores(result: pa.Table, db: DuckDBPyConnection) -> None:
    _check_classifier_scores(
        result,
        db,
        "SELECT pair_id FROM name_reviews",
        "SELECT pair_id, same_product FROM name_reviews",
        0.9,
    )
    name_pairs = db.sql(
        "SELECT item_a, item_b FROM name_reviews ORDER BY pair_id"
    ).fetchall()
    scores_by_pair = defaultdict(set)
    for pair, (_, _, score) in zip(name_pairs, to_sorted_rows(result)):
        scores_by_pair[frozenset(pair)].add(score)
    assert all(len(scores) == 1 for scores in scores_by_pair.values())


def _check_demand_forecast(result: pa.Table, db: DuckDBPyConnection) -> None:
    daily_counts = db.sql(
        "SELECT item, day_date, count(*) FROM till_lines GROUP BY ALL"
    )
    counts = {
        (item, day): count
        for item, day, count in daily_counts.fetchall()
        if None not in (item, day)
    }
    horizon = (
        [max(day for _, day in counts) - timedelta(27 - offset) for offset in range(28)]
        if counts
        else []
    )
    items = {item for item, day in counts if day < horizon[0]}
    assert_rows_equal(
        result.select([0, 1, 2]),
        ((i, day, counts.get((i, day), 0)) for i in items for day in horizon),
    )
    error = naive_error = 0.0
    for item, day, actual, forecast in to_sorted_rows(result):
        assert 0 <= forecast < np.inf
        naive_forecast = counts.get(
            (item, horizon[0] + timedelta((day - horizon[0]).days % 7 - 7)), 0
        )
        error += (np.log1p(forecast) - np.log1p(actual)) ** 2
        naive_error += (np.log1p(naive_forecast) - np.log1p(actual)) ** 2
    assert sum(result["actual_lines"].to_pylist()) < 1000 or error <= 0.8 * naive_error


def _compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def _check_pricing_clusters(result: pa.Table, db: DuckDBPyConnection) -> None:
    profiles = db.sql(f"""
        SELECT item, count(*) FILTER (changed) / count(*), max(at_price) / count(*)
        FROM (
            SELECT item, count(*) OVER (PARTITION BY item, price) AS at_price,
                   price <> lag(price) OVER (PARTITION BY item ORDER BY sold_at, line_id) AS changed
            FROM till_lines WHERE {COMPLETE_LINE_FILTER}
        )
        GROUP BY item HAVING count(*) >= 20
        """)
    assert_rows_equal(result.select([0, 1, 2]), profiles.fetchall())
    rows = to_sorted_rows(result)
    distinct_points = {row[1:3] for row in rows}
    assert len({row[1:] for row in rows}) == len(distinct_points)
    assert {row[3] for row in rows} == set(range(min(4, len(distinct_points))))
    if len(distinct_points) > 4:
        points = np.array([row[1:3] for row in rows])
        rng = np.random.default_rng(1)
        for _ in range(100):
            centroids = points[rng.choice(len(points), 4, replace=False)]
            for _ in range(15):
                labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
                centroids = np.array(
                    [points[labels == label].mean(axis=0) for label in set(labels)]
                )
            assert _compute_inertia(
                points, np.array([row[3] for row in rows])
            ) <= 1.25 * _compute_inertia(points, labels)


def _check_discount_rules(result: pa.Table, db: DuckDBPyConnection) -> None:
    """Check each rule's discount rate against the ratio of on-schedule to off-schedule median prices.

    The off-schedule median uses the rule's validity period, falling back to all dates if it has no such sales.
    """
    assert len({(rule["item"], rule["rule_no"]) for rule in result.to_pylist()}) == len(
        result
    )
    db.register("rules", result)
    median_ratios = db.sql(f"""
        WITH covered AS (
            SELECT item, rule_no, discount_rate, price, sold_at - INTERVAL 6 HOURS AS clock,
                   clock::DATE BETWEEN valid_from AND valid_to AS in_period,
                   hour(clock) BETWEEN (from_hour + 18) % 24 AND (until_hour + 17) % 24
                       AND contains(weekdays, strftime(clock, '%a')) AS on_schedule
            FROM rules JOIN till_lines USING (item)
            WHERE {brute_force.MENU_LINE_FILTER}
        )
        SELECT discount_rate,
               median(price) FILTER (in_period AND on_schedule)
               / coalesce(median(price) FILTER (in_period AND NOT on_schedule), median(price) FILTER (NOT on_schedule))
        FROM covered GROUP BY item, rule_no, discount_rate
        """).fetchall()
    assert len(median_ratios) == len(result)
    assert all(abs(1 - rate - ratio) < 0.15 for rate, ratio in median_ratios)


def _check_repricing_forecast(result: pa.Table, db: DuckDBPyConnection) -> None:
    sold_items = {
        item
        for (item,) in db.sql(
            f"SELECT item FROM till_lines WHERE {brute_force.MENU_LINE_FILTER}"
        ).fetchall()
    }
    items = result["item"].to_pylist()
    assert sold_items <= set(items) and len(set(items)) == len(items)
    for row in result.to_pylist():
        if row["on_sale"]:
            assert (
                row["price_since"]
                < row["early_date"]
                <= row["next_change_date"]
                <= row["late_date"]
            )
            assert 0 < row["change_chance"] <= 1 and row["expected_price"] > 0
        else:
            assert row["next_change_date"] is None and row["change_chance"] is None


_PROPERTY_CHECKS = {
    "approx_price_quantiles": _check_quantiles,
    "approx_active_menu_size": _check_menu_sizes,
    "approx_frequent_item_prices": _check_frequent_pairs,
    "off_menu_classifier": _check_off_menu_scores,
    "same_product_matcher": _check_same_product_scores,
    "item_demand_forecast": _check_demand_forecast,
    "pricing_pattern_clusters": _check_pricing_clusters,
    "discount_schedule_discovery": _check_discount_rules,
    "next_repricing_forecast": _check_repricing_forecast,
}
