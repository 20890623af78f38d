"""Impute prices for months without sales, using a per-item level and a monthly trend shared by all items.

The two-way fixed effects model, log price = item effect + month effect, is fitted by least squares. Given the month
effects, each item effect is just a mean, so item effects are eliminated in Spark. This leaves a linear system with one
equation per month, which is solved exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.scratch import materialize
from pricetrail.functions.literals import typed_literal
from pricetrail.functions.sales import HOUSE_AND_CREDIT, Exclusions
from pricetrail.operators.price_levels import compute_monthly_prices
from pricetrail.operators.selection import filter_menu_sales


def fit_monthly_prices(
    lines: DataFrame, exclusions: Exclusions = HOUSE_AND_CREDIT
) -> DataFrame:
    """Return each item's observed and fitted price for every month connected to it in the item-month price graph."""
    price_by_month = F.map_from_entries(
        F.collect_list(F.struct("month_start", "price"))
    )
    items = materialize(
        compute_monthly_prices(filter_menu_sales(lines, exclusions))
        .groupBy("item")
        .agg(price_by_month.alias("seen"))
    )
    months = sorted(
        row[0]
        for row in items.select(F.explode(F.map_keys("seen"))).distinct().collect()
    )
    overlap, residuals = _build_normal_equations(
        items, typed_literal(months, "array<date>"), len(months)
    )
    components = _find_month_components(overlap > 0)

    month_effects = zip(
        months,
        _solve_month_effects(overlap, residuals, components).tolist(),
        components.tolist(),
    )
    trend = typed_literal(
        [
            {"month_start": month, "effect": effect, "linked": component}
            for month, effect, component in month_effects
        ],
        "array<struct<month_start date, effect double, linked int>>",
    )
    observed_months = F.filter(
        trend, lambda month: F.map_contains_key("seen", month["month_start"])
    )
    item_effect = _array_mean(
        F.transform(
            "own",
            lambda month: F.log(F.col("seen")[month["month_start"]]) - month["effect"],
        )
    )
    connected_months = F.filter(
        trend, lambda month: month["linked"] == F.col("own")[0]["linked"]
    )
    return (
        items.withColumn("own", observed_months)
        .withColumn("level", item_effect)
        .select("item", "seen", "level", F.inline(connected_months))
        .select(
            "item",
            "month_start",
            F.try_element_at("seen", "month_start").alias("seen_price"),
            F.exp(F.col("level") + F.col("effect")).alias("fitted_price"),
        )
    )


def _build_normal_equations(
    items: DataFrame, months: Column, n_months: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted month overlap matrix and each month's sum of item-demeaned log prices, in month order."""
    weights = F.transform(
        months,
        lambda month: F.map_contains_key("seen", month).cast("double") / F.size("seen"),
    )
    rows = (
        items.withColumns(
            {
                "weights": weights,
                "mean": _array_mean(
                    F.transform(F.map_values("seen"), lambda p: F.log(p))
                ),
            }
        )
        .select("weights", "mean", F.explode("seen").alias("month_start", "price"))
        .groupBy("month_start")
        .agg(
            Summarizer.sum(array_to_vector(F.col("weights"))).alias("overlap"),
            F.sum(F.log("price") - F.col("mean")).alias("residual"),
        )
        .collect()
    )
    rows.sort(key=lambda row: row.month_start)
    overlap = np.array([row.overlap.toArray() for row in rows]).reshape(
        n_months, n_months
    )
    return overlap, np.array([row.residual for row in rows])


def _solve_month_effects(
    overlap: np.ndarray, residuals: np.ndarray, components: np.ndarray
) -> np.ndarray:
    """Solve the normal equations, fixing each connected component's first month at zero so the solution is unique."""
    is_free = components != np.arange(len(components))
    effects = np.zeros(len(components))
    effects[is_free] = np.linalg.solve(
        (np.diag(overlap.sum(axis=1)) - overlap)[np.ix_(is_free, is_free)],
        residuals[is_free],
    )
    return effects


def _find_month_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each month with the lowest month index in its connected component. Months sharing an item are adjacent."""
    components = np.arange(len(adjacency))
    for neighbors in adjacency:
        components[np.isin(components, components[neighbors])] = components[
            neighbors
        ].min()
    return components


def _array_mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value) / F.size(
        values
    )
