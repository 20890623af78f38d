"""Estimate each item's menu price intervals (price spells) from stored reports and current sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.dates import sale_date, week_start
from pricetrail.functions.sales import price_differs
from pricetrail.functions.windows import whole
from pricetrail.models.list_prices import fit_step_curves
from pricetrail.operators.price_levels import count_lines_by_price
from pricetrail.operators.selection import filter_menu_sales
from pricetrail.operators.stored_reports import explode_reports_to_daily_prices

# Outlier thresholds relative to adjacent prices. Prices beyond them are discounts or typos left in a report.
_DIP_RATIO = 0.78
_SPIKE_RATIO = 5.0


def fit_price_spells(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Fit a weekly step curve to reported daily prices and regular sales, giving one row per item and price spell.

    Returns `item`, `price`, `since`, `until` (the week of the next change, or else the last observed week) and
    `log_step` (the log ratio of the next price to this one, or null if there is no next price yet).
    """
    reported_prices = explode_reports_to_daily_prices(
        reports.filter(F.col("price") > 0)
    ).select("item", "day", "price")
    sale_prices = filter_menu_sales(lines).select(
        "item", sale_date().alias("day"), "price"
    )
    counts = count_lines_by_price(
        reported_prices.unionByName(sale_prices),
        "item",
        week_start("day").alias("since"),
    )
    curves = fit_step_curves(counts, "since", by_item=True)

    window = Window.partitionBy("item").orderBy("since")
    price = F.col("price")
    prev_price = F.lag("price").over(window)
    next_price = F.lead("price").over(window)
    until = F.coalesce(F.lead("since").over(window), "last_seen")
    is_outlier = (price < _DIP_RATIO * F.least(prev_price, next_price)) | (
        price > _SPIKE_RATIO * F.greatest(prev_price, next_price)
    )
    return (
        curves.select("item", "since", F.col("list_price").alias("price"))
        .withColumns(
            {
                "last_seen": F.max("since").over(whole(window)),
                "is_step": price_differs(prev_price),
            }
        )
        .filter("is_step")
        .withColumn("days", F.datediff(until, "since"))
        .withColumn(
            "is_stray", is_outlier & (F.col("days") < F.max("days").over(whole(window)))
        )
        .filter(~F.col("is_stray"))
        .withColumn("is_step", price_differs(prev_price))
        .filter("is_step")
        .select(
            "item",
            "price",
            "since",
            until.alias("until"),
            (F.log(next_price) - F.log(price)).alias("log_step"),
        )
    )
