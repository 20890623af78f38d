"""Price aggregations over sale lines. All use partial aggregation, so hot keys are reduced before any shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.distributed.joins import lookup_join
from pricetrail.distributed.scratch import materialize
from pricetrail.functions.dates import sale_date, sale_month
from pricetrail.functions.sales import most_frequent, sale_order_struct
from pricetrail.functions.windows import cumulative_frame

# Prices of one item that differ by this factor or more cannot both be valid menu prices in nearby months.
_TYPO_FACTOR = 5


def count_lines_by_price(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Count lines per group and exact price."""
    return sales.groupBy(*keys, "price").agg(F.count("*").alias("line_count"))


def compute_usual_prices(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Return each group's most frequent `price` (the lowest on a tie) and its total `line_count` across all prices."""
    counts = count_lines_by_price(sales, *keys)
    grouped = counts.groupBy(*counts.columns[: len(keys)])
    return grouped.agg(
        most_frequent("price").alias("price"), F.sum("line_count").alias("line_count")
    )


def compute_monthly_prices(sales: DataFrame) -> DataFrame:
    """Apply `compute_usual_prices` per `item` and `month_start`."""
    return compute_usual_prices(sales, "item", sale_month().alias("month_start"))


def compute_confirmed_monthly_prices(
    sales: DataFrame, window_radius: int = 2
) -> DataFrame:
    """Return each item's usual `price` per `month_start`, validated to reject typos in low-volume months.

    The month and the `window_radius` months with sales on either side each cast one vote per line at their usual price.
    A price is confirmed if its order of magnitude has at least two votes, and more than either the higher or the lower
    magnitudes. Unconfirmed months are forward-filled, then backfilled. Items with no confirmed price are dropped.
    Prices must be positive.
    """
    item_window = Window.partitionBy("item").orderBy("month_start")
    price = F.col("price")
    nearby_months = F.collect_list(F.struct("price", "votes")).over(
        item_window.rowsBetween(-window_radius, window_radius)
    )

    def count_votes(relative_magnitude: int) -> Column:
        def matches_magnitude(month: Column) -> Column:
            is_higher = month.price >= _TYPO_FACTOR * price
            is_lower = price >= _TYPO_FACTOR * month.price
            return is_higher.cast("int") - is_lower.cast("int") == relative_magnitude

        return F.aggregate(
            F.filter("nearby", matches_magnitude),
            F.lit(0).cast("long"),
            lambda acc, month: acc + month.votes,
        )

    confirmed_price = F.when(
        count_votes(0) > F.greatest(count_votes(-1), count_votes(1), F.lit(1)), price
    )
    reverse_window = item_window.orderBy(F.desc("month_start"))
    filled_price = F.coalesce(
        *(
            F.last("price", ignorenulls=True).over(cumulative_frame(window))
            for window in (item_window, reverse_window)
        )
    )
    return (
        count_lines_by_price(sales, "item", sale_month().alias("month_start"))
        .groupBy("item", "month_start")
        .agg(most_frequent("price").alias("price"), F.max("line_count").alias("votes"))
        .withColumn("nearby", nearby_months)
        .withColumn("price", confirmed_price)
        .select("item", "month_start", filled_price.alias("price"))
        .dropna()
    )


def count_lines_with_usual_price(
    sales: DataFrame, *extra_keys: Column | str
) -> DataFrame:
    """Count lines per item, month, `extra_keys` and price, and add the item's `usual_price` for that month."""
    month_keys = ["item", "month_start"]
    counts = materialize(
        count_lines_by_price(
            sales, "item", sale_month().alias("month_start"), *extra_keys
        )
    )
    monthly_counts = counts.groupBy(*month_keys, "price").agg(
        F.sum("line_count").alias("line_count")
    )
    return lookup_join(
        counts,
        monthly_counts.groupBy(*month_keys).agg(
            most_frequent("price").alias("usual_price")
        ),
        month_keys,
    )


def get_latest_sales(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the `sold_at`, `line_id` and `price` of each group's latest dated line, and the group's `line_count`."""
    aggregated = sales.groupBy(*keys).agg(
        F.max(sale_order_struct("price")).alias("last"),
        F.count("*").alias("line_count"),
    )
    return aggregated.select(*aggregated.columns[: len(keys)], "last.*", "line_count")


def get_closing_prices(sales: DataFrame) -> DataFrame:
    """Return the latest sale per `item` and `sale_date`, whose price is the one the history shows for that day."""
    return get_latest_sales(sales, "item", sale_date().alias("sale_date"))


def compute_daily_price_ranges(sales: DataFrame) -> DataFrame:
    """Compute each item's open, high, low and close (OHLC) prices per sale date."""
    return sales.groupBy("item", sale_date().alias("sale_date")).agg(
        F.min(sale_order_struct("price"))["price"].alias("open_price"),
        F.max(sale_order_struct("price"))["price"].alias("close_price"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        F.count("*").alias("line_count"),
    )
