"""Exact rolling median prices, computed from line counts per day and price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.distributed.blocks import WindowBlocks
from pricetrail.distributed.joins import lookup_join
from pricetrail.distributed.ordered import (
    with_window_measures,
    group_total,
    running_total,
)
from pricetrail.distributed.scratch import materialize
from pricetrail.distributed.sizing import get_task_count
from pricetrail.functions.dates import sale_date
from pricetrail.operators.price_levels import count_lines_by_price
from pricetrail.operators.selection import filter_paid_sales


def compute_rolling_median_prices(lines: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute each item's lower median price over the trailing window ending on each sale date.

    `window_lines` is the number of lines in the window. `low_lines` and `high_lines` count the lines on that date
    priced below half the median and above twice the median.
    """

    def count_daily_prices(sales: DataFrame) -> DataFrame:
        return count_lines_by_price(sales, "item", sale_date().alias("sale_date"))

    sales = filter_paid_sales(lines)
    is_large = WindowBlocks.plan(sales, ["item"], ["line_id"]).is_cut
    if is_large is None:
        return _rolling_median_from_arrays(count_daily_prices(sales), window_days)
    small_items = count_daily_prices(sales.filter(~is_large))
    large_items = count_daily_prices(sales.filter(is_large))
    return _rolling_median_from_arrays(small_items, window_days).unionByName(
        _rolling_median_from_rows(large_items, window_days)
    )


def _rolling_median_from_arrays(counts: DataFrame, window_days: int) -> DataFrame:
    """Compute medians for items that fit in one task by collecting daily histograms over a trailing window."""
    trailing_window = (
        Window.partitionBy("item")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        counts.repartition("item")
        .groupBy("item", "sale_date")
        .agg(
            F.collect_list(F.struct("price", "line_count")).alias("bins"),
            F.sum("line_count").alias("lines"),
        )
        .withColumns(
            {
                "window_lines": F.sum("lines").over(trailing_window),
                "window": F.collect_list("bins").over(trailing_window),
            }
        )
        .withColumn(
            "median_price", _lower_median(F.flatten("window"), F.col("window_lines"))
        )
        .select(
            "item",
            "sale_date",
            "window_lines",
            "median_price",
            _sum_line_counts(
                F.filter("bins", lambda price_bin: _is_low(price_bin["price"]))
            ).alias("low_lines"),
            _sum_line_counts(
                F.filter("bins", lambda price_bin: _is_high(price_bin["price"]))
            ).alias("high_lines"),
        )
    )


def _rolling_median_from_rows(counts: DataFrame, window_days: int) -> DataFrame:
    """Compute medians for items too large for one task.

    Each count is exploded to every date whose window includes it, so no single row or task holds all the counts.
    """
    count = F.col("line_count")
    price = F.col("price")
    day_keys = ["item", "sale_date"]
    counts = materialize(counts)
    window_counts = materialize(
        counts.repartition(get_task_count(counts.sparkSession), "item", "price")
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .groupBy("item", F.date_add("sale_date", "age").alias("sale_date"), "price")
        .agg(F.sum(count).alias("line_count"))
    )
    measures = {
        "reached": running_total("line_count"),
        "window_lines": group_total("line_count"),
    }
    is_median_bin = F.col("window_lines").between(
        2 * (F.col("reached") - count) + 1, 2 * F.col("reached")
    )
    medians = with_window_measures(
        WindowBlocks.plan(window_counts, day_keys, ["price"]), **measures
    ).filter(is_median_bin)
    return (
        lookup_join(
            counts,
            medians.select(*day_keys, "window_lines", price.alias("median_price")),
            day_keys,
        )
        .groupBy(*day_keys, "window_lines", "median_price")
        .agg(
            F.sum(F.when(_is_low(price), count).otherwise(0)).alias("low_lines"),
            F.sum(F.when(_is_high(price), count).otherwise(0)).alias("high_lines"),
        )
    )


def _is_low(price: Column) -> Column:
    return price < F.col("median_price") / 2


def _is_high(price: Column) -> Column:
    return price > F.col("median_price") * 2


def _lower_median(bins: Column, total_lines: Column) -> Column:
    """Return the lowest price in a histogram whose cumulative count reaches half of `total_lines`."""

    def accumulate(acc: Column, price_bin: Column) -> Column:
        next_acc = F.struct(
            price_bin["price"].alias("price"),
            (acc["lines"] + price_bin["line_count"]).alias("lines"),
        )
        return F.when(2 * acc["lines"] < total_lines, next_acc).otherwise(acc)

    initial_value = F.struct(
        F.lit(0.0).alias("price"), F.lit(0).cast("long").alias("lines")
    )
    return F.aggregate(F.sort_array(bins), initial_value, accumulate)["price"]


def _sum_line_counts(bins: Column) -> Column:
    return F.aggregate(
        bins["line_count"], F.lit(0).cast("long"), lambda total, count: total + count
    )
