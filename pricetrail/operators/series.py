"""Daily price series. Windows run over one row per item and day, so partition size is bounded by the date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.distributed.joins import with_group_aggregates
from pricetrail.functions.dates import day_before, explode_days, month_start, sale_date
from pricetrail.functions.sales import HOUSE_AND_CREDIT, Exclusions, sale_order_struct
from pricetrail.functions.windows import cumulative_frame
from pricetrail.operators.history import get_price_changes
from pricetrail.operators.period import Calendar
from pricetrail.operators.price_levels import get_closing_prices, compute_usual_prices
from pricetrail.operators.selection import (
    filter_complete_sales,
    filter_has_item,
    replace_nan_with_null,
    regular,
)


def compute_daily_mode_prices(lines: DataFrame, changes_only: bool = True) -> DataFrame:
    """Compute the most frequent price per item and sale date, breaking ties by lowest price.

    By default only lines that changed the price are counted. If the price drops once and recovers on the same day,
    the two changes tie and the lower price is chosen. Set `changes_only` to False to count all sales.
    """
    observations = (
        get_price_changes(lines) if changes_only else replace_nan_with_null(lines)
    ).dropna(subset=["item", "sold_at", "price"])
    return compute_usual_prices(
        observations, "item", sale_date().alias("sale_date")
    ).drop("line_count")


def build_daily_price_series(
    lines: DataFrame,
    calendar: Calendar,
    exclusions: Exclusions = HOUSE_AND_CREDIT,
    changes_only: bool = True,
) -> DataFrame:
    """Forward-fill the output of `compute_daily_mode_prices` to one price per item and calendar day.

    The price is null before an item's first observation, and on every day for items with only excluded lines.
    Sales outside the calendar do not contribute a price.
    """
    daily_prices = compute_daily_mode_prices(
        regular(lines, exclusions), changes_only
    ).filter(calendar.holds(F.col("sale_date")))
    seed_rows = (
        filter_has_item(lines)
        .select("item")
        .distinct()
        .withColumn("sale_date", calendar.first)
    )
    return _explode_spans_to_days(
        _forward_fill_spans(
            daily_prices.unionByName(seed_rows, allowMissingColumns=True), calendar
        )
    )


def compare_history_to_series(
    lines: DataFrame, calendar: Calendar, exclusions: Exclusions = HOUSE_AND_CREDIT
) -> DataFrame:
    """Return the days on which the history's closing price and the daily series price are both non-null but differ."""
    sales = filter_complete_sales(lines)
    history = get_closing_prices(sales).select(
        "item", "sale_date", F.col("price").alias("history_price")
    )
    series = compute_daily_mode_prices(regular(sales, exclusions)).filter(
        calendar.holds(F.col("sale_date"))
    )
    combined_prices = history.unionByName(
        series.withColumnRenamed("price", "series_price"), allowMissingColumns=True
    )
    return _explode_spans_to_days(
        _forward_fill_spans(combined_prices, calendar).filter(
            F.col("history_price") != F.col("series_price")
        )
    )


def compare_lines_to_history(lines: DataFrame) -> DataFrame:
    """Compare charged prices with the history's closing price for the same day, aggregated by item and month."""
    count = F.col("line_count")
    price = F.col("price")
    history_price = F.col("history_price")
    by_price = filter_complete_sales(lines).groupBy(
        "item", sale_date().alias("sale_date"), "price"
    )
    counts = by_price.agg(
        F.count("*").alias("line_count"), F.max(sale_order_struct()).alias("last_sale")
    )
    return (
        with_group_aggregates(
            counts, ["item", "sale_date"], history_price=F.max_by("price", "last_sale")
        )
        .groupBy("item", month_start("sale_date").alias("month_start"))
        .agg(
            F.sum(count).alias("line_count"),
            F.sum(F.when(price < history_price, count).otherwise(0)).alias(
                "lines_below"
            ),
            F.sum(F.when(price > history_price, count).otherwise(0)).alias(
                "lines_above"
            ),
            F.sum(count * price).alias("charged_sum"),
            F.sum(count * history_price).alias("history_sum"),
        )
    )


def _forward_fill_spans(observations: DataFrame, calendar: Calendar) -> DataFrame:
    """Forward-fill every value column of sparse (`item`, `sale_date`) rows and add an inclusive end date, `until`.

    When rows share a date, all but the last get an empty span, and the last is forward-filled from the others.
    """
    item_window = Window.partitionBy("item").orderBy("sale_date")
    value_columns = (
        name for name in observations.columns if name not in ("item", "sale_date")
    )
    return observations.select(
        "item",
        F.greatest("sale_date", calendar.first).alias("sale_date"),
        *(
            F.last(name, ignorenulls=True)
            .over(cumulative_frame(item_window))
            .alias(name)
            for name in value_columns
        ),
        F.least(
            day_before(F.lead("sale_date").over(item_window), otherwise=calendar.last),
            calendar.last,
        ).alias("until"),
    ).filter(calendar.last.isNotNull())


def _explode_spans_to_days(spans: DataFrame) -> DataFrame:
    return spans.withColumn(
        "sale_date", explode_days(F.col("sale_date"), F.col("until"))
    ).drop("until")
