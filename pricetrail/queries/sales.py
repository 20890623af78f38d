"""Exploratory sales queries: extracts, best sellers, totals and data quality checks on the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import (
    bills,
    catalog,
    period,
    quality,
    ranking,
    sketches,
    summaries,
)
from pricetrail.operators.selection import (
    replace_nan_with_null,
    filter_by_items,
    filter_by_trading_day,
)
from pricetrail.queries.defaults import CHECKED_DAY
from pricetrail.sources.tables import read_lines, read_table


def trading_day_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales for trading day `CHECKED_DAY`."""
    return replace_nan_with_null(
        filter_by_trading_day(read_lines(spark, data_dir), CHECKED_DAY)
    )


def item_day_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales of watchlist items for trading day `CHECKED_DAY`."""
    return filter_by_items(
        trading_day_lines(spark, data_dir),
        read_table(spark, data_dir, "item_watchlist"),
    )


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best sellers of the whole period."""
    return ranking.rank_best_sellers(read_lines(spark, data_dir), 20)


def top_items_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 best sellers for trading day `CHECKED_DAY`."""
    return ranking.rank_best_sellers(
        filter_by_trading_day(read_lines(spark, data_dir), CHECKED_DAY), 50
    )


def monthly_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's 20 best sellers with their rank in the previous month."""
    return ranking.rank_monthly_best_sellers(read_lines(spark, data_dir))


def serving_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line counts, item counts and revenue by serving type and month, with subtotals."""
    return summaries.compute_serving_month_totals(read_lines(spark, data_dir))


def item_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's active sales period and whether it is dormant."""
    return catalog.compute_item_lifecycles(read_lines(spark, data_dir))


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the master table's origin date, trading days, items and missing values."""
    return summaries.summarise_period(read_lines(spark, data_dir))


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily calendar of the trading period to reveal closed days and missing exports."""
    return period.build_trading_calendar(read_lines(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sale lines, which may indicate duplicate exports."""
    return quality.find_duplicate_lines(read_lines(spark, data_dir))


def double_exported_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines to void because their bill was exported twice, excluding repeat orders."""
    return bills.find_duplicate_exports(read_lines(spark, data_dir))


def items_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets in orders, with the strength of the association rule predicting each item from the rest."""
    return bills.find_items_ordered_together(read_lines(spark, data_dir))


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving lines, which indicate the lookback window a refresh needs."""
    return quality.find_late_lines(read_lines(spark, data_dir))


def trading_day_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offsets between trading day and sale date to reveal the nightly cut-off and misbooked lines."""
    return quality.compute_trading_day_offsets(read_lines(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's lower, median and upper price quantiles, as a basis for price floors."""
    return sketches.estimate_price_quantiles(read_lines(spark, data_dir))


def approx_active_menu_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of items and item-price pairs on sale in each trailing four-week window."""
    return sketches.estimate_active_menu_sizes(read_lines(spark, data_dir))


def approx_frequent_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently sold item-price pairs, with approximate counts."""
    return sketches.find_frequent_item_prices(read_lines(spark, data_dir))
