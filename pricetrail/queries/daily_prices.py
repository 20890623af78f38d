"""Queries for prices and per-price sale counts by item and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import matrix, rolling, series
from pricetrail.operators.period import Calendar
from pricetrail.operators.selection import regular, filter_by_tag
from pricetrail.sources.tables import read_lines


def daily_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price per bottle and calendar day for charting, forward-filling days without a price change."""
    lines = read_lines(spark, data_dir)
    return series.build_daily_price_series(filter_by_tag(lines), Calendar.of(lines))


def usual_daily_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily series from all regular sales, not just price changes, so a brief dip is not forward-filled."""
    lines = read_lines(spark, data_dir)
    return series.build_daily_price_series(
        filter_by_tag(lines), Calendar.of(lines), changes_only=False
    )


def daily_mode_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of the prices each bottle changed to per day: the daily series before forward-filling."""
    return series.compute_daily_mode_prices(
        regular(filter_by_tag(read_lines(spark, data_dir)))
    )


def day_price_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regular sales per item, day and price, and rank each day's prices by frequency."""
    return matrix.count_daily_prices(read_lines(spark, data_dir))


def rolling_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's trailing four-week median price, and each day's low and high outliers relative to it."""
    return rolling.compute_rolling_median_prices(read_lines(spark, data_dir))


def lines_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices charged for bottle sales with the corresponding prices in the history."""
    return series.compare_lines_to_history(filter_by_tag(read_lines(spark, data_dir)))


def history_against_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a bottle's price history differs from its daily series."""
    lines = read_lines(spark, data_dir)
    return series.compare_history_to_series(filter_by_tag(lines), Calendar.of(lines))
