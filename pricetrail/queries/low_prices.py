"""Queries that find unusually low prices and their causes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import dips, lookups, runs
from pricetrail.operators.selection import filter_priced_below
from pricetrail.queries.defaults import CHECKED_FLOOR, CHECKED_ITEM
from pricetrail.sources.tables import read_lines


def low_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales of `CHECKED_ITEM` below its price floor."""
    return filter_priced_below(read_lines(spark, data_dir), CHECKED_ITEM, CHECKED_FLOOR)


def low_price_table_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the other orders for each table and day where `CHECKED_ITEM` sold below its price floor."""
    return dips.find_orders_around_low_prices(
        read_lines(spark, data_dir), CHECKED_ITEM, CHECKED_FLOOR
    )


def price_dips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales below half of the item's usual price, across the whole menu."""
    return dips.find_price_dips(read_lines(spark, data_dir))


def mistyped_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List corrections for sales whose price is the usual price with a misplaced decimal point."""
    return dips.find_mistyped_prices(read_lines(spark, data_dir))


def dip_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the trading days on which many items sold far below their usual price."""
    return dips.rank_dip_days(read_lines(spark, data_dir))


def hourly_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's hourly price profile to show when it sells below its usual price."""
    return dips.compute_hourly_price_profile(read_lines(spark, data_dir))


def short_lived_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price changes reverted within a day, and flag those explained by house-table or credit sales."""
    return runs.find_short_lived_prices(read_lines(spark, data_dir))


def excluded_line_markdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each house-table or credit sale at the regular price as of the time of sale."""
    return lookups.compute_excluded_line_markdowns(read_lines(spark, data_dir))
