"""Queries on stored price reports, and point-in-time price lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import lookups, stored_reports
from pricetrail.sources.tables import read_lines, read_table


def price_on_day_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested price using the validity intervals in the stored reports."""
    requests = read_table(spark, data_dir, "price_requests")
    return lookups.lookup_prices_from_reports(
        requests, read_table(spark, data_dir, "past_reports")
    )


def last_sold_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested price using the item's latest regular sale."""
    return lookups.lookup_prices_from_sales(
        read_table(spark, data_dir, "price_requests"), read_lines(spark, data_dir)
    )


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored reports for inverted intervals, gaps, overlaps and incorrect open-ended intervals."""
    return stored_reports.audit_reports(read_table(spark, data_dir, "past_reports"))


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored reports by dropping empty intervals and merging adjacent ones with the same price."""
    return stored_reports.compact_reports(read_table(spark, data_dir, "past_reports"))


def monthly_time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly average prices from the stored reports, weighted by the days each price was in effect."""
    return stored_reports.compute_time_weighted_prices(
        read_table(spark, data_dir, "past_reports")
    )


def price_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last published bottle prices with current prices to find new, dropped and repriced items."""
    return stored_reports.compute_price_list_changes(
        read_table(spark, data_dir, "past_reports"), read_lines(spark, data_dir)
    )
