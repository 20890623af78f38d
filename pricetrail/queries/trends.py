"""Queries on repricing, inflation, demand and margins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import trends
from pricetrail.sources.tables import read_lines


def repricing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sustained price changes by week to show when the menu was repriced."""
    return trends.summarise_repricings_by_week(
        trends.detect_repricings(read_lines(spark, data_dir))
    )


def demand_around_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an item's sales in the four weeks before and after each sustained price change."""
    return trends.detect_repricings(read_lines(spark, data_dir))


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure menu inflation as a monthly chained price index over items sold in successive months."""
    return trends.compute_chained_price_index(read_lines(spark, data_dir))


def bottle_glass_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drink's monthly bottle-to-glass price ratio."""
    return trends.compute_bottle_glass_ratios(read_lines(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's price elasticity of demand from monthly sales."""
    return trends.estimate_price_elasticities(read_lines(spark, data_dir))


def item_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's monthly margin, using house-table prices as its cost."""
    return trends.compute_item_margins(read_lines(spark, data_dir))


def takings_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly revenue changes into repricing, volume, off-menu pricing and product range effects."""
    return trends.decompose_revenue_changes(read_lines(spark, data_dir))
