"""Queries that fit a model to the sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.models import (
    demand,
    discounts,
    list_prices,
    monthly_fit,
    off_menu,
    pricing_patterns,
    repricing,
)
from pricetrail.operators.selection import filter_by_tag
from pricetrail.queries.defaults import resolve_output_folder
from pricetrail.sources.tables import read_lines, read_table


def best_fit_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bottle's menu price per sale date by fitting a step function to its sales."""
    return list_prices.fit_daily_list_prices(filter_by_tag(read_lines(spark, data_dir)))


def fitted_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's monthly price, including months without sales, from an item effect and a shared trend."""
    return monthly_fit.fit_monthly_prices(read_lines(spark, data_dir))


def pricing_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items into four groups by pricing behaviour, from stable to volatile."""
    return pricing_patterns.cluster_profiles(
        pricing_patterns.build_pricing_profiles(read_lines(spark, data_dir))
    )


def discount_schedule_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each item's recurring discounts: their hours, weekdays, rate and period."""
    return discounts.infer_discount_rules(read_lines(spark, data_dir))


def off_menu_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier on reviewed lines to detect sales not at the menu price, and score every line."""
    scores = off_menu.score_off_menu_lines(
        read_lines(spark, data_dir), read_table(spark, data_dir, "line_reviews")
    )
    return scores.reported(resolve_output_folder(spark, out_dir))


def item_demand_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each item's daily sales over a four-week horizon, backtested on the last four weeks."""
    return demand.backtest_demand(read_lines(spark, data_dir)).reported(
        resolve_output_folder(spark, out_dir)
    )


def next_repricing_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast the timing and size of each item's next menu price change."""
    forecast = repricing.forecast_with_backtest(
        read_table(spark, data_dir, "past_reports"), read_lines(spark, data_dir)
    )
    return forecast.reported(resolve_output_folder(spark, out_dir))
