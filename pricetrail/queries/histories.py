"""Queries that build and maintain price histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.distributed.scratch import materialize
from pricetrail.operators import history, runs, updates
from pricetrail.operators.despike import despike_runs
from pricetrail.operators.name_variants import standardise_item_names
from pricetrail.operators.period import Calendar, origin_date
from pricetrail.operators.renames import build_history_across_renames
from pricetrail.operators.selection import filter_by_items, regular, filter_by_tag
from pricetrail.plans.stored_history import StoredHistory
from pricetrail.queries.defaults import resolve_output_folder
from pricetrail.sources.tables import read_lines, read_table


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 price history for bottled items, with one row per run of equal prices."""
    return history.price_history(read_lines(spark, data_dir))


def watchlist_regular_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price history for watchlist items, excluding house-table and credit sales."""
    lines = read_lines(spark, data_dir)
    watchlist_lines = filter_by_items(
        regular(lines), read_table(spark, data_dir, "item_watchlist")
    )
    return history.build_price_intervals(watchlist_lines, origin_date(lines)).select(
        *history.INTERVAL_COLUMNS
    )


def merged_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bottle price history, merging names that differ only in case, spacing or punctuation."""
    lines = read_lines(spark, data_dir)
    return history.build_price_intervals(
        standardise_item_names(lines), origin_date(lines)
    ).select(*history.INTERVAL_COLUMNS)


def renamed_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each item's price history under its latest name, following rename chains."""
    return build_history_across_renames(read_lines(spark, data_dir))


def day_grain_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bottle price history from each day's most frequent price, ignoring intraday fluctuations."""
    lines = read_lines(spark, data_dir)
    return history.build_day_grain_intervals(filter_by_tag(lines), origin_date(lines))


def despiked_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bottle price history with short-lived spikes and dips removed."""
    return despike_runs(filter_by_tag(read_lines(spark, data_dir)))


def price_change_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price changes in each item's time-ordered sales."""
    return history.flag_price_changes(read_lines(spark, data_dir))


def price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of equal prices with its exact timestamps and sale count."""
    return runs.build_price_runs(read_lines(spark, data_dir)).select(*runs.RUN_COLUMNS)


def price_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each item's price volatility."""
    return runs.summarise_price_changes(read_lines(spark, data_dir))


def current_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's latest price, flagging items whose latest price is a dip."""
    return runs.build_current_price_list(read_lines(spark, data_dir))


def refresh_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the bottle history, then recompute only the items affected by late lines, corrections and voids."""
    lines = read_lines(spark, data_dir)
    stored_history = StoredHistory(
        spark, resolve_output_folder(spark, out_dir, "history")
    )
    stored_history.create_from_lines(lines)
    stored_history.refresh(
        lines,
        materialize(
            updates.get_latest_updates(read_table(spark, data_dir, "till_updates"))
        ),
    )
    return stored_history.read()


def extend_past_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the previous period's bottle reports, then extend them with the current period's sales."""
    reports = read_table(spark, data_dir, "past_reports")
    stored_history = StoredHistory(
        spark, resolve_output_folder(spark, out_dir, "extended_history")
    )
    stored_history.create_from_reports(reports)
    stored_history.extend(
        read_lines(spark, data_dir), Calendar.of(reports, "valid_from").first_day
    )
    return stored_history.read().select(*history.INTERVAL_COLUMNS)


def restated_closing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previously reported daily closing prices changed by late lines, corrections and voids."""
    return updates.restate_closing_prices(
        read_lines(spark, data_dir), read_table(spark, data_dir, "till_updates")
    )
