"""Streaming queries that process all available data, then stop. Reruns with the same `out_dir` resume from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.queries.defaults import resolve_output_folder
from pricetrail.sources.tables import read_table, stream_table
from pricetrail.streaming import activity, feeds, prices


def stream_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the bottle price history incrementally, allowing late-arriving lines to split earlier price runs."""
    job = prices.PriceHistoryStream(
        spark, resolve_output_folder(spark, out_dir, "price_history")
    )
    return job.catch_up(stream_table(spark, data_dir, "till_lines"))


def stream_current_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a current price list unaffected by late-arriving, house-table and credit lines."""
    job = prices.CurrentPriceStream(
        spark, resolve_output_folder(spark, out_dir, "current_prices")
    )
    return job.catch_up(stream_table(spark, data_dir, "till_lines"))


def stream_daily_price_range(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each bottle's opening, closing, lowest and highest price per day."""
    job = prices.DailyPriceRangeStream(
        spark, resolve_output_folder(spark, out_dir, "daily_price_range")
    )
    return job.catch_up(stream_table(spark, data_dir, "till_lines"))


def stream_floor_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each sale below the item's price floor in the watchlist."""
    watchlist = read_table(spark, data_dir, "item_watchlist")
    job = prices.FloorAlertStream(
        spark, resolve_output_folder(spark, out_dir, "floor_alerts"), watchlist
    )
    return job.catch_up(stream_table(spark, data_dir, "till_lines"))


def stream_daily_top_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the 50 best sellers for each trading day."""
    job = activity.DailyTopItemsStream(
        spark, resolve_output_folder(spark, out_dir, "daily_top_items")
    )
    return job.catch_up(stream_table(spark, data_dir, "till_lines"))


def stream_table_sittings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionise sales into sittings per table, so that house and credit sittings can be reviewed in full."""
    job = activity.SittingStream(
        spark, resolve_output_folder(spark, out_dir, "table_sittings")
    )
    return job.catch_up(stream_table(spark, data_dir, "till_lines"))


def stream_line_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reduce the change feed to the latest state of each line, handling duplicate and out-of-order updates."""
    job = feeds.LineUpdateStream(
        spark, resolve_output_folder(spark, out_dir, "line_updates")
    )
    return job.catch_up(stream_table(spark, data_dir, "till_updates")).drop(
        "day_date", "table_no", "payment"
    )


def stream_export_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest incoming till files into one master table, with a redelivered file replacing its earlier version."""
    job = feeds.DeliveryStream(
        spark, resolve_output_folder(spark, out_dir, "export_ingest")
    )
    records = job.catch_up(stream_table(spark, data_dir, "export_files")).drop(
        "day_date", "table_no", "payment"
    )
    return records.withColumnsRenamed({"sold_at": "date_text", "price": "price_text"})
