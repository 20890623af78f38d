"""Queries that publish CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import catalog
from pricetrail.operators.selection import filter_by_tag
from pricetrail.plans import change_logs, price_reports
from pricetrail.plans.exploration import explore
from pricetrail.plans.item_report import publish_price_matrix
from pricetrail.queries.defaults import (
    CHECKED_DAY,
    CHECKED_FLOOR,
    CHECKED_ITEM,
    export_as_csv,
    resolve_output_folder,
)
from pricetrail.sources.tables import read_lines, read_table


def publish_price_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the main job: publish per-bottle price reports, an item list and a combined history from the raw master CSV."""
    return price_reports.publish_price_reports(
        spark, export_as_csv(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def republish_over_old_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish current bottle reports over the previous period's reports, and return each item's status."""
    folder = price_reports.ReportFolder(resolve_output_folder(spark, out_dir))
    price_reports.publish_stored_reports(
        read_table(spark, data_dir, "past_reports"), folder
    )
    return price_reports.republish_reports(read_lines(spark, data_dir), folder)


def multi_tag_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the price histories of bottles, glasses and pints, and return them as one DataFrame."""
    return price_reports.publish_tag_histories(
        read_lines(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def item_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the list of bottled items, in order of first appearance."""
    return price_reports.publish_item_list(
        read_lines(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def report_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bottle's report file name and flag name collisions."""
    return catalog.assign_report_files(
        catalog.get_distinct_items(filter_by_tag(read_lines(spark, data_dir)))
    ).drop("first_line_id")


def publish_change_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each bottle's timestamped price changes, excluding house-table and credit sales."""
    return change_logs.publish_change_logs(
        spark, read_lines(spark, data_dir), None, resolve_output_folder(spark, out_dir)
    )


def day_price_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish sales of `CHECKED_ITEM` as a day-by-price matrix, and return its cells."""
    return publish_price_matrix(
        read_lines(spark, data_dir), CHECKED_ITEM, resolve_output_folder(spark, out_dir)
    )


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report low prices, one day's sales, best sellers and watchlist sales from the raw master CSV."""
    return explore(
        spark,
        export_as_csv(spark, data_dir),
        resolve_output_folder(spark, out_dir),
        item=CHECKED_ITEM,
        limit=CHECKED_FLOOR,
        day=CHECKED_DAY,
        watchlist=read_table(spark, data_dir, "item_watchlist"),
    )
