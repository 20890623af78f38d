"""Catalog tables with one row per item."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.distributed.blocks import WindowBlocks
from pricetrail.distributed.joins import with_group_aggregates
from pricetrail.distributed.ordered import with_window_measures, row_number
from pricetrail.functions.names import slug
from pricetrail.operators.period import Calendar
from pricetrail.operators.selection import filter_has_item


def get_distinct_items(lines: DataFrame) -> DataFrame:
    """Return the distinct items with `first_line_id`, which orders them by first appearance."""
    return (
        filter_has_item(lines)
        .groupBy("item")
        .agg(F.min("line_id").alias("first_line_id"))
    )


def number_items(items: DataFrame) -> DataFrame:
    """Number the rows from `get_distinct_items` by first appearance and add the catalog size."""
    numbered = with_window_measures(
        WindowBlocks.plan(items, [], ["first_line_id"]), list_no=row_number()
    )
    return numbered.select(
        "item",
        "list_no",
        "first_line_id",
        F.lit(items.count()).cast("long").alias("catalog_size"),
    )


def assign_report_files(items: DataFrame) -> DataFrame:
    """Assign a report file to each row from `get_distinct_items`. On a slug collision, the newest item owns it."""
    files = with_group_aggregates(
        items.withColumn("slug", slug("item")),
        ["slug"],
        sharing_items=F.count("*"),
        newest=F.max("first_line_id"),
    )
    return files.select(
        "item",
        "first_line_id",
        "slug",
        F.concat("slug", F.lit(".csv")).alias("file_name"),
        "sharing_items",
        (F.col("first_line_id") == F.col("newest")).alias("owns_file"),
    )


def compute_item_lifecycles(
    lines: DataFrame, dormant_after_days: int = 90
) -> DataFrame:
    """Summarize when and how often each item sold. A dormant item's last price stays open in the history but is stale."""
    gap_days = (
        F.datediff(
            "day_date",
            F.lag("day_date").over(Window.partitionBy("item").orderBy("day_date")),
        )
        - 1
    )
    daily_counts = (
        filter_has_item(lines)
        .groupBy("item", "day_date")
        .count()
        .withColumn("pause", gap_days)
    )
    last_day = F.max("day_date")
    return daily_counts.groupBy("item").agg(
        F.sum("count").alias("line_count"),
        F.count("day_date").alias("selling_days"),
        F.min("day_date").alias("first_day"),
        last_day.alias("last_day"),
        F.when(last_day.isNotNull(), F.coalesce(F.max("pause"), F.lit(0))).alias(
            "longest_pause"
        ),
        (F.datediff(Calendar.of(lines).last, last_day) > dormant_after_days).alias(
            "dormant"
        ),
    )
