"""Sessionise each table's lines into sittings by inactivity gap, as a proxy for the bill numbers that tills omit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.dates import sale_date
from pricetrail.functions.sales import HOUSE_AND_CREDIT, finite_price
from pricetrail.functions.windows import earlier

SESSION_GAP_MINUTES = 60


def longest_pause(pause_minutes: int = SESSION_GAP_MINUTES) -> Column:
    """Return the session gap: the maximum interval between consecutive lines of one sitting."""
    return F.make_dt_interval(mins=F.lit(pause_minutes))


def build_sitting_fragments(
    lines: DataFrame, pause_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate each table's lines into tumbling windows of `pause_minutes`.

    Each window is only as long as the session gap, so it cannot span two sittings. This partial aggregation reduces
    even the busiest table to one row per window.
    """
    epoch_minute = (
        F.unix_date(sale_date()).cast("long") * 1440
        + F.hour("sold_at") * 60
        + F.minute("sold_at")
    )
    return (
        lines.filter(F.col("table_no").isNotNull() & F.col("sold_at").isNotNull())
        .groupBy("table_no", F.floor(epoch_minute / pause_minutes).alias("slot"))
        .agg(
            F.min("sold_at").alias("started_at"),
            F.max("sold_at").alias("ended_at"),
            F.count("*").alias("line_count"),
            F.count_if(F.col("payment").isin(*HOUSE_AND_CREDIT.payments)).alias(
                "credit_lines"
            ),
            F.max(finite_price()).alias("top_price"),
        )
        .drop("slot")
    )


def merge_sittings(
    fragments: DataFrame, pause_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge fragments or existing sittings that overlap or are at most `pause_minutes` apart."""
    table_window = Window.partitionBy("table_no").orderBy("started_at")
    is_within_gap = F.col("started_at") - F.max("ended_at").over(
        earlier(table_window)
    ) <= longest_pause(pause_minutes)
    return (
        fragments.withColumn("opens", F.when(is_within_gap, 0).otherwise(1))
        .withColumn("sitting", F.sum("opens").over(table_window))
        .groupBy("table_no", "sitting")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("line_count").alias("line_count"),
            F.sum("credit_lines").alias("credit_lines"),
            F.max("top_price").alias("top_price"),
        )
        .drop("sitting")
    )
