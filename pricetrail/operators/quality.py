"""Data quality checks on the master table: duplicates, late-arriving lines and trading day mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.blocks import WindowBlocks
from pricetrail.distributed.ordered import (
    with_window_measures,
    preceding_max,
    row_number,
)
from pricetrail.distributed.sizing import repartition_for_aggregation
from pricetrail.functions.dates import hours_interval, sale_date
from pricetrail.functions.parsing import HEADERS
from pricetrail.operators.period import Calendar
from pricetrail.operators.selection import replace_nan_with_null


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return groups of lines that differ only by `line_id`. These may be repeat orders or bills exported twice."""
    return (
        repartition_for_aggregation(
            replace_nan_with_null(lines).select("line_id", *HEADERS), list(HEADERS)
        )
        .groupBy(*HEADERS)
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select("first_line_id", "last_line_id", "item", "sold_at", "copies")
    )


def find_late_lines(lines: DataFrame, grace_hours: int = 48) -> DataFrame:
    """Return lines whose `sold_at` is more than `grace_hours` behind the high-water mark of earlier arrivals."""
    dated_lines = lines.filter(F.col("sold_at").isNotNull()).select(
        "line_id", "sold_at"
    )
    arrivals = with_window_measures(
        WindowBlocks.plan(dated_lines, [], ["line_id"]),
        seen_until=preceding_max("sold_at"),
    )
    late_lines = arrivals.filter(
        F.col("seen_until") - F.col("sold_at") > hours_interval(grace_hours)
    )
    return late_lines.withColumn(
        "late_hours",
        (F.col("seen_until") - F.col("sold_at")).cast("interval hour").cast("long"),
    )


def with_arrival_numbers(lines: DataFrame) -> DataFrame:
    """Add `file_no`, a 1-based global row number in arrival order."""
    return with_window_measures(
        WindowBlocks.plan(lines, [], ["line_id"]), file_no=row_number()
    )


def compute_trading_day_offsets(lines: DataFrame) -> DataFrame:
    """Count all lines, and those outside the calendar, by sale hour and offset from trading day to sale date."""
    is_outside_calendar = ~Calendar.of(lines).holds(sale_date())
    return (
        lines.filter(F.col("sold_at").isNotNull() & F.col("day_date").isNotNull())
        .groupBy(
            F.datediff(sale_date(), "day_date").alias("offset_days"),
            F.hour("sold_at").alias("sale_hour"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_outside_calendar).alias("outside_calendar"),
        )
    )
