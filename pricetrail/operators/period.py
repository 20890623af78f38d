"""Derive the date range and trading calendar of a table of sale lines.

Pass the whole table to these functions, before any filter, so that all items share one origin and one calendar.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.dates import day_before, explode_days, sale_date
from pricetrail.functions.windows import period_window


class Calendar(NamedTuple):
    """An inclusive date range. Both bounds are None if it is empty."""

    first_day: date | None
    last_day: date | None

    @classmethod
    def of(cls, df: DataFrame, date_col: Column | str = "day_date") -> Calendar:
        """Build the range from the minimum and maximum of a date column, by default the trading day."""
        return cls(*df.agg(F.min(date_col), F.max(date_col)).first())

    @property
    def first(self) -> Column:
        """The first day as a date column."""
        return F.lit(self.first_day).cast("date")

    @property
    def last(self) -> Column:
        """The last day as a date column."""
        return F.lit(self.last_day).cast("date")

    def holds(self, date_col: Column) -> Column:
        """Return a boolean column indicating whether `date_col` is within the range."""
        return date_col.between(self.first, self.last)


def origin_date(lines: DataFrame) -> date | None:
    """Return the earliest sale date, which is used as `valid_from` for every item's first price."""
    return lines.agg(sale_date(F.min("sold_at"))).first()[0]


def build_trading_calendar(lines: DataFrame) -> DataFrame:
    """Build a date spine over the trading period, with each date's line count, item count and latest day with sales."""
    open_days = (
        lines.filter(F.col("day_date").isNotNull())
        .groupBy(F.col("day_date").alias("last_open_day"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("item").alias("item_count"),
        )
        .withColumn(
            "reopens", F.lead("last_open_day").over(period_window("last_open_day"))
        )
    )
    last_open_day = F.col("last_open_day")
    date_spine = open_days.withColumn(
        "day_date",
        explode_days(last_open_day, day_before("reopens", otherwise=last_open_day)),
    )
    is_open = F.col("day_date") == last_open_day
    count_cols = (
        F.when(is_open, F.col(name)).otherwise(0).alias(name)
        for name in ("line_count", "item_count")
    )
    return date_spine.select("day_date", *count_cols, "last_open_day")
