"""Filters for sale lines. Simple predicates are pushed down to the scan, and name comparisons are always exact."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.joins import lookup_join
from pricetrail.functions.sales import (
    BOTTLE,
    HOUSE_AND_CREDIT,
    Exclusions,
    is_finite,
    price_or_null,
)


def filter_has_item(lines: DataFrame) -> DataFrame:
    """Return lines with a non-null item."""
    return lines.filter(F.col("item").isNotNull())


def filter_by_tag(lines: DataFrame, tag: str = BOTTLE) -> DataFrame:
    """Return lines whose item contains `tag` as a case-sensitive substring."""
    return lines.filter(F.col("item").contains(tag))


def filter_by_items(
    lines: DataFrame, items: str | Sequence[str] | DataFrame
) -> DataFrame:
    """Return lines matching one item, a list of items, or a DataFrame with an `item` column.

    Duplicates in `items` do not produce duplicate lines.
    """
    if isinstance(items, DataFrame):
        return lookup_join(
            lines, items.select("item").distinct(), ["item"], "left_semi"
        ).select(lines["*"])
    return lines.filter(
        F.col("item").isin([items] if isinstance(items, str) else list(items))
    )


def filter_by_trading_day(lines: DataFrame, day: date | str) -> DataFrame:
    """Return lines booked on a trading day, regardless of sale time. Pass `day` as a string for unparsed lines."""
    return lines.filter(F.col("day_date") == F.lit(day))


def filter_priced_below(lines: DataFrame, item: str, threshold: float) -> DataFrame:
    """Return the lines for `item` priced strictly below `threshold`."""
    return filter_by_items(lines, item).filter(F.col("price") < threshold)


def regular(lines: DataFrame, exclusions: Exclusions = HOUSE_AND_CREDIT) -> DataFrame:
    """Drop excluded lines, by default house-table and credit sales. A null table or payment does not exclude a line."""
    return lines.filter(~exclusions.matches())


def filter_complete_sales(lines: DataFrame) -> DataFrame:
    """Return lines with an item, a sale timestamp and a finite price."""
    return filter_has_item(lines).filter(F.col("sold_at").isNotNull() & is_finite())


def filter_paid_sales(lines: DataFrame) -> DataFrame:
    """Return complete sales with a positive price, which excludes refunds and giveaways."""
    return filter_complete_sales(lines).filter(F.col("price") > 0)


def filter_menu_sales(
    lines: DataFrame, exclusions: Exclusions = HOUSE_AND_CREDIT
) -> DataFrame:
    """Return paid regular sales, which best reflect menu prices."""
    return regular(filter_paid_sales(lines), exclusions)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN prices with null so that missing prices have a single representation."""
    return df.withColumn("price", price_or_null())
