"""Summary aggregations over the full master table. Each groups by item first to keep distinct counts cheap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.dates import month_label, month_start, sale_date
from pricetrail.functions.names import serving
from pricetrail.functions.sales import (
    BOTTLE,
    HOUSE_AND_CREDIT,
    Exclusions,
    finite_price,
    price_or_null,
)

ALL = "all"


def summarise_period(lines: DataFrame, tag: str = BOTTLE) -> DataFrame:
    """Return a single-row profile of the table: date range, line and item counts, and missing value counts."""
    nullable_columns = {
        "no_time": "sold_at",
        "no_day": "day_date",
        "no_item": "item",
        "no_price": price_or_null(),
    }
    item_stats = lines.groupBy("item").agg(
        F.count("*").alias("line_count"),
        F.min("sold_at").alias("sold_at"),
        F.min("day_date").alias("first_day"),
        F.max("day_date").alias("last_day"),
        *(
            F.count_if(F.isnull(column)).alias(name)
            for name, column in nullable_columns.items()
        ),
    )
    return item_stats.agg(
        F.zeroifnull(F.sum("line_count")).alias("line_count"),
        sale_date(F.min("sold_at")).alias("origin_date"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.count("item").alias("item_count"),
        F.count_if(F.col("item").contains(tag)).alias("tagged_items"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in nullable_columns),
    )


def compute_exclusion_totals(
    lines: DataFrame, exclusions: Exclusions = HOUSE_AND_CREDIT
) -> DataFrame:
    """Compute line count, item count and revenue by trading month and exclusion reason, counting every line once."""
    return (
        _aggregate_by_item_month(lines, exclusions.reason().alias("reason"))
        .groupBy("reason", "trading_month")
        .agg(*_total_aggregates())
    )


def compute_serving_month_totals(lines: DataFrame) -> DataFrame:
    """Compute line count, item count and revenue by serving type and trading month.

    Includes subtotals and a grand total, labelled 'all'.
    """
    keys = ["serving", "trading_month"]
    item_months = _aggregate_by_item_month(lines).withColumn(
        "serving", serving(F.col("item"))
    )
    grouped_totals = item_months.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        *_total_aggregates()
    )
    # Unlike a cube, a separate global aggregate returns a grand total row even for empty input.
    return grouped_totals.unionByName(
        item_months.agg(*_total_aggregates()), allowMissingColumns=True
    ).fillna(ALL, keys)


def _aggregate_by_item_month(lines: DataFrame, *keys: Column) -> DataFrame:
    return (
        lines.groupBy(*keys, "item", month_start("day_date").alias("trading_month"))
        .agg(F.count("*").alias("line_count"), F.sum(finite_price()).alias("price_sum"))
        .withColumn("trading_month", month_label("trading_month"))
    )


def _total_aggregates() -> list[Column]:
    return [
        F.zeroifnull(F.sum("line_count")).alias("line_count"),
        F.count_distinct("item").alias("item_count"),
        F.sum("price_sum").alias("price_sum"),
    ]
