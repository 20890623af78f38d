"""Detect price outliers relative to an item's usual price, which is its most frequent price in the month of sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.joins import LookupTable, lookup_join
from pricetrail.functions.dates import sale_month
from pricetrail.functions.sales import (
    HOUSE_AND_CREDIT,
    Exclusions,
    finite_price,
    is_finite,
    most_frequent,
)
from pricetrail.functions.windows import period_window
from pricetrail.operators.price_levels import (
    compute_confirmed_monthly_prices,
    count_lines_with_usual_price,
    count_lines_by_price,
)
from pricetrail.operators.selection import (
    filter_complete_sales,
    filter_menu_sales,
    filter_has_item,
    filter_paid_sales,
    filter_priced_below,
)

DIP_SHARE = 0.5


def find_price_dips(
    lines: DataFrame,
    threshold_ratio: float = DIP_SHARE,
    exclusions: Exclusions = HOUSE_AND_CREDIT,
) -> DataFrame:
    """Return lines priced below `threshold_ratio` times a positive usual price, flagging exclusions as `explained`."""
    month_keys = ["item", "month_start"]
    derived_cols = [
        sale_month().alias("month_start"),
        exclusions.matches().alias("explained"),
    ]
    sales = filter_complete_sales(lines).select(
        "line_id", "item", "sold_at", "price", *derived_cols
    )
    months_with_dips = (
        count_lines_by_price(sales, *month_keys)
        .groupBy(*month_keys)
        .agg(most_frequent("price").alias("usual_price"), F.min("price").alias("price"))
        .filter(_is_dip(threshold_ratio))
        .drop("price")
    )
    dips = lookup_join(sales, months_with_dips, month_keys).filter(
        _is_dip(threshold_ratio)
    )
    return dips.select(
        "line_id", "item", "sold_at", "price", "usual_price", "explained"
    )


def find_mistyped_prices(lines: DataFrame) -> DataFrame:
    """Return likely decimal point errors: lines priced at 0.01, 0.1, 10 or 100 times their confirmed usual price."""
    month_keys = ["item", "month_start"]
    sales = filter_paid_sales(lines).select(
        "line_id", "item", "sold_at", "price", sale_month().alias("month_start")
    )
    log_ratio = F.log10("price") - F.log10("usual_price")
    return (
        lookup_join(
            sales,
            compute_confirmed_monthly_prices(sales).withColumnRenamed(
                "price", "usual_price"
            ),
            month_keys,
        )
        .withColumn("shifted_places", F.rint(log_ratio).cast("int"))
        .filter(
            F.abs("shifted_places").isin(1, 2)
            & (F.abs(log_ratio - F.col("shifted_places")) < 1e-9)
        )
        .select("line_id", "item", "sold_at", "price", "usual_price", "shifted_places")
    )


def rank_dip_days(lines: DataFrame, threshold_ratio: float = DIP_SHARE) -> DataFrame:
    """Rank trading days with dips by the number of affected items, and report the item with the most dips each day."""
    has_dips = F.col("dips") > 0
    dip_days = (
        count_lines_with_usual_price(filter_complete_sales(lines), "day_date")
        .filter(F.col("day_date").isNotNull())
        .groupBy("day_date", "item")
        .agg(
            F.sum("line_count").alias("lines"),
            F.sum(F.col("line_count") * _is_dip(threshold_ratio).cast("int")).alias(
                "dips"
            ),
        )
        .groupBy("day_date")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("dips").alias("dip_lines"),
            F.count_if(has_dips).alias("dip_items"),
            most_frequent("item", "dips").alias("top_item"),
        )
        .filter(F.col("dip_lines") > 0)
    )
    rank = F.row_number().over(period_window(F.desc("dip_items"), "day_date"))
    return dip_days.select(
        "day_date",
        rank.alias("rank_no"),
        "line_count",
        "dip_lines",
        "dip_items",
        "top_item",
    )


def compute_hourly_price_profile(
    lines: DataFrame, exclusions: Exclusions = HOUSE_AND_CREDIT
) -> DataFrame:
    """Compare regular sales with the usual price per item and hour of day, for example to identify happy hours."""
    line_count = F.col("line_count")
    price = F.col("price")
    usual_price = F.col("usual_price")
    return (
        count_lines_with_usual_price(
            filter_menu_sales(lines, exclusions), F.hour("sold_at").alias("sale_hour")
        )
        .groupBy("item", "sale_hour")
        .agg(
            F.sum(line_count).alias("line_count"),
            F.sum(F.when(price < usual_price, line_count).otherwise(0)).alias(
                "lines_below"
            ),
            (F.sum(line_count * (price / usual_price)) / F.sum(line_count)).alias(
                "mean_ratio"
            ),
        )
    )


def find_orders_around_low_prices(
    lines: DataFrame, item: str, price_threshold: float
) -> DataFrame:
    """Summarise sales by item for each trading day and table where `item` sold below `price_threshold`."""
    visit_keys = ["day_date", "table_no"]
    low_price_visits = (
        filter_priced_below(lines, item, price_threshold).select(*visit_keys).distinct()
    )
    return (
        lookup_join(
            filter_has_item(lines).select("line_id", *visit_keys, "item", "price"),
            low_price_visits,
            visit_keys,
            "left_semi",
        )
        .groupBy(*visit_keys, "item")
        .agg(
            F.count("*").alias("line_count"),
            F.min(finite_price()).alias("low_price"),
            F.max(finite_price()).alias("high_price"),
        )
    )


def build_floor_price_lookup(watchlist: DataFrame) -> LookupTable:
    """Build a lookup table of the latest finite `floor_price` for each watchlist item."""
    entries = filter_has_item(watchlist).filter(is_finite("floor_price"))
    return LookupTable(
        entries.groupBy("item").agg(
            F.max_by("floor_price", "entry_id").alias("floor_price")
        ),
        ["item"],
    )


def floor_alerts(
    lines: DataFrame,
    floor_lookup: LookupTable,
    exclusions: Exclusions = HOUSE_AND_CREDIT,
) -> DataFrame:
    """Return lines priced strictly below their item's floor price from `build_floor_price_lookup`."""
    sales = lines.select(
        "line_id", "item", "sold_at", "price", exclusions.matches().alias("explained")
    )
    alerts = floor_lookup.join(sales.filter(is_finite())).filter(
        F.col("price") < F.col("floor_price")
    )
    return alerts.select(
        "line_id", "item", "sold_at", "price", "floor_price", "explained"
    )


def _is_dip(threshold_ratio: float) -> Column:
    return (F.col("usual_price") > 0) & (
        F.col("price") < F.col("usual_price") * threshold_ratio
    )
