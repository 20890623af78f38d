"""Runs of consecutive sales at the same price, with exact timestamps and line counts.

Incomplete lines are ignored, so they neither extend nor split a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.distributed.blocks import WindowBlocks
from pricetrail.distributed.joins import lookup_join
from pricetrail.distributed.runs import collapse_runs
from pricetrail.functions.dates import hours_interval, sale_date
from pricetrail.functions.sales import (
    HOUSE_AND_CREDIT,
    Exclusions,
    most_frequent,
    sale_order_struct,
)
from pricetrail.operators.history import get_price_changes
from pricetrail.operators.selection import filter_complete_sales

RUN_COLUMNS = (
    "item",
    "run_no",
    "price",
    "line_count",
    "first_sold_at",
    "last_sold_at",
    "replaced_at",
)


def build_price_runs(
    lines: DataFrame, exclusions: Exclusions = HOUSE_AND_CREDIT
) -> DataFrame:
    """Collapse each item's consecutive sales at the same price into one row per run.

    The result has `RUN_COLUMNS`, `first_line_id`, `previous_price`, `next_price`, `is_last` and `explained`.
    `explained` is true when every line in the run matches `exclusions`.
    """
    sales = filter_complete_sales(lines).select(
        "item", "sold_at", "line_id", "price", exclusions.matches().alias("explained")
    )
    blocks = WindowBlocks.plan(
        sales.withColumns({"last_sold_at": F.col("sold_at"), "line_count": F.lit(1)}),
        ["item"],
        ["sold_at", "line_id"],
    )
    aggregations = {"line_count": F.sum, "last_sold_at": F.max, "explained": F.min}
    runs = collapse_runs(
        blocks, "price", ahead=["sold_at", "price"], totals=aggregations
    )
    return runs.withColumnsRenamed(
        {
            "sold_at": "first_sold_at",
            "line_id": "first_line_id",
            "next_sold_at": "replaced_at",
        }
    )


def find_short_lived_prices(
    lines: DataFrame, within_hours: int = 24, exclusions: Exclusions = HOUSE_AND_CREDIT
) -> DataFrame:
    """Return the runs from `build_price_runs` that reverted to the previous price in under `within_hours`."""
    is_reverted = F.col("previous_price") == F.col("next_price")
    is_short_lived = F.col("replaced_at") - F.col("first_sold_at") < hours_interval(
        within_hours
    )
    return (
        build_price_runs(lines, exclusions)
        .filter(is_reverted & is_short_lived)
        .select(
            "first_line_id",
            "item",
            F.col("first_sold_at").alias("started_at"),
            "price",
            F.col("previous_price").alias("surrounding_price"),
            "line_count",
            "explained",
        )
    )


def summarise_price_changes(lines: DataFrame) -> DataFrame:
    """Summarise price volatility per item: distinct prices, increases, decreases and days with multiple changes."""
    sales = filter_complete_sales(lines)
    change_stats = (
        get_price_changes(sales)
        .groupBy("item", sale_date())
        .agg(
            F.count_if(F.col("price") > F.col("previous_price")).alias("rises"),
            F.count_if(F.col("price") < F.col("previous_price")).alias("cuts"),
            F.min(sale_order_struct("price")).alias("first"),
            F.max(sale_order_struct("price")).alias("last"),
        )
        .groupBy("item")
        .agg(
            F.sum("rises").alias("rises"),
            F.sum("cuts").alias("cuts"),
            F.count_if(F.col("rises") + F.col("cuts") > 1).alias("flicker_days"),
            F.min("first")["price"].alias("first_price"),
            F.max("last")["price"].alias("last_price"),
        )
    )
    totals = sales.groupBy("item").agg(
        F.count("*").alias("line_count"), F.count_distinct("price").alias("price_count")
    )
    return totals.join(change_stats, "item")


def build_current_price_list(lines: DataFrame, recent_days: int = 90) -> DataFrame:
    """Return each item's latest price, when it took effect, and whether it is below the item's recent mode price.

    The current run starts after the last sale at any other price, so two aggregations avoid sorting all lines.
    """
    sales = filter_complete_sales(lines).select("item", "sold_at", "line_id", "price")
    recency_window = Window.partitionBy("item").orderBy(F.desc("last_sale"))
    is_latest = F.col("recency") == 1
    run_bounds = (
        sales.groupBy("item", "price")
        .agg(F.max(sale_order_struct("price")).alias("last_sale"))
        .withColumn("recency", F.row_number().over(recency_window))
        .filter(F.col("recency") <= 2)
        .groupBy("item")
        .agg(
            F.max("last_sale").alias("latest"),
            F.max(F.when(~is_latest, F.col("last_sale"))).alias("last_other"),
        )
    )
    is_recent = F.datediff(sale_date("latest.sold_at"), sale_date()) < recent_days
    in_current_run = F.coalesce(
        sale_order_struct("price") > F.col("last_other"), F.lit(True)
    )
    prices = (
        lookup_join(sales, run_bounds, ["item"])
        .filter(is_recent | in_current_run)
        .groupBy("item", "price")
        .agg(
            F.count_if(is_recent).alias("line_count"),
            F.min(F.when(in_current_run, F.col("sold_at"))).alias("since"),
            F.max("sold_at").alias("until"),
        )
    )
    current_price = F.max_by("price", "since")
    mode_price = most_frequent("price")
    return prices.groupBy("item").agg(
        current_price.alias("price"),
        F.max("since").alias("price_since"),
        F.max("until").alias("last_sold_at"),
        mode_price.alias("usual_price"),
        (current_price < mode_price).alias("below_usual"),
    )
