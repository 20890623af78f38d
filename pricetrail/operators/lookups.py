"""Point-in-time price lookups. Each distinct lookup key is resolved once, then joined back to the requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.distributed.blocks import WindowBlocks
from pricetrail.distributed.intervals import (
    BLOCK_KEYS,
    explode_day_blocks,
    explode_interval_blocks,
    max_block_level,
)
from pricetrail.distributed.joins import lookup_join
from pricetrail.distributed.ordered import with_window_measures, forward_fill
from pricetrail.functions.sales import HOUSE_AND_CREDIT, Exclusions
from pricetrail.functions.windows import cumulative_frame
from pricetrail.operators.price_levels import get_closing_prices
from pricetrail.operators.selection import (
    filter_complete_sales,
    filter_has_item,
    replace_nan_with_null,
    regular,
)

_LOOKUP_KEYS = ["item", "on_day"]


def lookup_prices_from_reports(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """For each request, count the report rows valid on its date and return the latest one's `row_id` and `price`."""
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    intervals = replace_nan_with_null(filter_has_item(reports)).filter(
        valid_from <= valid_to
    )
    latest_row_aggs = [
        F.max("row_id").alias("row_id"),
        F.max_by("price", "row_id").alias("price"),
    ]
    join_keys = ["item", *BLOCK_KEYS]
    block_coverage = (
        explode_interval_blocks(intervals, valid_from, valid_to)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("rows"), *latest_row_aggs)
    )
    max_level = (
        intervals.agg(F.max(max_block_level(valid_from, valid_to))).first()[0] or 0
    )
    matches = (
        explode_day_blocks(_distinct_lookup_keys(requests), F.col("on_day"), max_level)
        .join(block_coverage, join_keys)
        .groupBy(*_LOOKUP_KEYS)
        .agg(F.sum("rows").alias("rows"), *latest_row_aggs)
    )
    enriched_requests = lookup_join(requests, matches, _LOOKUP_KEYS, "left")
    return enriched_requests.select(
        "request_id", F.zeroifnull("rows").alias("covering_rows"), "row_id", "price"
    )


def lookup_prices_from_sales(
    requests: DataFrame, lines: DataFrame, exclusions: Exclusions = HOUSE_AND_CREDIT
) -> DataFrame:
    """For each request, return the item's latest regular sale on or before its date, and that sale's age in days.

    This as-of join unions closing sales and lookup keys into one timeline per item, with at most two rows per day.
    """
    closing_sales = get_closing_prices(
        regular(filter_complete_sales(lines), exclusions)
    ).select(
        "item",
        F.col("sale_date").alias("on_day"),
        F.struct("line_id", "price", "sale_date").alias("sale"),
    )
    timeline = closing_sales.unionByName(
        _distinct_lookup_keys(requests).withColumn("asked", F.lit(True)),
        allowMissingColumns=True,
    )
    sales_first_window = Window.partitionBy("item").orderBy(
        "on_day", F.asc_nulls_first("asked")
    )
    matches = timeline.withColumn(
        "sale",
        F.last("sale", ignorenulls=True).over(cumulative_frame(sales_first_window)),
    ).filter("asked")
    enriched_requests = lookup_join(
        requests, matches.select(*_LOOKUP_KEYS, "sale.*"), _LOOKUP_KEYS, "left"
    )
    return enriched_requests.select(
        "request_id",
        "line_id",
        "price",
        F.datediff("on_day", "sale_date").alias("age_days"),
    )


def compute_excluded_line_markdowns(
    lines: DataFrame, exclusions: Exclusions = HOUSE_AND_CREDIT
) -> DataFrame:
    """Compute each excluded sale's markdown relative to the item's most recent preceding regular sale."""
    sales = filter_complete_sales(lines).select(
        "line_id", "item", "sold_at", "price", exclusions.matches().alias("excluded")
    )
    regular_sale = F.when(~F.col("excluded"), F.struct("line_id", "price"))
    enriched_sales = with_window_measures(
        WindowBlocks.plan(sales, ["item"], ["sold_at", "line_id"]),
        regular=forward_fill(regular_sale),
    )
    return enriched_sales.filter("excluded").select(
        "line_id",
        "item",
        "price",
        F.col("regular.line_id").alias("regular_line_id"),
        F.col("regular.price").alias("regular_price"),
        (F.col("regular.price") - F.col("price")).alias("markdown"),
    )


def _distinct_lookup_keys(requests: DataFrame) -> DataFrame:
    return requests.select(*_LOOKUP_KEYS).dropna().distinct()
