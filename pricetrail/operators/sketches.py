"""Approximate aggregations using mergeable sketches, which trade a small, known error for a much smaller shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.sales import is_finite
from pricetrail.operators.selection import filter_has_item

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_MERGE_TASKS = 512


def estimate_price_quantiles(lines: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate each item's 5th, 50th and 95th price percentiles.

    Each estimate is an observed price with a relative rank error of at most `rank_error`.
    """
    estimates = F.percentile_approx(
        "price", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    item_stats = (
        _filter_priced_lines(lines)
        .groupBy("item")
        .agg(F.count("*").alias("line_count"), estimates.alias("prices"))
    )
    return item_stats.select(
        "item",
        "line_count",
        *(F.col("prices")[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )


def estimate_active_menu_sizes(
    lines: DataFrame, window_days: int = 28, precision_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct items and (item, price) pairs in each trading day's trailing window.

    Merges daily HyperLogLog sketches. The standard error is 1.04 / sqrt(2 ** `precision_bits`), or 0.8% by default.
    """
    item_price_hash = F.when(is_finite(), F.xxhash64("item", "price"))
    daily_sketches = (
        filter_has_item(lines)
        .filter(F.col("day_date").isNotNull())
        .groupBy("day_date")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg(F.xxhash64("item"), precision_bits).alias("items"),
            F.hll_sketch_agg(item_price_hash, precision_bits).alias("item_prices"),
        )
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("day_date", "age").alias("day_date"))
        .agg(
            F.sum("line_count").alias("line_count"),
            _estimate_distinct_count("items").alias("item_estimate"),
            _estimate_distinct_count("item_prices").alias("item_price_estimate"),
            (F.min("age") == 0).alias("traded"),
        )
        .filter("traded")
        .drop("traded")
    )


def find_frequent_item_prices(
    lines: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find every (item, price) pair that accounts for at least `min_support` of the priced lines.

    Fixed-size frequent-items sketches are built in a single pass, so the long tail of rare pairs is never shuffled.
    Pairs below half of `min_support` are never returned, and the error in each count is less than `min_support` / 4
    of the priced lines.
    """
    max_items_tracked = F.lit(math.ceil(16 / min_support))
    # Adding zero normalises -0.0 to 0.0, so equal prices cast to the same string.
    pair_key = F.concat_ws("|", (F.col("price") + 0.0).cast("string"), "item")
    partial_sketches = (
        _filter_priced_lines(lines)
        .groupBy(F.spark_partition_id() % _MERGE_TASKS)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", pair_key, max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("lines"),
        )
    )
    # Group by a constant so that empty input, which has no sketches to combine, produces no rows.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("lines").alias("lines"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_support))
    )
    price_and_item = F.split("item", r"\|", 2)
    return (
        merged.select("lines", F.inline(top_k))
        .filter(F.col("count") >= 0.75 * min_support * F.col("lines"))
        .select(
            price_and_item[1].alias("item"),
            price_and_item[0].cast("double").alias("price"),
            F.col("count").alias("line_estimate"),
        )
    )


def _estimate_distinct_count(sketch_column: str) -> Column:
    # A sketch's default estimator depends on input order. A self-union makes the estimate use only its registers.
    merged = F.hll_union_agg(sketch_column)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def _filter_priced_lines(lines: DataFrame) -> DataFrame:
    return filter_has_item(lines).filter(is_finite())
