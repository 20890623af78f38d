"""Best-seller rankings. Lines have no quantity, so each counts once; ties are broken by ascending item name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.distributed.blocks import WindowBlocks
from pricetrail.distributed.ordered import with_window_measures, row_number
from pricetrail.distributed.scratch import materialize
from pricetrail.functions.dates import month_start
from pricetrail.operators.selection import filter_has_item


def count_lines_by_item(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Count lines per item, optionally within the groups defined by `keys`."""
    return (
        filter_has_item(lines)
        .groupBy(*keys, "item")
        .agg(F.count("*").alias("line_count"))
    )


def rank_best_sellers(lines: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` items by line count, ranked from 1."""
    top_items = count_lines_by_item(lines).orderBy(*_ranking_order()).limit(top_n)
    return top_items.select(
        F.row_number().over(Window.orderBy(*_ranking_order())).alias("rank_no"),
        "item",
        "line_count",
    )


def get_top_n_per_group(counts: DataFrame, group_col: str, top_n: int) -> DataFrame:
    """Return each group's `top_n` rows of `count_lines_by_item`. Spark applies the limit per task before shuffling."""
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*_ranking_order()))
    return counts.select(group_col, rank.alias("rank_no"), "item", "line_count").filter(
        F.col("rank_no") <= top_n
    )


def rank_monthly_best_sellers(lines: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each trading month's `top_n` items with their previous calendar month's rank, even if outside `top_n`."""
    dated_lines = lines.filter(F.col("day_date").isNotNull())
    counts = materialize(
        count_lines_by_item(dated_lines, month_start("day_date").alias("month_start"))
    )
    ranked = with_window_measures(
        WindowBlocks.plan(counts, ["month_start"], _ranking_order()),
        rank_no=row_number(),
    )
    item_window = Window.partitionBy("item").orderBy("month_start")
    sold_in_previous_month = F.lag("month_start").over(item_window) == F.add_months(
        "month_start", -1
    )
    previous_rank = F.when(
        sold_in_previous_month, F.lag("rank_no").over(item_window)
    ).alias("previous_rank")
    return ranked.select(
        "month_start", "rank_no", "item", "line_count", previous_rank
    ).filter(F.col("rank_no") <= top_n)


def _ranking_order() -> list[Column]:
    return [-F.col("line_count"), F.col("item")]
