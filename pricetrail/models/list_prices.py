"""Estimate list prices by fitting a step curve that matches the most sales while penalizing price changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.distributed.joins import LookupTable
from pricetrail.distributed.scratch import materialize
from pricetrail.distributed.sizing import get_partition_count, task_rows
from pricetrail.functions.dates import sale_date
from pricetrail.models.step_fit import fit_item, span_leaders
from pricetrail.operators.price_levels import count_lines_by_price
from pricetrail.operators.selection import filter_complete_sales

CHANGE_COST = 3
# Each window in `_prune_price_candidates` sorts its own copy of a task's counts.
_SORTS = 3


def fit_daily_list_prices(
    lines: DataFrame, change_cost: int = CHANGE_COST
) -> DataFrame:
    """Return `list_price` per item and sale date, with `other_lines`, the number of lines sold at any other price."""
    counts = count_lines_by_price(
        filter_complete_sales(lines), "item", sale_date().alias("sale_date")
    )
    return fit_step_curves(counts, "sale_date", change_cost)


def fit_step_curves(
    counts: DataFrame,
    period_col: str,
    change_cost: int = CHANGE_COST,
    by_item: bool = False,
) -> DataFrame:
    """Fit each item's curve exactly, minimizing its `other_lines` plus `change_cost` for each change of `list_price`.

    Counts and curves need far more sort memory than their shuffle size suggests, so partitions are sized by row count.

    Args:
        counts: `line_count` per `item`, period and `price`.
        period_col: The date column that identifies the period.
        change_cost: Penalty per price change, as the number of lines a change must explain. Must be at least 1.
        by_item: Repartition the output by item into bounded-size partitions, for callers that apply window functions.
    """
    if change_cost < 1:
        raise ValueError("change_cost must be at least 1")
    period_counts = materialize(
        counts.select(
            "item", F.unix_date(period_col).alias("period"), "price", "line_count"
        )
    )
    total_rows, max_item_rows = (
        period_counts.groupBy("item")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    n_partitions = get_partition_count(counts.sparkSession, _SORTS * (total_rows or 0))
    if (max_item_rows or 0) <= task_rows(counts.sparkSession, 0):
        candidates = _prune_price_candidates(
            period_counts.repartition(n_partitions, "item"), change_cost
        )
    else:
        candidates = prune_to_span_modes(
            _prune_price_candidates(period_counts, change_cost, n_partitions)
        ).repartition(n_partitions, "item")
    schema = "item string, period int, list_price double, other_lines bigint"
    curves = candidates.groupBy("item").applyInArrow(
        lambda item_counts: fit_item(change_cost, item_counts), schema
    )
    if by_item:
        curves = curves.repartition(n_partitions, "item")
    return curves.select(
        "item",
        F.date_from_unix_date("period").alias(period_col),
        "list_price",
        "other_lines",
    )


def prune_to_span_modes(counts: DataFrame) -> DataFrame:
    """For items too large for one task, keep only the prices that are the mode of some span of periods.

    Each step of the optimal curve uses the price with the most lines in its span, and that price is also the mode of
    any subset of prices containing it. A large item's prices can therefore be hashed into buckets, with each bucket's
    modes kept for the next pass. The irreducible remainder is bounded by the number of spans in the calendar.
    """
    row_limit = task_rows(counts.sparkSession, 0)
    prev_skewed_rows = None
    while True:
        counts = materialize(counts)
        skewed_sizes = counts.groupBy("item").count().filter(F.col("count") > row_limit)
        skewed_rows = skewed_sizes.agg(F.sum("count")).first()[0]
        if skewed_rows is None or skewed_rows == prev_skewed_rows:
            return counts
        skewed_items = LookupTable(skewed_sizes, ["item"])
        prev_skewed_rows = skewed_rows
        bucketed = skewed_items.join(counts).withColumn(
            "heat", F.pmod(F.xxhash64("price"), F.ceil(F.col("count") / row_limit))
        )
        bucketed = bucketed.repartition(
            get_partition_count(counts.sparkSession, skewed_rows), "item", "heat"
        )
        span_modes = bucketed.groupBy("item", "heat").applyInArrow(
            span_leaders, bucketed.schema
        )
        counts = skewed_items.join(counts, "left_anti").unionByName(
            span_modes.select(*counts.columns)
        )


def _prune_price_candidates(
    counts: DataFrame, change_cost: int, n_partitions: int | None = None
) -> DataFrame:
    """Drop prices that provably cannot be on the optimal curve, leaving only a few candidates per period.

    If a price trails the period's mode by more than `2 * change_cost` lines, switching to the mode and back is cheaper.
    Among prices that remain in only one period, none can beat the most frequent one there. If `n_partitions` is set,
    rows are repartitioned before each window so that no task has to hold an entire item.
    """

    def maybe_repartition(df: DataFrame, *keys: Column | str) -> DataFrame:
        return df.repartition(n_partitions, *keys) if n_partitions else df

    # Spark normalizes floating-point window keys, so partitioning by the raw price would trigger a second shuffle.
    price_hash = F.xxhash64("price")
    line_count = F.col("line_count")
    period_window = Window.partitionBy("item", "period")
    rank_window = Window.partitionBy("item", "period", "recurs").orderBy(
        F.desc("line_count"), "price"
    )
    return (
        maybe_repartition(counts, "item", "period")
        .withColumns(
            {
                "period_lines": F.sum(line_count).over(period_window),
                "leader": F.max(line_count).over(period_window),
            }
        )
        .filter(line_count >= F.col("leader") - 2 * change_cost)
        .transform(maybe_repartition, "item", price_hash)
        .withColumn(
            "recurs",
            F.count("*").over(Window.partitionBy("item", price_hash, "price")) > 1,
        )
        .transform(maybe_repartition, "item", "period", "recurs")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("recurs") | (F.col("rank") == 1))
        .select(*counts.columns, "period_lines")
    )
