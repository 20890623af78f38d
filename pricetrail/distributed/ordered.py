"""Window functions over ordered groups of any size.

The window runs per block. State needed from other blocks (a row count, an adjacent value, a running maximum) comes
from a partial aggregate with one row per block, so the input rows are shuffled and sorted only once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricetrail.distributed.blocks import BLOCK_COL, WindowBlocks
from pricetrail.functions.windows import (
    earlier,
    is_first_row,
    is_last_row,
    cumulative_frame,
    whole,
)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function and the logic to combine its results across the blocks of a group.

    Attributes:
        local: Computes the value within one block's window.
        summary: Computes a block's partial aggregate, given the sort key.
        carry: Computes a block's carryover, given the partial aggregates and a window over the group's blocks.
        resume: Computes the final value, given the local value, the carryover and the block's window.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    resume: Callable[[Column, Column, WindowSpec], Column]


def with_window_measures(blocks: WindowBlocks, **measures: WindowMeasure) -> DataFrame:
    """Return the input rows with one added column per measure.

    Example:
        blocks = WindowBlocks.plan(lines_df, ["item"], ["sold_at", "line_id"])
        with_window_measures(blocks, sale_no=row_number(), previous_price=lag("price"))
    """
    window = blocks.window
    if blocks.is_cut is None:
        df = blocks.rows
        measure_cols = {
            name: measure.local(window) for name, measure in measures.items()
        }
    else:
        df = blocks.inform(blocks.rows, _compute_block_carryover(blocks, measures))
        measure_cols = {
            name: measure.resume(
                measure.local(window), F.col(f"_carried_{name}"), window
            )
            for name, measure in measures.items()
        }
    return df.withColumns(measure_cols).select(*blocks.columns, *measures)


def row_number() -> WindowMeasure:
    """Compute the 1-based row number within the group, as a bigint."""
    return WindowMeasure(
        local=lambda window: F.row_number().over(window).cast("long"),
        summary=lambda _: F.count("*"),
        carry=lambda counts, group_window: F.sum(counts).over(earlier(group_window)),
        resume=lambda local, carryover, _: local + F.zeroifnull(carryover),
    )


def lag(col: Column | str) -> WindowMeasure:
    """Get the previous row's value, or null on a group's first row."""
    return WindowMeasure(
        local=lambda window: F.lag(col).over(window),
        summary=lambda sort_key: F.max_by(col, sort_key),
        carry=lambda last_values, group_window: F.lag(last_values).over(group_window),
        resume=lambda local, carryover, window: F.when(
            is_first_row(window), carryover
        ).otherwise(local),
    )


def lead(col: Column | str) -> WindowMeasure:
    """Get the next row's value, or null on a group's last row."""
    return WindowMeasure(
        local=lambda window: F.lead(col).over(window),
        summary=lambda sort_key: F.min_by(col, sort_key),
        carry=lambda first_values, group_window: F.lead(first_values).over(
            group_window
        ),
        resume=lambda local, carryover, window: F.when(
            is_last_row(window), carryover
        ).otherwise(local),
    )


def forward_fill(col: Column) -> WindowMeasure:
    """Get the last non-null value up to and including the current row."""
    return WindowMeasure(
        local=lambda window: F.last(col, ignorenulls=True).over(
            cumulative_frame(window)
        ),
        summary=lambda sort_key: F.max_by(col, F.when(col.isNotNull(), sort_key)),
        carry=lambda last_values, group_window: F.last(
            last_values, ignorenulls=True
        ).over(earlier(group_window)),
        resume=lambda local, carryover, _: F.coalesce(local, carryover),
    )


def preceding_max(col: Column | str) -> WindowMeasure:
    """Compute the maximum over all preceding rows, or null on a group's first row."""
    return WindowMeasure(
        local=lambda window: F.max(col).over(earlier(window)),
        summary=lambda _: F.max(col),
        carry=lambda max_values, group_window: F.max(max_values).over(
            earlier(group_window)
        ),
        resume=lambda local, carryover, _: F.greatest(local, carryover),
    )


def running_total(col: str) -> WindowMeasure:
    """Compute the cumulative sum of a non-null column, including the current row."""
    return WindowMeasure(
        local=lambda window: F.sum(col).over(cumulative_frame(window)),
        summary=lambda _: F.sum(col),
        carry=lambda sums, group_window: F.sum(sums).over(earlier(group_window)),
        resume=lambda local, carryover, _: local + F.zeroifnull(carryover),
    )


def group_total(col: str) -> WindowMeasure:
    """Compute the sum of a column over the entire group."""
    return WindowMeasure(
        local=lambda window: F.sum(col).over(whole(window)),
        summary=lambda _: F.sum(col),
        carry=lambda sums, group_window: F.sum(sums).over(whole(group_window)),
        resume=lambda local, carryover, _: F.coalesce(carryover, local),
    )


def _compute_block_carryover(
    blocks: WindowBlocks, measures: dict[str, WindowMeasure]
) -> DataFrame:
    sort_key = F.struct(*blocks.order)
    summaries_df = (
        blocks.rows.filter(blocks.is_cut)
        .groupBy(*blocks.block_keys)
        .agg(
            *(
                measure.summary(sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    window = Window.partitionBy(*blocks.keys).orderBy(BLOCK_COL)
    carry_cols = (
        measure.carry(F.col(name), window).alias(f"_carried_{name}")
        for name, measure in measures.items()
    )
    return summaries_df.select(*blocks.block_keys, *carry_cols)
