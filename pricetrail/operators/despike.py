"""Iteratively remove short-lived spikes and dips from a price history until only stable prices remain.

Each pass removes all weak runs at once and merges adjacent runs with equal prices. An item can need thousands of
passes, so they execute inside tasks, on runs that Spark has already built from the lines. An item with too many runs
for one task is split into overlapping blocks. Each block is despiked independently, only the passes known to be correct
in every block are applied, and the process repeats on the much smaller remainder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.blocks import WindowBlocks
from pricetrail.distributed.joins import LookupTable
from pricetrail.distributed.runs import collapse_runs
from pricetrail.distributed.scratch import materialize
from pricetrail.distributed.sizing import MAX_TASK_ROWS, task_rows
from pricetrail.operators.peeling import NEVER_REMOVED, lasting_runs, peel_block
from pricetrail.operators.runs import build_price_runs

_RUN_SCHEMA = (
    "item string, run_no bigint, price double, first_sold_at timestamp_ntz, last_sold_at timestamp_ntz, "
    "line_count bigint"
)
_DESPIKE_STATE_SCHEMA = (
    f"{_RUN_SCHEMA}, is_last boolean, removed_in bigint, sure_until bigint"
)
_COLUMNS = ("item", "run_no", "price", "first_sold_at", "last_sold_at", "line_count")


def despike_runs(lines: DataFrame, spike_hours: int = 24) -> DataFrame:
    """Remove weak runs until none remain, and return each item's remaining runs with their line counts.

    A run is weak if it is neither first nor last, spans less than `spike_hours`, and has fewer lines than the previous
    run and no more than the next run.
    """
    runs = materialize(build_price_runs(lines).select(*_COLUMNS, "is_last"))
    block_size = max(task_rows(runs.sparkSession, runs.count()), 2)
    results = []
    while not (overflow := runs.filter(F.col("run_no") == block_size + 1)).isEmpty():
        oversized_items = LookupTable(overflow.select("item"), ["item"])
        results.append(
            _despike_per_item(oversized_items.join(runs, "left_anti"), spike_hours)
        )
        converged, runs = _despike_in_blocks(
            oversized_items.join(runs, "left_semi"), block_size, spike_hours
        )
        results.append(converged)
        # Items that are still oversized shrink slowly, so widen the overlap to cover more passes per iteration.
        block_size = min(2 * block_size, MAX_TASK_ROWS)
    return reduce(DataFrame.unionByName, results, _despike_per_item(runs, spike_hours))


def _despike_per_item(runs: DataFrame, spike_hours: int) -> DataFrame:
    return (
        runs.select(*_COLUMNS)
        .groupBy("item")
        .applyInArrow(
            lambda item_runs: lasting_runs(spike_hours, item_runs), _RUN_SCHEMA
        )
    )


def _despike_in_blocks(
    runs: DataFrame, block_size: int, spike_hours: int
) -> tuple[DataFrame, DataFrame]:
    """Apply at least one pass to oversized items. Return the runs of converged items (no weak runs) and of the rest."""
    overlap = max(block_size // 4, 2)
    owner_block, first_block, last_block = (
        F.floor((F.col("run_no") - 1 + offset) / block_size)
        for offset in (0, -overlap, overlap)
    )
    block_results = materialize(
        runs.withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .withColumn("is_own", F.col("block") == owner_block)
        .groupBy("item", "block")
        .applyInArrow(
            lambda block: peel_block(spike_hours, block), _DESPIKE_STATE_SCHEMA
        )
    )
    progress = block_results.groupBy("item").agg(
        F.min("sure_until").alias("passes"), F.min("removed_in").alias("first_pass")
    )
    with_progress = LookupTable(progress, ["item"]).join(block_results)
    is_converged = F.col("first_pass") > 1
    is_retained = (F.col("removed_in") == NEVER_REMOVED) | (
        F.col("removed_in") > F.col("passes")
    )
    return with_progress.filter(is_converged).select(*_COLUMNS), materialize(
        _merge_adjacent_runs(with_progress.filter(~is_converged & is_retained))
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge consecutive runs with the same price and renumber them."""
    blocks = WindowBlocks.plan(
        runs.select(*_COLUMNS).withColumnRenamed("run_no", "place"), ["item"], ["place"]
    )
    merged = collapse_runs(
        blocks, "price", totals={"line_count": F.sum, "last_sold_at": F.max}
    )
    return merged.select(*_COLUMNS, "is_last")
