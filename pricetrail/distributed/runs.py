"""Collapse ordered groups of any size into runs of equal values (gaps and islands), with one shuffle and one sort.

Runs are computed per block. Only the first and last run of a block can be partial, so those few are merged across
blocks separately, and all other runs only need an offset added to their run number.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.distributed.blocks import BLOCK_COL, WindowBlocks
from pricetrail.distributed.scratch import stage_to_parquet
from pricetrail.functions.windows import is_first_row, is_last_row, cumulative_frame

Aggregations = Mapping[str, Callable[[str], Column]]


def collapse_runs(
    blocks: WindowBlocks,
    value_col: str,
    ahead: Sequence[str] = (),
    totals: Aggregations | None = None,
    counts_as: str | None = None,
) -> DataFrame:
    """Return one row per run of consecutive rows with exactly equal `value_col`. Each null forms its own run.

    Args:
        blocks: The ordered input rows.
        value_col: The column to compare.
        ahead: Columns to copy from the next run's first row, as `next_<name>`.
        totals: Columns to aggregate over the run, each mapped to `F.sum`, `F.min` or `F.max`.
        counts_as: A column holding the `run_no` increment, read from each run's first row. The default increment is 1.

    Returns:
        The columns of each run's first row, with those in `totals` aggregated; `run_no`, 1-based per group;
        `previous_<value_col>`; `next_<name>` for each column in `ahead`; and `is_last`.
    """
    if set(ahead) & set(totals or ()):
        raise ValueError(
            "a column cannot be both aggregated and copied from the next run"
        )
    window = blocks.window
    lagged_df = blocks.rows.withColumn(
        f"previous_{value_col}", F.lag(value_col).over(window)
    )
    step = F.col(counts_as) if counts_as else F.lit(1)
    if totals:
        numbered_df = lagged_df.withColumn(
            "run_no",
            F.sum(F.when(_is_run_start(value_col), step)).over(
                cumulative_frame(window)
            ),
        )
        runs_df = _merge_partial_runs(
            numbered_df, [*blocks.block_keys, "run_no"], value_col, totals
        )
        window = Window.partitionBy(*blocks.block_keys).orderBy("run_no")
    else:
        runs_df = lagged_df.filter(_is_run_start(value_col)).withColumn(
            "run_no", F.sum(step).over(cumulative_frame(window))
        )
    lead_cols = {f"next_{name}": F.lead(name).over(window) for name in ahead} | {
        "is_last": is_last_row(window)
    }
    output_cols = [*blocks.columns, "run_no", f"previous_{value_col}", *lead_cols]
    if blocks.is_cut is None:
        return runs_df.withColumns(lead_cols).select(*output_cols)
    is_boundary = blocks.is_cut & (F.col("_is_first") | F.col("is_last"))
    runs_df = runs_df.withColumns(lead_cols | {"_is_first": is_first_row(window)})
    staged_df = stage_to_parquet(
        runs_df.select(
            *output_cols, BLOCK_COL, "_is_first", is_boundary.alias("_at_edge")
        ),
        "runs",
    )
    return _merge_runs_across_blocks(
        staged_df, blocks, value_col, ahead, totals or {}
    ).select(*output_cols)


def _merge_runs_across_blocks(
    runs_df: DataFrame,
    blocks: WindowBlocks,
    value_col: str,
    ahead: Sequence[str],
    totals: Aggregations,
) -> DataFrame:
    is_first = F.col("_is_first")
    is_last = F.col("is_last")
    run_no = F.col("run_no")
    window = Window.partitionBy(*blocks.keys).orderBy(BLOCK_COL, "run_no")
    lead_cols = {
        f"next_{name}": F.when(is_last, F.lead(name).over(window)).otherwise(
            F.col(f"next_{name}")
        )
        for name in ahead
    } | {"is_last": is_last_row(window)}
    lag_cols = {
        f"previous_{value_col}": F.when(
            is_first, F.lag(value_col).over(window)
        ).otherwise(F.col(f"previous_{value_col}")),
        "_step": run_no - F.when(is_first, 0).otherwise(F.lag(run_no).over(window)),
    }
    boundary_df = (
        runs_df.filter("_at_edge")
        .withColumns(lead_cols | lag_cols)
        .withColumn(
            "_shift",
            F.sum(F.when(_is_run_start(value_col), F.col("_step"))).over(
                cumulative_frame(window)
            )
            - run_no,
        )
    )
    interior_df = blocks.inform(
        runs_df.filter(~F.col("_at_edge")),
        boundary_df.filter(is_first).select(*blocks.block_keys, "_shift"),
    )

    group_run_no = run_no + F.zeroifnull("_shift")
    aggs = {
        **totals,
        **dict.fromkeys(lead_cols, lambda name: F.max_by(name, BLOCK_COL)),
    }
    merged_df = _merge_partial_runs(
        boundary_df.withColumn("run_no", group_run_no),
        [*blocks.keys, "run_no"],
        value_col,
        aggs,
    )
    return interior_df.withColumn("run_no", group_run_no).unionByName(
        merged_df.drop("_step")
    )


def _is_run_start(value_col: str) -> Column:
    return F.coalesce(F.col(value_col) != F.col(f"previous_{value_col}"), F.lit(True))


def _merge_partial_runs(
    df: DataFrame, run_keys: list[str], value_col: str, totals: Aggregations
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in run_keys]
    aggs = (
        (
            totals[name](name)
            if name in totals
            else F.max_by(name, _is_run_start(value_col))
        )
        for name in non_key_cols
    )
    return df.groupBy(*run_keys).agg(*aggs).toDF(*run_keys, *non_key_cols)
