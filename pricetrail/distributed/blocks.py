"""Range-partition ordered groups into blocks small enough for a single task.

A Spark window sends each group to one task, which fails under heavy skew, such as one item with a third of all rows.
This module samples the data to find oversized groups and pick range boundaries, so that windows can run per block.
Boundaries use the full sort key, so even many rows with the same timestamp are spread across blocks. If no group is
oversized, nothing is split and the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricetrail.distributed.sizing import draw_block_sample, draw_pilot_sample

BLOCK_COL = "_block"


@dataclass(frozen=True)
class WindowBlocks:
    """A DataFrame prepared for window functions with bounded partition sizes.

    Attributes:
        rows: The input plus its sort key columns and, if any group is split, `BLOCK_COL`, increasing in sort order.
        columns: The original input columns.
        keys: The grouping columns.
        order: The sort key columns.
        is_cut: Whether a row's group is split into multiple blocks; None if no group is split.
    """

    rows: DataFrame
    columns: list[str]
    keys: list[str]
    order: list[str]
    is_cut: Column | None

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        pilot: DataFrame | None = None,
    ) -> WindowBlocks:
        """Choose the block boundaries. This samples `df`, so materialize it first if it is expensive to compute.

        Args:
            df: The rows to group.
            keys: The grouping columns. If empty, all rows form one group.
            order: The sort key, ascending with nulls first. Must be unique within each group.
            pilot: A `draw_pilot_sample` result for `df`, or for a cheaper table with similar keys and sort values.
        """
        sort_exprs = {
            f"_by_{i}": col for i, col in enumerate(order) if not isinstance(col, str)
        }
        sort_cols = [
            col if isinstance(col, str) else f"_by_{i}" for i, col in enumerate(order)
        ]
        group_hash = F.xxhash64(*keys) if keys else F.lit(0)
        range_key = F.struct(group_hash.alias("_group"), *sort_cols)
        sample_df = draw_pilot_sample(df) if pilot is None else pilot
        boundaries = _compute_block_boundaries(
            sample_df.withColumns(sort_exprs).select(range_key.alias("place"))
        )
        prepared_df = df.withColumns(sort_exprs)
        is_split = None
        if len(boundaries):
            prepared_df = _with_block_id(prepared_df, range_key, boundaries)
            is_split = group_hash.isin(boundaries.field("_group").unique().to_pylist())
        return cls(prepared_df, df.columns, list(keys), sort_cols, is_split)

    @property
    def block_keys(self) -> list[str]:
        """The columns that identify a block."""
        return self.keys if self.is_cut is None else [*self.keys, BLOCK_COL]

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by block and ordered by the sort key."""
        return Window.partitionBy(*self.block_keys).orderBy(*self.order)

    def inform(self, df: DataFrame, per_block_df: DataFrame) -> DataFrame:
        """Left join `df` to `per_block_df`, which has one row per block of the split groups."""
        keyed_df = per_block_df.withColumn(
            "_receiver", F.struct(*self.block_keys)
        ).drop(*self.block_keys)
        join_conditions = [
            F.col(key).eqNullSafe(F.col("_receiver")[key]) for key in self.block_keys
        ]
        # Safe to broadcast: at most two rows per boundary, and `draw_block_sample` caps the number of boundaries.
        return df.join(F.broadcast(keyed_df), join_conditions, "left").drop("_receiver")


def _compute_block_boundaries(range_keys_df: DataFrame) -> pa.Array:
    """Return the range key at the end of each full block, in ascending order."""
    block_sample = draw_block_sample(range_keys_df, F.col("place._group"))
    if block_sample is None:
        return pa.array([])
    sample_df, samples_per_block = block_sample
    ranked_df = sample_df.withColumn(
        "nth", F.row_number().over(Window.partitionBy("place._group").orderBy("place"))
    )
    boundaries_df = ranked_df.filter(F.col("nth") % samples_per_block == 0).agg(
        F.sort_array(F.collect_list("place"))
    )
    return boundaries_df.toArrow()[0][0].values


def _with_block_id(df: DataFrame, range_key: Column, bounds: pa.Array) -> DataFrame:
    """Add a block id, the number of boundaries at or below each row's range key, using an unrolled binary search.

    Each tree level is a scalar subquery. Inlining many boundaries as literals would bloat the plan and every task.
    """
    strides = [2**level for level in reversed(range(len(bounds).bit_length()))]
    levels = {
        f"every_{stride}": pa.array(
            [bounds[stride - 1 :: 2 * stride]], pa.list_(bounds.type)
        )
        for stride in strides
    }
    tree_df = df.sparkSession.createDataFrame(pa.table(levels))
    df = df.withColumns({"_place": range_key, BLOCK_COL: F.lit(0)})
    for level in levels:
        in_right_subtree = F.get(
            tree_df.select(level).scalar(), F.col(BLOCK_COL)
        ) <= F.col("_place")
        df = df.withColumn(
            BLOCK_COL, 2 * F.col(BLOCK_COL) + F.when(in_right_subtree, 1).otherwise(0)
        )
    # The optimizer traces a join key back through every step, doubling its work each time. `explode` acts as a barrier.
    return df.drop("_place").withColumn(BLOCK_COL, F.explode(F.array(BLOCK_COL)))
