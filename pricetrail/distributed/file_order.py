"""Assign row numbers in file order without shuffling the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.distributed.scratch import materialize
from pricetrail.functions.windows import cumulative_frame


def text_position_columns() -> list[Column]:
    """Return row position columns for a text or CSV scan. They are valid for one scan only, so materialize them."""
    return _places(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())


def parquet_position_columns() -> list[Column]:
    """Return row position columns for a Parquet scan."""
    return _places(F.lit(0), F.col("_metadata.row_index"))


def with_file_order_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Replace the position columns with `output_col`, a 1-based row number across all files in path order.

    Rows within a file split are already numbered consecutively, so each split only needs an offset. The window and
    the broadcast have one row per split, a list that Spark already holds on the driver to plan the scan. If rows were
    filtered out after positions were assigned, the numbers have gaps but preserve the order.
    """
    split_keys = ["_file", "_split"]
    split_size = F.max("_row") - F.min("_row") + 1
    splits_df = df.groupBy(*split_keys).agg(
        split_size.alias("size"), F.max("_row").alias("last_row")
    )
    last_row_number = F.sum("size").over(
        cumulative_frame(Window.orderBy(natural_sort_key("_file"), *split_keys))
    )
    offsets_df = materialize(
        splits_df.select(
            *split_keys, (last_row_number - F.col("last_row")).alias("_offset")
        )
    )
    numbered_df = df.join(F.broadcast(offsets_df), split_keys).withColumn(
        output_col, F.col("_row") + F.col("_offset")
    )
    return numbered_df.drop(*split_keys, "_row", "_offset")


def natural_sort_key(col_name: str) -> Column:
    """Return a sort key that zero-pads numbers, so that part 9 sorts before part 10."""
    return F.regexp_replace(
        F.regexp_replace(col_name, "([0-9]+)", "0" * 12 + "$1"), "0*([0-9]{12,})", "$1"
    )


def _places(split_start: Column, row_index: Column) -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("_file"),
        split_start.alias("_split"),
        row_index.alias("_row"),
    ]
