"""Match days to date intervals with an equi-join, using dyadic interval decomposition.

Days are grouped into aligned blocks of 1, 2, 4, ... days. An interval is the disjoint union of at most two blocks of
each length, and a day belongs to exactly one block of each length. A day is therefore inside an interval if and only
if they share a block, and they never share more than one. Intervals can be pre-aggregated per block before the join,
which keeps the cost linear no matter how many of them overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_KEYS = ("level", "block")


def max_block_level(start_date: Column, end_date: Column) -> Column:
    """Return the level of the longest block that can fit in a non-empty interval. A level n block spans 2**n days."""
    return F.length(F.bin(_epoch_day(end_date) - _epoch_day(start_date) + 1)) - 1


def explode_interval_blocks(
    df: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Explode each inclusive interval into one row per block. Drop intervals that are empty or have a null bound."""
    levels = F.sequence(F.lit(0), max_block_level(start_date, end_date))
    start = _block_index(_epoch_day(start_date) - 1) + 1
    stop = _block_index(_epoch_day(end_date) + 1)
    # Blocks start .. stop - 1 lie inside the interval. All but the unpaired ones at the ends merge into longer blocks.
    unpaired = F.array(
        F.when(F.pmod(start, F.lit(2)) == 1, start),
        F.when(F.pmod(stop, F.lit(2)) == 1, stop - 1),
    )
    return (
        df.filter(start_date <= end_date)
        .withColumn("level", F.explode(levels))
        .filter(start < stop)
        .withColumn("block", F.explode(unpaired))
        .filter(F.col("block").isNotNull())
    )


def explode_day_blocks(
    df: DataFrame, date_col: Column, highest_level: int
) -> DataFrame:
    """Explode each date into one row per block that contains it, up to `highest_level`."""
    levels = F.sequence(F.lit(0), F.lit(highest_level))
    return df.withColumn("level", F.explode(levels)).withColumn(
        "block", _block_index(_epoch_day(date_col))
    )


def _epoch_day(date_col: Column) -> Column:
    return F.unix_date(date_col).cast("long")


def _block_index(epoch_day: Column) -> Column:
    return F.call_function("shiftright", epoch_day, F.col("level"))
