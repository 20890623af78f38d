"""Task, partition and broadcast sizing. These limits affect the query plan but never the result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

TASK_ROWS_SETTING = "spark.pricetrail.taskRows"
PARTITION_ROWS_SETTING = "spark.pricetrail.shareRows"
BROADCAST_BYTES_SETTING = "spark.pricetrail.broadcastBytes"

MIN_TASK_ROWS = 100_000
MAX_TASK_ROWS = 2_000_000
_MIN_PARTITIONS = 8
_DEFAULT_PARTITION_ROWS = 500_000
# Blocks are hash-partitioned, so each task needs several to balance the load.
_BLOCKS_PER_TASK = 4
_MAX_BLOCKS = 65_536
_SAMPLES_PER_BLOCK = 32

_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 16


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy stage with a small input, which AQE would otherwise coalesce."""
    return 2 * spark.sparkContext.defaultParallelism


def get_partition_count(spark: SparkSession, total_rows: int) -> int:
    """Return a partition count that keeps partition size bounded, for stages that hold their rows in memory."""
    rows_per_partition = int(
        spark.conf.get(PARTITION_ROWS_SETTING, str(_DEFAULT_PARTITION_ROWS))
    )
    return max(
        -(-total_rows // rows_per_partition), spark.sparkContext.defaultParallelism
    )


def repartition_for_aggregation(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition `df` into bounded partitions before a high-cardinality aggregation.

    Otherwise, the partial aggregate would hold an entire input split in memory. Partitioning by `keys` avoids another
    shuffle for the aggregation. If any group is too large for one task, keys are salted with the input partition ID.
    """
    spark = df.sparkSession
    total_rows, max_group_rows = _estimate_row_counts(
        draw_pilot_sample(df), F.xxhash64(*keys)
    )
    salt_cols = (
        [F.spark_partition_id()]
        if max_group_rows > task_rows(spark, total_rows)
        else []
    )
    return df.repartition(get_partition_count(spark, total_rows), *keys, *salt_cols)


def task_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the per-task row limit for one group: the configured value, or rows per core clamped to a fixed range."""
    configured_rows = spark.conf.get(TASK_ROWS_SETTING, None)
    if configured_rows:
        return int(configured_rows)
    rows_per_core = total_rows // max(
        spark.sparkContext.defaultParallelism, _MIN_PARTITIONS
    )
    return min(max(rows_per_core, MIN_TASK_ROWS), MAX_TASK_ROWS)


def draw_pilot_sample(df: DataFrame) -> DataFrame:
    """Draw a sample large enough for `draw_block_sample`. Persist the result to avoid scanning `df` twice."""
    return df.sample(_pilot_fraction(df.sparkSession), seed=0)


def draw_block_sample(
    pilot_df: DataFrame, group_key: Column
) -> tuple[DataFrame, int] | None:
    """Downsample the output of `draw_pilot_sample` for splitting skewed groups into blocks.

    Returns the sample and the number of sampled rows per block, or None if every group fits in one task. Block size
    grows when the block count would exceed `_MAX_BLOCKS`, so the sample and any per-block state stay bounded
    regardless of input size.
    """
    spark = pilot_df.sparkSession
    fraction = _pilot_fraction(spark)
    total_rows, max_group_rows = _estimate_row_counts(pilot_df, group_key)
    max_task_rows = task_rows(spark, total_rows)
    if max_group_rows <= max_task_rows:
        return None
    block_rows = max(max_task_rows // _BLOCKS_PER_TASK, total_rows // _MAX_BLOCKS, 1)
    samples_per_block = min(_SAMPLES_PER_BLOCK, block_rows)
    return (
        pilot_df.sample(min(samples_per_block / block_rows / fraction, 1.0), seed=1),
        samples_per_block,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` to check whether it fits the broadcast limit, sizing variable-length values by their string length."""
    row_bytes = F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _estimate_row_counts(pilot_df: DataFrame, group_key: Column) -> list[int]:
    """Estimate the total row count and the largest group's row count from the output of `draw_pilot_sample`."""
    sample_counts = (
        pilot_df.groupBy(group_key).count().agg(F.sum("count"), F.max("count")).first()
    )
    return [
        int((count or 0) / _pilot_fraction(pilot_df.sparkSession))
        for count in sample_counts
    ]


def _pilot_fraction(spark: SparkSession) -> float:
    return min(_SAMPLES_PER_BLOCK * _BLOCKS_PER_TASK / task_rows(spark, 0), 1.0)
