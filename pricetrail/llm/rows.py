"""Helpers for joining results back to their source documents, regardless of any extra columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.sizing import fits_broadcast


def row_key() -> Column:
    """Build a join key from the id and text hash, which distinguishes documents even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized table is small, else a sort-merge join, where Spark handles skew."""
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def join_on_key(
    left: DataFrame, key: Column, right: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `left` to the `key` column of `right`, whose other columns replace any with the same name."""
    temp_name = temp_column_name()
    renamed = right.withColumnRenamed("key", temp_name)
    return (
        left.drop(*renamed.columns)
        .join(renamed, key == F.col(temp_name), how)
        .drop(temp_name)
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_name = temp_column_name()
    with_struct = df.withColumn(temp_name, struct_col)
    fields = {
        name: F.col(temp_name)[name]
        for name in with_struct.schema[temp_name].dataType.names
    }
    return with_struct.withColumns(fields).drop(temp_name)


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"
