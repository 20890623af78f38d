"""Parquet outputs that are fully overwritten on each job run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricetrail.distributed.files import reserve_output_path, escape_glob


def write_table(
    rows: DataFrame, out_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` as Parquet to `<out_dir>/<name>`, overwriting any previous output, and read the table back."""
    path = f"{out_dir}/{name}"
    reserve_output_path(rows.sparkSession, path)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
