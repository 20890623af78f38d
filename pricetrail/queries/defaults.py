"""Default parameters, inputs and folders for the predefined queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from pricetrail.distributed.scratch import new_scratch_path
from pricetrail.sinks.csv_reports import write_master_csv
from pricetrail.sources.master_csv import MasterFile
from pricetrail.sources.tables import read_table

# The item that managers check most often, its price floor, and the trading day under review.
CHECKED_ITEM = "Drovnash Ember Btl"
CHECKED_FLOOR = 80.0
CHECKED_DAY = date(2025, 5, 8)


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, *subfolders: str
) -> str:
    """Return `out_dir`, defaulting to a new path on shared scratch storage, with any `subfolders` appended."""
    return "/".join([out_dir or new_scratch_path(spark, "output"), *subfolders])


def export_as_csv(spark: SparkSession, data_dir: str) -> MasterFile:
    """Reconstruct the master CSV from the `till_export` table. Fields may contain line breaks."""
    path = new_scratch_path(spark, "master-csv")
    write_master_csv(read_table(spark, data_dir, "till_export"), path)
    return MasterFile(path, multiline=True)
