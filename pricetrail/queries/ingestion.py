"""Queries that read raw exports and maintain the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.functions.notation import COMMON_NOTATION
from pricetrail.operators.quality import with_arrival_numbers
from pricetrail.plans import ingest, master
from pricetrail.queries.defaults import export_as_csv, resolve_output_folder
from pricetrail.sources import deliveries
from pricetrail.sources.master_csv import read_master_lines
from pricetrail.sources.tables import read_lines, read_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the master CSV as typed sale lines, numbered in file order."""
    return read_master_lines(spark, export_as_csv(spark, data_dir))


def load_export_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the raw export into a typed table, keeping every line and quarantining the raw text of malformed ones."""
    return ingest.load_export(
        read_table(spark, data_dir, "till_export"),
        resolve_output_folder(spark, out_dir),
    )


def standardise_master_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise the raw export's dates, prices and missing values, logging every repair and failure."""
    export = read_table(spark, data_dir, "till_export")
    return ingest.standardise_master(
        spark, export, resolve_output_folder(spark, out_dir), COMMON_NOTATION
    )


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered files into typed sale lines, regardless of column order."""
    return deliveries.parse_delivery_lines(read_table(spark, data_dir, "export_files"))


def validate_export_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate delivered files, loading accepted files and quarantining rejected ones."""
    return ingest.validate_deliveries(
        read_table(spark, data_dir, "export_files"),
        resolve_output_folder(spark, out_dir),
    )


def missing_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the tills and trading days for which no valid file has arrived."""
    files = read_table(spark, data_dir, "export_files")
    return ingest.report_missing_deliveries(
        files, read_lines(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def infer_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from the delivered files and report when each was seen."""
    return deliveries.infer_column_types(read_table(spark, data_dir, "export_files"))


def merge_till_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the master table and merge new lines, corrections and voids into it."""
    table = master.MasterTable(spark, resolve_output_folder(spark, out_dir, "master"))
    table.create(read_lines(spark, data_dir))
    table.merge(read_table(spark, data_dir, "till_updates"))
    return table.lines()


def time_ordered_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the master table sorted by sale time, and number each line in both event-time and arrival order."""
    sorted_lines = master.rewrite_in_time_order(
        read_lines(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    return with_arrival_numbers(
        sorted_lines.select("line_id", "sold_at", "item", "time_no")
    )


def split_excluded_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Separate house-table and credit sales from regular ones, and account for every line."""
    return master.split_excluded_lines(
        read_lines(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
