"""CSV sinks. Each output is a directory of part files with headers. Reading them in file name order preserves row order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.distributed.blocks import WindowBlocks
from pricetrail.distributed.file_order import text_position_columns
from pricetrail.distributed.files import (
    batched_listing,
    reserve_output_path,
    glob_exists,
    escape_glob,
    resolve_local_path,
    takes_unicode_names,
)
from pricetrail.distributed.joins import lookup_join
from pricetrail.distributed.ordered import with_window_measures, row_number
from pricetrail.distributed.scratch import stage_to_parquet
from pricetrail.distributed.sizing import get_task_count
from pricetrail.functions.notation import to_plain_decimal
from pricetrail.functions.parsing import HEADERS
from pricetrail.sinks.mounted_reports import write_single_parts
from pricetrail.sources.master_csv import SourceError

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Skip checksum files on mounted disks. Each costs as much to write as its CSV, and any edit would invalidate it.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
# Let each task commit its own files. By default the driver moves them all into place, one directory at a time.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": 2}
_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
# Matches names that Spark writes to partition paths without escaping.
_PLAIN_NAME_PATTERN = r"\A[\p{L}\p{N}_.~\-]+\z"

# Output columns and their CSV headers, in file order.
HISTORY_HEADERS = {
    "item": "Item",
    "price": "Price",
    "unit_cost": "cost",
    "valid_from": "ValidFrom",
    "valid_to": "ValidTo",
    "item_type": "Type",
}
CHANGE_LOG_HEADERS = {
    "sold_at": "Date",
    "price": "Price",
    "sale_date": "Sale_Date",
    "change_in_price": "Change_in_Price",
}

_REPORT_SCHEMA = "Item string, Price double, cost int, ValidFrom date, ValidTo date, Type string, report string"


def write_csv(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: object
) -> None:
    """Write `rows` as CSV, overwriting any previous output at `path`. `options` are passed to the DataFrameWriter."""
    reserve_output_path(rows.sparkSession, path)
    writer = rows.write.options(
        **CSV_DIALECT, **_NO_CHECKSUM_OPTIONS, partitionOverwriteMode="static"
    ).options(**options)
    writer.mode("overwrite").partitionBy(*partition_by).csv(path)


def write_ordered_csv(
    rows: DataFrame,
    path: str,
    order: Sequence[Column | str],
    headers: Mapping[str, str],
) -> None:
    """Sort by `order` and write the columns in `headers` under their CSV header names."""
    write_csv(rows.orderBy(*order).select(*_format_output_columns(headers)), path)


def write_master_csv(text_lines: DataFrame, path: str) -> None:
    """Write text lines in the master file layout, sorting by `line_no` and omitting that column."""
    write_csv(
        text_lines.orderBy("line_no").drop("line_no").withColumnsRenamed(HEADERS), path
    )


def write_item_list(catalog: DataFrame, path: str) -> None:
    """Write item names in order of first appearance."""
    write_ordered_csv(catalog, path, ["first_line_id"], {"item": "Item"})


def require_encodable_names(rows: DataFrame, report_name: Column, path: str) -> None:
    """Raise SourceError if the file system at `path` cannot encode a report name, as happens without a UTF-8 locale."""
    if not takes_unicode_names(rows.sparkSession, path):
        if (
            non_ascii_row := rows.filter(report_name.rlike(r"\P{ASCII}"))
            .select(report_name)
            .first()
        ):
            raise SourceError(
                f"the report name {non_ascii_row[0]!a} needs a UTF-8 locale; start Spark with LC_ALL=C.UTF-8"
            )


def write_item_reports(
    rows: DataFrame,
    path: str,
    report_name: Column,
    headers: Mapping[str, str],
    keep_others: bool,
    file_rows: int = 250_000,
) -> None:
    """Write one `report=<name>` partition per value of `report_name`, sorted by `version_no`.

    Opening a file costs far more than writing a row, so reports are hash-partitioned by name to balance tasks. A report
    with more than `file_rows` rows is split into additional part files written by other tasks. If `keep_others` is set,
    existing reports at `path` that receive no new rows are preserved.
    """
    spark = rows.sparkSession
    report_rows = rows.withColumn("report", report_name.cast("string"))
    preserve_existing = keep_others and glob_exists(spark, escape_glob(path))
    local_root = resolve_local_path(spark, path)
    if local_root is None:
        _write_in_parts(report_rows, path, headers, preserve_existing, file_rows)
        return
    reserve_output_path(spark, path)
    if not preserve_existing:
        write_csv(
            report_rows.select("report", *_format_output_columns(headers)).limit(0),
            path,
            ["report"],
            **_NO_SUCCESS_MARKER_OPTIONS,
        )
    skipped_reports = _write_short_reports(report_rows, local_root, headers, file_rows)
    if not skipped_reports.isEmpty():
        remaining_rows = lookup_join(
            report_rows.withColumn("_name", F.struct("report")),
            skipped_reports,
            ["_name"],
            "left_semi",
        )
        _write_in_parts(
            stage_to_parquet(remaining_rows, "long-reports"),
            path,
            headers,
            True,
            file_rows,
        )
    Path(local_root, "_SUCCESS").touch()


def write_sheets(lines: DataFrame, path: str, order: str) -> None:
    """Write preformatted CSV `line` values to one file per `sheet`. Each sheet must include a header that sorts first."""
    sorted_lines = (
        lines.repartition("sheet")
        .sortWithinPartitions("sheet", order)
        .select("sheet", "line")
    )
    # Use a tab separator so that commas in a line do not trigger quoting.
    write_csv(sorted_lines, path, ["sheet"], header=False, sep="\t")


def read_price_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of per-item price reports as history rows, including each row's `report` name."""
    rows = stage_to_parquet(_scan_reports(spark, path), "reports")
    versioned_rows = with_window_measures(
        WindowBlocks.plan(rows, ["report"], ["_file", "_row"]), version_no=row_number()
    )
    return versioned_rows.select("report", "version_no", *HISTORY_HEADERS)


def count_report_rows(spark: SparkSession, path: str) -> DataFrame:
    """Return the row count (`report_rows`) for each `item` in a directory of per-item price reports."""
    return (
        _scan_reports(spark, path)
        .groupBy("item")
        .agg(F.count("*").alias("report_rows"))
    )


def _write_short_reports(
    report_rows: DataFrame, local_root: str, headers: Mapping[str, str], file_rows: int
) -> DataFrame:
    """Write single-file reports with path-safe names to a mounted disk, and return the `_name` of each skipped report."""
    is_path_safe = F.coalesce(F.col("report").rlike(_PLAIN_NAME_PATTERN), F.lit(False))
    is_eligible = is_path_safe & (F.col("version_no") <= file_rows)
    ineligible_reports = stage_to_parquet(
        report_rows.filter(~is_eligible).select("report").distinct(), "other-reports"
    )
    dialect = {option: str(value) for option, value in CSV_DIALECT.items()}
    header, line = (
        F.to_csv(F.struct(*columns), dialect)
        for columns in (map(F.lit, headers.values()), _format_output_columns(headers))
    )
    skipped_reports = (
        report_rows.filter(is_eligible)
        .select("report", "version_no", F.coalesce(line, F.lit("")).alias("line"))
        .unionByName(ineligible_reports.filter(is_path_safe), allowMissingColumns=True)
        .repartition(get_task_count(report_rows.sparkSession), "report")
        .sortWithinPartitions("report", "version_no")
        .select("report", header.alias("header"), "line")
        .mapInArrow(partial(write_single_parts, local_root), "report string")
    )
    return stage_to_parquet(
        skipped_reports.union(ineligible_reports.filter(~is_path_safe)).select(
            F.struct("report").alias("_name")
        ),
        "undone-reports",
    )


def _write_in_parts(
    report_rows: DataFrame,
    path: str,
    headers: Mapping[str, str],
    preserve_existing: bool,
    file_rows: int,
) -> None:
    """Write reports of any size and name to any file system, overwriting each report's partition."""
    in_first_part = F.col("version_no") <= file_rows
    first_parts = report_rows.filter(in_first_part).repartition(
        get_task_count(report_rows.sparkSession), "report"
    )
    # Partition IDs follow union order and determine part file names, so later parts sort after the first.
    later_parts = report_rows.filter(~in_first_part).repartitionByRange(
        "report", "version_no"
    )
    sorted_rows = first_parts.unionByName(later_parts).sortWithinPartitions(
        "report", "version_no"
    )
    options = (
        {"partitionOverwriteMode": "dynamic"}
        if preserve_existing
        else _TASK_COMMIT_OPTIONS
    )
    write_csv(
        sorted_rows.select("report", *_format_output_columns(headers)),
        path,
        ["report"],
        **options,
    )


def _scan_reports(spark: SparkSession, path: str) -> DataFrame:
    with batched_listing(spark):
        raw_rows = (
            spark.read.schema(_REPORT_SCHEMA)
            .options(**CSV_DIALECT, multiLine=True)
            .csv(escape_glob(path))
        )
    columns = (F.col(header).alias(name) for name, header in HISTORY_HEADERS.items())
    # Every report has an item, so an empty item field means an empty string rather than null.
    return raw_rows.select(*columns, "report", *text_position_columns()).fillna(
        {"item": ""}
    )


def _format_output_columns(headers: Mapping[str, str]) -> list[Column]:
    """Alias columns to their CSV headers and format prices as plain decimals.

    Spark would write very large or small prices in scientific notation, which a till's parser may reject.
    """
    formatted_columns = {
        name: to_plain_decimal(F.col(name)) if name == "price" else F.col(name)
        for name in headers
    }
    return [formatted_columns[name].alias(header) for name, header in headers.items()]
