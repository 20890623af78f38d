"""Load folders of archived CSV reports into a single history table.

An archive may contain report job outputs, or their single-file equivalents: '<tag>_Items.csv' and one file per item.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.distributed.blocks import WindowBlocks
from pricetrail.distributed.file_order import natural_sort_key
from pricetrail.distributed.joins import lookup_join
from pricetrail.distributed.ordered import with_window_measures, row_number
from pricetrail.distributed.scratch import materialize, stage_to_parquet
from pricetrail.functions.csv_text import csv_fields, csv_records
from pricetrail.operators.history import HISTORY_COLUMNS
from pricetrail.operators.selection import replace_nan_with_null
from pricetrail.sinks.csv_reports import HISTORY_HEADERS, write_ordered_csv
from pricetrail.sinks.parquet import write_table
from pricetrail.sources.csv_folder import read_csv_files

_log = logging.getLogger(__name__)

_TYPES = {
    "price": "double",
    "unit_cost": "int",
    "valid_from": "date",
    "valid_to": "date",
}
# Job outputs to skip because they duplicate the report data or are not price reports.
_OTHER_OUTPUTS_PATTERN = r"_(Combined_Price_History|Name_Clashes|Report_Index)(\.(?i:csv)$|/)|/Change_Log(s|_Index)/"
_FILE_SUFFIX_PATTERN = r"(/part-[0-9]+-[^/]*)?\.(?i:csv)$"
_ITEM_LIST_PATTERN = r"/([^/=]*)(_|%5F)Items$"


def load_report_archive(
    spark: SparkSession, folders: Sequence[str], out_dir: str, table: str = "history"
) -> DataFrame:
    """Load the records of all reports under `folders` into a table in `out_dir`, and return it.

    `version_no` is a record's position in its report. An item that is on an item list but has no readable report gets
    one row with `version_no` 0. Reports are deduplicated by item and type, keeping the most recently modified. Files
    that are neither a report nor an item list, or contain a malformed record, are skipped and listed in `Unreadable_Files`.
    """
    files = reduce(
        DataFrame.unionByName,
        (read_csv_files(spark, folder, _OTHER_OUTPUTS_PATTERN) for folder in folders),
    )
    records = stage_to_parquet(
        _records(files.dropDuplicates(["path"]) if len(folders) > 1 else files),
        "archive",
    )
    errors = records.filter(F.col("fault").isNotNull()).groupBy("output", "path")
    errors = materialize(
        errors.agg(F.min_by("fault", F.zeroifnull("record_no")).alias("fault"))
    )
    write_ordered_csv(
        errors,
        f"{out_dir}/Unreadable_Files",
        ["path"],
        {"path": "File", "fault": "Fault"},
    )
    if unreadable_count := errors.count():
        _log.warning(
            "%d files cannot be read; see %s/Unreadable_Files",
            unreadable_count,
            out_dir,
        )

    valid_records = lookup_join(
        records.filter(F.col("record_no").isNotNull()),
        errors.select("output"),
        ["output"],
        "left_anti",
    )
    report_records = valid_records.filter(~F.col("is_list"))
    report_keys = ["item_type", "item"]
    latest_outputs = materialize(
        report_records.groupBy(*report_keys).agg(
            F.max(F.struct("modified_at", "output")).output.alias("output")
        )
    )
    latest_records = lookup_join(
        report_records, latest_outputs, [*report_keys, "output"], "left_semi"
    )
    versions = with_window_measures(
        WindowBlocks.plan(
            latest_records, report_keys, [natural_sort_key("path"), "record_no"]
        ),
        version_no=row_number(),
    )
    unmatched_items = (
        valid_records.filter("is_list")
        .select(*report_keys)
        .distinct()
        .join(latest_outputs, report_keys, "left_anti")
    )
    history = versions.unionByName(
        unmatched_items.withColumn("version_no", F.lit(0)), allowMissingColumns=True
    )
    return write_table(
        replace_nan_with_null(history).select(*HISTORY_COLUMNS), out_dir, table
    )


def _records(files: DataFrame) -> DataFrame:
    """Parse files into one typed row per record, with the `output` its file belongs to. A file with no records yields one row."""
    header, fields = F.col("header"), F.col("fields")
    raw_cols = {name: F.get(fields, i) for i, name in enumerate(HISTORY_HEADERS)}
    typed_cols = {
        name: raw_cols[name].try_cast(data_type) for name, data_type in _TYPES.items()
    }
    is_item_list = (header == F.lit(["Item"])) & F.col("output").rlike(
        _ITEM_LIST_PATTERN
    )
    is_malformed = F.size(fields) != F.size(header)
    for name in _TYPES:
        is_malformed |= (raw_cols[name] != "") & typed_cols[name].isNull()
    error_message = (
        F.when(header.isNull(), "it is empty")
        .when(
            ~is_item_list & (header != F.lit(list(HISTORY_HEADERS.values()))),
            "it is neither a report nor an item list",
        )
        .when(
            fields.isNotNull() & is_malformed,
            F.format_string("record %d is malformed", "record_no"),
        )
    )
    return (
        files.withColumns(
            {
                "records": csv_records("csv_text"),
                "output": F.regexp_replace("path", _FILE_SUFFIX_PATTERN, ""),
            }
        )
        .withColumn("header", csv_fields(F.get("records", 0)))
        .select(
            "*",
            F.posexplode_outer(F.slice("records", 2, F.size("records"))).alias(
                "offset", "record"
            ),
        )
        .withColumns(
            {"record_no": F.col("offset") + 1, "fields": csv_fields(F.col("record"))}
        )
        .withColumns(
            {
                **typed_cols,
                "item": raw_cols["item"],
                "is_list": is_item_list,
                "fault": error_message,
            }
        )
        .withColumn(
            "item_type",
            F.when(F.col("is_list"), _extract_item_list_tag()).otherwise(
                raw_cols["item_type"]
            ),
        )
        .select(
            "path",
            "output",
            "modified_at",
            "record_no",
            "is_list",
            "fault",
            *HISTORY_HEADERS,
        )
    )


def _extract_item_list_tag() -> Column:
    encoded_tag = F.regexp_extract("output", _ITEM_LIST_PATTERN, 1)
    return F.coalesce(
        F.try_url_decode(F.replace(encoded_tag, F.lit("+"), F.lit("%2B"))), encoded_tag
    )
