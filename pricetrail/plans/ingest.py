"""Ingestion jobs. Malformed input is quarantined or flagged, never dropped."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.distributed.concurrency import run_concurrently
from pricetrail.functions.notation import Notation
from pricetrail.functions.parsing import HEADERS, malformed_fields, parse_sale_columns
from pricetrail.operators.delivery_gaps import (
    find_missing_deliveries,
    with_till_and_day,
)
from pricetrail.sinks.csv_reports import write_master_csv, write_ordered_csv
from pricetrail.sinks.parquet import write_table
from pricetrail.sources.deliveries import parse_delivery_lines, classify_deliveries
from pricetrail.sources.master_csv import MasterFile, read_master_text

_log = logging.getLogger(__name__)


def load_export(raw_lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse all lines into `typed_lines`, and write the raw text of malformed lines to `quarantine`.

    Returns the typed table. Its `bad_fields` column lists the fields that are null because parsing failed. Malformed
    lines are stored with their `original` text, so the quarantine table can be written without parsing again.
    """
    is_malformed = F.col("bad_fields") != ""
    parsed_lines = (
        raw_lines.select(
            "line_no", *parse_sale_columns(), F.struct(*HEADERS).alias("original")
        )
        .withColumn("bad_fields", malformed_fields(F.col("original")))
        .withColumn("original", F.when(is_malformed, F.col("original")))
    )
    stored_lines = write_table(parsed_lines, out_dir, "typed_lines")
    write_table(
        stored_lines.filter(is_malformed).select("line_no", "original.*", "bad_fields"),
        out_dir,
        "quarantine",
    )
    return stored_lines.drop("original")


def validate_deliveries(deliveries: DataFrame, out_dir: str) -> DataFrame:
    """Write validation results to `verdicts`, valid files' parsed lines to `accepted_lines`, and invalid files to `rejected_files`."""
    validation_results = write_table(
        classify_deliveries(deliveries), out_dir, "verdicts"
    )
    failures = validation_results.filter(F.col("verdict") != "ok").select(
        "file_id", "verdict"
    )
    run_concurrently(
        deliveries.sparkSession,
        lambda: write_table(
            deliveries.join(failures, "file_id"), out_dir, "rejected_files"
        ),
        lambda: write_table(
            parse_delivery_lines(deliveries.join(failures, "file_id", "left_anti")),
            out_dir,
            "accepted_lines",
        ),
    )
    return validation_results


def report_missing_deliveries(
    deliveries: DataFrame, lines: DataFrame, out_dir: str
) -> DataFrame:
    """Return the missing deliveries, and list files with no parseable till and day in their name in `Unrecognised_Files`."""
    unrecognised_files = with_till_and_day(deliveries).filter(
        F.col("day_date").isNull()
    )
    write_ordered_csv(
        unrecognised_files,
        f"{out_dir}/Unrecognised_Files",
        ["file_id"],
        {"file_id": "Id", "file_name": "File"},
    )
    return find_missing_deliveries(deliveries, lines)


def standardise_master(
    spark: SparkSession,
    source: str | DataFrame,
    out_dir: str,
    notation: Notation,
    multiline: bool = False,
) -> DataFrame:
    """Convert a master file to the standard notation, write it to `Standard_Master`, and return the `repairs` log.

    The log has one row per field that was a null marker ('missing'), was reformatted ('converted'), or failed to parse
    and was left unchanged ('unreadable'). `Repair_Counts` aggregates the log. Standardisation is idempotent.

    Args:
        spark: The Spark session.
        source: The path of a master CSV, or its raw lines.
        out_dir: The output folder.
        notation: The source's date and number formats and null markers.
        multiline: Whether quoted CSV fields may contain line breaks.
    """
    raw_notation = Notation(missing_marks=())
    is_path = not isinstance(source, DataFrame)
    lines = (
        read_master_text(spark, MasterFile(source, raw_notation, multiline))
        if is_path
        else source
    )
    repairs, _ = run_concurrently(
        spark,
        lambda: write_table(_build_repair_log(lines, notation), out_dir, "repairs"),
        lambda: write_master_csv(
            lines.withColumns(notation.standard_fields()), f"{out_dir}/Standard_Master"
        ),
    )
    counts = repairs.groupBy("column_name", "outcome").count()
    headers = {"column_name": "Column", "outcome": "Outcome", "count": "Fields"}
    write_ordered_csv(
        counts, f"{out_dir}/Repair_Counts", ["column_name", "outcome"], headers
    )
    for name, _, count in counts.filter(F.col("outcome") == "unreadable").collect():
        _log.warning("%d values of %s are unreadable", count, HEADERS[name])
    return repairs


def _build_repair_log(raw_lines: DataFrame, notation: Notation) -> DataFrame:
    fields = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("old_text"),
            notation.reading(name).alias("read"),
        )
        for name in HEADERS
    )
    raw, parsed = F.col("old_text"), F.col("read")
    is_null_marker = raw.isin(*notation.missing_marks)
    outcome = (
        F.when(is_null_marker, "missing")
        .when(parsed.isNull(), "unreadable")
        .when(parsed != raw, "converted")
    )
    return (
        raw_lines.select("line_no", F.inline(F.array(*fields)))
        .withColumns(
            {
                "new_text": F.when(~is_null_marker, F.coalesce(parsed, raw)),
                "outcome": outcome,
            }
        )
        .filter((raw != "") & F.col("outcome").isNotNull())
        .drop("read")
    )
