"""Read, parse and validate CSV files delivered by tills. Each delivery row holds one file with its own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.csv_text import csv_fields, csv_lines
from pricetrail.functions.parsing import (
    DECIMAL_PATTERN,
    HEADERS,
    INTEGER_PATTERN,
    is_malformed,
    matches,
    present,
    parse_sale_columns,
)
from pricetrail.sources.csv_folder import read_csv_files
from pricetrail.sources.master_csv import REQUIRED_HEADERS

# Column types from narrowest to widest; each can represent the values of the preceding types.
_TYPES = ("empty", "integer", "double", "string")

_CHUNK_RECORDS = 2_000


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files under `folder`, using the path hash as `file_id` and modification time as `received_at`."""
    return read_csv_files(spark, folder).select(
        F.xxhash64("path").alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modified_at").cast("timestamp_ntz").alias("received_at"),
        "csv_text",
    )


def parse_delivery_text(deliveries: DataFrame) -> DataFrame:
    """Return one row per record, with the delivery metadata, a 1-based `record_no` and the six sale fields as strings.

    Fields are mapped using each file's own header. Absent columns and missing values are null; extra fields are
    ignored.
    """
    records = _records(deliveries).filter(F.col("record_no").isNotNull())
    return records.withColumns(_map_fields_by_header()).drop("header", "fields")


def parse_delivery_lines(deliveries: DataFrame) -> DataFrame:
    """Parse each delivery record into a typed sale line. Malformed values become null."""
    return parse_delivery_text(deliveries).select(
        "file_id", "record_no", *parse_sale_columns()
    )


def classify_deliveries(deliveries: DataFrame) -> DataFrame:
    """Label each delivery 'ok' or with its first error: 'empty', 'missing_column', 'surplus_fields' or 'bad_day'.

    A malformed trading day rejects the file. A malformed sale time is only counted, since the timestamp is nullable.
    """
    header = F.col("header")
    has_missing_column = (
        F.size(F.array_except(F.lit(list(REQUIRED_HEADERS)), header)) > 0
    )
    malformed_day_count = F.count_if(is_malformed("day_date"))
    status = (
        F.when(F.bool_or(header.isNull()), "empty")
        .when(F.bool_or(has_missing_column), "missing_column")
        .when(F.bool_or(F.size("fields") > F.size(header)), "surplus_fields")
        .when(malformed_day_count > 0, "bad_day")
        .otherwise("ok")
    )
    return (
        _records(deliveries)
        .withColumns(_map_fields_by_header())
        .groupBy("file_id")
        .agg(
            status.alias("verdict"),
            F.count("record_no").alias("record_count"),
            malformed_day_count.alias("bad_days"),
            F.count_if(is_malformed("sold_at")).alias("bad_times"),
        )
    )


def infer_column_types(deliveries: DataFrame) -> DataFrame:
    """Infer each file's column types and count files per column name and type to detect schema drift."""
    cells = _records(deliveries).select(
        "*", F.posexplode("header").alias("place", "column_name")
    )
    value = present(F.get("fields", F.col("place")))
    type_rank = (
        F.when(value.isNull(), 0)
        .when(matches(value, INTEGER_PATTERN), 1)
        .when(matches(value, DECIMAL_PATTERN), 2)
        .otherwise(3)
    )
    columns = cells.groupBy("file_id", "received_at", "place", "column_name").agg(
        F.max(type_rank).alias("width")
    )
    return columns.groupBy(
        "column_name", F.get(F.lit(list(_TYPES)), F.col("width")).alias("inferred_type")
    ).agg(
        F.count_distinct("file_id").alias("file_count"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def _records(deliveries: DataFrame) -> DataFrame:
    """Explode files into records with `header`, `record_no` and `fields`. A file with none yields one null record.

    Files are chunked and repartitioned before their fields are split, so one very large file does not cause task skew.
    """
    passthrough_cols = [name for name in deliveries.columns if name != "csv_text"]
    last_record = F.greatest(F.size("lines") - 1, F.lit(1))
    chunks = (
        deliveries.select(*passthrough_cols, csv_lines("csv_text").alias("lines"))
        .withColumn(
            "first_record",
            F.explode(F.sequence(F.lit(1), last_record, F.lit(_CHUNK_RECORDS))),
        )
        .select(
            *passthrough_cols,
            "first_record",
            F.get("lines", 0).alias("header"),
            F.slice("lines", F.col("first_record") + 1, _CHUNK_RECORDS).alias("lines"),
        )
        .repartition("file_id", "first_record")
        .withColumn("header", csv_fields(F.col("header")))
    )
    return chunks.select(
        "*", F.posexplode_outer("lines").alias("offset", "line")
    ).select(
        *passthrough_cols,
        "header",
        (F.col("first_record") + F.col("offset")).cast("long").alias("record_no"),
        csv_fields(F.col("line")).alias("fields"),
    )


def _map_fields_by_header() -> dict[str, Column]:
    return {
        name: present(
            F.get("fields", F.array_position("header", header).cast("int") - 1)
        )
        for name, header in HEADERS.items()
    }
