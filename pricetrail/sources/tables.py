"""Schemas and readers for a data folder's Parquet tables. Each is `<name>.parquet`, either a file or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.distributed.files import escape_glob

SALE_FIELDS = "sold_at timestamp_ntz, day_date date, item string, price double, table_no int, payment string"
TEXT_FIELDS = "sold_at string, day_date string, item string, price string, table_no string, payment string"

SCHEMAS = {
    "till_lines": f"line_id bigint, {SALE_FIELDS}",
    "till_export": f"line_no bigint, {TEXT_FIELDS}",
    "till_updates": f"update_id bigint, line_id bigint, change_kind string, {SALE_FIELDS}",
    "export_files": "file_id bigint, file_name string, received_at timestamp_ntz, csv_text string",
    "past_reports": (
        "row_id bigint, item string, price double, unit_cost int, valid_from date, valid_to date, item_type string"
    ),
    "price_requests": "request_id bigint, item string, on_day date",
    "item_watchlist": "entry_id bigint, item string, floor_price double",
    "line_reviews": "review_id bigint, line_id bigint, off_menu int",
    "name_reviews": "pair_id bigint, item_a string, item_b string, same_product int",
}

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed master table of sale lines."""
    return read_table(spark, data_dir, "till_lines")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing and new files. By default, micro-batch size scales with cluster parallelism."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # By default, Spark ignores files over a week older than the newest. Streaming a single file requires a glob.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    )
