"""Read a folder of small CSV files as one row per file, without silently skipping any."""

from __future__ import annotations

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.distributed.files import (
    batched_listing,
    glob_exists,
    list_hidden_files,
    escape_glob,
    get_modification_time_ms,
)
from pricetrail.sources.master_csv import SourceError


def read_csv_files(
    spark: SparkSession, folder: str, exclude_regex: str | None = None
) -> DataFrame:
    """Return the `path`, `modified_at` and `csv_text` of each '.csv' file (case-insensitive) under `folder`.

    Files whose path matches `exclude_regex` are not opened. Raises `SourceError` if a file is hidden from Spark
    because its name or a parent folder's name starts with '_' or '.'.
    """
    if not glob_exists(spark, escape_glob(folder)):
        raise SourceError(f"{folder} does not exist")
    if hidden := next(
        (
            path
            for path in list_hidden_files(spark, folder)
            if path.lower().endswith(".csv")
        ),
        None,
    ):
        raise SourceError(
            f"{hidden} cannot be read while a part of its path starts with '_' or '.'; rename it"
        )
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.[cC][sS][vV]", recursiveFileLookup=True
    )
    with batched_listing(spark):
        scan_df = reader.load(escape_glob(folder))
    uri = F.col("_metadata.file_path")
    files = (
        scan_df.filter(~uri.rlike(exclude_regex)) if exclude_regex else scan_df
    ).select(
        "path",
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("csv_text"),
    )
    empty_files = _list_empty_files(scan_df)
    return files.unionByName(
        empty_files.filter(~F.col("path").rlike(exclude_regex))
        if exclude_regex
        else empty_files
    )


def _list_empty_files(scan_df: DataFrame) -> DataFrame:
    """Return a row for each zero-byte file, since Spark lists these files but does not scan them."""
    spark = scan_df.sparkSession

    def create_df(rows: list[dict], **types: pa.DataType) -> DataFrame:
        return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(types)))

    files = [
        {"uri": uri, "path": unquote(uri).replace("file:///", "file:/", 1)}
        for uri in scan_df.inputFiles()
    ]
    empty_files = create_df(files, uri=pa.string(), path=pa.string()).join(
        scan_df.select("path"), "path", "left_anti"
    )
    mtimes = [
        {"path": row.path, "millis": get_modification_time_ms(spark, row.uri)}
        for row in empty_files.collect()
    ]
    return create_df(mtimes, path=pa.string(), millis=pa.int64()).select(
        "path",
        F.timestamp_millis("millis").alias("modified_at"),
        F.lit("").alias("csv_text"),
    )
