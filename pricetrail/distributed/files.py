"""File operations that Spark's readers and writers do not cover, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from pricetrail.distributed.sizing import get_task_count

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for `path`, using the session's configuration and credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def reserve_output_path(spark: SparkSession, path: str) -> None:
    """Mark a path as an output that reruns may overwrite. Raise FileExistsError if it exists without a marker.

    The marker is a hidden file next to the output, so it survives an interrupted write.
    """
    fs, target = resolve_hadoop_path(spark, path)
    _, marker = resolve_hadoop_path(
        spark,
        f"{fs.makeQualified(target).getParent().toString()}/.{target.getName()}.output",
    )
    if not fs.exists(marker):
        if fs.exists(target):
            raise FileExistsError(
                f"{path} exists and is not an earlier output of pricetrail"
            )
        fs.createNewFile(marker)


def resolve_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the absolute OS path if `path` is on the local file system, otherwise None."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism so each task lists many directories, unless it is already configured."""
    if spark.conf.get(_LISTING_TASKS_SETTING, None):
        yield
        return
    spark.conf.set(_LISTING_TASKS_SETTING, str(get_task_count(spark)))
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_TASKS_SETTING)


def takes_unicode_names(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory supports Unicode file names. For local paths, the JVM needs a UTF-8 locale."""
    fs, _ = resolve_hadoop_path(spark, directory)
    return (
        fs.getUri().getScheme() != "file"
        or spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
    )


def list_hidden_files(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the files under a directory that Spark's readers skip because a path component starts with '_' or '.'."""
    fs, _ = resolve_hadoop_path(spark, directory)
    glob_prefix = escape_glob(directory)
    while glob_exists(spark, f"{glob_prefix}/*"):
        for status in fs.globStatus(
            resolve_hadoop_path(spark, f"{glob_prefix}/[._]*")[1]
        ):
            files = fs.listFiles(status.getPath(), True)
            while files.hasNext():
                yield files.next().getPath().toString()
        glob_prefix += "/*"


def get_modification_time_ms(spark: SparkSession, uri: str) -> int:
    """Return a file's modification time in epoch milliseconds, given its URI from `DataFrame.inputFiles`."""
    fs, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getModificationTime()


def list_completed_dirs(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the sorted names of the directories directly under `parent_dir` that have a `_SUCCESS` marker."""
    fs, pattern = resolve_hadoop_path(spark, f"{escape_glob(parent_dir)}/*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or []
    )


def list_partition_values(spark: SparkSession, directory: str) -> list[str]:
    """Return the partition values from the subdirectory names of a dataset partitioned by one column."""
    fs, pattern = resolve_hadoop_path(spark, f"{escape_glob(directory)}/*=*")
    return [
        status.getPath().getName().partition("=")[2]
        for status in fs.globStatus(pattern) or []
    ]


def escape_glob(path: str) -> str:
    """Escape glob characters so that readers treat `path` literally, as writers do."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))
