"""Intermediate results persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pricetrail.distributed.files import resolve_hadoop_path, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _ScratchScope(NamedTuple):
    """Paths to clean up for a unit of work: its scratch subdirectory and its Spark-assigned checkpoint paths."""

    folder: str
    checkpoints: list[str]


_scope = ContextVar(
    "scratch_scope", default=_ScratchScope(f"pricetrail-{uuid.uuid4().hex}", [])
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir:
        file_system, path = resolve_hadoop_path(spark, configured_dir)
        checkpoint_dir = file_system.makeQualified(path).toString()
        if not (sc.getCheckpointDir() or "").startswith(checkpoint_dir):
            sc.setCheckpointDir(checkpoint_dir)
        return checkpoint_dir
    if sc.getCheckpointDir() is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        temp_dir = tempfile.mkdtemp(prefix="pricetrail-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current scope's scratch directory."""
    return f"{get_checkpoint_dir(spark)}/{_scope.get().folder}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _scope.get().checkpoints.append(
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def stage_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to Parquet and read it back. Use this for large results that benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, prefix)
    with short_lived_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in this context instead of waiting for garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete the current scope's scratch directory and checkpoints, invalidating any DataFrames that read them."""
    scratch_dir, checkpoints = _scope.get()
    for uri in (f"{get_checkpoint_dir(spark)}/{scratch_dir}", *checkpoints):
        file_system, path = resolve_hadoop_path(spark, uri)
        file_system.delete(path, True)
    checkpoints.clear()


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use an isolated scratch directory and delete it on exit, so long-running streams do not leak storage."""
    token = _scope.set(_ScratchScope(f"pricetrail-{uuid.uuid4().hex}", []))
    try:
        yield
    finally:
        cleanup_scratch(spark)
        _scope.reset(token)
