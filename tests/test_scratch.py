"""Check that intermediate results go to the shared directory and cleanup removes only the library's own files."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from pricetrail.distributed import scratch


def uri_to_path(uri):
    return Path(urlparse(uri).path)


def make_unconfigured_session(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_checkpoints_and_staged_tables_are_written_to_shared_directory(spark):
    shared_dir = uri_to_path(scratch.get_checkpoint_dir(spark))
    checkpoint_dir = uri_to_path(spark.sparkContext.getCheckpointDir())
    existing_checkpoints = set(checkpoint_dir.iterdir())

    checkpointed_df = scratch.materialize(spark.range(3))
    staged_df = scratch.stage_to_parquet(spark.range(3), "numbers")

    assert (
        checkpointed_df.count() == 3
        and set(checkpoint_dir.iterdir()) - existing_checkpoints
        and checkpoint_dir.is_relative_to(shared_dir)
    )
    assert all(
        uri_to_path(file).is_relative_to(shared_dir) for file in staged_df.inputFiles()
    )


def test_temporary_scratch_removes_only_files_created_in_its_scope(spark):
    outer_df = scratch.stage_to_parquet(spark.range(3), "outside").union(
        scratch.materialize(spark.range(2))
    )
    checkpoint_dir = uri_to_path(spark.sparkContext.getCheckpointDir())
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))

    with scratch.temporary_scratch(spark):
        temp_files = scratch.stage_to_parquet(
            scratch.materialize(spark.range(3)), "inside"
        ).inputFiles()

    assert temp_files and not any(uri_to_path(file).exists() for file in temp_files)
    assert (
        outer_df.count() == 5
        and set(checkpoint_dir.glob("rdd-*")) <= existing_checkpoints
    )


def test_cluster_session_requires_checkpoint_directory():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_unconfigured_session("yarn"))


def test_local_session_falls_back_to_temp_directory(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_unconfigured_session("local[2]")

    scratch.get_checkpoint_dir(session)

    assert (
        Path(*session.sparkContext.setCheckpointDir.call_args.args).parent == tmp_path
    )
