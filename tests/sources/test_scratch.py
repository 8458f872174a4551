"""Tests for creating and cleaning up scratch space in the shared checkpoint directory."""

from math import ceil
from types import SimpleNamespace

import pytest

from starloom.session import run_concurrently
from starloom.sources import filesystem
from starloom.sources.scratch import (
    CHECKPOINT_DIR_CONF_KEY,
    ScratchScope,
    materialize,
    create_scratch_dir,
)
from tests.support import get_physical_plan, collect_sorted


def test_materialized_df_is_read_from_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert "Range" not in get_physical_plan(materialized_df)
    assert collect_sorted(materialized_df) == [(0,), (1,), (2,)]


def test_create_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF_KEY):
        create_scratch_dir(cluster_session)


def test_scope_cleans_up_dirs_from_all_its_threads_unless_retained(spark):
    preexisting_dir = create_scratch_dir(spark)
    with ScratchScope(spark) as scratch:
        scoped_dirs = run_concurrently(spark, [lambda: create_scratch_dir(spark)] * 2)
        retained_df = scratch.keep(materialize(spark.range(3)))
    assert [
        path
        for path in (preexisting_dir, *scoped_dirs)
        if filesystem.exists(spark, path)
    ] == [preexisting_dir]
    assert retained_df.count() == 3


def test_remove_temp_dir_rejects_dir_not_created_by_library(spark, tmp_path):
    with pytest.raises(ValueError, match="not created"):
        filesystem.remove_temp_dir(spark, str(tmp_path))
    assert tmp_path.exists()
