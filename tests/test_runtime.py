"""Tests for scratch storage, bounded collection and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from gradeloom.runtime import (
    IterationCheckpointer,
    collect_distinct_values,
    frees_scratch,
    materialize,
    materialized,
    run_concurrently,
    scratch_folder,
)


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with materialized(spark.range(5)) as df:
        files = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        assert df.count() == 5
        assert all(
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for path in files
        )
    assert files and not any(path.exists() for path in files)


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(5))
    files = [Path(uri.removeprefix("file://")) for uri in first_df.inputFiles()]
    assert checkpointer.advance(first_df.filter("id > 1")).count() == 3
    assert files and not any(path.exists() for path in files)


def test_frees_scratch_keeps_only_files_referenced_by_result(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    result_df = frees_scratch(
        lambda: materialize(materialize(spark.range(5)).filter("id > 1"))
    )()
    assert (result_df.count(), len(set(checkpoint_dir.iterdir()) - existing_paths)) == (
        3,
        1,
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "stage")


def test_collect_distinct_values_raises_when_limit_exceeded(spark):
    assert collect_distinct_values(spark.range(3), 3, "ids") == [0, 1, 2]
    with pytest.raises(ValueError, match="more than 3 ids"):
        collect_distinct_values(spark.range(4), 3, "ids")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(9).count())]
        )
    assert counts == [9]
