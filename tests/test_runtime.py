"""Test scratch storage, concurrent actions and temporary Spark settings."""

from contextlib import ExitStack
from itertools import count
from types import SimpleNamespace

import pytest

from tallyward.runtime.scratch import scratch_path, stage
from tallyward.runtime.settings import preferring
from tallyward.runtime.threads import run_concurrently, memoize_action


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    path, *_ = stage(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in path


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=sc), "stage")


def test_concurrent_actions_share_memoized_result_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    memoized_action = memoize_action(count(7).__next__)
    sc.setLocalProperty("team", "eyes")
    results = run_concurrently(
        spark, [lambda: (memoized_action(), sc.getLocalProperty("team"))] * 3
    )
    assert results == [(7, "eyes")] * 3


def test_failed_action_raises_after_other_actions_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(5).count())]
        )
    assert finished == [5]


def test_temporary_settings_respect_user_config_and_reset_on_exit(spark):
    with preferring(
        spark, {"spark.sql.shuffle.partitions": "99", "spark.sql.pivotMaxValues": "99"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.pivotMaxValues") == "99"
    assert spark.conf.get("spark.sql.pivotMaxValues") == "10000"


def test_temporary_setting_resets_after_last_overlapping_context_exits(spark):
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(preferring(spark, {"spark.sql.pivotMaxValues": "99"}))
    first.close()
    assert spark.conf.get("spark.sql.pivotMaxValues") == "99"
    second.close()
    assert spark.conf.get("spark.sql.pivotMaxValues") == "10000"
