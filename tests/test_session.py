"""Scratch directories, temporary session settings and concurrent actions."""

from __future__ import annotations

from threading import Barrier
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tillhouse.session import run_concurrently, scratch_folder, session_settings


def mock_cluster_session(spark, master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return Mock(conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc)


def test_scratch_paths_are_unique_and_under_a_checkpoint_subdirectory(spark, tmp_path):
    session = mock_cluster_session(
        spark, "yarn", {"spark.checkpoint.dir": f"{tmp_path}/"}
    )
    first = scratch_folder(session, "step")
    second = scratch_folder(session, "step")
    (scratch_root,) = tmp_path.iterdir()
    assert first.startswith(f"{scratch_root}/step-") and first != second


def test_checkpoint_dir_is_required_except_in_local_mode(spark):
    assert scratch_folder(mock_cluster_session(spark, "local[2]", {}), "step")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_cluster_session(spark, "yarn", {}), "step")


def test_settings_are_restored_after_concurrent_overrides(spark):
    key = "spark.sql.shuffle.partitions"
    barrier = Barrier(3)
    original_value = spark.conf.get(key)

    def read_with_override():
        with session_settings(spark, {key: "77"}):
            barrier.wait()
            return spark.conf.get(key)

    assert run_concurrently(spark, [read_with_override] * 3) == ["77"] * 3
    assert spark.conf.get(key) == original_value


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
