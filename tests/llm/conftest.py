"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest

from tillhouse.session import session_settings


@pytest.fixture
def small_batches(spark):
    """Use multiple partitions and tiny Arrow batches so groups of rows span their boundaries."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def no_python_workers(spark, monkeypatch):
    """Fail the test if any written or collected DataFrame runs Python on the executors."""
    df_class = type(spark.range(0))

    def check_plan(df):
        plan = df._jdf.queryExecution().analyzed().toString()
        assert not any(node in plan for node in ("Python", "Pandas", "Arrow"))
        return df

    original_write = df_class.write.fget
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(check_plan(df)))
    )
    monkeypatch.setattr(
        df_class, "collect", lambda df: original_collect(check_plan(df))
    )
