"""Count the rows shuffled by Spark actions."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle write records of all jobs it triggers."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    status_store, attempts = jvm_sc.statusStore(), []
    for stage_id in stage_ids:
        # Long sessions evict skipped stages first. Every stage that ran must still be in the store.
        with suppress(Py4JJavaError):
            attempts.append(status_store.lastStageAttempt(stage_id))
    num_completed = sum(attempt.status().name() == "COMPLETE" for attempt in attempts)
    assert num_completed == sum(
        status_store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    return sum(attempt.shuffleWriteRecords() for attempt in attempts)
