"""Replay an exported table through a streaming job, for example to backfill a new view."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import scratch_folder
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.store import Store
from tillhouse.streaming.runtime import read_file_stream

StreamJob = Callable[[DataFrame, Store], StreamingQuery]

# Source rows inserted at or after this time form the tail (the second run) of a replay.
TAIL_START = datetime(2025, 10, 1, tzinfo=UTC)


def replay(
    job: StreamJob, store: Store, dataset: Dataset, name: str, in_tail: Column
) -> None:
    """Stream a table through ``job`` in two runs: its history, then its tail after a restart.

    The history is read from the table's own files in micro-batches of bounded size. The tail then
    arrives as new files, and the job resumes from its checkpoint. ``in_tail`` must never be null.
    """
    landing_dir = scratch_folder(store.spark, "inbox")
    table_df = dataset.table(name)
    tail_df = read_file_stream(store.spark, f"{landing_dir}/*", table_df.schema)
    # The braces make the path a glob; otherwise the file stream source accepts only directories.
    history_df = read_file_stream(
        store.spark, f"{dataset.data_dir}/{{{name}}}.parquet", table_df.schema
    )
    stream_df = history_df.where(~in_tail).union(tail_df)
    job(stream_df, store).awaitTermination()
    table_df.where(in_tail).write.parquet(f"{landing_dir}/tail")
    job(stream_df, store).awaitTermination()


def replay_source(job: StreamJob, store: Store, dataset: Dataset) -> None:
    """Replay the operational table, split into history and tail by insertion time."""
    replay(job, store, dataset, "source_txn", col("inserted_at") >= TAIL_START)
