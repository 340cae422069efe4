"""Commit history audits: lineage, backlog and time travel queries on bronze.

``history`` is any DataFrame with ``table_name``, ``batch_id`` and ``committed_at`` columns, such as
``Store.history()``. It has one row per commit, regardless of how many rows each commit wrote.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, lit, when

from tillhouse.functions.values import FINGERPRINT_COLUMNS, fingerprint
from tillhouse.operators.ordered import top_n_per_group
from tillhouse.operators.skew import detach_key
from tillhouse.schemas import BUSINESS_COLUMNS
from tillhouse.sources.batches import Batches
from tillhouse.sources.dataset import Dataset

YEAR_START = datetime(2025, 1, 1, tzinfo=UTC)
MAY_START = datetime(2025, 5, 1, tzinfo=UTC)


def _batch_sizes(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy("batch_id").agg(F.count("*").alias("batch_rows"))


def with_parent_batch_id(history: DataFrame) -> DataFrame:
    """Add ``parent_batch_id``, the preceding batch ID committed to the same table."""
    table_window = Window.partitionBy("table_name").orderBy("batch_id")
    return history.withColumn("parent_batch_id", lag("batch_id").over(table_window))


def commit_lineage(history: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return each commit with its parent, bronze row count and cumulative row count."""
    table_window = Window.partitionBy("table_name").orderBy("batch_id")
    input_rows = coalesce("batch_rows", lit(0))
    return with_parent_batch_id(
        history.join(_batch_sizes(bronze), "batch_id", "left")
    ).select(
        "table_name",
        "batch_id",
        "parent_batch_id",
        "committed_at",
        input_rows.alias("input_rows"),
        F.sum(input_rows).over(table_window).alias("input_rows_to_date"),
    )


def latest_commits(history: DataFrame, count: int = 2) -> DataFrame:
    """Return each table's latest ``count`` commits by timestamp; ``recency`` 1 is the latest."""
    newest_first = [desc("committed_at"), desc("batch_id")]
    return top_n_per_group(history, ["table_name"], newest_first, count, "recency")


def backlog(history: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count bronze batches and rows by state: consumed by silver, pending or uncommitted."""
    bronze_commits = history.where("table_name = 'bronze'").select(
        "batch_id", "committed_at"
    )
    last_consumed_id = (
        history.where("table_name = 'silver'").select(F.max("batch_id")).scalar()
    )
    state = (
        when(col("committed_at").isNull(), "uncommitted")
        .when(col("batch_id") <= last_consumed_id, "consumed")
        .otherwise("pending")
    )
    return (
        _batch_sizes(bronze)
        .join(bronze_commits, "batch_id", "full")
        .withColumn("batch_state", state)
        .groupBy("batch_state")
        .agg(
            F.count("*").alias("batches"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
            coalesce(F.sum("batch_rows"), lit(0)).alias("row_count"),
            F.min("committed_at").alias("oldest_commit_at"),
        )
    )


def changes_between(
    bronze: Batches, start_id: int | None, end_id: int | None
) -> DataFrame:
    """Return the rows in the batch range ``(start_id, end_id]``, labelled with ``change_kind``.

    A row is ``replayed`` if an earlier batch has an identical row, otherwise ``revised`` if an
    earlier batch has its ``txn_id``, and otherwise ``new``. Rows are compared by fingerprint, and
    only replay or revision candidates are joined back, so the wide rows rarely need a shuffle.
    """
    snapshot = bronze.through(end_id)
    new_batches = snapshot.after(start_id)
    row_fingerprint = fingerprint(BUSINESS_COLUMNS)
    versions = (
        snapshot.read()
        .groupBy("txn_id", *row_fingerprint)
        .agg(
            F.min("batch_id").alias("version_since"),
            F.max("batch_id").alias("version_until"),
        )
    )
    first_batches = (
        snapshot.read().groupBy("txn_id").agg(F.min("batch_id").alias("id_since"))
    )
    candidates = (
        versions.join(detach_key(first_batches, "txn_id"), "txn_id", "left")
        .where(col("version_until") >= new_batches.first_id)
        .where("version_until > least(version_since, id_since)")
        .select(*FINGERPRINT_COLUMNS, "version_since", "id_since")
    )
    change_kind = (
        when(col("version_since") < col("batch_id"), "replayed")
        .when(col("id_since") < col("batch_id"), "revised")
        .otherwise("new")
    )
    appended_rows = new_batches.read()
    return (
        appended_rows.select("*", *row_fingerprint)
        .join(candidates, list(FINGERPRINT_COLUMNS), "left")
        .select(*appended_rows.columns, change_kind.alias("change_kind"))
    )


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every commit in the dataset with its parent, timestamp and input row counts."""
    dataset = Dataset(spark, data_dir)
    return commit_lineage(dataset.table("load_history"), dataset.bronze())


def latest_two_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two most recent commits for each table."""
    latest = latest_commits(Dataset(spark, data_dir).table("load_history"))
    return latest.select("table_name", "recency", "batch_id", "committed_at")


def silver_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bronze-to-silver backlog as consumed, pending and uncommitted batches."""
    dataset = Dataset(spark, data_dir)
    return backlog(dataset.table("load_history"), dataset.bronze())


def bronze_as_of_time(
    spark: SparkSession, data_dir: str, time: datetime | None = YEAR_START
) -> DataFrame:
    """Return the bronze rows committed as of ``time``, or all committed rows if it is None."""
    return Dataset(spark, data_dir).committed_batches(as_of=time).read()


def bronze_changes_between_commits(
    spark: SparkSession,
    data_dir: str,
    start: datetime = YEAR_START,
    end: datetime = MAY_START,
) -> DataFrame:
    """Return the bronze rows appended between the snapshots as of ``start`` and ``end``."""
    dataset = Dataset(spark, data_dir)
    start_id, end_id = (
        dataset.committed_batches(as_of=time).last_id for time in (start, end)
    )
    return changes_between(dataset.committed_batches(), start_id, end_id)
