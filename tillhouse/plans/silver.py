"""Incrementally cleanse pending bronze batches and load them into silver."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleanse import cleanse, rejected_rows
from tillhouse.schemas import BUSINESS_COLUMNS
from tillhouse.sources.batches import Batches
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.history import Partition
from tillhouse.sources.layers import BRONZE, SILVER, SILVER_REJECTS
from tillhouse.sources.store import Store


def import_silver_commits(store: Store, history: DataFrame) -> None:
    """Import another loader's silver commit history, marking those batches as processed."""
    if store.partitions(SILVER):
        raise ValueError("The store already has silver batches.")
    commits = history.where("table_name = 'silver'").toArrow().to_pylist()
    store.commit(
        Partition(SILVER.name, commit["batch_id"], committed_at=commit["committed_at"])
        for commit in commits
    )


def load_silver(
    store: Store, bronze: Batches | None = None, quarantine: bool = False
) -> tuple[int, ...]:
    """Cleanse all pending bronze batches, append them to silver and return their ids.

    Batch ids are preserved, so the highest id in silver acts as the high-water mark. With
    ``quarantine``, rejected rows are written to the rejects table in the same commit.
    """
    pending = (bronze or Batches.stored(store, BRONZE)).after(store.last_id(SILVER))
    if not pending.ids:
        return ()
    pending_df = pending.read()
    writes = [partial(store.write, SILVER, pending_df, pending.ids, cleanse)]
    if quarantine:
        writes.append(
            partial(store.write, SILVER_REJECTS, rejected_rows(pending_df), pending.ids)
        )
    store.commit_together(writes)
    return pending.ids


def silver_load_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending bronze batches idempotently and return the sales added to silver."""
    store = Store.scratch(spark)
    dataset = Dataset(spark, data_dir)
    bronze = dataset.committed_batches()
    import_silver_commits(store, dataset.table("load_history"))
    load_silver(store, bronze)
    load_silver(store, bronze)
    return store.read(SILVER)


def silver_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse all of bronze and return each quarantined row once, with its reject reason."""
    store = Store.scratch(spark)
    bronze = Dataset(spark, data_dir).batches()
    load_silver(store, bronze, quarantine=True)
    load_silver(store, bronze, quarantine=True)
    rejects = store.read(SILVER_REJECTS)
    return rejects.select(
        *BUSINESS_COLUMNS, "batch_id", "reject_reason", "missing_columns"
    )
