"""Reconcile the raw zone file listing against the file ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillhouse.sources.dataset import Dataset


def file_states(listing: DataFrame, ledger: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the state, load count and landed row count of each file in the listing or ledger."""
    listed_files = listing.groupBy("file_path").agg(
        F.max("modified_at").alias("modified_at")
    )
    load_stats = ledger.groupBy("file_path").agg(
        count("*").alias("loads"), F.max("loaded_at").alias("last_loaded_at")
    )
    row_counts = landed.groupBy("file_path").agg(count("*").alias("landed_rows"))
    state = (
        when(col("loads") == 0, "pending")
        .when(col("loads") > 1, "loaded_repeatedly")
        .when(col("modified_at").isNull(), "gone")
        .when(col("modified_at") > col("last_loaded_at"), "changed_after_load")
        .otherwise("loaded")
    )
    return (
        listed_files.join(load_stats, "file_path", "full")
        .where(~col("file_path").endswith("/"))
        .join(row_counts, "file_path", "left")
        .fillna(0, ["loads", "landed_rows"])
        .select(
            "file_path",
            state.alias("file_state"),
            "loads",
            "last_loaded_at",
            "landed_rows",
        )
    )


def raw_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify raw files as pending, loaded, loaded more than once, overwritten or missing."""
    dataset = Dataset(spark, data_dir)
    return file_states(
        *map(dataset.table, ("raw_objects", "file_ledger", "landed_txn"))
    )
