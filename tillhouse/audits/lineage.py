"""Trace each transaction from the source through raw files and bronze to silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    desc,
    sort_array,
    when,
)

from tillhouse.operators.cleanse import is_incomplete
from tillhouse.sources.dataset import Dataset


def _batch_times(history: DataFrame) -> DataFrame:
    """Return each bronze batch's commit time and when silver first committed it or a later one."""

    def min_commit_time(table: str) -> Column:
        return F.min(when(col("table_name") == table, col("committed_at")))

    batch_desc_window = Window.orderBy(desc("batch_id"))
    return (
        history.groupBy("batch_id")
        .agg(
            min_commit_time("bronze").alias("bronze_at"),
            min_commit_time("silver").alias("silver_at"),
        )
        .withColumn("silver_at", F.min("silver_at").over(batch_desc_window))
        .where("bronze_at IS NOT NULL")
    )


def transaction_lineage(
    source: DataFrame,
    landed: DataFrame,
    bronze: DataFrame,
    ledger: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Return the furthest pipeline ``stage``, file paths and timestamps for each ``txn_id``.

    All layers are projected to a few columns, unioned and aggregated once, so hot keys are
    partially aggregated before the shuffle.
    """
    batch_files = ledger.groupBy("batch_id").agg(
        collect_set("file_path").alias("files")
    )
    batch_metadata = _batch_times(history).join(batch_files, "batch_id", "left")
    is_valid = ~is_incomplete(bronze) & (col("total_amount") > 0)
    bronze_lineage = (
        bronze.select("txn_id", "batch_id", is_valid.alias("valid"))
        .join(batch_metadata, "batch_id", "left")
        .selectExpr(
            "txn_id",
            "true AS landed",
            "explode_outer(files) AS file_path",
            "nvl2(bronze_at, struct(batch_id, bronze_at), NULL) AS commit",
            "valid AND bronze_at IS NOT NULL AS clean",
            "IF(valid, silver_at, NULL) AS silver_at",
        )
    )
    all_layers = bronze_lineage.unionByName(
        landed.selectExpr("txn_id", "true AS landed", "file_path"),
        allowMissingColumns=True,
    ).unionByName(source.select("txn_id", "inserted_at"), allowMissingColumns=True)
    stage = (
        when(count("silver_at") > 0, "silver")
        .when(bool_or("clean"), "awaiting_silver")
        .when(count("commit") > 0, "rejected")
        .when(bool_or("landed"), "awaiting_bronze")
        .otherwise("source_only")
    )
    return (
        all_layers.where("txn_id IS NOT NULL")
        .groupBy("txn_id")
        .agg(
            stage.alias("stage"),
            F.min("inserted_at").alias("inserted_at"),
            sort_array(collect_set("file_path")).alias("file_paths"),
            F.min("commit").batch_id.alias("first_batch_id"),
            F.min("commit").bronze_at.alias("bronze_at"),
            F.min("silver_at").alias("silver_at"),
        )
    )


def txn_lineage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source-to-silver lineage of every transaction, with stage timestamps."""
    table_names = (
        "source_txn",
        "landed_txn",
        "bronze_txn",
        "file_ledger",
        "load_history",
    )
    return transaction_lineage(*map(Dataset(spark, data_dir).table, table_names))
