"""Compact each bronze batch into a few files, sorted within and across files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from tillhouse.sources.dataset import Dataset
from tillhouse.sources.layers import BRONZE
from tillhouse.sources.store import Store, range_partition


def compact_bronze(store: Store, scan: DataFrame) -> None:
    """Write ``scan``, a Parquet scan of complete batches, to bronze sorted by ``txn_id``.

    A batch's files cover ascending id ranges in file name order, so a point lookup opens one
    file. Existing batches keep their commit time, since their rows are unchanged.
    """
    if not scan.inputFiles():
        return
    # The file row index is a tiebreaker for duplicates that is stable across retries, so even a
    # skewed id with a third of the rows is spread over many files.
    indexed = scan.withColumn("place", col("_metadata.row_index"))
    written = store.write_clustered(
        BRONZE, range_partition(indexed, "batch_id", "txn_id", "place")
    )
    commit_times = {
        batch.partition_id: batch.committed_at for batch in store.partitions(BRONZE)
    }
    store.commit(
        replace(batch, committed_at=commit_times.get(batch.partition_id))
        for batch in written
    )


def with_stored_position(scan: DataFrame) -> DataFrame:
    """Add ``row_no`` and ``file_no``, the row and file positions in a batch in file name order.

    ``row_no`` is the position within the file plus the row count of preceding files, which
    avoids sorting the rows.
    """
    if not scan.inputFiles():
        return scan.selectExpr("*", "0L AS row_no", "0 AS file_no")
    with_metadata = scan.selectExpr("*", "_metadata.file_name", "_metadata.row_index")
    by_file_name = Window.partitionBy("batch_id").orderBy("file_name")
    offsets = (
        with_metadata.groupBy("batch_id", "file_name")
        .count()
        .withColumn("rows_before", F.sum("count").over(by_file_name) - col("count"))
        .withColumn("file_no", row_number().over(by_file_name))
    )
    return with_metadata.join(offsets, ["batch_id", "file_name"]).selectExpr(
        *scan.columns, "rows_before + row_index + 1 AS row_no", "file_no"
    )


def compact_bronze_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all of bronze and return each row's id, amount and position in the new files."""
    store = Store.scratch(spark)
    compact_bronze(store, Dataset(spark, data_dir).bronze())
    with_positions = with_stored_position(store.read(BRONZE))
    return with_positions.select("batch_id", "row_no", "txn_id", "total_amount")
