"""Inspect the file layout of silver and gold, which determines data skipping for key lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit

from tillhouse.plans.compaction import with_stored_position
from tillhouse.plans.gold import load_gold, seeded_store
from tillhouse.plans.silver import load_silver
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.layers import SILVER, STAR
from tillhouse.sources.store import ROWS_PER_FILE, Store

MIN_ROWS_PER_FILE = 500


def stored_keys(store: Store) -> DataFrame:
    """Return the key, row number and file number of every batch-loaded silver and gold row."""
    key_dfs = (
        with_stored_position(store.read(table, store.ids(table))).select(
            lit(table.name.removesuffix("_transaction")).alias("table_name"),
            "batch_id",
            "row_no",
            col(table.key[0]).cast("string").alias("key_value"),
            "file_no",
        )
        for table in (SILVER, *STAR)
    )
    return reduce(DataFrame.union, key_dfs)


def layers_in_key_order(
    spark: SparkSession, data_dir: str, rows_per_file: int | None = None
) -> DataFrame:
    """Load silver and gold; return every stored key with its position in its batch's files.

    ``rows_per_file`` defaults to about half the distinct id count of the largest batch.
    """
    dataset = Dataset(spark, data_dir)
    if rows_per_file is None:
        batches = dataset.sales_with_copies().groupBy("batch_id")
        (max_n,) = (
            batches.agg(approx_count_distinct("txn_id").alias("n"))
            .agg(F.max("n"))
            .first()
        )
        rows_per_file = min(max((max_n or 0) // 2, MIN_ROWS_PER_FILE), ROWS_PER_FILE)
    store = Store(spark, seeded_store(dataset).root, rows_per_file)
    load_silver(store, dataset.batches())
    load_gold(store)
    return stored_keys(store)
