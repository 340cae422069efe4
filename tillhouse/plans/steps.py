"""Run individual pipeline steps on a dataset directory to preview or debug a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, substring_index

from tillhouse.audits.commits import (
    commit_lineage,
    latest_commits,
    with_parent_batch_id,
)
from tillhouse.functions.values import fingerprint
from tillhouse.operators.cleanse import (
    cleanse,
    drop_duplicate_rows,
    drop_incomplete,
    keep_positive,
    valid_rows,
)
from tillhouse.operators.conform import conform
from tillhouse.operators.ordered import running_totals
from tillhouse.operators.star import fact_rows, first_members, filter_unknown_keys
from tillhouse.plans.bronze import import_ledger, load_bronze, new_files, raw_zone
from tillhouse.plans.compaction import compact_bronze, with_stored_position
from tillhouse.plans.extract import EXPORT_WATERMARK, after_watermark, land
from tillhouse.schemas import CUSTOMER, PRODUCT, TRANSACTION
from tillhouse.sources.batches import Batches
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.layers import BRONZE, LEDGER, RAW
from tillhouse.sources.raw import RawTable
from tillhouse.sources.store import Store


def rows_to_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows that the next extract would read."""
    return after_watermark(Dataset(spark, data_dir).source(), EXPORT_WATERMARK)


def next_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and resulting watermark of the next extract."""
    return rows_to_extract(spark, data_dir).agg(
        count("*").alias("row_count"),
        coalesce(F.max("txn_date"), lit(EXPORT_WATERMARK)).alias("next_watermark"),
    )


def _store_with_landed_source(spark: SparkSession, data_dir: str) -> Store:
    store = Store.scratch(spark)
    land(store, Dataset(spark, data_dir).source())
    return store


def landed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the entire source, including undated rows, as one raw batch and read it back."""
    return _store_with_landed_source(spark, data_dir).read(RAW)


def raw_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the source and read it back through the file listing, as the bronze load does."""
    raw = raw_zone(_store_with_landed_source(spark, data_dir))
    extract_no = substring_index("delivery", "=", -1).cast("long")
    return (
        raw.inspect(raw.listing())
        .rows.withColumn("extract_no", extract_no)
        .drop("delivery")
    )


def raw_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the path, size and modification time of each landed file without opening it."""
    listing = raw_zone(_store_with_landed_source(spark, data_dir)).listing()
    return listing.select("file_path", "delivery", "size", "modified_at")


def files_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed files not yet in the ledger, with their row counts."""
    dataset = Dataset(spark, data_dir)
    counts = (
        dataset.table("landed_txn")
        .groupBy("file_path")
        .agg(count("*").alias("row_count"))
    )
    pending_files = new_files(
        dataset.table("raw_objects"), dataset.table("file_ledger")
    )
    return pending_files.join(counts, "file_path", "left").fillna(0, ["row_count"])


def conformed_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the landed rows to the declared schema, reporting the column of any failed cast."""
    return conform(
        Dataset(spark, data_dir).table("landed_txn"), TRANSACTION, keep=["file_path"]
    )


def _store_with_new_files(dataset: Dataset) -> Store:
    store = Store.scratch(dataset.spark)
    import_ledger(store, dataset.table("file_ledger"))
    load_bronze(
        store, RawTable(dataset.table("raw_objects"), dataset.table("landed_txn"))
    )
    return store


def ledger_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending files and return the ledger's file paths and batch ids."""
    store = _store_with_new_files(Dataset(spark, data_dir))
    return store.read(LEDGER).select("file_path", "batch_id")


def compacted_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending files, compact them in place and return each id's stored position."""
    store = _store_with_new_files(Dataset(spark, data_dir))
    compact_bronze(store, store.read(BRONZE))
    return with_stored_position(store.read(BRONZE)).select(
        "batch_id", "row_no", "txn_id"
    )


def appended_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the committed bronze batches to a table in two loads and read it back."""
    store = Store.scratch(spark)
    for batches in Dataset(spark, data_dir).committed_batches().halves():
        store.commit(store.write(BRONZE, batches.read(), batches.ids))
    return store.read(BRONZE)


def commits_with_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every commit with its parent and timestamp, reading only the load history."""
    history = with_parent_batch_id(Dataset(spark, data_dir).table("load_history"))
    return history.select("table_name", "batch_id", "parent_batch_id", "committed_at")


def committed_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows visible to readers, excluding partially written batches."""
    return Dataset(spark, data_dir).committed_batches().read()


def latest_commit_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two latest commits of each table, with their parents and input row counts."""
    dataset = Dataset(spark, data_dir)
    return latest_commits(
        commit_lineage(dataset.table("load_history"), dataset.bronze())
    )


def _pending_for_silver(dataset: Dataset) -> Batches:
    processed = Batches.committed(
        dataset.bronze(), dataset.table("load_history"), "silver"
    )
    return dataset.committed_batches().after(processed.last_id)


def pending_bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows that the next silver load would read."""
    return _pending_for_silver(Dataset(spark, data_dir)).read()


def pending_bronze_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch id range, batch count and input row count of the next silver load."""
    pending = _pending_for_silver(Dataset(spark, data_dir))
    return pending.read().agg(
        lit(pending.first_id).cast("long").alias("first_batch_id"),
        lit(pending.last_id).cast("long").alias("last_batch_id"),
        lit(len(pending.ids)).cast("long").alias("batches"),
        count("*").alias("row_count"),
    )


def complete_bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows with no null or NaN values."""
    return drop_incomplete(Dataset(spark, data_dir).bronze())


def positive_bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the positive-total filter to bronze. NaN totals pass this filter."""
    return keep_positive(Dataset(spark, data_dir).bronze())


def distinct_bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows deduplicated within each batch."""
    return drop_duplicate_rows(Dataset(spark, data_dir).bronze())


def sale_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact columns of every sale."""
    return fact_rows(Dataset(spark, data_dir).sales())


def sale_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer and product columns of every sale."""
    return Dataset(spark, data_dir).sales().select(*CUSTOMER.columns, *PRODUCT.columns)


def sales_of_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales whose customer is not in the existing dimension."""
    dataset = Dataset(spark, data_dir)
    return filter_unknown_keys(
        cleanse(dataset.bronze()), dataset.prior_members(CUSTOMER), CUSTOMER
    )


def sales_of_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales whose product is not in the existing dimension."""
    dataset = Dataset(spark, data_dir)
    return filter_unknown_keys(
        cleanse(dataset.bronze()), dataset.prior_members(PRODUCT), PRODUCT
    )


def customers_at_first_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per purchasing customer, with the attributes from their first sale."""
    return first_members(Dataset(spark, data_dir).sales_with_copies(), CUSTOMER)


def sales_in_key_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every sale a global row number, ``row_no``, ordered by ``txn_id``."""
    order_by = ["txn_id", "batch_id", "total_amount"]
    valid_df = valid_rows(Dataset(spark, data_dir).bronze())
    sales = valid_df.select(
        *order_by, *fingerprint(valid_df.columns, nullable=False)
    ).distinct()
    # The fingerprint breaks all ties, so a hot key can be split across range partitions.
    ranked = running_totals(
        sales.withColumn("sales", lit(1)), [], sales.columns, ["sales"]
    )
    return ranked.selectExpr("sales_before + 1 AS row_no", *order_by)
