"""Load each raw file into bronze exactly once, uncleansed, and keep a ledger of loaded files."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, regexp_extract

from tillhouse.schemas import BUSINESS_COLUMNS, LONG, STRING, schema_of
from tillhouse.session import create_small_df
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.layers import BRONZE, FACT, LEDGER, RAW, SILVER
from tillhouse.sources.raw import RawFolder, RawTable, RawZone
from tillhouse.sources.store import Store

log = logging.getLogger(__name__)

# Subfolder of a store's raw folder where external producers land files.
INCOMING = "incoming"

_LEDGER_ENTRY_SCHEMA = schema_of(file_path=STRING, delivery=STRING, batch_id=LONG)


@dataclass(frozen=True)
class BronzeLoadResult:
    """Batch ids of loaded deliveries and failure reasons of failed ones."""

    loaded: dict[str, int]
    failed: dict[str, str]


def raw_zone(store: Store) -> RawFolder:
    """Return the store's raw zone: committed extracts plus external files in ``INCOMING``.

    Already loaded extracts are not listed again, so loads do not slow down as history grows.
    """
    folder = store.folder(RAW)
    extracts = [
        (store.location(RAW, batch).removeprefix(f"{folder}/"),)
        for batch in store.partitions(RAW)
        if batch.load_folder
    ]
    committed = create_small_df(store.spark, extracts, schema_of(file_path=STRING))
    # Match extracts by id rather than path, since a rewrite moves an extract to another folder.
    extract_id = regexp_extract("file_path", r"^load=[^/]*/batch_id=(\d+)", 1).alias(
        "number"
    )
    loaded = store.read(LEDGER).select(extract_id)
    unloaded = committed.select("file_path", extract_id).join(
        loaded, "number", "left_anti"
    )
    pending = [extract.file_path for extract in unloaded.collect()]
    return RawFolder(
        store.spark, folder, subfolders=[INCOMING, *pending], trusted=pending
    )


def new_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the listed files whose full path is not in the ledger, excluding folder markers."""
    files = listing.where(~col("file_path").endswith("/"))
    return files.join(ledger.select("file_path"), "file_path", "left_anti")


def import_ledger(store: Store, ledger: DataFrame) -> None:
    """Import another loader's ledger, marking its files as loaded and its batch ids as used."""
    if store.partitions(LEDGER):
        raise ValueError("The store already has a file ledger.")
    (last_batch_id,) = ledger.agg(F.max("batch_id")).first()
    if last_batch_id is not None:
        entries = ledger.withColumn("delivery", col("file_path"))
        store.commit(store.write(LEDGER, entries, [last_batch_id]))


def load_bronze(store: Store, raw: RawZone | None = None) -> BronzeLoadResult:
    """Append each new, valid delivery in ``raw`` to bronze as a separate batch.

    All deliveries are loaded in one Spark job, and their rows and ledger entries are committed
    together. Failed files are not recorded in the ledger, so the next load retries them.
    """
    raw = raw or raw_zone(store)
    inspected = raw.inspect(new_files(raw.listing(), store.read(LEDGER)))
    for delivery, reason in sorted(inspected.problems.items()):
        log.warning("Raw delivery %s stays pending: %s", delivery, reason)

    # Batches can be written to any layer without a ledger entry, so avoid reusing their ids too.
    last_ids = (store.last_id(table) for table in (LEDGER, BRONZE, SILVER, FACT))
    first_id = (
        max((last_id for last_id in last_ids if last_id is not None), default=0) + 1
    )
    batch_ids = {
        delivery: batch_id
        for batch_id, delivery in enumerate(inspected.sound, first_id)
    }
    if batch_ids:
        spark, ids = store.spark, list(batch_ids.values())
        id_lookup = create_small_df(
            spark, batch_ids.items(), schema_of(delivery=STRING, batch_id=LONG)
        )
        write_bronze = partial(
            store.write, BRONZE, inspected.rows.join(id_lookup, "delivery"), ids
        )
        files = [
            (path, name, batch_ids[name])
            for name in batch_ids
            for path in inspected.sound[name]
        ]
        entries = create_small_df(spark, files, _LEDGER_ENTRY_SCHEMA).withColumn(
            "loaded_at", current_timestamp()
        )
        store.commit_together(
            [write_bronze, partial(store.write, LEDGER, entries, [max(ids)])]
        )
    return BronzeLoadResult(batch_ids, inspected.problems)


def bronze_with_files(store: Store) -> DataFrame:
    """Return the bronze rows with the ``file_path`` of their source file or folder."""
    files = (
        store.read(LEDGER).selectExpr("batch_id", "delivery AS file_path").distinct()
    )
    joined = store.read(BRONZE).join(files, "batch_id")
    return joined.select(*BUSINESS_COLUMNS, "file_path", "batch_id")


def bronze_load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending raw files into bronze and return the added rows. The load is idempotent."""
    store = Store.scratch(spark)
    dataset = Dataset(spark, data_dir)
    raw = RawTable(dataset.table("raw_objects"), dataset.table("landed_txn"))
    import_ledger(store, dataset.table("file_ledger"))
    load_bronze(store, raw)
    load_bronze(store, raw)
    return bronze_with_files(store)
