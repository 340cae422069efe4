"""Stream into bronze, silver and the star schema, using the micro-batch id as ``batch_id``."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.conform import MISFIT, conform, misfit_column
from tillhouse.plans.gold import append_to_star, seeded_store
from tillhouse.schemas import (
    BUSINESS_COLUMNS,
    DIMENSIONS,
    LONG,
    STRING,
    TRANSACTION,
    schema_of,
)
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.layers import FACT, SILVER, dimension_table
from tillhouse.sources.store import Store, Table
from tillhouse.streaming.replay import replay, replay_source
from tillhouse.streaming.runtime import (
    AVAILABLE_NOW,
    StreamOptions,
    start_foreach_batch,
)
from tillhouse.streaming.sales import start_sales_foreach_batch

# A micro-batch can span several files, so every row records its source file path.
STREAMED_BRONZE = Table(
    "streamed_bronze",
    schema_of(BUSINESS_COLUMNS, file_path=STRING, batch_id=LONG),
    ("txn_id",),
)

# ``raw_row`` holds the row's original values as JSON.
BRONZE_QUARANTINE = Table(
    "bronze_quarantine",
    schema_of(file_path=STRING, **{MISFIT: STRING}, raw_row=STRING, batch_id=LONG),
)

ARRIVAL_ORDER = ("batch_id", "inserted_at", "txn_id")

TAIL_BATCHES = 12


def start_bronze(
    landed: DataFrame,
    store: Store,
    ledger: DataFrame,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append raw rows to bronze, skipping files already listed in the batch load's ``ledger``.

    Rows that cannot be cast to the schema are quarantined; the rest of the file still loads.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Within the micro-batch, the rows of one large file can be split across tasks.
        new_df = batch_df.join(ledger.select("file_path"), "file_path", "left_anti")
        valid_df = conform(new_df, TRANSACTION, keep=["file_path"]).where(
            col(MISFIT).isNull()
        )
        invalid_df = new_df.select(
            "file_path",
            misfit_column(new_df, TRANSACTION).alias(MISFIT),
            to_json(struct(*BUSINESS_COLUMNS)).alias("raw_row"),
        ).where(col(MISFIT).isNotNull())
        writes = [
            partial(store.write, STREAMED_BRONZE, valid_df, [batch_id]),
            partial(store.write, BRONZE_QUARANTINE, invalid_df, [batch_id]),
        ]
        store.commit_together(writes)

    return start_foreach_batch(landed, store, STREAMED_BRONZE, append_batch, options)


def start_silver(
    bronze: DataFrame, store: Store, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each sale to silver once. Unlike the batch load, this deduplicates across batches."""

    def append_batch(sales_df: DataFrame, batch_id: int) -> None:
        store.commit(store.write(SILVER, sales_df, [batch_id]))

    return start_sales_foreach_batch(
        bronze, BUSINESS_COLUMNS, store, SILVER, append_batch, options
    )


def start_star(
    source: DataFrame, store: Store, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each sale to the fact table once, and insert new dimension members as they arrive."""

    def append_batch(sales_df: DataFrame, batch_id: int) -> None:
        append_to_star(
            store,
            sales_df.withColumn("batch_id", lit(batch_id)),
            [batch_id],
            ARRIVAL_ORDER,
        )

    columns = [*BUSINESS_COLUMNS, "inserted_at"]
    return start_sales_foreach_batch(
        source, columns, store, FACT, append_batch, options
    )


def member_usage(store: Store) -> DataFrame:
    """Return every dimension member with its fact row count and whether a load inserted it."""
    fact_df = store.read(FACT)
    member_dfs = [
        store.read(dimension_table(dimension))
        .join(fact_df.groupBy(dimension.key).count(), dimension.key, "left")
        .selectExpr(
            f"'{dimension.name}' AS dimension_name",
            f"CAST({dimension.key} AS STRING) AS member_key",
            f"{dimension.label} AS member_name",
            "batch_id IS NOT NULL AS is_new",
            "coalesce(count, 0) AS fact_rows",
        )
        for dimension in DIMENSIONS
    ]
    return reduce(DataFrame.union, member_dfs)


def stream_raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed rows into bronze: top-level files first, then subfolders after a restart."""
    store = Store.scratch(spark)
    dataset = Dataset(spark, data_dir)
    job = partial(start_bronze, ledger=dataset.table("file_ledger"))
    replay(job, store, dataset, "landed_txn", col("file_path").contains("/"))
    return store.read(STREAMED_BRONZE).drop("batch_id")


def stream_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver, restarting before the latest batches, and return silver."""
    store = Store.scratch(spark)
    dataset = Dataset(spark, data_dir)
    latest_batch_ids = dataset.batches().ids[-TAIL_BATCHES:]
    replay(
        start_silver,
        store,
        dataset,
        "bronze_txn",
        col("batch_id").isin(*latest_batch_ids),
    )
    return store.read(SILVER).drop("batch_id")


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the operational table into a pre-seeded star schema and return member usage."""
    dataset = Dataset(spark, data_dir)
    store = seeded_store(dataset)
    replay_source(start_star, store, dataset)
    return member_usage(store)
