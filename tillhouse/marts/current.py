"""Current-state tables: one row per transaction and per customer, upserted as batches arrive.

Both keep the latest row per key under a deterministic ordering, so merges are commutative,
associative and idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tillhouse.operators.cleanse import valid_rows, with_sale_date
from tillhouse.schemas import CUSTOMER, DATE, FACT_COLUMNS, LONG, schema_of
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.keyed import CUSTOMER_BUCKETS, KeyedTable, keyed_table
from tillhouse.sources.store import Store

CURRENT_FACT = keyed_table(
    "current_fact",
    schema_of(FACT_COLUMNS, batch_id=LONG, first_batch_id=LONG),
    ["txn_id"],
)

# The as_of columns identify the sale that supplied the attributes; null for seeded customers.
CURRENT_CUSTOMER = keyed_table(
    "current_customer",
    schema_of(CUSTOMER.columns, as_of_date=DATE, as_of_txn_id=LONG),
    [CUSTOMER.key],
    CUSTOMER_BUCKETS,
)


def _latest_facts(rows: DataFrame) -> DataFrame:
    non_key_columns = [name for name in FACT_COLUMNS if name != "txn_id"]
    return (
        rows.groupBy("txn_id")
        .agg(
            F.max(struct("batch_id", *non_key_columns)).alias("newest"),
            F.min("first_batch_id").alias("first_batch_id"),
        )
        .select("txn_id", "newest.*", "first_batch_id")
    )


def merge_facts(store: Store, sales: DataFrame) -> None:
    """Upsert sales by transaction id, keeping the row with the highest batch id."""
    changes = sales.withColumn("first_batch_id", col("batch_id"))
    KeyedTable(store, CURRENT_FACT).merge(changes, _latest_facts)


def _latest_customers(rows: DataFrame) -> DataFrame:
    latest = F.max(struct("as_of_date", "as_of_txn_id", *CUSTOMER.attributes)).alias(
        "newest"
    )
    return rows.groupBy(CUSTOMER.key).agg(latest).select(CUSTOMER.key, "newest.*")


def seed_customers(store: Store, customers: DataFrame) -> None:
    """Seed the table with initial customer records. Attributes from any sale take precedence."""
    seed_rows = customers.selectExpr(
        "*", "CAST(NULL AS DATE) AS as_of_date", "CAST(NULL AS BIGINT) AS as_of_txn_id"
    )
    KeyedTable(store, CURRENT_CUSTOMER).merge(seed_rows, _latest_customers)


def merge_customers(store: Store, sales: DataFrame) -> None:
    """Upsert customers from their latest sale by date, so late rows never overwrite newer data."""
    changes = with_sale_date(sales).withColumnsRenamed(
        {"sale_date": "as_of_date", "txn_id": "as_of_txn_id"}
    )
    KeyedTable(store, CURRENT_CUSTOMER).merge(changes, _latest_customers)


def customer_changes(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Label each current customer as inserted, updated or unchanged relative to ``previous``."""
    attributes = struct(*CUSTOMER.attributes)
    change_kind = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier") != attributes, "updated")
        .otherwise("unchanged")
    )
    previous_attributes = previous.select(CUSTOMER.key, attributes.alias("earlier"))
    return current.join(previous_attributes, CUSTOMER.key, "left").select(
        *CUSTOMER.columns, "as_of_date", change_kind.alias("change_kind")
    )


def fact_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all sales in two steps and replay the oldest batch; return one row per transaction."""
    store = Store.scratch(spark)
    batches = Dataset(spark, data_dir).batches().transform(valid_rows)
    for increment in (*batches.halves(), batches.through(batches.first_id)):
        merge_facts(store, increment.read())
    return KeyedTable(store, CURRENT_FACT).read()


def customer_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all sales into the prior customers in two steps; return each with its change type."""
    store = Store.scratch(spark)
    dataset = Dataset(spark, data_dir)
    prior = dataset.prior_members(CUSTOMER)
    seed_customers(store, prior)
    for increment in dataset.batches().transform(valid_rows).halves():
        merge_customers(store, increment.read())
    return customer_changes(KeyedTable(store, CURRENT_CUSTOMER).read(), prior)
