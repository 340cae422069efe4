"""Daily product summary for dashboards, recomputed only for days affected by new batches.

Distinct buyer counts are not additive across batches. Each refresh therefore also stores its sales
aggregated by day, product and customer, and affected days are recomputed from those aggregates.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from tillhouse.operators.cleanse import cleanse_for_reading, with_sale_date
from tillhouse.schemas import DATE, DOUBLE, LONG, STRING, schema_of
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.batches import Batches
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.history import Partition
from tillhouse.sources.store import Store, Table

# Partitioned by day, encoded as a yyyyMMdd integer.
DAILY_PRODUCTS = Table(
    "daily_products",
    schema_of(
        sale_date=DATE,
        product_id=STRING,
        sale_count=LONG,
        units=LONG,
        revenue=DOUBLE,
        buyers=LONG,
        last_batch_id=LONG,
        sale_day=LONG,
    ),
    key=("product_id",),
)

# A refresh writes its rows to the partition of its last batch and commits empty partitions for
# its other batches, so this table's partition ids track which batches have been processed.
DAILY_PURCHASES = Table(
    "daily_purchases",
    schema_of(
        sale_day=LONG,
        sale_date=DATE,
        product_id=STRING,
        customer_id=LONG,
        sale_count=LONG,
        units=LONG,
        revenue=DOUBLE,
        last_batch_id=LONG,
        through_batch_id=LONG,
    ),
    key=("sale_day",),
)


def _aggregate_purchases(sales: DataFrame) -> DataFrame:
    sale_day = "CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS BIGINT)"
    return (
        with_sale_date(sales)
        .groupBy("sale_date", "product_id", "customer_id")
        .agg(
            count("*").alias("sale_count"),
            F.sum("quantity").alias("units"),
            F.sum("total_amount").alias("revenue"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .withColumn("sale_day", expr(sale_day))
    )


def _summarize_daily_products(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("sale_day", "sale_date", "product_id").agg(
        F.sum("sale_count").alias("sale_count"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        count_distinct("customer_id").alias("buyers"),
        F.max("last_batch_id").alias("last_batch_id"),
    )


def _read_existing_purchases(store: Store, incoming: DataFrame) -> DataFrame:
    """Read stored purchases for the days in ``incoming``, which are few enough to collect."""
    stored = store.read(DAILY_PURCHASES).drop("through_batch_id")
    if not store.ids(DAILY_PURCHASES):
        return stored
    days = [
        str(row.sale_day) for row in incoming.select("sale_day").distinct().collect()
    ]
    return stored.where(f"sale_day IN ({', '.join(days)})" if days else "false")


def refresh_daily_products(store: Store, silver: Batches) -> tuple[int, ...]:
    """Merge unprocessed batches, which may arrive in any order, and return their ids."""
    pending = silver.without(store.ids(DAILY_PURCHASES))
    if not pending.ids:
        return ()
    with cached(_aggregate_purchases(pending.read())) as incoming:
        summary = _summarize_daily_products(
            incoming.unionByName(_read_existing_purchases(store, incoming))
        )
        purchase_partitions, summary_partitions = run_concurrently(
            store.spark,
            [
                partial(store.write, DAILY_PURCHASES, incoming, [pending.last_id]),
                partial(store.write, DAILY_PRODUCTS, summary),
            ],
        )
    empty_partitions = [
        Partition(DAILY_PURCHASES.name, batch_id) for batch_id in pending.ids[:-1]
    ]
    store.commit(empty_partitions + purchase_partitions + summary_partitions)
    return pending.ids


def daily_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily product summary after two refreshes and a replay of the first."""
    store = Store.scratch(spark)
    older, newer = (
        Dataset(spark, data_dir).batches().transform(cleanse_for_reading).halves()
    )
    for batches in (older, newer, older):
        refresh_daily_products(store, batches)
    return store.read(DAILY_PRODUCTS).drop("sale_day")
