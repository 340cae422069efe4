"""Materialized views of the sales stream, stored in keyed tables. Late data is never dropped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import SECONDS_PER_DAY, periods_since_epoch, utc_hour
from tillhouse.operators.cleanse import valid_rows, with_sale_time
from tillhouse.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema_of
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.keyed import CUSTOMER_BUCKETS, KeyedTable, keyed_table
from tillhouse.sources.store import Store
from tillhouse.streaming.replay import replay_source
from tillhouse.streaming.runtime import (
    AVAILABLE_NOW,
    StreamOptions,
    start_foreach_batch,
)
from tillhouse.streaming.sales import start_sales_foreach_batch

SESSION_GAP_SECONDS = 7 * SECONDS_PER_DAY

HOURLY_REVENUE = keyed_table(
    "hourly_revenue",
    schema_of(
        hour_start=TIMESTAMP,
        category=STRING,
        row_count=LONG,
        revenue=DOUBLE,
        late_rows=LONG,
    ),
    ["hour_start", "category"],
)

CUSTOMER_TOTALS = keyed_table(
    "customer_totals",
    schema_of(
        customer_id=LONG,
        sale_count=LONG,
        revenue=DOUBLE,
        first_sale_at=TIMESTAMP,
        last_sale_at=TIMESTAMP,
        last_product_id=STRING,
        last_txn_id=LONG,
    ),
    ["customer_id"],
    CUSTOMER_BUCKETS,
)

BUYING_SESSIONS = keyed_table(
    "buying_spells",
    schema_of(
        customer_id=LONG,
        first_sale_at=TIMESTAMP,
        last_sale_at=TIMESTAMP,
        sale_count=LONG,
        revenue=DOUBLE,
    ),
    ["customer_id"],
    CUSTOMER_BUCKETS,
)

_SALE_COLUMNS = (
    "txn_id",
    "customer_id",
    "product_id",
    "txn_date",
    "txn_time",
    "total_amount",
)


def start_hourly_revenue(
    source: DataFrame,
    store: Store,
    products: DataFrame,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain revenue per hour and category, with a count of rows arriving over an hour late.

    The view is provisional: rows are not deduplicated. They are pre-aggregated by hour and product
    before the join with ``products`` to avoid skew from hot keys.
    """
    view = KeyedTable(store, HOURLY_REVENUE)

    def aggregate_hourly(df: DataFrame, by: str = "category") -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in ("row_count", "revenue", "late_rows")
        )
        return df.groupBy("hour_start", by).agg(*sums)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_df = aggregate_hourly(batch_df, by="product_id")
        updates_df = hourly_df.join(
            products.select("product_id", "category"), "product_id", "left"
        )
        view.merge(
            updates_df.fillna({"category": "unlisted"}), aggregate_hourly, batch_id
        )

    revenue_df = with_sale_time(valid_rows(source)).select(
        "product_id",
        utc_hour("sold_at").alias("hour_start"),
        lit(1).alias("row_count"),
        col("total_amount").alias("revenue"),
        expr("INT(inserted_at > sold_at + INTERVAL 1 HOUR)").alias("late_rows"),
    )
    return start_foreach_batch(revenue_df, store, HOURLY_REVENUE, merge_batch, options)


def start_customer_totals(
    source: DataFrame, store: Store, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each customer's totals and latest purchase, upserting only the rows that change."""
    view = KeyedTable(store, CUSTOMER_TOTALS)

    def aggregate_totals(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy("customer_id").agg(
            F.sum("sale_count").alias("sale_count"),
            F.sum("revenue").alias("revenue"),
            F.min("first_sale_at").alias("first_sale_at"),
            F.max(struct("last_sale_at", "last_txn_id", "last_product_id")).alias(
                "last"
            ),
        )
        return totals_df.select("*", "last.*").drop("last")

    def merge_batch(sales_df: DataFrame, batch_id: int) -> None:
        view.merge(_single_sale_aggregates(sales_df), aggregate_totals, batch_id)

    return start_sales_foreach_batch(
        source, _SALE_COLUMNS, store, CUSTOMER_TOTALS, merge_batch, options
    )


def _single_sale_aggregates(sales_df: DataFrame) -> DataFrame:
    """Convert each sale with a parseable timestamp into a single-sale totals or session row."""
    return with_sale_time(sales_df).selectExpr(
        "customer_id",
        "sold_at AS first_sale_at",
        "sold_at AS last_sale_at",
        "txn_id AS last_txn_id",
        "product_id AS last_product_id",
        "1L AS sale_count",
        "total_amount AS revenue",
    )


def join_spells(
    spells: DataFrame, quiet_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most ``quiet_seconds`` apart.

    Sessions that start in the same period of that length always merge. Pre-aggregating them leaves
    one row per period for the window function, regardless of how many sales the customer has.
    """

    def aggregate_sessions(df: DataFrame, group_key: Column) -> DataFrame:
        return df.groupBy("customer_id", group_key.alias("group")).agg(
            F.min("first_sale_at").alias("first_sale_at"),
            F.max("last_sale_at").alias("last_sale_at"),
            F.sum("sale_count").alias("sale_count"),
            F.sum("revenue").alias("revenue"),
        )

    window = Window.partitionBy("customer_id").orderBy("first_sale_at")
    max_prior_end = F.max("last_sale_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = unix_seconds("first_sale_at") - unix_seconds(max_prior_end)
    sessionized_df = (
        aggregate_sessions(spells, periods_since_epoch("first_sale_at", quiet_seconds))
        .withColumn("starts_anew", gap_seconds > quiet_seconds)
        .withColumn("spell_no", count_if("starts_anew").over(window))
    )
    return aggregate_sessions(sessionized_df, col("spell_no")).drop("group")


def start_buying_spells(
    source: DataFrame, store: Store, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each customer's buying sessions. A late sale can extend a session or merge two."""
    view = KeyedTable(store, BUYING_SESSIONS)

    def merge_batch(sales_df: DataFrame, batch_id: int) -> None:
        view.merge(_single_sale_aggregates(sales_df), join_spells, batch_id)

    return start_sales_foreach_batch(
        source, _SALE_COLUMNS, store, BUYING_SESSIONS, merge_batch, options
    )


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the operational table into the hourly revenue view and return the view."""
    store = Store.scratch(spark)
    dataset = Dataset(spark, data_dir)
    job = partial(start_hourly_revenue, products=dataset.table("prior_products"))
    replay_source(job, store, dataset)
    return KeyedTable(store, HOURLY_REVENUE).read()


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the operational table into the customer totals view and return the view."""
    store = Store.scratch(spark)
    replay_source(start_customer_totals, store, Dataset(spark, data_dir))
    return KeyedTable(store, CUSTOMER_TOTALS).read().drop("last_txn_id")


def stream_buying_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the operational table into buying sessions and return them, including open ones."""
    store = Store.scratch(spark)
    replay_source(start_buying_spells, store, Dataset(spark, data_dir))
    return KeyedTable(store, BUYING_SESSIONS).read()
