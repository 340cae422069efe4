"""Audit append-only facts and insert-only dimensions for duplicates, orphan keys and stale data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    first,
    lag,
    struct,
    when,
)

from tillhouse.functions.values import FINGERPRINT_COLUMNS, fingerprint
from tillhouse.operators.skew import detach_key
from tillhouse.operators.star import SALE_ORDER
from tillhouse.schemas import BUSINESS_COLUMNS, CUSTOMER, DIMENSIONS, Dimension
from tillhouse.sources.dataset import Dataset


def classify_duplicate_ids(sales: DataFrame) -> DataFrame:
    """Classify each duplicate transaction ID as a replay, status change or conflict.

    Exact duplicates within a batch count once, so ``sales`` need not be deduplicated first.
    """
    detail_columns = [name for name in BUSINESS_COLUMNS if name != "order_status"]
    version_keys = ["txn_id", "order_status", *FINGERPRINT_COLUMNS]
    same_details = " AND ".join(
        f"min({name}) = max({name})" for name in FINGERPRINT_COLUMNS
    )
    repeat_kind = (
        when(count("*") == 1, "replay")
        .when(expr(same_details), "status_change")
        .otherwise("conflict")
    )
    return (
        sales.select("*", *fingerprint(detail_columns, nullable=False))
        .select(*version_keys, "batch_id", "total_amount")
        .distinct()
        .groupBy(*version_keys)
        .agg(
            count("*").alias("sale_count"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
            F.sum("total_amount").alias("booked_revenue"),
        )
        .groupBy("txn_id")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            count("*").alias("versions"),
            F.min("first_batch_id").alias("first_batch_id"),
            F.max("last_batch_id").alias("last_batch_id"),
            F.sum("booked_revenue").alias("booked_revenue"),
            repeat_kind.alias("repeat_kind"),
        )
        .where("sale_count > 1")
    )


def status_transitions(sales: DataFrame) -> DataFrame:
    """Count order status transitions between batches for each pair of statuses."""
    # The first aggregation leaves at most one row per ID and batch, even for hot keys.
    txn_window = Window.partitionBy("txn_id").orderBy("batch_id")
    from_status_total = F.sum("transitions").over(Window.partitionBy("from_status"))
    return (
        sales.groupBy("txn_id", "batch_id")
        .agg(F.max("order_status").alias("to_status"))
        .withColumn("from_status", lag("to_status").over(txn_window))
        .where("from_status != to_status")
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("transitions"),
            count_distinct("txn_id").alias("transaction_count"),
        )
        .withColumn("share_of_from", col("transitions") / from_status_total)
    )


def orphan_keys(facts: DataFrame, members: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Find foreign keys with no matching dimension row, in a single scan of ``facts``."""
    stack_args = ", ".join(
        f"'{dim.name}', CAST({dim.key} AS STRING)" for dim in members
    )
    fact_keys = (
        facts.selectExpr(
            f"stack({len(members)}, {stack_args}) AS (dimension_name, member_key)",
            "total_amount",
            "batch_id",
        )
        .groupBy("dimension_name", "member_key")
        .agg(
            count("*").alias("fact_rows"),
            F.sum("total_amount").alias("revenue"),
            F.min("batch_id").alias("first_batch_id"),
        )
    )
    dim_keys = [
        df.selectExpr(
            f"'{dim.name}' AS dimension_name",
            f"CAST({dim.key} AS STRING) AS member_key",
        )
        for dim, df in members.items()
    ]
    return fact_keys.join(
        reduce(DataFrame.union, dim_keys), ["dimension_name", "member_key"], "left_anti"
    )


def attribute_versions(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest sale and ``sale_count`` per dimension key and set of attribute values.

    Map-side partial aggregation prevents a single task from receiving all sales for a hot key.
    """
    return (
        sales.groupBy(*dimension.columns)
        .agg(F.max(struct(*SALE_ORDER)).alias("latest"), count("*").alias("sale_count"))
        .select(*dimension.columns, "latest.*", "sale_count")
    )


def stale_attributes(
    sales: DataFrame, members: DataFrame, dimension: Dimension, weight: str = "1"
) -> DataFrame:
    """Find stored attributes that differ from the member's latest sale and count mismatched sales.

    ``weight`` is a SQL expression for the number of sales that each input row represents.
    """
    attrs = dimension.attributes
    stored = members.select(dimension.key, struct(*attrs).alias("stored"))
    comparison = (
        detach_key(sales.join(stored, dimension.key), dimension.key)
        .groupBy(dimension.key)
        .agg(
            first("stored").alias("stored"),
            F.max(struct(*SALE_ORDER, *attrs)).alias("latest"),
            *(
                expr(f"sum(IF({attr} != stored.{attr}, {weight}, 0)) AS {attr}")
                for attr in attrs
            ),
        )
    )
    stack_args = ", ".join(
        f"'{attr}', CAST(stored.{attr} AS STRING), CAST(latest.{attr} AS STRING), {attr}"
        for attr in attrs
    )
    return comparison.selectExpr(
        dimension.key,
        f"stack({len(attrs)}, {stack_args}) "
        "AS (attribute_name, stored_value, latest_value, differing_sales)",
    ).where("stored_value != latest_value")


def repeated_txn_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction IDs that are loaded into the fact table more than once."""
    return classify_duplicate_ids(Dataset(spark, data_dir).sales_with_copies())


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions for orders that are resent in later batches."""
    return status_transitions(Dataset(spark, data_dir).sales_with_copies())


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would be orphaned by loading the fact table without updating dimensions."""
    dataset = Dataset(spark, data_dir)
    return orphan_keys(
        dataset.sales(), {dim: dataset.prior_members(dim) for dim in DIMENSIONS}
    )


def customer_dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale attributes in the insert-only customer dimension."""
    dataset = Dataset(spark, data_dir)
    versions = attribute_versions(dataset.sales(), CUSTOMER)
    return stale_attributes(
        versions, dataset.customers(), CUSTOMER, weight="sale_count"
    )
