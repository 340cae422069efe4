"""Approximate distinct buyers by country and month, using per-batch HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
)

from tillhouse.operators.cleanse import cleanse_for_reading, with_sale_date
from tillhouse.schemas import BINARY, DATE, LONG, STRING, schema_of
from tillhouse.sources.batches import Batches
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.store import Store, Table

# HyperLogLog with 2 ** 14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

BUYER_SKETCHES = Table(
    "buyer_sketches",
    schema_of(
        country=STRING, month_start=DATE, sale_count=LONG, buyers=BINARY, batch_id=LONG
    ),
)


def refresh_buyer_sketches(store: Store, silver: Batches) -> tuple[int, ...]:
    """Build sketches for unprocessed batches and return their ids. No other batches are read."""
    pending = silver.without(store.ids(BUYER_SKETCHES))
    if not pending.ids:
        return ()
    sketches = (
        with_sale_date(pending.read())
        .groupBy(
            "batch_id", "country", trunc("sale_date", "month").alias("month_start")
        )
        .agg(
            count("*").alias("sale_count"),
            hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("buyers"),
        )
    )
    store.commit(store.write(BUYER_SKETCHES, sketches, pending.ids))
    return pending.ids


def estimate_buyers(store: Store) -> DataFrame:
    """Cube sale counts and estimated buyers by country and month; null keys mark totals."""
    return (
        store.read(BUYER_SKETCHES)
        .cube("country", "month_start")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sketches for all batches and use them to estimate buyers at every grouping level."""
    store = Store.scratch(spark)
    refresh_buyer_sketches(
        store, Dataset(spark, data_dir).batches().transform(cleanse_for_reading)
    )
    return estimate_buyers(store)
