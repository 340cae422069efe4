"""SCD Type 2 history of each customer's location and segment.

Versions alone cannot handle late-arriving sales because they do not record every day a state was
observed. The state on each purchase date is therefore stored too, and affected customers' versions
are rebuilt from the earliest incoming date. States are stored by date, so reads skip older ones.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit, row_number, struct

from tillhouse.operators.cleanse import valid_rows, with_sale_date
from tillhouse.operators.timeline import join_as_of
from tillhouse.schemas import BOOLEAN, DATE, INT, LONG, STRING, schema_of
from tillhouse.session import cached
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.keyed import CUSTOMER_BUCKETS, KeyedTable, keyed_table
from tillhouse.sources.store import Store

TRACKED_COLUMNS = ("address", "city", "zipcode", "country", "segment")

CUSTOMER_DAYS = keyed_table(
    "customer_days",
    schema_of(("customer_id", "txn_id", *TRACKED_COLUMNS), sale_date=DATE),
    ["sale_date", "customer_id"],
)

CUSTOMER_VERSIONS = keyed_table(
    "customer_versions",
    schema_of(
        customer_id=LONG,
        version_no=INT,
        **dict.fromkeys(TRACKED_COLUMNS, STRING),
        valid_from=DATE,
        valid_to=DATE,
        is_current=BOOLEAN,
    ),
    ["customer_id"],
    CUSTOMER_BUCKETS,
)


def _latest_daily_states(df: DataFrame) -> DataFrame:
    """Keep the state with the highest ``txn_id`` per customer and day, with its ``is_new`` flag."""
    latest = F.max(struct("txn_id", *TRACKED_COLUMNS, "is_new")).alias("last")
    daily_states = df.groupBy("customer_id", "sale_date").agg(latest)
    return daily_states.select("customer_id", "sale_date", "last.*")


def build_scd2_versions(daily_states: DataFrame) -> DataFrame:
    """Collapse one state per customer and day into contiguous, non-overlapping versions."""
    customer_window = Window.partitionBy("customer_id").orderBy("sale_date")
    state = struct(*TRACKED_COLUMNS)
    valid_to = lead("sale_date").over(customer_window)
    return (
        daily_states.withColumn(
            "changed", ~state.eqNullSafe(lag(state).over(customer_window))
        )
        .where("changed")
        .select(
            "customer_id",
            row_number().over(customer_window).alias("version_no"),
            *TRACKED_COLUMNS,
            col("sale_date").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def merge_versions(store: Store, sales: DataFrame) -> None:
    """Merge sales into the history. Late-arriving sales split or correct existing versions."""
    states_table = KeyedTable(store, CUSTOMER_DAYS)
    versions_table = KeyedTable(store, CUSTOMER_VERSIONS)
    with cached(
        _latest_daily_states(with_sale_date(sales).withColumn("is_new", lit(True)))
    ) as incoming:
        affected_ids = incoming.select("customer_id")
        (min_date,) = incoming.agg(F.min("sale_date")).first()
        recent = states_table.read().where(col("sale_date") >= min_date)
        existing = recent.join(affected_ids, "customer_id", "left_semi").withColumn(
            "is_new", lit(False)
        )
        # States before min_date are unchanged, so only the first day of each version is needed.
        prior_states = versions_table.lookup(affected_ids).where(
            col("valid_from") < min_date
        )
        prior_states = prior_states.selectExpr(
            "customer_id", "valid_from AS sale_date", *TRACKED_COLUMNS
        )
        with cached(_latest_daily_states(existing.unionByName(incoming))) as merged:
            writes = [
                partial(states_table.write, merged.where("is_new")),
                partial(
                    versions_table.write,
                    build_scd2_versions(
                        prior_states.union(merged.select(prior_states.columns))
                    ),
                ),
            ]
            store.commit_together(writes)
    states_table.fold()
    versions_table.fold()


def revenue_by_historical_segment(
    sales: DataFrame, versions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate revenue by the buyer's segment at sale date and their segment in the dimension."""
    daily_sales = (
        with_sale_date(sales)
        .groupBy("customer_id", "sale_date")
        .agg(count("*").alias("sale_count"), F.sum("total_amount").alias("revenue"))
    )
    segments = versions.selectExpr(
        "customer_id", "valid_from", "segment AS segment_at_sale"
    )
    return (
        join_as_of(daily_sales, segments, "customer_id", "sale_date", "valid_from")
        .join(
            customers.selectExpr("customer_id", "segment AS stored_segment"),
            "customer_id",
        )
        .groupBy("stored_segment", "segment_at_sale")
        .agg(F.sum("sale_count").alias("sale_count"), F.sum("revenue").alias("revenue"))
    )


def customer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history from all sales in two merges; return one row per version."""
    store = Store.scratch(spark)
    for increment in Dataset(spark, data_dir).batches().transform(valid_rows).halves():
        merge_versions(store, increment.read())
    return KeyedTable(store, CUSTOMER_VERSIONS).read()


def revenue_by_segment_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much revenue the insert-only dimension attributes to the wrong segment."""
    dataset = Dataset(spark, data_dir)
    versions = customer_version_history(spark, data_dir)
    return revenue_by_historical_segment(dataset.sales(), versions, dataset.customers())
