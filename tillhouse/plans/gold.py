"""Load silver batches into the fact table and insert-only dimensions, with rollback support."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tillhouse.operators.cleanse import cleanse, valid_rows
from tillhouse.operators.star import SALE_ORDER, fact_rows, new_members, join_dimensions
from tillhouse.schemas import CUSTOMER, DIMENSIONS, FACT_COLUMNS, PRODUCT, Dimension
from tillhouse.sources.batches import Batches
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.layers import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT,
    SILVER,
    STAR,
    dimension_table,
)
from tillhouse.sources.store import Store, Table

ROLLBACK_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def _append_tables(
    store: Store, table_dfs: Mapping[Table, DataFrame], batch_ids: Sequence[int | None]
) -> None:
    """Write the tables concurrently and record them in a single commit."""
    writes = [
        partial(store.write, table, df, batch_ids) for table, df in table_dfs.items()
    ]
    store.commit_together(writes)


def seed_dimensions(store: Store, members: Mapping[Dimension, DataFrame]) -> None:
    """Seed empty dimensions with the members that predate the first batch."""
    table_dfs = {
        dimension_table(dimension): seed_df for dimension, seed_df in members.items()
    }
    if any(store.partitions(table) for table in table_dfs):
        raise ValueError("Only empty dimensions can be seeded.")
    _append_tables(store, table_dfs, [None])


def append_to_star(
    store: Store,
    sales: DataFrame,
    batch_ids: Sequence[int],
    order_by: Sequence[str] = SALE_ORDER,
) -> None:
    """Append the batches' sales to the fact table and insert new keys into the dimensions.

    Each new member takes its attributes from its first sale by ``order_by``. The three writes are
    committed atomically, so an interruption leaves the star schema unchanged.
    """
    table_dfs = {FACT: fact_rows(sales)}
    for dimension in DIMENSIONS:
        table = dimension_table(dimension)
        table_dfs[table] = new_members(sales, store.read(table), dimension, order_by)
    _append_tables(store, table_dfs, batch_ids)


def load_gold(store: Store, silver: Batches | None = None) -> tuple[int, ...]:
    """Load all pending silver batches into the star schema and return their ids."""
    pending = (silver or Batches.stored(store, SILVER)).after(store.last_id(FACT))
    if pending.ids:
        append_to_star(store, pending.read(), pending.ids)
    return pending.ids


def load_dimension(
    store: Store, dimension: Dimension, silver: Batches
) -> tuple[int, ...]:
    """Like ``load_gold``, for a store with a single dimension and no fact table."""
    table = dimension_table(dimension)
    pending = silver.after(store.last_id(table))
    if pending.ids:
        new_members_df = new_members(pending.read(), store.read(table), dimension)
        _append_tables(store, {table: new_members_df}, pending.ids)
    return pending.ids


def roll_back_star(store: Store, last_good_batch_id: int | None) -> None:
    """Atomically remove batches after ``last_good_batch_id`` from the fact and dimension tables.

    This is a metadata-only operation, regardless of table size. The next load treats the removed
    batches as pending.
    """
    partitions_to_remove = [
        partition
        for table in STAR
        for partition in store.partitions(table)
        if partition.partition_id is not None
        and (last_good_batch_id is None or partition.partition_id > last_good_batch_id)
    ]
    if partitions_to_remove:
        store.commit([], partitions_to_remove)


def read_star(store: Store) -> DataFrame:
    """Read the fact table joined to both dimensions."""
    return join_dimensions(
        store.read(FACT), store.read(DIM_CUSTOMER), store.read(DIM_PRODUCT)
    )


def star_totals(store: Store) -> DataFrame:
    """Return one row of star schema totals for the current snapshot, even if evaluated later."""
    fact_totals = store.read(FACT).agg(
        F.max("batch_id").alias("last_batch_id"),
        count("*").alias("fact_rows"),
        coalesce(F.sum("total_amount"), lit(0.0)).alias("revenue"),
    )
    customer_count = store.read(DIM_CUSTOMER).select(count("*")).scalar()
    product_count = store.read(DIM_PRODUCT).select(count("*")).scalar()
    return fact_totals.withColumns(
        {"customers": customer_count, "products": product_count}
    )


def seeded_store(
    dataset: Dataset, dimensions: Sequence[Dimension] = DIMENSIONS
) -> Store:
    """Create a scratch store with dimensions seeded from the dataset's prior members."""
    store = Store.scratch(dataset.spark)
    seed_dimensions(store, {d: dataset.prior_members(d) for d in dimensions})
    return store


def gold_load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sales idempotently and return the fact rows with country and category."""
    dataset = Dataset(spark, data_dir)
    store = seeded_store(dataset)
    silver = dataset.batches().transform(cleanse)
    load_gold(store, silver)
    load_gold(store, silver)
    return read_star(store).select(*FACT_COLUMNS, "batch_id", "country", "category")


def _build_dimension_in_two_loads(dataset: Dataset, dimension: Dimension) -> DataFrame:
    store = seeded_store(dataset, [dimension])
    silver = dataset.batches().transform(valid_rows)
    first_half, _ = silver.halves()
    load_dimension(store, dimension, first_half)
    load_dimension(store, dimension, silver)
    return store.read(dimension_table(dimension))


def gold_load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension in two loads; return each member and the batch that added it."""
    return _build_dimension_in_two_loads(Dataset(spark, data_dir), CUSTOMER)


def gold_load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension in two loads; return each member and the batch that added it."""
    return _build_dimension_in_two_loads(Dataset(spark, data_dir), PRODUCT)


def star_rollback_to_time(
    spark: SparkSession, data_dir: str, rollback_time: datetime = ROLLBACK_TIME
) -> DataFrame:
    """Load gold, roll back to ``rollback_time`` and reload; return the totals at each stage."""
    dataset = Dataset(spark, data_dir)
    store = seeded_store(dataset)
    silver = dataset.committed_batches().transform(cleanse)

    def snapshot_totals(stage: str) -> DataFrame:
        return star_totals(store).select(lit(stage).alias("stage"), "*")

    load_gold(store, silver)
    loaded_totals = snapshot_totals("loaded")
    roll_back_star(store, dataset.committed_batches(as_of=rollback_time).last_id)
    rolled_back_totals = snapshot_totals("rolled_back")
    load_gold(store, silver)
    return loaded_totals.union(rolled_back_totals).union(snapshot_totals("reloaded"))
