"""Erase the PII of inactive customers from stored tables, keeping their transactions.

Only partitions containing that PII are rewritten. The superseded folders still contain it until
they are deleted. Readers may still have those folders open, so the erasure passes each one to the
caller's ``expire`` callback instead of deleting it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.dates import parse_date_strict
from tillhouse.operators.cleanse import cleanse
from tillhouse.schemas import LONG, schema_of
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources.dataset import SCHEMAS, Dataset
from tillhouse.sources.folders import remove_temporary
from tillhouse.sources.history import Partition
from tillhouse.sources.layers import BRONZE, DIM_CUSTOMER, SILVER
from tillhouse.sources.store import Store, Table

PII_COLUMNS = ("customer_name", "email", "phone", "address")
ERASED = "[erased]"

# One year before the dataset's export date.
ACTIVE_SINCE = date(2024, 8, 17)

# Maximum number of ids to broadcast; larger sets use a shuffle join.
BROADCAST_IDS = 4_000_000

ERASED_CUSTOMERS = Table(
    "erased_customers", schema_of(customer_id=LONG, erasure_no=LONG), ("customer_id",)
)

_LANDED_TABLE = Table(
    "raw", StructType([*SCHEMAS["landed_txn"], StructField("batch_id", LONG)])
)


def inactive_customers(
    customer_sources: Sequence[DataFrame],
    transactions: Sequence[DataFrame],
    active_since: date,
) -> DataFrame:
    """Return the ids in ``customer_sources`` with no transaction on or after ``active_since``."""

    def get_ids(tables: Sequence[DataFrame]) -> DataFrame:
        return reduce(
            DataFrame.union, (df.select("customer_id") for df in tables)
        ).distinct()

    recent = [
        df.where(parse_date_strict("txn_date") >= active_since) for df in transactions
    ]
    return (
        get_ids(customer_sources)
        .dropna()
        .join(get_ids(recent), "customer_id", "left_anti")
    )


def erase_customers(
    store: Store,
    tables: Sequence[Table],
    customers: DataFrame,
    expire: Callable[[str], None],
) -> None:
    """Redact ``PII_COLUMNS`` for ``customers`` in ``tables`` and record their ids, in one commit.

    ``expire`` is then called for each folder of these tables that no commit references any more.
    The erasure is idempotent; an interrupted run loses no data and is completed by the next run.
    """
    ids = materialize(customers.select("customer_id").distinct(), "erasure")
    broadcast = ids.count() <= BROADCAST_IDS
    affected = run_concurrently(
        store.spark,
        [partial(_find_affected_partitions, store, table, ids) for table in tables],
    )

    def rewrite_sequentially() -> list[Partition]:
        # Concurrent rewrites would each build a broadcast of the ids at the same time.
        pending = [
            (table, part_ids)
            for table, part_ids in zip(tables, affected, strict=True)
            if part_ids
        ]
        return [
            part
            for table, part_ids in pending
            for part in _rewrite_partitions(store, table, part_ids, ids, broadcast)
        ]

    store.commit_together(
        [rewrite_sequentially, partial(_record_erased_customers, store, ids)]
    )
    for table in tables:
        for folder in store.unrecorded_folders(table):
            expire(folder)


def _find_affected_partitions(
    store: Store, table: Table, ids: DataFrame
) -> list[int | None]:
    pii_cols = [name for name in PII_COLUMNS if name in table.schema.names]
    has_pii = expr(" OR ".join(f"{name} != '{ERASED}'" for name in pii_cols))
    pii_rows = (
        store.read(table).where(has_pii).select(table.partition_column, "customer_id")
    )
    affected = (
        pii_rows.distinct()
        .join(ids, "customer_id")
        .select(table.partition_column)
        .distinct()
    )
    return [partition_id for (partition_id,) in affected.collect()]


def _rewrite_partitions(
    store: Store,
    table: Table,
    partition_ids: list[int | None],
    ids: DataFrame,
    broadcast: bool,
) -> list[Partition]:
    pii_cols = [name for name in PII_COLUMNS if name in table.schema.names]
    redacted_cols = {
        name: expr(f"IF(erase AND {name} IS NOT NULL, '{ERASED}', {name})")
        for name in pii_cols
    }
    flagged_ids = ids.withColumn("erase", lit(True))

    def redact(df: DataFrame) -> DataFrame:
        joined = df.join(
            F.broadcast(flagged_ids) if broadcast else flagged_ids,
            "customer_id",
            "left",
        )
        return joined.withColumns(redacted_cols)

    existing = {
        partition.partition_id: partition for partition in store.partitions(table)
    }
    if broadcast and set(pii_cols).isdisjoint(table.key):
        written = store.rewrite(table, partition_ids, redact)
    else:
        written = store.write(
            table, redact(store.read(table, partition_ids)), partition_ids
        )
    return [
        replace(existing[part.partition_id], load_folder=part.load_folder)
        for part in written
    ]


def _record_erased_customers(store: Store, ids: DataFrame) -> list[Partition]:
    new_ids = ids.join(store.read(ERASED_CUSTOMERS), "customer_id", "left_anti")
    if new_ids.isEmpty():
        return []
    return store.write(
        ERASED_CUSTOMERS, new_ids, [(store.last_id(ERASED_CUSTOMERS) or 0) + 1]
    )


def erasure_report(store: Store, tables: Sequence[Table]) -> DataFrame:
    """Count rows, erased PII values and retained PII values per table and customer."""

    def build_count_expr(operator: str) -> str:
        return " + ".join(
            f"count_if({name} {operator} '{ERASED}')" for name in PII_COLUMNS
        )

    counts = (
        store.read(table)
        .where("customer_id IS NOT NULL")
        .groupBy(lit(table.name).alias("table_name"), "customer_id")
        .agg(
            count("*").alias("row_count"),
            expr(build_count_expr("=")).alias("erased_values"),
            expr(build_count_expr("!=")).alias("kept_values"),
        )
        for table in tables
    )
    return (
        reduce(DataFrame.union, counts)
        .join(store.read(ERASED_CUSTOMERS), "customer_id", "left")
        .selectExpr(
            *("table_name", "customer_id", "erasure_no IS NOT NULL AS is_inactive"),
            *("row_count", "erased_values", "kept_values"),
        )
    )


def inactive_customer_erasure(
    spark: SparkSession, data_dir: str, active_since: date = ACTIVE_SINCE
) -> DataFrame:
    """Write four layers, erase inactive customers' PII from them, and return the erasure report."""
    store = Store.scratch(spark)
    dataset = Dataset(spark, data_dir)
    landed = dataset.table("landed_txn")
    bronze = dataset.bronze()
    write_args = {
        _LANDED_TABLE: (landed, [1]),
        BRONZE: (bronze,),
        SILVER: (bronze, (), cleanse),
        DIM_CUSTOMER: (dataset.customers(), [None]),
    }
    store.commit_together(
        [partial(store.write, table, *args) for table, args in write_args.items()]
    )
    tables = list(write_args)
    stored = [store.read(table) for table in tables]
    inactive = inactive_customers(
        stored, [dataset.source(), landed, bronze], active_since
    )
    erase_customers(store, tables, inactive, partial(remove_temporary, spark))
    erase_customers(
        store, tables, store.read(ERASED_CUSTOMERS), partial(remove_temporary, spark)
    )
    return erasure_report(store, tables)
