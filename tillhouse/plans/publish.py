"""Write-audit-publish (WAP): load a batch into the star schema only after it passes an audit.

Sales are first staged, along with their batch's audit metrics and verdict, where readers of the
star schema cannot see them. Passing batches are then published to the fact table and both
dimensions in one commit. Failing batches stay staged for inspection and do not block the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tillhouse.functions.values import FINGERPRINT_COLUMNS, fingerprint
from tillhouse.operators.cleanse import cleanse
from tillhouse.plans.gold import load_gold, seeded_store
from tillhouse.schemas import BUSINESS_COLUMNS, LONG, STRING, schema_of
from tillhouse.session import create_small_df
from tillhouse.sources.batches import Batches
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.layers import DIM_CUSTOMER, DIM_PRODUCT, FACT, SILVER
from tillhouse.sources.store import Store, Table

PUBLISHED = "published"

STAGED_SALES = Table("staged_sales", SILVER.schema, SILVER.key)

# One partition per run, identified by the highest batch id audited in that run.
BATCH_AUDITS = Table(
    "batch_audits",
    schema_of(
        batch_id=LONG,
        bronze_rows=LONG,
        sale_count=LONG,
        replayed_sales=LONG,
        verdict=STRING,
        through_batch_id=LONG,
    ),
)


@dataclass(frozen=True)
class AuditThresholds:
    """Minimum share of bronze rows that pass cleansing, and maximum share of replayed sales."""

    min_sales_percent: int = 80
    max_replayed_percent: int = 50


def publish_audited(
    store: Store, bronze: Batches, thresholds: AuditThresholds = AuditThresholds()
) -> tuple[int, ...]:
    """Stage and audit new batches, publish those that pass, and return the published ids.

    Each step reads its progress from the store, so call this again to resume an interrupted run.
    """
    unstaged = bronze.after(store.last_id(STAGED_SALES))
    if unstaged.ids:
        store.commit(store.write(STAGED_SALES, cleanse(unstaged.read()), unstaged.ids))
    unaudited = bronze.after(store.last_id(BATCH_AUDITS))
    if unaudited.ids:
        audits = _audit_batches(unaudited, store.read(STAGED_SALES), thresholds)
        store.commit(store.write(BATCH_AUDITS, audits, [unaudited.last_id]))
    failed = (
        store.read(BATCH_AUDITS).where(col("verdict") != PUBLISHED).select("batch_id")
    )
    passed = Batches.stored(store, STAGED_SALES).without(
        row.batch_id for row in failed.collect()
    )
    return load_gold(store, passed)


def _audit_batches(
    batches: Batches, staged: DataFrame, thresholds: AuditThresholds
) -> DataFrame:
    """Compute each batch's metrics and verdict. Sales seen in an earlier batch count as replays."""
    bronze = batches.read()
    in_id_range = col("txn_id").between(
        *bronze.agg(F.min("txn_id"), F.max("txn_id")).first()
    )
    originals = (
        staged.where(in_id_range)
        .select("batch_id", *fingerprint(BUSINESS_COLUMNS, nullable=False))
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(F.min("batch_id").alias("batch_id"))
    )
    ids_df = create_small_df(
        staged.sparkSession, zip(batches.ids), schema_of(batch_id=LONG)
    )
    sales = col("sale_count")
    replayed = expr("sale_count - originals")
    verdict = (
        when(
            100 * sales < thresholds.min_sales_percent * col("bronze_rows"),
            "too_many_rejects",
        )
        .when(
            100 * replayed > thresholds.max_replayed_percent * sales, "mostly_replayed"
        )
        .otherwise(PUBLISHED)
    )
    batch_counts = _with_counts(
        ids_df, bronze_rows=bronze, sale_count=staged, originals=originals
    )
    return batch_counts.withColumns({"replayed_sales": replayed, "verdict": verdict})


def _with_counts(batches: DataFrame, **tables: DataFrame) -> DataFrame:
    for name, df in tables.items():
        counts = df.groupBy("batch_id").agg(count("*").alias(name))
        batches = batches.join(counts, "batch_id", "left")
    return batches.fillna(0, list(tables))


def audit_report(store: Store) -> DataFrame:
    """Return each audited batch's metrics, verdict and published row counts."""
    return _with_counts(
        store.read(BATCH_AUDITS).drop("through_batch_id"),
        fact_rows=store.read(FACT),
        new_customers=store.read(DIM_CUSTOMER),
        new_products=store.read(DIM_PRODUCT),
    )


def audited_star_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit and publish the committed batches in two idempotent runs; return the audit report."""
    dataset = Dataset(spark, data_dir)
    store = seeded_store(dataset)
    bronze = dataset.committed_batches()
    for available_batches in (bronze.halves()[0], bronze, bronze):
        publish_audited(store, available_batches)
    return audit_report(store)
