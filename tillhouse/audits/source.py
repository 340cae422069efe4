"""Detect source changes that a date watermark misses: late-arriving rows, updates and deletes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, lit

from tillhouse.functions.dates import parse_date_strict, utc_date
from tillhouse.functions.values import FINGERPRINT_COLUMNS, fingerprint
from tillhouse.operators.cleanse import with_sale_date
from tillhouse.schemas import BUSINESS_COLUMNS
from tillhouse.sources.dataset import Dataset

# Start of the retention window: the exported source table has no sales before this date.
RETAINED_FROM = date(2025, 5, 1)


def arrival_delay_distribution(source: DataFrame) -> DataFrame:
    """Count source rows with a valid sale date by the days between that date and ``inserted_at``.

    ``share_arrived`` is cumulative, so it shows how long to wait until a day is nearly complete.
    """
    days_late = datediff(utc_date("inserted_at"), "sale_date").alias("days_late")
    row_total = F.sum("row_count")
    share = row_total.over(Window.orderBy("days_late")) / row_total.over(
        Window.partitionBy()
    )
    delay_counts = (
        with_sale_date(source).groupBy(days_late).agg(count("*").alias("row_count"))
    )
    return delay_counts.withColumn("share_arrived", share)


def changed_since_load(
    source: DataFrame, bronze: DataFrame, retained_from: date
) -> DataFrame:
    """Return loaded transactions that have since been ``updated`` or ``deleted`` in the source.

    An ID is updated if the source has a version of it that is not in bronze. It is deleted if it is
    missing from the source and its date is within the source's retention window.
    """

    def fingerprint_and_tag(df: DataFrame, is_loaded: bool) -> DataFrame:
        return df.where("txn_id IS NOT NULL").select(
            "txn_id",
            *fingerprint(BUSINESS_COLUMNS),
            (parse_date_strict("txn_date") >= retained_from).alias("retained"),
            lit(is_loaded).alias("is_loaded"),
        )

    change_kind = """CASE WHEN NOT bool_or(loaded) THEN NULL
                          WHEN NOT bool_and(loaded) THEN 'updated'
                          WHEN NOT bool_or(in_source) AND bool_or(retained) THEN 'deleted' END"""
    return (
        fingerprint_and_tag(source, False)
        .union(fingerprint_and_tag(bronze, True))
        .groupBy("txn_id", *FINGERPRINT_COLUMNS, "retained")
        .agg(
            expr("bool_or(is_loaded) AS loaded"),
            expr("bool_or(NOT is_loaded) AS in_source"),
        )
        .groupBy("txn_id")
        .agg(expr(change_kind).alias("change_kind"))
        .where("change_kind IS NOT NULL")
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile source arrival delays to help decide how often to backfill."""
    return arrival_delay_distribution(Dataset(spark, data_dir).table("source_txn"))


def source_changes_since_load(
    spark: SparkSession, data_dir: str, retained_from: date = RETAINED_FROM
) -> DataFrame:
    """Return loaded transactions that were later updated in place or deleted in the source."""
    dataset = Dataset(spark, data_dir)
    return changed_since_load(dataset.source(), dataset.bronze(), retained_from)
