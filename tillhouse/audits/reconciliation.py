"""Reconcile row counts across the source, bronze and silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, least, lit, when

from tillhouse.functions.values import FINGERPRINT_COLUMNS, fingerprint
from tillhouse.operators.cleanse import is_incomplete
from tillhouse.schemas import BUSINESS_COLUMNS
from tillhouse.sources.dataset import Dataset


def reconcile_batches(bronze: DataFrame) -> DataFrame:
    """Report rows dropped by each cleansing rule and revenue lost to missing values, per batch."""
    outcome = (
        when(is_incomplete(bronze), "missing")
        .when(col("total_amount") <= 0, "non_positive")
        .otherwise("kept")
    )
    distinct_rows = bronze.groupBy(
        "batch_id",
        *fingerprint(BUSINESS_COLUMNS),
        "total_amount",
        outcome.alias("fate"),
    ).agg(count("*").alias("copies"))

    def sum_if(value: str, condition: str) -> Column:
        return expr(f"sum(IF({condition}, {value}, 0))")

    is_lost_revenue = (
        "fate = 'missing' AND total_amount > 0 AND NOT isnan(total_amount)"
    )
    return distinct_rows.groupBy("batch_id").agg(
        F.sum("copies").alias("bronze_rows"),
        sum_if("copies", "fate = 'missing'").alias("missing_value_rows"),
        sum_if("copies", "fate = 'non_positive'").alias("non_positive_rows"),
        sum_if("copies - 1", "fate = 'kept'").alias("duplicate_rows"),
        sum_if("1", "fate = 'kept'").alias("silver_rows"),
        sum_if("total_amount", "fate = 'kept'").alias("silver_revenue"),
        sum_if("total_amount", is_lost_revenue).alias("lost_revenue"),
    )


def reconcile_days(source: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count one-to-one matches, source-only rows and bronze-only rows per ``txn_date`` string."""

    def fingerprint_and_tag(df: DataFrame, is_source: bool) -> DataFrame:
        in_source = lit(is_source).alias("in_source")
        return df.select("txn_date", *fingerprint(BUSINESS_COLUMNS), in_source)

    return (
        fingerprint_and_tag(source, True)
        .union(fingerprint_and_tag(bronze, False))
        .groupBy("txn_date", *FINGERPRINT_COLUMNS)
        .agg(
            count_if("in_source").alias("source_rows"),
            count_if(~col("in_source")).alias("bronze_rows"),
        )
        .groupBy("txn_date")
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("bronze_rows").alias("bronze_rows"),
            F.sum(least("source_rows", "bronze_rows")).alias("matched_rows"),
        )
        .selectExpr(
            "*",
            "source_rows - matched_rows AS source_only_rows",
            "bronze_rows - matched_rows AS bronze_only_rows",
        )
    )


def batch_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue from bronze to silver for each batch."""
    return reconcile_batches(Dataset(spark, data_dir).bronze())


def source_bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the operational source table against bronze by transaction date."""
    dataset = Dataset(spark, data_dir)
    return reconcile_days(dataset.source(), dataset.bronze())
