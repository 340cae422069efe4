"""Profile bronze columns, monitor null rates and report invalid values that pass cleansing."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    when,
)

from tillhouse.functions.dates import second_of_day, parse_date_strict
from tillhouse.functions.values import is_infinite, is_missing
from tillhouse.operators.cleanse import cleanse
from tillhouse.schemas import DOUBLE, LONG, STRING, TRANSACTION, schema_of
from tillhouse.session import create_small_df
from tillhouse.sources.dataset import Dataset

AMOUNT_TOLERANCE = 0.005

# Unpivot each data type into its own column so that large IDs do not lose precision as doubles.
_VALUE_SLOTS = {
    STRING: "{}, NULL, NULL",
    LONG: "NULL, {}, NULL",
    DOUBLE: "NULL, NULL, nanvl({}, NULL)",
}


def profile_business_columns(df: DataFrame) -> DataFrame:
    """Compute missing, blank and distinct counts, skew and range for each business column.

    All metrics are exact and are derived from per-column value counts in a single scan.
    """
    stack_args = ", ".join(
        f"'{field.name}', {_VALUE_SLOTS[field.dataType].format(field.name)}"
        for field in TRANSACTION
    )
    zero_counts = create_small_df(
        df.sparkSession,
        [(name, 0) for name in TRANSACTION.names],
        schema_of(column_name=STRING, rows=LONG),
    )
    value_counts = (
        df.selectExpr(
            f"stack({len(TRANSACTION)}, {stack_args}) AS (column_name, text, whole, real)"
        )
        .groupBy("column_name", "text", "whole", "real")
        .agg(count("*").alias("rows"))
        .unionByName(zero_counts, allowMissingColumns=True)
        .withColumn("number", expr("coalesce(CAST(whole AS DOUBLE), real)"))
        .withColumn("present", expr("text IS NOT NULL OR number IS NOT NULL"))
    )
    return value_counts.groupBy("column_name").agg(
        expr("sum(IF(present, 0, rows))").alias("missing_rows"),
        expr("sum(IF(trim(text) = '', rows, 0))").alias("blank_rows"),
        count_if("present").alias("distinct_values"),
        expr("max(IF(present, rows, 0))").alias("top_value_rows"),
        F.max(length("text")).alias("max_length"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )


def null_rate_drift(
    bronze: DataFrame,
    baseline_batches: int = 8,
    min_rows: int = 30,
    margin: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Compare each column's missing rate per batch with a rolling baseline of preceding batches.

    A batch with at least ``min_rows`` rows is flagged when its rate exceeds the baseline by more
    than ``margin``. Rates are compared using integer arithmetic to avoid rounding errors.
    """
    missing_counts = [
        count_if(is_missing(field)).alias(field.name) for field in TRANSACTION
    ]
    baseline_window = Window.partitionBy("column_name").orderBy("batch_id")
    baseline_window = baseline_window.rowsBetween(-baseline_batches, -1)
    exceeds_threshold = (
        f"(missing * pool_rows - pool_missing * batch_rows) * {margin.denominator}"
        f" > pool_rows * batch_rows * {margin.numerator}"
    )
    return (
        bronze.groupBy("batch_id")
        .agg(count("*").alias("batch_rows"), *missing_counts)
        .unpivot(
            ["batch_id", "batch_rows"], TRANSACTION.names, "column_name", "missing"
        )
        .withColumns(
            {
                "pool_rows": F.sum("batch_rows")
                .over(baseline_window)
                .cast("decimal(38, 0)"),
                "pool_missing": F.sum("missing")
                .over(baseline_window)
                .cast("decimal(38, 0)"),
            }
        )
        .selectExpr(
            "batch_id",
            "column_name",
            "batch_rows",
            "missing / batch_rows AS missing_rate",
            "CAST(pool_missing AS DOUBLE) / CAST(pool_rows AS DOUBLE) AS baseline_rate",
            f"coalesce(batch_rows >= {min_rows} AND {exceeds_threshold}, false) AS is_alert",
        )
    )


def rule_violations(sales: DataFrame) -> DataFrame:
    """Return one row per sale and violated data quality rule."""
    mismatch = (
        F.abs(col("quantity") * col("price") - col("total_amount")) > AMOUNT_TOLERANCE
    )
    rules = {
        "bad_date": parse_date_strict("txn_date").isNull(),
        "bad_time": second_of_day("txn_time").isNull(),
        "bad_quantity": col("quantity") <= 0,
        "bad_price": col("price") <= 0,
        "amount_mismatch": mismatch
        | is_infinite("price")
        | is_infinite("total_amount"),
        "bad_rating": ~col("rating").between(1, 5),
        "bad_age": ~col("age").between(1, 120),
    }
    violations = array_compact(
        array(*(when(cond, name) for name, cond in rules.items()))
    )
    # The filter is pushed down below any deduplication in ``sales``, so valid rows never shuffle.
    invalid_sales = sales.where(reduce(or_, rules.values()))
    rule_name = explode(violations).alias("rule_name")
    return invalid_sales.select("batch_id", "txn_id", "total_amount", rule_name)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each business column in bronze."""
    return profile_business_columns(Dataset(spark, data_dir).bronze())


def batch_null_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in column null rates, since cleansing drops a sale with any null value."""
    return null_rate_drift(Dataset(spark, data_dir).bronze())


def sale_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality violations that pass cleansing and reach the fact table."""
    return rule_violations(cleanse(Dataset(spark, data_dir).bronze()))
