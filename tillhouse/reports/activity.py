"""Active customer and retention metrics over time.

Sales are first aggregated to one row per customer per day or month. This bounds each customer's
window partition by the number of calendar periods, even for the highest-volume account.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    expr,
    first,
    lag,
    lead,
    least,
    lit,
    trunc,
)

from tillhouse.functions.dates import month_number
from tillhouse.operators.cleanse import with_sale_date
from tillhouse.operators.timeline import fill_calendar
from tillhouse.sources.dataset import Dataset


def _with_month(sales: DataFrame) -> DataFrame:
    return with_sale_date(sales).withColumn("month_start", trunc("sale_date", "month"))


def retention(sales: DataFrame, existing_customers: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative revenue per customer for each acquisition cohort."""
    cohort_months = (
        _with_month(sales)
        .groupBy("customer_id", "month_start")
        .agg(F.sum("total_amount").alias("revenue"))
        .join(existing_customers.select("customer_id"), "customer_id", "left_anti")
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month_start")
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    window = Window.partitionBy("cohort_month").orderBy("month_start")
    cohort_size = first("active_customers").over(window)
    return fill_calendar(
        cohort_months, "month_start", "month", ["cohort_month"]
    ).select(
        "cohort_month",
        (month_number("month_start") - month_number("cohort_month")).alias(
            "months_since"
        ),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        (F.sum("revenue").over(window) / cohort_size).alias(
            "cumulative_revenue_per_customer"
        ),
    )


def customer_movement(sales: DataFrame) -> DataFrame:
    """Count each month's active (first-time, retained or returning) and lapsed customers."""
    month_index = month_number("month_start")
    window = Window.partitionBy("customer_id").orderBy("month_start")
    months_since_last_purchase = month_index - lag(month_index).over(window)
    monthly_counts = (
        _with_month(sales)
        .select("customer_id", "month_start")
        .distinct()
        .withColumn("months_away", months_since_last_purchase)
        .groupBy("month_start")
        .agg(
            count("*").alias("active_customers"),
            expr("count_if(months_away IS NULL)").alias("first_time_customers"),
            expr("count_if(months_away = 1)").alias("retained_customers"),
            expr("count_if(months_away > 1)").alias("returning_customers"),
        )
    )
    prev_month_active = lag("active_customers", 1, 0).over(
        Window.orderBy("month_start")
    )
    return fill_calendar(monthly_counts, "month_start", "month").withColumn(
        "lapsed_customers", prev_month_active - col("retained_customers")
    )


def rolling_actives(
    sales: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute daily exact distinct customer counts over trailing windows, as ``active_<n>d``.

    Each purchase date covers the days until that customer's next purchase, so a customer is counted
    once per day, via their latest purchase. This avoids duplicating sales for every window.
    """
    next_date = lead("sale_date").over(
        Window.partitionBy("customer_id").orderBy("sale_date")
    )
    days_covered = least(datediff(next_date, "sale_date"), lit(max(window_days)))
    days_to_max_date = datediff(
        F.max("sale_date").over(Window.partitionBy()), "sale_date"
    )
    daily_counts = (
        with_sale_date(sales)
        .select("customer_id", "sale_date")
        .distinct()
        .withColumn("stands_for", days_covered)
        .groupBy("sale_date", "stands_for")
        .agg(count("*").alias("customers"))
        .withColumn("last_age", least(col("stands_for") - 1, days_to_max_date))
        .withColumn("age", expr("explode(sequence(0, last_age))"))
        .groupBy(date_add("sale_date", "age").alias("sale_date"))
        .agg(
            *(
                expr(f"sum(IF(age < {n}, customers, 0)) AS active_{n}d")
                for n in window_days
            )
        )
    )
    return fill_calendar(daily_counts, "sale_date", "day")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue for each monthly cohort of new customers."""
    dataset = Dataset(spark, data_dir)
    return retention(dataset.sales(), dataset.table("prior_customers"))


def monthly_customer_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the month-over-month change in active customers."""
    return customer_movement(Dataset(spark, data_dir).sales_with_copies())


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 1-day, 7-day and 30-day active customer counts for each day."""
    return rolling_actives(Dataset(spark, data_dir).sales_with_copies())
