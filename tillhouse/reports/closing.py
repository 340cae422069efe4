"""Month-end revenue close, with restatements caused by late-arriving loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    date_from_unix_date,
    expr,
    struct,
    trunc,
    when,
)

from tillhouse.functions.dates import SECONDS_PER_DAY
from tillhouse.operators.cleanse import with_sale_date
from tillhouse.operators.skew import detach_key
from tillhouse.session import materialize
from tillhouse.sources.dataset import Dataset

GRACE_DAYS = 7


def _first_open_month(grace_days: int) -> Column:
    """Return the earliest month that closes at or after ``committed_at``."""
    micros_per_day = SECONDS_PER_DAY * 1_000_000
    prev_micros = "(unix_micros(committed_at) - 1)"
    epoch_day = (
        f"({prev_micros} - pmod({prev_micros}, {micros_per_day})) DIV {micros_per_day}"
    )
    return trunc(
        date_from_unix_date((expr(epoch_day) - grace_days).cast("int")), "month"
    )


def revenue_bridge(
    sales: DataFrame, commits: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Reconcile booked to net revenue per month, alongside the net figures as of its close.

    Among a transaction's committed versions, the one from the latest batch is current and
    supersedes the others. A month closes ``grace_days`` after it ends, at midnight UTC.
    """
    commits = commits.select(
        "batch_id", _first_open_month(grace_days).alias("known_from")
    )
    version = struct("batch_id", "txn_date", "order_status", "total_amount").alias(
        "version"
    )
    month = trunc("sale_date", "month").alias("month_start")
    versions = materialize(
        with_sale_date(sales)
        .join(commits, "batch_id")
        .groupBy("txn_id", version, "known_from", month)
        .count(),
        "versions",
    )
    # The list is bounded: at most one version per month, however often a transaction was resent.
    latest_versions = (
        versions.groupBy("txn_id", "known_from")
        .agg(F.max("version").alias("version"))
        .groupBy("txn_id")
        .agg(collect_list(struct("known_from", "version")).alias("rivals"))
    )
    is_current = expr("version = array_max(rivals.version)")
    is_current_at_close = expr(
        "version <=> array_max(filter(rivals, rival -> rival.known_from <= month_start).version)"
    )
    status = col("version.order_status")
    is_net = ~status.isin("cancelled", "returned")

    def sum_revenue(weight: Column) -> Column:
        weight = weight.cast("long")
        return F.sum(
            when(weight > 0, weight * col("version.total_amount")).otherwise(0)
        )

    open_month = commits.select(F.max("known_from")).scalar()
    return (
        versions.join(detach_key(latest_versions, "txn_id"), "txn_id")
        .groupBy("month_start")
        .agg(
            sum_revenue(col("count")).alias("booked_revenue"),
            sum_revenue(col("count") - is_current.cast("long")).alias(
                "superseded_revenue"
            ),
            sum_revenue(is_current & (status == "cancelled")).alias(
                "cancelled_revenue"
            ),
            sum_revenue(is_current & (status == "returned")).alias("returned_revenue"),
            sum_revenue(is_current & is_net).alias("net_revenue"),
            count_if(is_current & is_net).alias("net_sales"),
            count_if(is_current_at_close & is_net).alias("net_sales_at_close"),
            sum_revenue(is_current_at_close & is_net).alias("net_revenue_at_close"),
        )
        .withColumn("is_closed", open_month > col("month_start"))
    )


def month_end_revenue_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly booked and net revenue, with the net figures as of each month's close."""
    dataset = Dataset(spark, data_dir)
    commits = dataset.table("load_history").where("table_name = 'bronze'")
    return revenue_bridge(dataset.sales(), commits)
