"""Availability and outages of the platform's services, from the status log.

The log has only a few distinct services, so these reports avoid sorting all of a service's probes
in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, expr, trunc

from tillhouse.functions.dates import utc_date
from tillhouse.functions.quantiles import discrete_quantile
from tillhouse.operators.ordered import running_totals
from tillhouse.sources.dataset import Dataset

HEALTHY_STATUS = "OK"


def monthly_availability(probes: DataFrame) -> DataFrame:
    """Compute availability and latency per service and UTC month from deduplicated probes.

    A negative or NaN latency means there was no response and is excluded from the latency metrics.
    """
    group_cols = ["service_name", "month_start"]
    histogram = (
        probes.distinct()
        .groupBy(
            "service_name",
            trunc(utc_date("probed_at"), "month").alias("month_start"),
            expr("IF(latency_ms >= 0, nanvl(latency_ms, NULL), NULL)").alias("latency"),
        )
        .agg(
            count("*").alias("probes"),
            count_if(col("probe_status") == HEALTHY_STATUS).alias("healthy"),
        )
        .withColumn("answers", expr("IF(latency IS NULL, 0, probes)"))
    )
    return (
        running_totals(histogram, group_cols, ["latency"], ["answers"])
        .groupBy(*group_cols)
        .agg(
            F.sum("probes").alias("probes"),
            expr("sum(probes - healthy)").alias("failed_probes"),
            expr("sum(probes - answers)").alias("unanswered_probes"),
            expr("sum(healthy) / sum(probes)").alias("availability"),
            expr("try_divide(sum(latency * answers), sum(answers))").alias(
                "mean_latency_ms"
            ),
            discrete_quantile("latency", "answers", 95).alias("p95_latency_ms"),
        )
    )


def outages(probes: DataFrame) -> DataFrame:
    """Group each service's consecutive failed checks into outages, with the recovery time if any.

    An outage's failed checks and the healthy check that ends it all have the same number of
    preceding healthy checks, so that count serves as the grouping key (gaps and islands).
    """
    checks = probes.groupBy("service_name", "probed_at").agg(
        bool_and(col("probe_status") == HEALTHY_STATUS).cast("int").alias("healthy")
    )
    return (
        running_totals(checks, ["service_name"], ["probed_at"], ["healthy"])
        .groupBy("service_name", "healthy_before")
        .agg(
            F.min("probed_at").alias("started_at"),
            expr("max(IF(healthy = 0, probed_at, NULL))").alias("last_failed_at"),
            expr("count_if(healthy = 0)").alias("failed_checks"),
            expr("max(IF(healthy = 1, probed_at, NULL))").alias("recovered_at"),
        )
        .where("failed_checks > 0")
        .drop("healthy_before")
    )


def service_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly availability and latency per service."""
    return monthly_availability(Dataset(spark, data_dir).table("service_probes"))


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every outage with its start time, failed check count and recovery time."""
    return outages(Dataset(spark, data_dir).table("service_probes"))
