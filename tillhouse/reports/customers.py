"""Reports on customer spend and purchase behaviour."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    collect_list,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    lit,
    sort_array,
    try_divide,
)

from tillhouse.functions.quantiles import interpolated_quantile
from tillhouse.functions.values import sum_in_cents, round_amount
from tillhouse.operators.cleanse import with_sale_date
from tillhouse.operators.ordered import running_totals, top_n_per_group
from tillhouse.session import materialize
from tillhouse.sources.dataset import Dataset

MAX_RFM_SCORE = 5


def lifetime_summary(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize each customer's purchases, median purchase interval and favourite product.

    Customers from either input are included. A single pass aggregates sales by customer and day and
    by customer and product. Only distinct purchase dates are collected into an array, so its size
    is bounded by the date range.
    """
    subtotals = (
        with_sale_date(sales)
        .groupingSets(
            [["customer_id", "sale_date"], ["customer_id", "product_id"]],
            "customer_id",
            "sale_date",
            "product_id",
        )
        .agg(count("*").alias("sales"), F.sum("total_amount").alias("revenue"))
        .unionByName(customers.select("customer_id"), allowMissingColumns=True)
    )
    favourite = "min(IF(product_id IS NULL, NULL, struct(-sales AS rarity, product_id))).product_id"
    gaps = "transform(days, (day, i) -> datediff(get(days, i + 1), day))"
    median_gap = (
        "(get(gaps, INT((size(gaps) - 1) / 2)) + get(gaps, INT(size(gaps) / 2))) / 2"
    )
    return (
        subtotals.groupBy("customer_id")
        .agg(
            expr("sum(IF(sale_date IS NULL, 0, sales))").alias("sale_count"),
            count("sale_date").alias("buying_days"),
            count("product_id").alias("products"),
            expr("sum(IF(sale_date IS NULL, 0, revenue))").alias("revenue"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            sort_array(collect_list("sale_date")).alias("days"),
            expr(favourite).alias("favourite"),
        )
        .withColumn("gaps", sort_array(array_compact(expr(gaps))))
        .selectExpr(
            "*", f"{median_gap} AS median_gap_days", "favourite AS favourite_product_id"
        )
        .drop("days", "gaps", "favourite")
    )


def top_spenders(sales: DataFrame, customers: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the highest-spending customers per country, with their share of its revenue."""
    customer_totals = materialize(
        sales.groupBy("customer_id")
        .agg(
            count("*").alias("sale_count"),
            sum_in_cents("total_amount").alias("revenue"),
        )
        .join(customers, "customer_id")
        .select(
            "country",
            "customer_id",
            "customer_name",
            "segment",
            "sale_count",
            "revenue",
        ),
        "spenders",
    )
    by_country = customer_totals.groupBy("country").agg(
        F.sum("revenue").alias("country_revenue")
    )
    order_by = [desc("revenue"), "customer_id"]
    return (
        top_n_per_group(customer_totals, ["country"], order_by, top_n, "revenue_rank")
        .join(by_country, "country")
        .select(
            "country",
            "revenue_rank",
            "customer_id",
            "customer_name",
            "segment",
            "sale_count",
            "revenue",
            try_divide("revenue", "country_revenue").alias("country_share"),
        )
    )


def rfm_metrics(sales: DataFrame, add_up: Callable[[str], Column] = F.sum) -> DataFrame:
    """Compute each customer's recency, frequency (distinct purchase days) and monetary value.

    Recency is the number of days from the customer's last sale to the latest sale overall.
    """
    totals = materialize(
        with_sale_date(sales)
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_date"),
            count_distinct("sale_date").alias("frequency"),
            add_up("total_amount").alias("monetary"),
        ),
        "rfm",
    )
    recency = datediff(totals.select(F.max("last_date")).scalar(), "last_date")
    return totals.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def _score_thresholds(
    metrics: DataFrame, metric_cols: dict[str, Column]
) -> dict[str, list[float]]:
    """Return the minimum metric values that score 2, 3, 4 and 5, omitting unreached thresholds."""
    histogram = (
        metrics.select(*(col.alias(score) for score, col in metric_cols.items()))
        .unpivot([], list(metric_cols), "score", "merit")
        .groupBy("score", "merit")
        .agg(count("*").alias("customers"))
    )
    cutoffs = [
        expr(
            f"min(IF({MAX_RFM_SCORE} * customers_before >= {step} * customers_total, merit, NULL))"
        )
        for step in range(1, MAX_RFM_SCORE)
    ]
    cumulative = running_totals(histogram, ["score"], ["merit"], ["customers"])
    return dict(
        cumulative.groupBy("score").agg(array_compact(array(*cutoffs))).collect()
    )


def rfm_scores(sales: DataFrame) -> DataFrame:
    """Assign RFM scores from 1 to 5 by the fraction of customers with a strictly worse metric.

    Each score is monotonic in its metric, so twelve exact thresholds determine all scores without
    ranking individual customers.
    """
    metrics = rfm_metrics(sales, add_up=sum_in_cents)
    metric_cols = {
        "r_score": -F.col("recency_days").cast("double"),
        "f_score": F.col("frequency").cast("double"),
        "m_score": F.col("monetary"),
    }
    cutoffs = _score_thresholds(metrics, metric_cols)
    return metrics.withColumns(
        {
            score: sum(
                ((col >= cutoff).cast("int") for cutoff in cutoffs.get(score, [])),
                lit(1),
            )
            for score, col in metric_cols.items()
        }
    )


def spend_by_demographics(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute buyer count, revenue and exact spend percentiles by segment, gender and age band."""
    age_band = expr("""CASE WHEN age BETWEEN 1 AND 24 THEN 'under_25'
                WHEN age BETWEEN 25 AND 39 THEN '25_39'
                WHEN age BETWEEN 40 AND 59 THEN '40_59'
                WHEN age BETWEEN 60 AND 120 THEN '60_plus'
                ELSE 'unknown' END""")
    group_cols = ["segment", "gender", "age_band"]
    order_by = [round_amount(F.col("spend")), "customer_id"]
    customer_spend = (
        sales.groupBy("customer_id")
        .agg(F.sum("total_amount").alias("spend"))
        .join(customers.withColumn("age_band", age_band), "customer_id")
        .select(*group_cols, "spend", "customer_id", lit(1).alias("buyers"))
    )
    return (
        running_totals(customer_spend, group_cols, order_by, ["buyers"])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("customers"),
            F.sum("spend").alias("revenue"),
            interpolated_quantile("spend", "buyers", 50).alias("median_spend"),
            interpolated_quantile("spend", "buyers", 90).alias("p90_spend"),
        )
    )


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lifetime purchase metrics for every customer, including those with no purchases."""
    dataset = Dataset(spark, data_dir)
    return lifetime_summary(dataset.sales(), dataset.table("prior_customers"))


def top_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the twenty highest-spending customers in each country."""
    dataset = Dataset(spark, data_dir)
    return top_spenders(dataset.sales(), dataset.customers())


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recency, frequency and monetary (RFM) scores for campaign targeting."""
    return rfm_scores(Dataset(spark, data_dir).sales())


def demographic_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer spend by segment, gender and age band."""
    dataset = Dataset(spark, data_dir)
    return spend_by_demographics(dataset.sales(), dataset.customers())
