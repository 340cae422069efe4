"""Recommend products that each customer has not yet purchased.

A product's score is the customer's affinity for its category times its recent popularity within
that category. Affinity is the customer's category distribution, smoothed towards the global
distribution when they have few purchases.

All customers share the same product ranking within a category, and also across categories they
have never purchased from. Candidates can therefore be limited to the top of a few shared rankings
(the number of offers plus products already purchased), with the same result as scoring everything.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, struct

from tillhouse.operators.cleanse import with_sale_date
from tillhouse.operators.ordered import running_totals, top_n_per_group
from tillhouse.operators.skew import repeat_rows
from tillhouse.session import materialize
from tillhouse.sources.dataset import Dataset

CUTOFF = date(2025, 3, 1)

# Age in days at which a purchase's popularity weight decays to half.
HALF_WEIGHT_DAYS = 45

# Weight of the global category prior, as an equivalent number of purchased products.
PRIOR_PRODUCTS = 3


def _rank_by_popularity(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Return each product's zero-based rank (``place``), overall (``all``) and in its category."""
    # Integer weights keep the ranking deterministic regardless of summation order.
    age_days = f"datediff(DATE '{cutoff}', latest.sale_date)"
    weight = f"1 + 1000000L * {HALF_WEIGHT_DAYS} DIV ({HALF_WEIGHT_DAYS} + {age_days})"
    product_weights = (
        purchases.groupBy("product_id")
        .agg(expr(f"sum({weight}) AS weight"), expr("max(latest).category AS category"))
        .selectExpr(
            "*", "1 AS products", "explode(array('all', 'in ' || category)) AS chart"
        )
    )
    ranked = running_totals(
        product_weights,
        ["chart"],
        [desc("weight"), "product_id"],
        ["weight", "products"],
    )
    return ranked.selectExpr(
        "chart", "products_before AS place", "product_id", "weight", "weight_total"
    )


def recommendations(sales: DataFrame, cutoff: date, offers: int = 10) -> DataFrame:
    """Return the top ``offers`` products per buyer, using only sales before ``cutoff``."""
    purchases = materialize(
        with_sale_date(sales)
        .where(col("sale_date") < cutoff)
        .groupBy("customer_id", "product_id")
        .agg(F.max(struct("sale_date", "category")).alias("latest")),
        "owned-products",
    )
    rankings = materialize(_rank_by_popularity(purchases, cutoff), "charts")
    purchase_counts = (
        purchases.join(rankings, "product_id")
        .groupBy("customer_id", "chart")
        .agg(count("*").alias("bought"))
    )
    customer_affinity = expr("IF(chart = 'all', 0, bought / weight_total)")
    prior_affinity = PRIOR_PRODUCTS / rankings.select(F.max("weight_total")).scalar()
    candidates = (
        repeat_rows(purchase_counts, col("bought") + offers, "place")
        .join(rankings, ["chart", "place"])
        .withColumn("score", col("weight") * (customer_affinity + prior_affinity))
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    sort_order = [desc("score"), "product_id"]
    top_offers = top_n_per_group(
        candidates, ["customer_id"], sort_order, offers, "offer_rank"
    )
    return top_offers.select("customer_id", "offer_rank", "product_id", "score")


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend the top ten products that each customer has not yet purchased."""
    return recommendations(Dataset(spark, data_dir).sales_with_copies(), cutoff)
