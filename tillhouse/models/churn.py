"""Predict customer churn, defined as making no purchase within the prediction horizon.

To avoid label leakage, the model is trained on customer snapshots taken one horizon before the
cutoff, whose outcomes are known by the cutoff. It then scores the snapshots taken at the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, exp, explode, expr, lit

from tillhouse.operators.cleanse import with_sale_date
from tillhouse.session import materialize
from tillhouse.sources.dataset import Dataset

CUTOFF = date(2025, 3, 1)

# Added to each customer's observation period so a single visit does not imply a daily visit rate.
GRACE_DAYS = 30

_FEATURES = (
    "ln(1 + idle_days)",
    "ln(1 + visits)",
    "ln(1 + recent_visits)",
    f"ln(visits / (tenure_days + {GRACE_DAYS}))",
    f"ln(1 + idle_days * visits / (tenure_days - idle_days + {GRACE_DAYS}))",
)


def _build_features_and_labels(
    visits: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Compute features from prior visits and a churn label for each customer and cutoff."""
    return (
        visits.withColumn("cutoff", explode(lit(cutoffs)))
        .withColumn("age", datediff("cutoff", "sale_date"))
        .groupBy("customer_id", "cutoff")
        .agg(
            expr("min(IF(age > 0, age, NULL))").alias("idle_days"),
            F.max("age").alias("tenure_days"),
            expr("count_if(age > 0)").alias("visits"),
            expr(f"count_if(age BETWEEN 1 AND {horizon_days})").alias("recent_visits"),
            expr(f"count_if(age BETWEEN {1 - horizon_days} AND 0) = 0").alias(
                "churned"
            ),
        )
        .where("visits > 0")
    )


def _fit_churn_probability(train_df: DataFrame, horizon_days: int) -> Column:
    """Fit a logistic regression on ``train_df`` and return its churn probability expression.

    If either class is missing, use the Poisson probability of no visits at the customer's own rate.
    """
    if not train_df.selectExpr("min(churned) < max(churned)").first()[0]:
        return expr(f"exp(-{horizon_days} * visits / (tenure_days + {GRACE_DAYS}))")
    features = [expr(feature) for feature in _FEATURES]
    labeled_df = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("churned").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(labeled_df)
    weights = model.coefficients.toArray().tolist()
    terms = (
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def churn_scores(sales: DataFrame, cutoff: date, horizon_days: int = 90) -> DataFrame:
    """Predict each prior buyer's probability of no purchase within ``horizon_days`` of ``cutoff``.

    ``churned`` is the observed outcome and does not affect the prediction.
    """
    train_cutoff = cutoff - timedelta(days=horizon_days)
    visits = with_sale_date(sales).select("customer_id", "sale_date").distinct()
    snapshots = materialize(
        _build_features_and_labels(visits, [train_cutoff, cutoff], horizon_days),
        "standings",
    )
    probability = _fit_churn_probability(
        snapshots.where(col("cutoff") == train_cutoff), horizon_days
    )
    return snapshots.where(col("cutoff") == cutoff).select(
        "customer_id", "idle_days", "churned", probability.alias("churn_probability")
    )


def customer_churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each customer's 90-day churn probability and observed outcome."""
    return churn_scores(Dataset(spark, data_dir).sales_with_copies(), cutoff)
