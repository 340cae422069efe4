"""Segment customers with k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, lit, log1p, stddev_pop

from tillhouse.functions.values import is_infinite
from tillhouse.reports.customers import rfm_metrics
from tillhouse.sources.dataset import Dataset

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def _standardized_logs(rfm: DataFrame) -> Column | None:
    """Return a feature vector of ``ln(1 + x)`` z-scores, or None if ``rfm`` is empty."""
    logs = [log1p(name) for name in RFM_COLUMNS]
    stats = rfm.agg(*(array(avg(log), stddev_pop(log)) for log in logs)).first()
    if stats[0][0] is None:
        return None
    z_scores = [
        (log - mean) / stddev if stddev else lit(0.0)
        for log, (mean, stddev) in zip(logs, stats, strict=True)
    ]
    return array_to_vector(array(*z_scores))


def behaviour_clusters(
    sales: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's RFM metrics and k-means cluster, ``cluster_no``."""
    rfm = rfm_metrics(sales.where(~is_infinite("total_amount")))
    features = _standardized_logs(rfm)
    if features is None:
        return rfm.withColumn("cluster_no", lit(0))
    features_df = rfm.withColumn("features", features)
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_no"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into five clusters by purchasing behaviour."""
    return behaviour_clusters(Dataset(spark, data_dir).sales())
