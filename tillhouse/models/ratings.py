"""Impute missing ratings, which otherwise cause a sale to be dropped during cleansing.

The estimate is the mean rating plus the effect of each word in the feedback, followed by effects
for order status (conditional on sentiment), product and customer. Each effect is the mean residual
from the preceding stages, shrunk towards zero when there are few examples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    regr_slope,
    trim,
    when,
    xxhash64,
)

from tillhouse.functions.text import distinct_words
from tillhouse.functions.values import FINGERPRINT_COLUMNS, fingerprint
from tillhouse.session import materialize
from tillhouse.sources.dataset import Dataset

HOLDOUT_START = "2025-03-01"

LOWEST, NEUTRAL, HIGHEST = 1.0, 3.0, 5.0

# Pseudocounts: zero-residual examples added for each word and each level of the other factors.
_WORD_SHRINKAGE = 5
_SHRINKAGE = {"experience": 5, "product_id": 10, "customer_id": 10}


def _with_sentiment_score(
    examples: DataFrame, words: DataFrame, mean: float
) -> DataFrame:
    """Add ``tone``, a sentiment score that sums the word effects for each example's ``text``.

    A training example's own rating is subtracted from its score to prevent target leakage.
    Otherwise rare words would overfit the few examples that contain them.
    """
    by_text = examples.where("learn").groupBy("text")
    by_text = by_text.agg(
        F.sum(col("rating") - mean).alias("points"), count("*").alias("rows")
    )
    word_effects = (
        words.join(by_text, "text")
        .groupBy("word")
        .agg(
            F.sum("points").alias("points"),
            (F.sum("rows") + _WORD_SHRINKAGE).alias("rows"),
        )
    )
    sentiment_scores = (
        words.join(materialize(word_effects, "word-effects"), "word")
        .groupBy("text")
        .agg(expr("sum(points / rows) AS tone"), expr("sum(1 / rows) AS own_share"))
    )
    own_contribution = when(
        col("learn"), (col("rating") - mean) * col("own_share")
    ).otherwise(0)
    scored = examples.join(materialize(sentiment_scores, "tones"), "text", "left")
    return scored.withColumn("tone", coalesce(col("tone") - own_contribution, lit(0)))


def rating_estimates(df: DataFrame, held_out_from: str) -> DataFrame:
    """Estimate a rating for each distinct row that is unrated or in the holdout set.

    Rows whose ``txn_date`` string is at least ``held_out_from`` are excluded from training so they
    can be used for evaluation. Rows with ratings outside 1 to 5 are ignored.
    """
    is_holdout = coalesce(col("txn_date") >= held_out_from, lit(False))
    valid_df = df.where("rating IS NULL OR rating BETWEEN 1 AND 5")
    text_hash = xxhash64("feedback").alias("text")
    examples = valid_df.select(
        *("batch_id", "txn_id", "rating", "product_id", "customer_id", text_hash),
        (col("rating").isNotNull() & ~is_holdout).alias("learn"),
        lower(trim("order_status")).alias("status"),
        *fingerprint(df.columns),
    )
    examples = materialize(
        examples.distinct().drop(*FINGERPRINT_COLUMNS), "rating-examples"
    )
    word = explode(distinct_words("feedback")).alias("word")
    words = materialize(
        valid_df.select("feedback").distinct().select(text_hash, word), "feedback-words"
    )

    mean = examples.where("learn").agg(avg("rating")).first()[0] or NEUTRAL
    scored = _with_sentiment_score(examples, words, mean)
    # Co-occurring words count the same signal twice, so rescale their sum to fit the ratings.
    scale = max(
        scored.where("learn").agg(regr_slope("rating", "tone")).first()[0] or 0.0, 0.0
    )
    estimated = scored.withColumn("estimate", mean + scale * col("tone")).withColumn(
        "experience", concat_ws("|", F.round("estimate").cast("string"), "status")
    )
    for factor, shrinkage in _SHRINKAGE.items():
        effect = expr(f"sum(rating - estimate) / (count(*) + {shrinkage})").alias(
            "effect"
        )
        effects = materialize(
            estimated.where("learn").groupBy(factor).agg(effect), "effects"
        )
        estimated = (
            estimated.join(effects, factor, "left")
            .withColumn("estimate", expr("estimate + coalesce(effect, 0)"))
            .drop("effect")
        )
    clipped = least(greatest("estimate", lit(LOWEST)), lit(HIGHEST))
    return estimated.where("NOT learn").select(
        "batch_id", "txn_id", "rating", clipped.alias("estimated_rating")
    )


def missing_rating_estimates(
    spark: SparkSession, data_dir: str, held_out_from: str = HOLDOUT_START
) -> DataFrame:
    """Estimate missing ratings in bronze, plus recent known ratings for evaluation."""
    return rating_estimates(Dataset(spark, data_dir).bronze(), held_out_from)
