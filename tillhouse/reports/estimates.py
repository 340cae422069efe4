"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    percentile_approx,
    theta_sketch_agg,
)

from tillhouse.operators.ordered import running_totals
from tillhouse.session import materialize
from tillhouse.sources.dataset import Dataset

PERCENTILES = (25, 50, 75, 90, 99)

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# Number of counters in the frequent-items sketch; the count error is under 0.05% of the rows.
MAX_ITEMS_TRACKED = 6_000

# A theta sketch keeps about 2 ** 14 hashes: 128 KB, with a standard error of 0.8%.
THETA_LG_NOM_ENTRIES = 14


def amount_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate sale amount percentiles per category and overall (reported as a null category)."""
    fractions = [percentile / 100 for percentile in percentiles]
    amounts = percentile_approx("total_amount", fractions, QUANTILE_ACCURACY)
    return (
        sales.rollup("category")
        .agg(count("*").alias("sale_count"), amounts.alias("approx_amount"))
        .withColumn("percentile_no", lit(list(percentiles)))
        .selectExpr(
            "category", "sale_count", "inline(arrays_zip(percentile_no, approx_amount))"
        )
        .select("category", "percentile_no", "sale_count", "approx_amount")
    )


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values making up at least ``min_share`` of a column's non-null rows, in one scan.

    The threshold is 95% of ``min_share``. This margin exceeds the sketch's error bound, so there
    are no false negatives and any false positives are very close to the threshold.
    """
    threshold = 0.95 * min_share
    top_k = int(1 / threshold) + 1
    max_tracked = max(MAX_ITEMS_TRACKED, 60 * top_k)
    sketches = [
        f"named_struct('column_name', '{name}', 'column_rows', count({name}), "
        f"'top', approx_top_k(CAST({name} AS STRING), {top_k}, {max_tracked}) "
        f"FILTER (WHERE {name} IS NOT NULL))"
        for name in columns
    ]
    return (
        df.selectExpr(f"array({', '.join(sketches)}) AS sketches")
        .selectExpr("inline(sketches)")
        .selectExpr(
            "column_name", "column_rows", "inline(top) AS (key_value, approx_rows)"
        )
        .where(col("approx_rows") >= threshold * col("column_rows"))
        .select("column_name", "key_value", "column_rows", "approx_rows")
    )


def category_overlap(sales: DataFrame) -> DataFrame:
    """Estimate the size of the customer union and intersection for each pair of categories.

    One theta sketch is built per category. Pairs are generated from the sketches alone, with
    exactly one pair per output row.
    """
    sketches = materialize(
        sales.groupBy("category").agg(
            theta_sketch_agg("customer_id", THETA_LG_NOM_ENTRIES).alias("buyers")
        ),
        "category-buyers",
    )
    positions = running_totals(
        sketches.selectExpr("category", "1 AS n"), [], ["category"], ["n"]
    )
    indexed = sketches.join(
        positions.selectExpr("category", "n_before + 1 AS at"), "category"
    )
    left = indexed.selectExpr("category AS category_a", "buyers AS a", "at")
    right = indexed.where("at > 1").selectExpr(
        "category AS category_b", "buyers AS b", "explode(sequence(1, at - 1)) AS at"
    )
    union_size = f"BIGINT(rint(theta_sketch_estimate(theta_union(a, b, {THETA_LG_NOM_ENTRIES}))))"
    overlap_size = "BIGINT(rint(theta_sketch_estimate(theta_intersection(a, b))))"
    return (
        left.join(right, "at")
        .selectExpr(
            "category_a",
            "category_b",
            f"{union_size} AS approx_either",
            f"{overlap_size} AS shared",
        )
        .withColumn("approx_both", least("shared", "approx_either"))
        .drop("shared")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate sale amount percentiles per category."""
    return amount_quantiles(Dataset(spark, data_dir).sales())


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent customers, products and cities in the bronze table."""
    return heavy_hitters(
        Dataset(spark, data_dir).bronze(), ["customer_id", "product_id", "city"]
    )


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate customer overlap of each category pair, for cross-selling."""
    return category_overlap(Dataset(spark, data_dir).sales_with_copies())
