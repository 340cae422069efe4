"""Market basket analysis: top co-purchased products, frequent itemsets and product centrality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, element_at, expr, lit

from tillhouse.operators.baskets import BASKET_KEY, MAX_BASKET_SIZE, Baskets
from tillhouse.operators.ordered import top_n_per_group
from tillhouse.operators.skew import detach_key
from tillhouse.session import materialize
from tillhouse.sources.dataset import Dataset

CHECKOUT_KEY = ("customer_id", "txn_date", "txn_time")

ITERATIONS_PER_WRITE = 10


def checkout_baskets(
    sales: DataFrame, max_basket_size: int = MAX_BASKET_SIZE
) -> Baskets:
    """Group sales into one basket of distinct products per checkout."""
    return Baskets.of(sales, CHECKOUT_KEY, "product_id", max_basket_size)


def best_partners(baskets: Baskets, count: int = 5, min_baskets: int = 3) -> DataFrame:
    """Return the top co-purchased products for each product, with confidence and lift."""
    pairs = baskets.pair_counts(min_baskets, best=count).withColumnRenamed(
        "baskets", "shared"
    )
    item_counts = detach_key(baskets.item_counts(), "item")
    return (
        top_n_per_group(
            pairs, ["item"], [desc("shared"), "partner"], count, "partner_rank"
        )
        .join(item_counts, "item")
        .join(
            item_counts.selectExpr("item AS partner", "baskets AS partner_baskets"),
            "partner",
        )
        .selectExpr(
            "item AS product_id",
            "partner_rank",
            "partner AS partner_id",
            "shared AS shared_baskets",
            "shared / baskets AS confidence",
            f"shared / baskets * {baskets.count} / partner_baskets AS lift",
        )
    )


def frequent_sets(
    baskets: Baskets, min_baskets: int = 5, one_in: int = 100_000
) -> DataFrame:
    """Find frequent itemsets of two or more products.

    An itemset must appear in at least ``min_baskets`` baskets and have a support of at least
    ``1 / one_in``. Itemsets are extended one product at a time, within the baskets that contain
    them and only through frequent pairs, so cost scales with the result rather than basket size.
    """
    min_count = max(min_baskets, -(-baskets.count // one_in))
    pruned_baskets = baskets.without_rare_items(min_count)
    pairs = pruned_baskets.pair_counts(min_count).where("item < partner")
    basket_pairs = materialize(pruned_baskets.holding(pairs), "held-pairs")
    levels = [pairs.selectExpr("array(item, partner) AS product_ids", "baskets")]
    occurrences = basket_pairs.selectExpr(
        *BASKET_KEY, "array(item, partner) AS product_ids"
    )
    while True:
        candidates = (
            occurrences.withColumn("item", element_at("product_ids", -1))
            .join(basket_pairs, [*BASKET_KEY, "item"])
            .selectExpr(
                *BASKET_KEY, "array_append(product_ids, partner) AS product_ids"
            )
        )
        itemset_counts = candidates.groupBy("product_ids").agg(
            F.count("*").alias("baskets")
        )
        frequent = materialize(
            itemset_counts.where(col("baskets") >= min_count), "frequent-sets"
        )
        if frequent.isEmpty():
            break
        levels.append(frequent)
        occurrences = materialize(
            candidates.join(frequent, "product_ids", "left_semi"), "held-sets"
        )
    return reduce(DataFrame.union, levels).selectExpr(
        "product_ids",
        "size(product_ids) AS set_size",
        "baskets",
        f"baskets / {baskets.count} AS support",
    )


def centrality(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighted by shared baskets.

    Isolated products (dangling nodes) distribute their score uniformly and all have the same score.
    That score can be derived from their count, so the iterations need no global aggregation.
    """
    products = materialize(
        baskets.item_counts().join(baskets.partner_counts(), "item", "left").fillna(0),
        "products",
    )
    total, isolated = products.selectExpr(
        "greatest(count(*), 1)", "count_if(partners = 0)"
    ).first()
    edges = materialize(_links(baskets), "links")
    base_score = 1 / total
    scores = products.where("partners > 0").select(
        "item", lit(base_score).alias("score")
    )
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_WRITE == 0:
            scores = materialize(scores, "scores")
        base_score = (1 - damping + damping * isolated * base_score) / total
        score = expr(f"{base_score!r}D + {damping!r}D * sum(flow)").alias("score")
        scores = (
            _score_contributions(baskets, detach_key(scores, "item"), edges)
            .groupBy("item")
            .agg(score)
        )
    return products.join(scores, "item", "left").select(
        col("item").alias("product_id"),
        "partners",
        coalesce("score", lit(base_score)).alias("score"),
    )


def _links(baskets: Baskets) -> DataFrame:
    """Build the PageRank edges with their normalized weights.

    ``share`` is the fraction of an item's score sent to a partner, or to each item of a wide
    basket. A wide basket also returns an item's own contribution, which a negative self-loop
    cancels out.
    """
    weights = baskets.narrow_pair_counts.withColumn("reach", col("baskets"))
    if baskets.has_wide:
        wide = baskets.wide_entries
        basket_edges = wide.selectExpr(
            "item", *BASKET_KEY, "1 AS baskets", "width AS reach"
        )
        self_loops = wide.selectExpr(
            "item", "item AS partner", "-1 AS baskets", "-1 AS reach"
        )
        for extra_edges in (basket_edges, self_loops):
            weights = weights.unionByName(extra_edges, allowMissingColumns=True)
    strengths = detach_key(
        weights.groupBy("item").agg(F.sum("reach").alias("strength")), "item"
    )
    shares = weights.join(strengths, "item").withColumn(
        "share", expr("baskets / strength")
    )
    return shares.drop("baskets", "reach", "strength")


def _score_contributions(
    baskets: Baskets, scores: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the score contributions (``flow``) that each ``item`` receives in one iteration."""
    # Use a shuffle hash join to avoid re-sorting all edges in every iteration.
    scored = edges.join(scores.hint("shuffle_hash"), "item")
    if not baskets.has_wide:
        return scored.selectExpr("partner AS item", "score * share AS flow")
    totals = scored.groupBy("partner", *BASKET_KEY).agg(
        expr("sum(score * share)").alias("flow")
    )
    contributions = totals.join(baskets.wide_entries, BASKET_KEY, "left")
    return contributions.selectExpr("coalesce(partner, item) AS item", "flow")


def _dataset_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return checkout_baskets(Dataset(spark, data_dir).sales_with_copies())


def bought_together_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five products most often bought in the same checkout as each product."""
    return best_partners(_dataset_baskets(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product sets frequently bought in one checkout, as candidates for bundles."""
    return frequent_sets(_dataset_baskets(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's PageRank centrality in the co-purchase graph."""
    return centrality(_dataset_baskets(spark, data_dir))
