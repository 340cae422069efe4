"""Tests that models outperform simple baselines on held-out sales without data leakage."""

from __future__ import annotations

import unicodedata
from collections import Counter
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.brute_force import area_under_roc, edit_distance
from tests.compare import assert_matches_sql, assert_same_rows, fetch_rows
from tests.rows import INFINITY, frame, sale, values
from tillhouse.models import churn, demand, identity, ratings, recommendations, segments
from tillhouse.sources.dataset import Dataset
from tillhouse.specs import with_derived_tables

# Reference SQL for each model's deterministic columns.
DETERMINISTIC_COLUMNS_SQL = {
    segments.customer_behaviour_clusters: """
        SELECT customer_id, (max(max(sale_date)) OVER () - max(sale_date))::INT AS recency_days,
               count(DISTINCT sale_date) AS frequency, sum(total_amount) AS monetary
        FROM dated_sales WHERE isfinite(total_amount) GROUP BY customer_id""",
    churn.customer_churn_scores: """
        SELECT customer_id,
               (DATE '2025-03-01' - max(sale_date) FILTER (sale_date < '2025-03-01'))::INT
                   AS idle_days,
               NOT bool_or(sale_date BETWEEN '2025-03-01' AND '2025-05-29') AS churned
        FROM dated_sales GROUP BY customer_id HAVING idle_days IS NOT NULL""",
    demand.category_demand_forecast: """
        SELECT category, DATE '2025-05-01' + day::INT AS forecast_date,
               count(*) FILTER (sale_date = DATE '2025-05-01' + day::INT) AS actual_sales,
               count(*) FILTER (sale_date BETWEEN '2025-04-03' AND '2025-04-30') / 28
                   AS baseline_sales
        FROM dated_sales, range(28) days (day)
        GROUP BY category, day HAVING min(sale_date) < '2025-05-01'""",
    ratings.missing_rating_estimates: """
        SELECT batch_id, txn_id, rating FROM (SELECT DISTINCT * FROM bronze_txn)
        WHERE rating IS NULL OR (rating BETWEEN 1 AND 5 AND txn_date >= '2025-03-01')""",
}

PREDICTION_RANGES = {
    "cluster_no": (0, 4),
    "churn_probability": (0, 1),
    "forecast_sales": (0, 1e9),
    "estimated_rating": (1, 5),
}


def as_pandas(df):
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "model", DETERMINISTIC_COLUMNS_SQL, ids=lambda model: model.__name__
)
def test_predictions_are_complete_and_in_range(spark, request, model, dataset):
    data_dir = request.getfixturevalue(dataset)
    result_df = model(spark, data_dir)
    prediction_col = result_df.columns[-1]
    assert_matches_sql(
        result_df.drop(prediction_col),
        data_dir,
        with_derived_tables(DETERMINISTIC_COLUMNS_SQL[model]),
    )
    assert (
        as_pandas(result_df)[prediction_col]
        .between(*PREDICTION_RANGES[prediction_col])
        .all()
    )


def test_clusters_are_compact(spark, large_dir):
    pdf = as_pandas(segments.customer_behaviour_clusters(spark, large_dir))
    log_rfm = np.log1p(pdf[list(segments.RFM_COLUMNS)].astype(float))
    points = ((log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)).to_numpy()
    assert sorted(set(pdf.cluster_no)) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [points[pdf.cluster_no == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.cluster_no).mean() >= 0.95
    assert distances[pdf.index, pdf.cluster_no].sum() <= 0.4 * (points**2).sum()


def test_clustering_groups_identical_customers_and_ignores_infinite_amounts(spark):
    rows = [sale(customer_id=n) for n in range(3)] + [
        sale(customer_id=9, total_amount=INFINITY)
    ]
    result_df = segments.behaviour_clusters(frame(spark, rows))
    assert values(result_df, "customer_id", "cluster_no") == [(0, 0), (1, 0), (2, 0)]


@pytest.mark.parametrize("dataset", ["sample_dir", "large_dir"])
def test_churn_meets_auc_and_brier_score_thresholds(spark, request, dataset):
    pdf = as_pandas(
        churn.customer_churn_scores(spark, request.getfixturevalue(dataset))
    )
    baseline_auc = area_under_roc(pdf.idle_days, pdf.churned)
    assert area_under_roc(pdf.churn_probability, pdf.churned) >= baseline_auc - 0.02
    assert ((pdf.churn_probability - pdf.churned) ** 2).mean() < pdf.churned.var(ddof=0)


def test_forecast_beats_trailing_mean_baseline(spark, large_dir):
    pdf = as_pandas(demand.category_demand_forecast(spark, large_dir))
    errors = (
        pdf[["forecast_sales", "baseline_sales"]]
        .sub(pdf.actual_sales, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_sales <= 0.9 * errors.baseline_sales


def test_rating_estimates_beat_mean_baseline(spark, sample_dir):
    result_df = ratings.missing_rating_estimates(spark, sample_dir)
    holdout_pdf = as_pandas(result_df.where("rating IS NOT NULL"))
    rmse = ((holdout_pdf.estimated_rating - holdout_pdf.rating) ** 2).mean() ** 0.5
    assert rmse <= 0.8 * holdout_pdf.rating.std(ddof=0)


def test_rating_model_learns_from_full_feedback_vocabulary(spark):
    rng = np.random.default_rng(1)
    words = [first + second for first in "abcdefghij" for second in "klmnopqrst"]
    rows = [
        sale(
            txn_id,
            feedback=f"it was {words[word_index]} {''.join(rng.choice(words, 3))}",
            rating=1 + word_index % 5,
            txn_date="2025-01-01" if txn_id % 2 else "2025-04-01",
        )
        for txn_id, word_index in enumerate(rng.integers(0, 100, 2400).tolist())
    ]
    pdf = as_pandas(ratings.rating_estimates(frame(spark, rows), "2025-03-01"))
    rmse = ((pdf.estimated_rating - pdf.rating) ** 2).mean() ** 0.5
    assert len(pdf) == 1200 and rmse <= 0.2 * pdf.rating.std(ddof=0)


def products_by_customer(data_dir, condition):
    query = f"SELECT customer_id, list(product_id) FROM dated_sales WHERE {condition} GROUP BY 1"
    return {
        customer: set(products) for customer, products in fetch_rows(data_dir, query)
    }


def test_recommendation_hit_rate_beats_best_seller_baseline(spark, large_dir):
    purchased = products_by_customer(large_dir, "sale_date < '2025-03-01'")
    holdout = products_by_customer(large_dir, "sale_date >= '2025-03-01'")
    pdf = as_pandas(recommendations.product_recommendations(spark, large_dir))
    recommended = pdf.groupby("customer_id").product_id.agg(set)
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = best_seller_hits = 0
    for customer in purchased.keys() & holdout.keys():
        best_sellers = [
            product for product in ranking if product not in purchased[customer]
        ][:10]
        hits += not holdout[customer].isdisjoint(recommended[customer])
        best_seller_hits += not holdout[customer].isdisjoint(best_sellers)
    assert hits > best_seller_hits


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
def test_recommends_up_to_ten_unpurchased_products_per_customer(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    purchased = products_by_customer(data_dir, "sale_date < '2025-03-01'")
    catalogue = set().union(*purchased.values())
    pdf = as_pandas(recommendations.product_recommendations(spark, data_dir))
    assert set(pdf.customer_id) == {
        customer for customer in purchased if purchased[customer] < catalogue
    }
    for customer, offers in pdf.sort_values("offer_rank").groupby("customer_id"):
        candidates = catalogue - purchased[customer]
        assert list(offers.offer_rank) == list(range(1, min(10, len(candidates)) + 1))
        assert offers.product_id.is_unique and set(offers.product_id) <= candidates
        assert offers.score.is_monotonic_decreasing and np.isfinite(offers.score).all()


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_recommendation_scores_match_full_catalogue_scoring(spark, request, dataset):
    half_weight_days = recommendations.HALF_WEIGHT_DAYS
    prior = recommendations.PRIOR_PRODUCTS
    query = f"""
        WITH owned AS (
            SELECT customer_id, product_id, max(struct_pack(sale_date, category)) AS latest
            FROM dated_sales WHERE sale_date < '2025-03-01' GROUP BY ALL
        ), products AS (
            SELECT product_id, max(latest).category AS category,
                   sum(1 + 1000000 * {half_weight_days} // ({half_weight_days} + (DATE '2025-03-01' - latest.sale_date)))
                       AS weight
            FROM owned GROUP BY product_id
        ), shares AS (
            SELECT *, weight / sum(weight) OVER (PARTITION BY category) AS in_category,
                   weight / sum(weight) OVER () AS overall
            FROM products
        ), tastes AS (
            SELECT customer_id, category, count(*) AS bought
            FROM owned JOIN products USING (product_id) GROUP BY ALL
        ), scored AS (
            SELECT customer_id, coalesce(bought, 0) * in_category + {prior} * overall AS score
            FROM (SELECT * FROM (SELECT DISTINCT customer_id FROM owned), shares)
            ANTI JOIN owned USING (customer_id, product_id)
            LEFT JOIN tastes USING (customer_id, category)
        )
        SELECT customer_id,
               (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC))::INT
                   AS offer_rank,
               score
        FROM scored QUALIFY offer_rank <= 10"""
    data_dir = request.getfixturevalue(dataset)
    result_df = recommendations.product_recommendations(spark, data_dir).drop(
        "product_id"
    )
    assert_matches_sql(result_df, data_dir, with_derived_tables(query))


@pytest.mark.parametrize(
    "model",
    [churn.churn_scores, demand.demand_forecast, recommendations.recommendations],
)
def test_future_sales_do_not_leak_into_predictions(spark, sample_dir, model):
    sales_df = Dataset(spark, sample_dir).sales()
    cutoff = date(2025, 3, 1)
    train_df = sales_df.where(col("txn_date") < str(cutoff))
    labels = ("churned", "actual_sales")
    assert_same_rows(
        model(sales_df, cutoff).drop(*labels), model(train_df, cutoff).drop(*labels)
    )


def test_rating_model_uses_sentiment_at_end_of_long_feedback(spark):
    rows = [sale(n, feedback="angry", rating=1) for n in range(20)]
    rows += [sale(n, feedback="delighted", rating=5) for n in range(20)]
    rows.append(sale(99, feedback="and so on " * 2000 + "ANGRY!", rating=None))
    (estimate,) = ratings.rating_estimates(frame(spark, rows), "2025-03-01").collect()
    assert estimate.estimated_rating < 1.5


def test_holdout_ratings_do_not_leak_into_estimates(spark):
    rows = [
        sale(1, rating=5, txn_date="2025-03-01"),
        sale(2, rating=None),
        sale(3, rating=9),
    ]
    result_df = ratings.rating_estimates(frame(spark, rows), "2025-03-01")
    assert values(result_df, "txn_id", "estimated_rating") == [(1, 3.0), (2, 3.0)]


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
def test_fuzzy_matches_equal_pairwise_comparison_per_address(spark, request, dataset):
    def normalize_name(name):
        chars = unicodedata.normalize("NFD", name)
        return (
            "".join(c for c in chars if unicodedata.category(c)[0] != "M")
            .lower()
            .strip(" ")
        )

    data_dir = request.getfixturevalue(dataset)
    households = fetch_rows(
        data_dir,
        """SELECT list((customer_id, customer_name) ORDER BY customer_id) FROM dim_customer
           WHERE trim(address, ' ') <> '' GROUP BY address, zipcode""",
    )
    expected = [
        (a, b, distance)
        for (members,) in households
        for (a, name_a), (b, name_b) in combinations(members, 2)
        if (distance := edit_distance(normalize_name(name_a), normalize_name(name_b)))
        <= 2
    ]
    result_df = identity.customer_fuzzy_matches(spark, data_dir)
    assert values(result_df, *result_df.columns) == sorted(expected)
