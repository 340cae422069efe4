"""Tests that basket reports are exact regardless of the narrow/wide basket size threshold."""

from __future__ import annotations

from random import Random

import pytest

from tests.compare import assert_matches_sql
from tests.rows import frame, sale, values, write_dataset
from tillhouse.reports import baskets
from tillhouse.sources.dataset import Dataset
from tillhouse.specs import spec_sql

REPORTS = {
    baskets.best_partners: baskets.bought_together_products,
    baskets.frequent_sets: baskets.frequent_product_sets,
    baskets.centrality: baskets.product_copurchase_rank,
}


def checkouts(basket_items):
    return [
        sale(customer_id=customer_id, product_id=f"P{product}")
        for customer_id, products in enumerate(basket_items)
        for product in products
    ]


@pytest.fixture(scope="module")
def mixed_dir(tmp_path_factory):
    """Write a dataset of small, medium and very large baskets, plus a product bought alone."""
    rng = Random(1)
    basket_items = [rng.choices(range(12), k=rng.randint(1, 5)) for _ in range(60)]
    basket_items += [rng.sample(range(20), 9) for _ in range(6)]
    basket_items += [range(8, 90), range(8, 95), range(15, 100), [999]]
    return write_dataset(
        tmp_path_factory.mktemp("baskets"), {"bronze_txn": checkouts(basket_items)}
    )


@pytest.fixture(scope="module", params=[1, 5, 64])
def mixed_baskets(spark, mixed_dir, request):
    return baskets.checkout_baskets(
        Dataset(spark, mixed_dir).sales_with_copies(), request.param
    )


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports_with_wide_baskets_match_reference_sql(
    mixed_baskets, mixed_dir, report
):
    assert mixed_baskets.has_wide
    assert_matches_sql(report(mixed_baskets), mixed_dir, spec_sql(REPORTS[report]))


def test_very_large_baskets_are_not_exploded_into_all_pairs(spark):
    num_products = 20_000
    large_baskets = baskets.checkout_baskets(
        frame(spark, checkouts([range(num_products)] * 3))
    )
    assert large_baskets.pair_counts(min_baskets=3, best=5).count() <= 6 * num_products
    assert set(values(large_baskets.partner_counts(), "partners")) == {num_products - 1}
    partners_df = baskets.best_partners(large_baskets).where("product_id = 'P1'")
    assert values(partners_df, "partner_id") == ["P0", "P10", "P100", "P1000", "P10000"]


def test_infrequent_products_are_pruned_before_pair_generation(spark):
    basket_items = [[1, 2, *range(10 * i, 10 * i + 9)] for i in range(1, 6)]
    pruned_baskets = baskets.checkout_baskets(
        frame(spark, checkouts(basket_items))
    ).without_rare_items(5)
    assert values(pruned_baskets.narrow_pair_counts, "*") == [
        ("P1", "P2", 5),
        ("P2", "P1", 5),
    ]
