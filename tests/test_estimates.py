"""Tests that sketch-based reports match exact results within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from tests.compare import fetch_rows
from tillhouse.reports import estimates


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_within_rank_error(spark, data_dir):
    amounts = dict(
        fetch_rows(
            data_dir,
            """SELECT category, list(total_amount ORDER BY total_amount)
               FROM sales GROUP BY ROLLUP (category) HAVING count(*) > 0""",
        )
    )
    actual = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert len(actual) == len(amounts) * len(estimates.PERCENTILES)
    for category, percentile, count, amount in actual:
        group = amounts[category]
        min_rank = bisect_left(group, amount) + 1
        max_rank = bisect_right(group, amount)
        tolerance = 0.001 * count + 1
        assert count == len(group) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_values(
    spark, data_dir
):
    exact = fetch_rows(
        data_dir,
        """SELECT name, value, count(*), sum(count(*)) OVER (PARTITION BY name)
           FROM (UNPIVOT (SELECT customer_id::VARCHAR AS customer_id, product_id, city
                          FROM bronze_txn) ON COLUMNS(*))
           GROUP BY name, value""",
    )
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_heavy_keys(spark, data_dir).collect()
    }
    allowed = {
        (name, value) for name, value, count, total in exact if count >= 0.008 * total
    }
    assert set(actual) <= allowed
    for name, value, count, total in exact:
        if count >= 0.01 * total or (name, value) in actual:
            assert actual[name, value] == (
                total,
                pytest.approx(count, abs=0.002 * total),
            )


def test_category_overlap_is_within_tolerance(spark, data_dir):
    buyers = fetch_rows(
        data_dir, "SELECT category, list(customer_id) FROM sales GROUP BY 1 ORDER BY 1"
    )
    overlap_df = estimates.approx_category_overlap(spark, data_dir)
    actual = {row[:2]: row[2:] for row in overlap_df.collect()}
    expected = {}
    for (a, buyers_a), (b, buyers_b) in combinations(buyers, 2):
        union_size = len({*buyers_a, *buyers_b})
        overlap_size = len({*buyers_a} & {*buyers_b})
        expected[a, b] = pytest.approx(
            (union_size, overlap_size), abs=max(2, 0.05 * union_size)
        )
    assert actual == expected


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    df = spark.range(1_000_000).selectExpr(
        "id AS customer_id",
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 1000 BETWEEN 1 AND 7 THEN -2 ELSE id END AS key",
    )
    (heavy_hitter,) = estimates.heavy_hitters(df, ["key"]).collect()
    assert heavy_hitter == ("key", "-1", 1_000_000, pytest.approx(10_000, abs=2_000))

    category_a_df = df.where("customer_id % 2 = 0").selectExpr(
        "customer_id", "'a' AS category"
    )
    category_b_df = df.where("customer_id % 3 = 0").selectExpr(
        "customer_id", "'b' AS category"
    )
    (overlap,) = estimates.category_overlap(
        category_a_df.union(category_b_df)
    ).collect()
    assert overlap[2:] == pytest.approx((666_667, 166_667), abs=0.05 * 666_667)
