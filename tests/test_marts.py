"""Tests that mart refreshes are idempotent and independent of batch grouping and order."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from tests.compare import assert_matches_sql, fetch_rows
from tests.faults import reopen_store, stopped_before_commit
from tests.rows import frame, sale, values
from tillhouse.marts import buyers, current, daily, refresh, versions
from tillhouse.operators.cleanse import cleanse
from tillhouse.sources.batches import Batches
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.layers import SILVER
from tillhouse.specs import spec_sql


@pytest.fixture
def shuffled(spark, awkward_dir):
    """Return the edge-case sales as interleaved groups of batches, with one group repeated."""
    batches = Dataset(spark, awkward_dir).batches().transform(cleanse)
    return [replace(batches, ids=batches.ids[offset::3]) for offset in (2, 0, 2, 1)]


def test_fact_upsert_is_order_independent(store, shuffled, awkward_dir):
    for batches in shuffled:
        current.merge_facts(store, batches.read())
    merged_df = KeyedTable(store, current.CURRENT_FACT).read()
    assert_matches_sql(merged_df, awkward_dir, spec_sql(current.fact_upsert_latest))


def test_customer_upsert_is_order_independent(spark, store, shuffled, awkward_dir):
    prior_df = Dataset(spark, awkward_dir).table("prior_customers")
    for batches in shuffled:
        current.merge_customers(store, batches.read())
    current.seed_customers(store, prior_df)
    merged_df = current.customer_changes(
        KeyedTable(store, current.CURRENT_CUSTOMER).read(), prior_df
    )
    assert_matches_sql(
        merged_df, awkward_dir, spec_sql(current.customer_dimension_upsert)
    )


def test_scd2_merge_is_order_independent(store, shuffled, awkward_dir):
    for batches in shuffled:
        versions.merge_versions(store, batches.read())
    merged_df = KeyedTable(store, versions.CUSTOMER_VERSIONS).read()
    assert_matches_sql(
        merged_df, awkward_dir, spec_sql(versions.customer_version_history)
    )


def test_daily_products_refresh_is_order_independent(store, shuffled, awkward_dir):
    for batches in shuffled:
        daily.refresh_daily_products(store, batches)
    summary_df = store.read(daily.DAILY_PRODUCTS).drop("sale_day")
    assert_matches_sql(summary_df, awkward_dir, spec_sql(daily.daily_mart_refresh))


def test_refresh_does_not_skip_batch_after_external_merge(spark, store):
    for customer_id in (8, 9):
        current.seed_customers(store, frame(spark, [sale(customer_id=customer_id)]))
    store.commit(store.write(SILVER, frame(spark, [sale(customer_id=1)]), [1]))
    assert set(refresh.refresh_marts(store).values()) == {(1,)}
    assert set(refresh.refresh_marts(reopen_store(store)).values()) == {()}
    assert values(refresh.read_marts(store)["current_customer"], "customer_id") == [
        1,
        8,
        9,
    ]


def test_late_arriving_sale_splits_scd2_version_and_correction_restores_it(
    spark, store
):
    def merge(*sales):
        rows = [
            sale(txn_id, txn_date=f"2025-01-0{day}", city=city)
            for txn_id, day, city in sales
        ]
        versions.merge_versions(store, frame(spark, rows))
        history_df = KeyedTable(store, versions.CUSTOMER_VERSIONS).read()
        return values(history_df, "version_no", "city", "valid_from", "valid_to")

    jan_1, jan_3, jan_5 = (date(2025, 1, day) for day in (1, 3, 5))
    assert merge((1, 1, "Home"), (2, 5, "Home")) == [(1, "Home", jan_1, None)]
    assert merge((3, 3, "Away")) == [
        (1, "Home", jan_1, jan_3),
        (2, "Away", jan_3, jan_5),
        (3, "Home", jan_5, None),
    ]
    assert merge((4, 3, "Home")) == [(1, "Home", jan_1, None)]


def test_refresh_overwrites_only_affected_partitions_and_counts_distinct_buyers(
    spark, store
):
    rows = [sale(1, txn_date="2025-01-01"), sale(2, txn_date="2025-01-02")]
    silver = Batches.found_in(
        frame(spark, [*rows, sale(3, txn_date="2025-01-01", batch_id=2)])
    )
    daily.refresh_daily_products(store, silver.through(1))
    affected_partition, unaffected_partition = store.partitions(daily.DAILY_PRODUCTS)
    with stopped_before_commit(daily.DAILY_PRODUCTS):
        daily.refresh_daily_products(store, silver)
    assert daily.refresh_daily_products(reopen_store(store), silver) == (2,)
    assert daily.refresh_daily_products(reopen_store(store), silver) == ()
    assert unaffected_partition in store.partitions(daily.DAILY_PRODUCTS)
    assert affected_partition not in store.partitions(daily.DAILY_PRODUCTS)
    summary_df = store.read(daily.DAILY_PRODUCTS)
    assert values(summary_df, "sale_day", "sale_count", "buyers") == [
        (20250101, 2, 1),
        (20250102, 1, 1),
    ]


@pytest.mark.parametrize("dataset", ["large_dir", "awkward_dir", "empty_dir"])
def test_buyer_estimates_are_within_tolerance_after_two_refreshes(
    spark, store, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    batches = Dataset(spark, data_dir).batches().transform(cleanse)
    older, newer = batches.halves()
    buyers.refresh_buyer_sketches(store, newer)
    assert buyers.refresh_buyer_sketches(store, batches) == older.ids
    estimated = {
        tuple(row[:2]): row[2:] for row in buyers.estimate_buyers(store).collect()
    }
    exact = fetch_rows(
        data_dir,
        """SELECT country, month_start, count(*), count(DISTINCT customer_id)
           FROM dated_sales GROUP BY CUBE (country, month_start) HAVING count(*) > 0""",
    )
    assert len(estimated) == len(exact)
    for country, month_start, sale_count, buyer_count in exact:
        assert estimated[country, month_start] == (
            sale_count,
            pytest.approx(buyer_count, 0.05, 2),
        )
