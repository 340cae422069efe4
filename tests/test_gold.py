"""Tests for star schema loads, rollback and end-to-end pipeline runs."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import reopen_store, stopped_before_commit, stopped_before_write
from tests.rows import frame, sale, values
from tillhouse.plans.gold import load_gold, read_star, roll_back_star, seed_dimensions
from tillhouse.plans.layout import layers_in_key_order
from tillhouse.plans.run import run_load
from tillhouse.plans.silver import load_silver
from tillhouse.schemas import CUSTOMER, TRANSACTION
from tillhouse.session import session_settings
from tillhouse.sources.batches import Batches
from tillhouse.sources.layers import (
    BRONZE,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT,
    RAW,
    SILVER,
    STAR,
)
from tillhouse.sources.store import Store
from tillhouse.specs import with_derived_tables

SALES = [
    sale(5, batch_id=1, customer_id=1, city="Later", txn_date="2025-01-02"),
    sale(9, batch_id=1, customer_id=1, city="First", txn_date="2025-01-01"),
    sale(9, batch_id=1, customer_id=1, city="Tied", txn_date="2025-01-01"),
    sale(1, batch_id=2, customer_id=1, city="Backdated", txn_date="2024-01-01"),
    sale(2, batch_id=2, customer_id=2, city="Moved", product_id="p1"),
    sale(3, batch_id=3, customer_id=3, city="Newest", product_id=""),
]


@pytest.fixture
def silver(spark):
    return Batches.found_in(frame(spark, SALES))


@pytest.fixture
def seeded(spark, store):
    seed_dimensions(
        store, {CUSTOMER: frame(spark, [sale(customer_id=2, city="Prior")])}
    )
    return store


def test_dimensions_use_first_sale_and_are_insert_only(seeded, silver):
    load_gold(seeded, silver)
    assert values(seeded.read(DIM_CUSTOMER), "customer_id", "city", "batch_id") == [
        (1, "First", 1),
        (2, "Prior", None),
        (3, "Newest", 3),
    ]
    assert values(seeded.read(DIM_PRODUCT), "product_id") == ["", "P1", "p1"]
    assert read_star(seeded).count() == len(SALES)
    assert load_gold(seeded, silver) == ()


def test_incremental_load_matches_full_load(spark, store, silver):
    full_load_store = Store.scratch(spark)
    load_gold(full_load_store, silver)
    for batch_id in silver.ids:
        assert load_gold(store, silver.through(batch_id)) == (batch_id,)
    for table in STAR:
        assert_same_rows(store.read(table), full_load_store.read(table))


@pytest.mark.parametrize("batches", [1, 2])
def test_keys_are_sorted_across_files_in_each_batch(spark, tmp_path, batches):
    ids = [n * 37 % 601 if n % 3 else 300 for n in range(600)]
    rows = [
        sale(txn_id, customer_id=-n, product_id=f"P{n}", batch_id=n % batches)
        for n, txn_id in enumerate(ids)
    ]
    store = Store(spark, str(tmp_path), rows_per_file=60)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        load_silver(store, Batches.found_in(frame(spark, rows)))
        load_gold(store)
    for table in (SILVER, *STAR):
        for batch in store.partitions(table):
            files = sorted(
                Path(urlparse(store.location(table, batch)).path).glob("*.parquet")
            )
            keys = [
                pq.ParquetFile(file).read()[table.key[0]].to_pylist() for file in files
            ]
            assert len(keys) > 4 and max(map(len, keys)) <= 60
            assert batch.row_count == 600 // batches and sum(keys, []) == sorted(
                sum(keys, [])
            )


@pytest.mark.parametrize("dataset", ["awkward_dir", "empty_dir"])
def test_layout_report_assigns_row_numbers_to_all_keys(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    subqueries = (
        f"""SELECT '{table.name}' AS table_name, batch_id,
                   row_number() OVER (PARTITION BY batch_id ORDER BY {table.key[0]}) AS row_no,
                   {table.key[0]}::VARCHAR AS key_value FROM {relation} WHERE batch_id IS NOT NULL"""
        for table, relation in zip(
            (SILVER, *STAR), ("sales", "sales", "dim_customer", "dim_product")
        )
    )
    query = with_derived_tables(
        " UNION ALL ".join(subqueries).replace(FACT.name, "fact")
    )
    result_df = layers_in_key_order(spark, data_dir, rows_per_file=20)
    assert_matches_sql(result_df.drop("file_no"), data_dir, query)
    assert result_df.where("row_no > 20 * file_no").isEmpty()


def test_seeding_non_empty_dimension_raises(spark, seeded):
    with pytest.raises(ValueError, match="Only empty"):
        seed_dimensions(seeded, {CUSTOMER: frame(spark, [])})


def test_rollback_removes_later_batches_and_reload_restores_them(seeded, silver):
    load_gold(seeded, silver)
    original_df = read_star(seeded)
    roll_back_star(seeded, 1)
    assert values(seeded.read(FACT), "batch_id") == [1, 1, 1]
    assert values(seeded.read(DIM_CUSTOMER), "customer_id") == [1, 2]
    assert load_gold(reopen_store(seeded), silver) == (2, 3)
    assert_same_rows(read_star(seeded), original_df)
    roll_back_star(seeded, None)
    assert seeded.read(FACT).isEmpty()
    assert values(seeded.read(DIM_CUSTOMER), "city") == ["Prior"]


def source(spark, num_days):
    rows = [
        sale(day, customer_id=day, txn_date=f"2025-01-0{day}", email=email)
        for day in range(1, num_days + 1)
        for email in ("kept", "kept", None)
    ]
    return frame(spark, rows, TRANSACTION)


def row_counts(store):
    return [store.read(table).count() for table in (RAW, BRONZE, SILVER, *STAR)]


def test_pipeline_recovers_from_failure_at_each_stage(spark, store):
    run_load(store, source(spark, 2))
    counts_by_fault = {
        stopped_before_commit(RAW): [6, 6, 2, 2, 2, 1],
        stopped_before_commit(BRONZE): [9, 6, 2, 2, 2, 1],
        stopped_before_commit(SILVER): [9, 9, 2, 2, 2, 1],
        stopped_before_write(DIM_CUSTOMER): [9, 9, 3, 2, 2, 1],
    }
    for fault, expected_counts in counts_by_fault.items():
        with fault:
            run_load(reopen_store(store), source(spark, 3))
        assert row_counts(store) == expected_counts
    run_load(reopen_store(store), source(spark, 3))
    rerun = run_load(reopen_store(store), source(spark, 3))
    assert (
        rerun.extract.rows_landed,
        rerun.bronze.loaded,
        rerun.silver,
        rerun.gold,
    ) == (0, {}, (), ())
    assert row_counts(store) == [9, 9, 3, 3, 3, 1]


def test_notifies_on_failure_and_success(spark, store):
    reports = []
    with stopped_before_commit(SILVER):
        run_load(store, source(spark, 1), notify=reports.append)
    run_load(store, source(spark, 1), notify=reports.append)
    assert [report.failed_stage for report in reports] == ["silver", None]
    assert "failed in silver: injected stop" in reports[0].summary()
    assert "succeeded" in reports[1].summary()


def test_notifier_error_does_not_fail_run(spark, store):
    def raise_connection_error(report):
        raise ConnectionError

    assert (
        run_load(store, source(spark, 0), notify=raise_connection_error).failed_stage
        is None
    )
