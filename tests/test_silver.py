"""The cleansing rules and the incremental silver load."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.faults import reopen_store, stopped_before_commit
from tests.rows import NAN, frame, sale, df_from_tuples, values
from tests.shuffles import count_shuffled_rows
from tillhouse.functions.values import fingerprint
from tillhouse.operators.cleanse import cleanse, cleanse_for_reading, rejected_rows
from tillhouse.plans.silver import load_silver
from tillhouse.schemas import BUSINESS_COLUMNS
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.layers import BRONZE, SILVER, SILVER_REJECTS

parametrize_cleansers = pytest.mark.parametrize("clean", [cleanse, cleanse_for_reading])


def append_bronze(store, *rows):
    store.commit(store.write(BRONZE, frame(store.spark, rows)))


@parametrize_cleansers
def test_drops_rows_with_any_missing_value_but_keeps_empty_strings(spark, clean):
    rows = [sale(**{name: None}) for name in BUSINESS_COLUMNS]
    rows += [
        sale(2, price=NAN),
        sale(3, total_amount=NAN),
        sale(4, email="", txn_date="n/a"),
    ]
    assert values(clean(frame(spark, rows)), "txn_id") == [4]


@parametrize_cleansers
def test_only_total_amount_must_be_positive(spark, clean):
    rows = [
        sale(n, total_amount=total) for n, total in enumerate([0.0, -0.0, -1.0, 0.01])
    ]
    rows.append(sale(9, quantity=-1, price=-2.0))
    assert values(clean(frame(spark, rows)), "txn_id") == [3, 9]


@parametrize_cleansers
def test_deduplicates_only_within_a_batch(spark, clean):
    rows = [sale(1), sale(1), sale(1, batch_id=2), sale(1, city="testville")]
    rows += [sale(2, price=0.0), sale(2, price=-0.0)]
    actual = values(clean(frame(spark, rows)), "txn_id", "batch_id")
    assert actual == [(1, 1), (1, 1), (1, 2), (2, 1)]


def test_fingerprint_distinguishes_column_boundaries_and_null_positions(spark):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        ("abc", ""),
        ("", "abc"),
        ("abc", None),
        (None, "abc"),
    ]
    hash_df = df_from_tuples(spark, rows * 2, "a string, b string").select(
        *fingerprint(["a", "b"])
    )
    assert hash_df.distinct().count() == len(rows)


def test_union_of_rejected_and_valid_rows_equals_bronze(spark, awkward_dir):
    df = Dataset(spark, awkward_dir).bronze()
    assert_same_rows(rejected_rows(df).select(df.columns).union(cleanse(df)), df)


def test_reject_reason_is_the_first_matching_rule(spark):
    rows = [
        sale(1, rating=None, price=NAN, total_amount=0.0),
        *[sale(2, total_amount=0.0)] * 2,
    ]
    rejected_df = rejected_rows(frame(spark, rows + [sale(3)] * 3))
    assert values(rejected_df, "txn_id", "reject_reason", "missing_columns") == [
        (1, "missing_value", "price,rating"),
        *[(2, "non_positive_total", "")] * 2,
        *[(3, "duplicate", "")] * 2,
    ]


def test_pending_batches_are_loaded_exactly_once(store):
    assert load_silver(store) == ()
    append_bronze(store, sale(1, batch_id=1), sale(2, batch_id=4, email=None))
    assert load_silver(store) == (1, 4)
    assert load_silver(store) == ()
    append_bronze(store, sale(3, batch_id=5))
    assert load_silver(reopen_store(store)) == (5,)
    assert values(store.read(SILVER), "txn_id", "batch_id") == [(1, 1), (3, 5)]


def test_retried_load_writes_no_duplicates_to_silver_or_quarantine(store):
    append_bronze(store, sale(1), sale(2, email=None))
    with stopped_before_commit(SILVER):
        load_silver(store, quarantine=True)
    assert store.read(SILVER).isEmpty() and store.read(SILVER_REJECTS).isEmpty()
    load_silver(reopen_store(store), quarantine=True)
    assert values(store.read(SILVER), "txn_id") == [1]
    assert values(store.read(SILVER_REJECTS), "txn_id") == [2]


@pytest.mark.parametrize("batches", [1, 3])
def test_load_deduplicates_and_sorts_in_a_single_shuffle(spark, store, batches):
    rows = [sale(n, batch_id=n % batches, price=0.0) for n in range(600)]
    append_bronze(
        store, *rows, rows[0], rows[1] | {"price": -0.0}, rows[2] | {"email": None}
    )
    assert (
        len(rows)
        <= count_shuffled_rows(spark, lambda: load_silver(store))
        < 1.1 * len(rows)
    )
    assert values(store.read(SILVER), "txn_id") == list(range(600))
