"""Audited publishing, standardization, schema evolution and erasure on stored tables."""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import unix_seconds, year

from tests.faults import reopen_store, stopped_after_commit, stopped_before_commit
from tests.rows import frame, sale, df_from_tuples, values
from tests.shuffles import count_shuffled_rows
from tillhouse.plans import erasure, publish, standardize
from tillhouse.plans.run import run_load
from tillhouse.schemas import TRANSACTION
from tillhouse.sources.batches import Batches
from tillhouse.sources.folders import remove_temporary
from tillhouse.sources.layers import BRONZE, DIM_CUSTOMER, FACT, RAW, SILVER, STAR
from tillhouse.sources.store import Store


def test_publish_is_atomic_and_skips_batches_that_fail_audit(spark, store):
    batches = {
        1: [sale(1), sale(2), sale(3), sale(4), sale(4)],
        2: [sale(5, customer_id=2), sale(6, email=None)],
        3: [sale(5, customer_id=2), sale(1), sale(7)],
        4: [sale(1), sale(8, customer_id=2)],
    }
    rows = [
        row | {"batch_id": batch_id}
        for batch_id, sales in batches.items()
        for row in sales
    ]
    bronze = Batches.found_in(frame(spark, rows))
    with stopped_before_commit(FACT):
        publish.publish_audited(store, bronze)
    assert all(store.read(table).isEmpty() for table in STAR)
    assert publish.publish_audited(reopen_store(store), bronze) == (1, 4)
    assert publish.publish_audited(reopen_store(store), bronze) == ()
    assert values(publish.audit_report(store), "*") == [
        (1, 5, 4, 0, "published", 4, 1, 1),
        (2, 2, 1, 0, "too_many_rejects", 0, 0, 0),
        (3, 3, 3, 2, "mostly_replayed", 0, 0, 0),
        (4, 2, 2, 1, "published", 2, 1, 0),
    ]
    assert values(store.read(publish.STAGED_SALES, [3]), "txn_id") == [1, 5, 7]


def test_standardize_normalizes_spellings_and_parses_alternate_date_formats(
    spark, store
):
    cases = [
        (" Ze\u0301ta", "03/04/2025", "10:30"),
        ("Zéta", "2025-03-04 00:00:00", " 10:30:00 "),
        ("ZÉTA", "2025-03-04", "24:00"),
        ("zeta", "02/30/2025", "10:30"),
        ("Zeta", "03/04/2025 00:00:00", "10:30"),
    ]
    rows = [
        sale(n, city=city, txn_date=d, txn_time=t)
        for n, (city, d, t) in enumerate(cases)
    ]
    assert standardize.standardize(
        store, frame(spark, rows)
    ) == standardize.ParseFailureCounts(2, 1)
    result_df = store.read(standardize.STANDARDIZED_SALES)
    day = date(2025, 3, 4)
    assert values(
        result_df, "txn_id", "city", "sale_date", unix_seconds("sold_at") % 86_400
    ) == [
        (0, "Zéta", day, 37_800),
        (1, "Zéta", day, 37_800),
        (2, "Zéta", day, None),
        (3, "Zeta", None, None),
        (4, "Zeta", None, None),
    ]
    replacements = values(
        store.read(standardize.SPELLINGS), "column_name", "spelling", "standard"
    )
    assert replacements == [("city", "ZÉTA", "Zéta"), ("city", "zeta", "Zeta")]


def test_standardize_handles_pre_gregorian_dates(spark, store):
    standardize.standardize(store, frame(spark, [sale(txn_date="01/02/1025")]))
    assert values(store.read(standardize.STANDARDIZED_SALES), year("sale_date")) == [
        1025
    ]


def test_interrupted_erasure_resumes_and_removes_pii_from_all_files(spark):
    store = Store.scratch(spark)
    tables = [RAW, BRONZE, SILVER, DIM_CUSTOMER]
    to_erase = {
        "customer_id": 2,
        "email": "gone@shop.example",
        "txn_date": "2024-08-16",
    }
    rows = [
        sale(1, txn_date="2024-08-17"),
        sale(2, **to_erase),
        sale(3, **to_erase, phone=None),
    ]
    source_df = frame(spark, [*rows, sale(4, customer_id=None)], TRANSACTION)
    run_load(store, source_df)
    inactive_df = erasure.inactive_customers(
        [source_df], [source_df], date(2024, 8, 17)
    )
    expire = partial(remove_temporary, spark)
    erase = partial(erasure.erase_customers, store, tables, inactive_df, expire)
    for fault in (stopped_before_commit(BRONZE), stopped_after_commit()):
        with fault:
            erase()
    history = store.history().collect()
    erase()
    assert store.history().collect() == history

    assert values(store.read(BRONZE), "txn_id", "email", "phone")[1:3] == [
        (2, erasure.ERASED, erasure.ERASED),
        (3, erasure.ERASED, None),
    ]
    assert values(store.read(erasure.ERASED_CUSTOMERS), "customer_id") == [2]
    files = Path(urlparse(store.root).path).rglob("*.parquet")
    contents = str([pq.ParquetFile(file).read().to_pylist() for file in files])
    assert "ana@shop.example" in contents and "gone@" not in contents
    rerun = run_load(reopen_store(store), source_df)
    assert (rerun.extract.rows_landed, rerun.bronze.loaded) == (0, {})


@pytest.mark.parametrize("few_ids", [True, False])
def test_erasure_preserves_sort_order_and_shuffles_only_above_broadcast_limit(
    spark, tmp_path, monkeypatch, few_ids
):
    if not few_ids:
        monkeypatch.setattr(erasure, "BROADCAST_IDS", 0)
    store = Store(spark, str(tmp_path / "a store [1] 100%"), rows_per_file=70)
    rows = [sale(n, customer_id=n % 3, batch_id=n % 2) for n in range(1000)]
    for table in (BRONZE, SILVER):
        store.commit(store.write(table, frame(spark, rows)))
    to_erase_df = df_from_tuples(spark, [(2,)], "customer_id long")
    erase = partial(
        erasure.erase_customers, store, [BRONZE, SILVER], to_erase_df, lambda _: None
    )
    assert (count_shuffled_rows(spark, erase) < len(rows) / 5) == few_ids

    for batch in store.partitions(SILVER):
        files = sorted(
            Path(store.location(SILVER, batch).removeprefix("file:")).glob("*.parquet")
        )
        stored_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        actual = [
            (row["txn_id"], row["email"] == erasure.ERASED) for row in stored_rows
        ]
        assert actual == [(n, n % 3 == 2) for n in range(batch.partition_id, 1000, 2)]


def test_remove_temporary_rejects_directories_not_created_by_this_process(
    spark, tmp_path
):
    for path in (str(tmp_path), f"{Store.scratch(spark).root}/../../{tmp_path.name}"):
        with pytest.raises(ValueError, match="not made by this process"):
            remove_temporary(spark, path)
