"""Stored tables: read isolation, retries, keyed merges and the SQL catalog."""

from __future__ import annotations

import uuid
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, fetch_rows
from tests.faults import reopen_store, stopped_before_commit
from tests.rows import frame, sale, df_from_tuples, values, write_dataset
from tests.shuffles import count_shuffled_rows
from tillhouse.plans.serving import sql_metadata_statements
from tillhouse.schemas import LONG, schema_of
from tillhouse.sources import history
from tillhouse.sources.batches import Batches
from tillhouse.sources.catalog import LAYERS, Catalog
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.history import Partition
from tillhouse.sources.keyed import KeyedTable, keyed_table
from tillhouse.sources.layers import BRONZE, DIM_PRODUCT
from tillhouse.sources.store import Store

TOTALS = keyed_table("totals", schema_of(key=LONG, total=LONG), ["key"])


def append(store, *rows):
    batch_ids = sorted({row["batch_id"] for row in rows})
    store.commit(store.write(BRONZE, frame(store.spark, rows), batch_ids))


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def test_rows_are_invisible_until_committed(spark, store):
    staged_partitions = store.write(BRONZE, frame(spark, [sale(1)]), [1])
    assert store.read(BRONZE).isEmpty()
    assert len(store.unrecorded_folders(BRONZE)) == 1
    store.commit(staged_partitions)
    assert values(reopen_store(store).read(BRONZE), "txn_id", "batch_id") == [(1, 1)]
    assert store.unrecorded_folders(BRONZE) == []


def test_rewriting_a_batch_overwrites_only_its_partition(spark, store):
    append(store, sale(1, batch_id=1), sale(2, batch_id=2), sale(3, batch_id=3))
    append(store, sale(20, batch_id=2))
    store.commit(store.write(BRONZE, frame(spark, []), [3]))
    assert values(store.read(BRONZE), "txn_id") == [1, 20]
    assert values(store.history(), "batch_id", "row_count") == [(1, 1), (2, 1), (3, 0)]


def test_reads_are_snapshot_isolated(store):
    append(store, sale(1))
    snapshot_df = store.read(BRONZE)
    append(store, sale(2))
    assert values(snapshot_df, "txn_id") == [1]


def test_open_store_sees_commits_from_another_process(store):
    reader = reopen_store(store)
    append(store, sale(1))
    assert reader.ids(BRONZE) == [1]
    append(store, sale(2, batch_id=2))
    assert reader.ids(BRONZE) == [1, 2]


def test_partially_written_history_version_is_skipped(store):
    append(store, sale(1))
    version_dir = Path(urlparse(store.root).path, "load_history", "version=0000000002")
    (version_dir / "_temporary").mkdir(parents=True)
    assert reopen_store(store).ids(BRONZE) == [1]
    append(reopen_store(store), sale(2, batch_id=2))
    assert reopen_store(store).ids(BRONZE) == [1, 2]


def test_commit_writes_only_its_own_history_entries(store):
    store.commit(Partition(BRONZE.name, batch_id) for batch_id in range(5000))
    store.commit([Partition(BRONZE.name, 5000)], withdrawn=[Partition(BRONZE.name, 0)])
    (file,) = Path(urlparse(store.root).path).glob("load_history/*2/*.parquet")
    assert pq.read_metadata(file).num_rows == 2
    assert reopen_store(store).ids(BRONZE) == list(range(1, 5001))


def test_new_reader_starts_from_latest_history_summary(store, monkeypatch):
    monkeypatch.setattr(history, "COMMITS_PER_SUMMARY", 3)
    for version in range(1, 6):
        replaced = Partition(BRONZE.name, version % 2, row_count=version)
        store.commit(
            [replaced, Partition(BRONZE.name, 10 + version)], withdrawn=[replaced]
        )
    store.commit([], withdrawn=[Partition(BRONZE.name, 12)])
    removed = [Partition(BRONZE.name, batch_id) for batch_id in (0, 11)]
    store.commit([Partition(BRONZE.name, 0, row_count=9)], removed)
    # Corrupt the versions covered by the summary to verify that they are not read again.
    for file in Path(urlparse(store.root).path).glob("load_history/*[1-6]/*.parquet"):
        file.write_bytes(b"not parquet")
    actual = values(reopen_store(store).history(), "batch_id", "row_count")
    assert actual == [(0, 9), (1, 5), (13, 0), (14, 0), (15, 0)]


@pytest.mark.parametrize("batches", [1, 3])
def test_every_file_is_sorted_by_key(store, batches):
    append(store, *(sale(n * 37 % 101, batch_id=n % batches) for n in range(100)))
    for file in store.read(BRONZE).inputFiles():
        txn_ids = pq.ParquetFile(urlparse(file).path).read()["txn_id"].to_pylist()
        assert txn_ids == sorted(txn_ids)


def copy_export(store, data_dir, rows):
    """Export ``rows`` to a file, load it into bronze and return the number of rows shuffled."""
    export_df = Dataset(
        store.spark, write_dataset(data_dir, {"bronze_txn": rows})
    ).bronze()
    shuffled = count_shuffled_rows(
        store.spark,
        lambda: store.commit(store.write(BRONZE, export_df, from_files=True)),
    )
    assert_same_rows(store.read(BRONZE), export_df)
    return shuffled


def test_export_is_sorted_and_written_without_repartitioning(store, tmp_path):
    rows = [sale(n * 37 % 5003, batch_id=n % 2 or None) for n in range(10_000)]
    assert copy_export(store, tmp_path, rows) < 20
    assert [batch.row_count for batch in store.partitions(BRONZE)] == [5000, 5000]
    for file in store.read(BRONZE).inputFiles():
        txn_ids = pq.ParquetFile(urlparse(file).path).read()["txn_id"].to_pylist()
        assert txn_ids == sorted(txn_ids)


def test_export_is_repartitioned_to_avoid_small_files(store, tmp_path):
    rows = [sale(n, batch_id=n % 20) for n in range(10_000)]
    assert copy_export(store, tmp_path, rows) >= len(rows)
    assert len(store.read(BRONZE).inputFiles()) == 20


def test_export_is_repartitioned_when_task_row_limit_is_exceeded(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.store.MAX_TASK_ROWS", 9_999)
    rows = [sale(n, batch_id=n % 2) for n in range(10_000)]
    assert copy_export(store, tmp_path, rows) >= len(rows)


def test_reading_a_batch_range_prunes_partitions(store):
    append(store, *(sale(n, batch_id=n) for n in (1, 2, 3)))
    df = Batches.stored(store, BRONZE).after(1).through(2).read()
    assert values(df, "txn_id") == [2]
    assert all("batch_id=2" in file for file in df.inputFiles())


def test_as_of_timestamp_excludes_later_batches(store):
    append(store, sale(1, batch_id=1))
    append(store, sale(2, batch_id=2))
    first_commit_ts = store.partitions(BRONZE)[0].committed_at
    assert Batches.stored(reopen_store(store), BRONZE, as_of=first_commit_ts).ids == (
        1,
    )


def test_glob_characters_in_root_path_are_treated_literally(spark, tmp_path):
    store = Store(spark, str(tmp_path / "shop [1] {a,b}"))
    append(store, sale(1, batch_id=1), sale(2, batch_id=2))
    assert values(reopen_store(store).read(BRONZE), "txn_id") == [1, 2]


def test_merge_writes_only_affected_keys(spark, store):
    totals = KeyedTable(store, TOTALS)
    totals.merge(
        df_from_tuples(spark, [(key, 1) for key in range(50)], "key long, total long"),
        add_up,
    )
    totals.merge(
        df_from_tuples(spark, [(3, 5), (3, 5), (99, 1)], "key long, total long"), add_up
    )
    assert [revision.row_count for revision in store.partitions(TOTALS)] == [50, 2]
    assert dict(totals.read().collect()) == dict.fromkeys(range(50), 1) | {3: 11, 99: 1}


def test_small_merge_prunes_unaffected_buckets(spark, store):
    table = keyed_table("bucketed", schema_of(key=LONG, total=LONG), ["key"], buckets=8)
    totals = KeyedTable(store, table)
    totals.upsert(
        df_from_tuples(spark, [(key, 1) for key in range(200)], "key long, total long")
    )
    files = [Path(urlparse(file).path) for file in store.read(table).inputFiles()]
    unaffected = [
        f
        for f in files
        if not {0, 199} & {*pq.ParquetFile(f).read()["key"].to_pylist()}
    ]
    assert len(unaffected) >= 6
    # Corrupt the unaffected files so that the merge fails if it opens any of them.
    for file in unaffected:
        file.write_bytes(b"not parquet")
    totals.merge(
        df_from_tuples(spark, [(0, 5), (199, 7)], "key int, total long"), add_up
    )
    assert values(store.read(table, [1]), "key", "total") == [(0, 6), (199, 8)]


def test_compaction_preserves_rows_without_rewriting_base_revision(spark, store):
    totals = KeyedTable(store, TOTALS)
    totals.upsert(
        df_from_tuples(spark, [(key, 0) for key in range(50)], "key long, total long")
    )
    base_revision = store.partitions(TOTALS)[0]
    for total in (1, 2, 3):
        totals.upsert(
            df_from_tuples(spark, [(0, total), (total, total)], "key long, total long")
        )
    rows_before = values(totals.read(), "key", "total")
    totals.fold(max_revisions=2)
    assert store.ids(TOTALS) == [0, 3] and store.partitions(TOTALS)[0] == base_revision
    assert values(totals.read(), "key", "total") == rows_before
    assert rows_before[:5] == [(0, 3), (1, 1), (2, 2), (3, 3), (4, 0)]


def test_upsert_rejects_stale_revision_number(spark, store):
    totals = KeyedTable(store, TOTALS)
    df = df_from_tuples(spark, [(1, 1)], "key long, total long")
    totals.upsert(df, revision=5)
    with pytest.raises(ValueError, match="already at revision 5"):
        totals.upsert(df, revision=5)


def test_interrupted_merge_leaves_table_unchanged(spark, store):
    totals = KeyedTable(store, TOTALS)
    df = df_from_tuples(spark, [(1, 1)], "key long, total long")
    totals.merge(df, add_up)
    with stopped_before_commit(TOTALS):
        totals.merge(df, add_up)
    assert values(KeyedTable(reopen_store(store), TOTALS).read(), "total") == [1]


@pytest.fixture
def catalog(store):
    catalog = Catalog(store, prefix=f"test_{uuid.uuid4().hex}_")
    catalog.create_tables()
    return catalog


def bronze_ids(catalog):
    return values(
        catalog.sql(f"SELECT * FROM {catalog.prefix}bronze.transactions"), "txn_id"
    )


def test_sql_reflects_commits_retries_and_removed_partitions(spark, store, catalog):
    append(store, sale(1, batch_id=1), sale(2, batch_id=2))
    store.write(BRONZE, frame(spark, [sale(3)]), [3])
    assert bronze_ids(catalog) == [1, 2]
    snapshot_df = store.read(BRONZE)
    append(store, sale(20, batch_id=2))
    assert bronze_ids(catalog) == [1, 20]
    store.commit([], withdrawn=store.partitions(BRONZE)[:1])
    assert bronze_ids(catalog) == [20]
    assert values(snapshot_df, "txn_id") == [1, 2]


def test_new_catalog_discovers_existing_data(spark, store):
    append(store, sale(1))
    store.commit(
        store.write(DIM_PRODUCT, frame(spark, [sale(product_id="P9")]), [None])
    )
    catalog = Catalog(Store(spark.newSession(), store.root), prefix="later_")
    catalog.create_tables()
    catalog.create_tables()
    assert bronze_ids(catalog) == [1]
    df = catalog.sql(
        "SELECT * FROM later_gold.dim_product WHERE product_id = :id", {"id": "P9"}
    )
    assert values(df, "product_id", "batch_id") == [("P9", None)]


def test_sql_preserves_row_order_and_rejects_writes(store, catalog):
    append(store, *(sale(n, batch_id=n) for n in (1, 2, 3)))
    bronze = f"{catalog.prefix}bronze.transactions"
    query = f"WITH ids AS (SELECT txn_id FROM {bronze}) SELECT * FROM ids ORDER BY txn_id DESC;"
    assert [row.txn_id for row in catalog.sql(query).collect()] == [3, 2, 1]
    with pytest.raises(ParseException):
        catalog.sql(f"INSERT INTO {bronze} SELECT * FROM {bronze}")


def test_sql_allows_metadata_statements_and_rejects_embedded_writes(store, catalog):
    append(store, sale(1))
    bronze = f"{catalog.prefix}bronze.transactions"
    tables_df = catalog.sql(
        f"-- a tool's comment\n show tables in {catalog.prefix}bronze;"
    )
    assert "transactions" in values(tables_df, "tableName")
    assert ("txn_id", "bigint") in values(
        catalog.sql(f"DESC {bronze}"), "col_name", "data_type"
    )
    plan = catalog.sql(
        f"EXPLAIN FORMATTED SELECT txn_id FROM {bronze} WHERE txn_id = 5"
    ).first()
    assert "EqualTo(txn_id,5)" in plan[0]
    for statement in (
        f"/* SHOW */ DROP TABLE {bronze}",
        f"/* /* */ SHOW */ DROP TABLE {bronze}",
        f"SHOW TABLES; DROP TABLE {bronze}",
        f"EXPLAIN EXECUTE IMMEDIATE 'DROP TABLE {bronze}'",
        f"WITH one AS (SELECT * FROM {bronze}) INSERT INTO {bronze} SELECT * FROM one",
    ):
        with pytest.raises(ParseException):
            catalog.sql(statement)
    assert bronze_ids(catalog) == [1]


def test_metadata_statements_describe_all_five_tables(spark, awkward_dir):
    by_table = {
        row[:2]: row for row in sql_metadata_statements(spark, awkward_dir).collect()
    }
    reference_tables = ["bronze_txn", "sales", "sales", "dim_customer", "dim_product"]
    tables = [
        (layer, *table)
        for layer, by_name in LAYERS.items()
        for table in by_name.items()
    ]
    assert len(by_table) == 5
    for (layer, name, table), reference in zip(tables, reference_tables, strict=True):
        metadata = by_table[layer, name]
        assert metadata.column_names == table.schema.names and metadata.explanation
        assert metadata.column_types == [
            field.dataType.simpleString() for field in table.schema
        ]
        assert [metadata[-2:]] == fetch_rows(
            awkward_dir, f"SELECT 2, count(*) FROM {reference}"
        )


def test_catalog_rejects_prefix_used_by_another_store(spark, catalog, tmp_path):
    with pytest.raises(ValueError, match="another prefix"):
        Catalog(Store(spark, str(tmp_path / "other")), catalog.prefix).create_tables()
