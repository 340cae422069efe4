"""Tests for idempotent bronze ingestion, schema enforcement and batch compaction."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.faults import reopen_store, stopped_before_commit
from tests.rows import NAN, to_arrow_table, frame, sale, values, write_file
from tillhouse.plans.bronze import (
    INCOMING,
    BronzeLoadResult,
    import_ledger,
    bronze_with_files,
    load_bronze,
)
from tillhouse.plans.compaction import compact_bronze, compact_bronze_sorted
from tillhouse.plans.steps import raw_file_inventory
from tillhouse.schemas import BUSINESS_COLUMNS, DOUBLE, TRANSACTION, schema_of
from tillhouse.sources.dataset import SCHEMAS, Dataset
from tillhouse.sources.layers import BRONZE, LEDGER, RAW, SILVER
from tillhouse.sources.raw import RawFolder

DRIFTED_SCHEMA = schema_of(BUSINESS_COLUMNS, age=DOUBLE)


@pytest.fixture
def raw(tmp_path):
    return tmp_path / "raw"


def load(store, raw):
    return load_bronze(reopen_store(store), RawFolder(store.spark, str(raw)))


def test_loads_each_file_once_by_full_path(store, raw):
    names = ["a.parquet", "late/a.parquet", "b c%20[1].parquet", "day=1/a.parquet"]
    for txn_id, name in enumerate(names):
        write_file(
            raw / name,
            to_arrow_table([sale(txn_id), sale(txn_id), sale(None, price=NAN)]),
        )
    assert sorted(load(store, raw).loaded) == sorted(names)
    history = store.history().collect()
    assert load(store, raw).loaded == {}
    assert store.history().collect() == history
    assert values(bronze_with_files(store), "file_path") == sorted(names * 3)
    assert None not in values(store.read(LEDGER), "loaded_at")


def test_missing_directory_and_empty_file_load_nothing(store, raw):
    assert load(store, raw).loaded == {}
    write_file(raw / "none.parquet", to_arrow_table([]))
    result = load(store, raw)
    assert (result.loaded, result.failed) == ({}, {})


def test_matches_columns_by_name_and_casts_types(store, raw):
    write_file(
        raw / "reversed", to_arrow_table([sale(1)]).select(BUSINESS_COLUMNS[::-1])
    )
    write_file(
        raw / "drifted",
        to_arrow_table([sale(2, age=41.7), sale(3, age=None)], DRIFTED_SCHEMA),
    )
    untyped = (
        to_arrow_table([sale(4)])
        .drop_columns("email")
        .append_column("email", pa.nulls(1))
    )
    write_file(raw / "untyped", untyped)
    assert load(store, raw).failed == {}
    assert values(store.read(BRONZE), "txn_id", "age") == [
        (1, 30),
        (2, 41),
        (3, None),
        (4, 30),
    ]


def test_invalid_files_are_reported_and_load_after_repair(store, raw):
    valid_table = to_arrow_table([sale(n, feedback=f"note {n}") for n in range(400)])
    write_file(raw / "sound", valid_table)
    write_file(raw / "missing", valid_table.drop_columns("email"))
    write_file(raw / "extra", valid_table.append_column("note", valid_table["city"]))
    write_file(
        raw / "nested",
        valid_table.drop_columns("age").append_column("age", [[[1]] * 400]),
    )
    times = pa.array([0] * 400, pa.time32("ms"))
    write_file(
        raw / "alien",
        valid_table.drop_columns("txn_time").append_column("txn_time", times),
    )
    write_file(
        raw / "misfit", to_arrow_table([sale(1), sale(2, age=NAN)], DRIFTED_SCHEMA)
    )
    # Two deliberately corrupt files: one is not Parquet, one has a valid footer but a corrupt page.
    (raw / "junk").write_bytes(b"not parquet")
    write_file(raw / "torn", valid_table, row_group_size=200)
    page_offset = (
        pq.read_metadata(raw / "torn").row_group(1).column(19).dictionary_page_offset
    )
    with (raw / "torn").open("r+b") as corrupt_file:
        corrupt_file.seek(page_offset)
        corrupt_file.write(b"\xff" * 64)

    result = load(store, raw)
    assert list(result.loaded) == ["sound"]
    assert set(result.failed) == {
        "alien",
        "extra",
        "junk",
        "misfit",
        "missing",
        "nested",
        "torn",
    }
    assert "email" in result.failed["missing"] and "note" in result.failed["extra"]
    assert "age" in result.failed["misfit"] and "unreadable" in result.failed["torn"]
    assert store.read(BRONZE).count() == 400

    for name in result.failed:
        write_file(raw / name, valid_table)
    assert sorted(load(store, raw).loaded) == sorted(result.failed)
    assert store.read(BRONZE).count() == 8 * 400


def test_directory_of_part_files_loads_atomically(store, raw):
    write_file(raw / "export/part-0.parquet", to_arrow_table([sale(1)]))
    write_file(
        raw / "export/part-1.parquet",
        to_arrow_table([sale(2, age=NAN)], DRIFTED_SCHEMA),
    )
    assert list(load(store, raw).failed) == ["export"]
    write_file(raw / "export/part-1.parquet", to_arrow_table([sale(2)], DRIFTED_SCHEMA))
    load(store, raw)
    assert values(bronze_with_files(store), "file_path", "txn_id") == [
        ("export", 1),
        ("export", 2),
    ]


def test_directory_appends_load_incrementally(spark, store):
    results = []
    for ids in ([1], [2, 3], []):
        df = frame(spark, map(sale, ids), TRANSACTION)
        df.write.mode("append").parquet(f"{store.folder(RAW)}/{INCOMING}")
        results.append(load_bronze(store))
    assert results == [
        BronzeLoadResult(loaded, {}) for loaded in ({INCOMING: 1}, {INCOMING: 2}, {})
    ]
    assert values(bronze_with_files(store), "txn_id", "batch_id") == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def test_unreadable_files_are_reported_without_blocking_others(store, raw):
    unreadable = [
        "_late.parquet",
        ".hidden.parquet",
        "a_10:00:00.parquet",
        "z_10:00:00.parquet",
    ]
    readable = [
        "_old/a.parquet",
        "at 10:00/a.parquet",
        "good.parquet",
        "part-1.parquet",
    ]
    for name in [*unreadable, *readable, "_temporary/0/part-0.parquet"]:
        write_file(raw / name, to_arrow_table([sale(1)]))
    for name in ("zero.parquet", "_SUCCESS"):
        (raw / name).touch()
    result = load(store, raw)
    assert list(result.loaded) == readable
    assert set(result.failed) == {*unreadable, "zero.parquet"}


def test_load_does_not_reuse_existing_batch_ids(spark, store, raw):
    store.commit(store.write(BRONZE, frame(spark, [sale(1)]), [1]))
    write_file(raw / "a", to_arrow_table([sale(2)]))
    assert load(store, raw).loaded == {"a": 2}
    store.commit(store.write(SILVER, frame(spark, []), [7]))
    write_file(raw / "b", to_arrow_table([sale(3)]))
    assert load(store, raw).loaded == {"b": 8}
    assert values(store.read(BRONZE), "txn_id") == [1, 2, 3]


def test_inventory_lists_raw_files(spark, sample_dir):
    files = raw_file_inventory(spark, sample_dir).collect()
    assert files and all(
        file.file_path.startswith(f"{file.delivery}/part-") for file in files
    )
    assert all(file.size > 0 and file.modified_at for file in files)


def test_interrupted_load_does_not_update_ledger(store, raw):
    write_file(raw / "a", to_arrow_table([sale(1)]))
    with stopped_before_commit(BRONZE):
        load(store, raw)
    assert store.read(LEDGER).isEmpty()
    load(store, raw)
    assert values(store.read(BRONZE), "txn_id") == [1]


def test_imported_ledger_marks_files_as_loaded_and_reserves_batch_ids(
    spark, store, raw
):
    write_file(raw / "old", to_arrow_table([sale(1)]))
    write_file(raw / "new", to_arrow_table([sale(2)]))
    ledger_df = frame(
        spark, [{"file_path": "old", "batch_id": 41}], SCHEMAS["file_ledger"]
    )
    import_ledger(store, ledger_df)
    assert load(store, raw).loaded == {"new": 42}
    with pytest.raises(ValueError, match="already has"):
        import_ledger(store, ledger_df)


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
def test_compaction_preserves_rows_and_sorts_each_batch(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    compacted_df = compact_bronze_sorted(spark, data_dir)
    input_df = (
        Dataset(spark, data_dir).bronze().select("batch_id", "txn_id", "total_amount")
    )
    assert compacted_df.drop("row_no").exceptAll(input_df).isEmpty()
    expected, row_no = [], {}
    for batch_id, txn_id in values(input_df, "batch_id", "txn_id"):
        row_no[batch_id] = row_no.get(batch_id, 0) + 1
        expected.append((batch_id, row_no[batch_id], txn_id))
    assert values(compacted_df, "batch_id", "row_no", "txn_id") == expected


def test_compaction_splits_skewed_key_and_preserves_commit_time(spark, store):
    store.commit(store.write(BRONZE, frame(spark, [sale(7)] * 2000), [1]))
    (before,) = store.partitions(BRONZE)
    compact_bronze(store, store.read(BRONZE))
    (after,) = store.partitions(BRONZE)
    assert (after.row_count, after.committed_at) == (2000, before.committed_at)
    files = [
        pq.read_metadata(urlparse(file).path)
        for file in store.read(BRONZE).inputFiles()
    ]
    assert max(file.num_rows for file in files) < 2000
