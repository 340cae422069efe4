"""Check that streaming jobs produce the same tables regardless of arrival order or restarts."""

from __future__ import annotations

import json
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_matches_sql, fetch_rows
from tests.faults import (
    reopen_store,
    stopped_after_commit,
    stopped_before_commit,
    stopped_before_write,
)
from tests.rows import (
    NAN,
    to_arrow_table,
    frame,
    sale,
    df_from_tuples,
    values,
    write_file,
)
from tillhouse.sources.dataset import SCHEMAS, Dataset
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.layers import DIM_CUSTOMER, FACT, SILVER
from tillhouse.specs import spec_sql, with_derived_tables
from tillhouse.streaming import alerts, layers, runtime, views
from tillhouse.streaming.replay import replay
from tillhouse.streaming.runtime import StreamOptions, read_file_stream


class StreamHarness:
    """Writes files to an input directory and runs a streaming job over them."""

    def __init__(self, store, input_dir, job, table_name="source_txn"):
        self.store = store
        self.folder = input_dir
        self.job = job
        self.schema = SCHEMAS[table_name]
        self.deliveries = 0

    def deliver(self, *rows):
        self.deliveries += 1
        records = [{"inserted_at": self.deliveries} | row for row in rows]
        write_file(
            self.folder / f"{self.deliveries}.parquet",
            to_arrow_table(records, self.schema),
        )
        return self

    def start(self):
        stream_df = read_file_stream(self.store.spark, str(self.folder), self.schema)
        return self.job(stream_df, reopen_store(self.store))

    def run(self):
        self.start().awaitTermination()


@pytest.fixture
def inbox(store, tmp_path):
    return partial(StreamHarness, store, tmp_path / "inbox")


@pytest.mark.parametrize(
    ("job", "table", "entry_point"),
    [
        (
            views.start_customer_totals,
            views.CUSTOMER_TOTALS,
            views.stream_customer_totals,
        ),
        (views.start_buying_spells, views.BUYING_SESSIONS, views.stream_buying_spells),
        (
            alerts.start_double_charge_alerts,
            alerts.ALERTS,
            alerts.stream_double_charge_alerts,
        ),
    ],
    ids=["totals", "spells", "alerts"],
)
def test_out_of_order_and_duplicate_input(
    store, inbox, awkward_dir, job, table, entry_point
):
    stream = inbox(job)
    rows = pq.read_table(f"{awkward_dir}/source_txn.parquet").to_pylist()
    for batch in (rows[2::3], rows[::3], rows[1::3] + rows[2::3]):
        stream.deliver(*batch).run()
    view_df = KeyedTable(store, table).read().drop("last_txn_id")
    assert_matches_sql(view_df, awkward_dir, spec_sql(entry_point))


def test_bronze_quarantines_invalid_rows_and_skips_already_loaded_files(
    spark, store, inbox
):
    ledger_df = df_from_tuples(spark, [("loaded",)], "file_path string")
    stream = inbox(partial(layers.start_bronze, ledger=ledger_df), "landed_txn")
    stream.deliver(
        sale(1, file_path="loaded"),
        sale(2, file_path="new", rating=3.9),
        sale(3, file_path="new", age=NAN),
    )
    with stopped_before_commit(layers.STREAMED_BRONZE):
        stream.run()
    stream.run()
    assert values(store.read(layers.STREAMED_BRONZE), "txn_id", "rating") == [(2, 3)]
    (quarantined,) = store.read(layers.BRONZE_QUARANTINE).collect()
    assert (quarantined.misfit_column, json.loads(quarantined.raw_row)["age"]) == (
        "age",
        "NaN",
    )


def test_silver_deduplicates_against_epoch_interrupted_after_commit(store, inbox):
    stream = inbox(layers.start_silver, "bronze_txn").deliver(sale(1), sale(1))
    with stopped_after_commit():
        stream.run()
    stream.deliver(sale(1, batch_id=2), sale(2, batch_id=2)).run()
    assert values(store.read(SILVER), "txn_id") == [1, 2]


def test_silver_deduplicates_heavily_repeated_row_across_restart(store, inbox):
    stream = inbox(layers.start_silver, "bronze_txn").deliver(
        *[sale(1)] * 50_000, sale(2)
    )
    with stopped_before_commit(SILVER):
        stream.run()
    stream.deliver(sale(1), sale(3)).run()
    assert values(store.read(SILVER), "txn_id") == [1, 2, 3]


def test_replay_splits_many_files_into_bounded_epochs(
    spark, store, tmp_path, monkeypatch
):
    for n in range(11):
        arrow_table = to_arrow_table(
            [sale(0), sale(n), sale(n + 1)], SCHEMAS["bronze_txn"]
        )
        write_file(tmp_path / f"export/bronze_txn.parquet/{n}.parquet", arrow_table)
    monkeypatch.setattr(runtime, "EPOCH_BYTES_PER_TASK", 1)
    dataset = Dataset(spark, str(tmp_path / "export"))
    replay(layers.start_silver, store, dataset, "bronze_txn", col("txn_id") == 11)
    assert len(store.ids(SILVER)) > 11
    assert values(store.read(SILVER), "txn_id") == list(range(12))


def test_star_schema_load_recovers_from_failure_between_writes(store, inbox):
    stream = inbox(layers.start_star)
    first_sale = sale(9, customer_name="First")
    stream.deliver(first_sale, sale(1, customer_name="Second", inserted_at=5)).run()
    stream.deliver(first_sale, sale(2, customer_name="Third"), sale(3, customer_id=2))
    with stopped_before_write(DIM_CUSTOMER):
        stream.run()
    assert values(store.read(FACT), "txn_id") == [1, 9]
    stream.run()
    assert values(store.read(FACT), "txn_id") == [1, 2, 3, 9]
    assert values(store.read(DIM_CUSTOMER), "customer_name") == ["Ana Test", "First"]


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
def test_star_schema_has_every_dimension_member_with_matching_name(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    source_sql = """(
        SELECT unnest(['customer', 'product']) AS dimension_name,
               unnest([customer_id::VARCHAR, product_id]) AS member_key,
               unnest([customer_name, product_name]) AS member_name, true AS is_sale
        FROM (SELECT DISTINCT * EXCLUDE (inserted_at) FROM valid_source_rows)
        UNION ALL SELECT 'customer', customer_id::VARCHAR, customer_name, false FROM prior_customers
        UNION ALL SELECT 'product', product_id, product_name, false FROM prior_products)"""
    members_sql = f"""SELECT dimension_name, member_key, bool_and(is_sale) AS is_new,
                         count(*) FILTER (is_sale) AS fact_rows FROM {source_sql} GROUP BY ALL"""
    names_sql = f"""SELECT * EXCLUDE (is_sale) FROM {source_sql}
                QUALIFY is_sale = min(is_sale) OVER (PARTITION BY dimension_name, member_key)"""
    result_df = layers.stream_star_load(spark, data_dir)
    assert_matches_sql(
        result_df.drop("member_name"), data_dir, with_derived_tables(members_sql)
    )
    assert set(values(result_df, *result_df.columns[:3])) <= set(
        fetch_rows(data_dir, names_sql)
    )


def test_hourly_revenue_counts_retried_epoch_once(spark, store, inbox):
    stream = inbox(partial(views.start_hourly_revenue, products=frame(spark, [sale()])))
    stream.deliver(sale(1), sale(1)).run()
    stream.deliver(sale(2), sale(3, product_id="new"))
    with stopped_after_commit():
        stream.run()
    stream.run()
    hourly_df = KeyedTable(store, views.HOURLY_REVENUE).read()
    assert values(hourly_df, "category", "row_count") == [
        ("Pantry", 3),
        ("unlisted", 1),
    ]


def test_late_arriving_sale_merges_two_sessions(store, inbox):
    sessions = KeyedTable(store, views.BUYING_SESSIONS)
    stream = inbox(views.start_buying_spells)
    stream.deliver(sale(1, txn_date="2025-01-01"), sale(2, txn_date="2025-01-15")).run()
    assert values(sessions.read(), "sale_count") == [1, 1]
    sale_past_session_gap = sale(4, txn_date="2025-01-22", txn_time="12:00:01")
    stream.deliver(sale(3, txn_date="2025-01-08"), sale_past_session_gap).run()
    assert values(sessions.read(), "sale_count") == [1, 3]


def test_detects_double_charges_across_midnight_and_restarts(store, inbox):
    def make_charge(txn_id, day, time, **overrides):
        return sale(txn_id, txn_date=f"2025-01-0{day}", txn_time=time, **overrides)

    stream = inbox(alerts.start_double_charge_alerts)
    stream.deliver(make_charge(2, 2, "00:00:30"), make_charge(3, 2, "00:00:31")).run()
    stream.deliver(
        make_charge(1, 1, "23:59:30"),
        make_charge(2, 2, "00:00:30", order_status="returned"),
        make_charge(4, 2, "00:00:30", total_amount=10.5),
    ).run()
    df = KeyedTable(store, alerts.ALERTS).read()
    assert values(df, "low_txn_id", "high_txn_id", "seconds_apart") == [
        (1, 2, 60),
        (2, 3, 1),
    ]
    assert [epoch.row_count for epoch in store.partitions(alerts.ALERTS)] == [1, 1]


def test_running_stream_picks_up_new_files(store, inbox):
    stream = inbox(
        partial(views.start_customer_totals, options=StreamOptions("100 milliseconds"))
    )
    query = stream.deliver(sale(2, product_id="newer")).start()
    try:
        query.processAllAvailable()
        stream.deliver(sale(1, txn_date="2020-01-01", product_id="late"))
        query.processAllAvailable()
    finally:
        query.stop()
    totals_df = KeyedTable(store, views.CUSTOMER_TOTALS).read()
    assert values(totals_df, "sale_count", "last_product_id") == [(2, "newer")]


def test_new_stream_rejects_table_populated_by_batch_load(spark, store, inbox):
    store.commit(store.write(SILVER, frame(spark, [sale(1)]), [7]))
    with pytest.raises(ValueError, match="did not write"):
        inbox(layers.start_silver, "bronze_txn").deliver(sale(2)).run()
