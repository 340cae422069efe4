"""Check job outputs against hand-calculated results for a small synthetic retail dataset.

The dataset has five valid sales. The last two are versions of the same transaction:

| batch | txn | customer | product | date       | amount | notes                       |
| 1     | 1   | 1        | P1      | 2024-12-30 | 10     | duplicated within the batch |
| 1     | 2   | 1        | P2      | 2024-12-30 | 20     | cash, rated 5               |
| 2     | 3   | 2        | P1      | 2025-01-06 | 30     | existing customer, new city |
| 2     | 4   | 1        | P1      | 2025-02-03 | 40     | rated 1                     |
| 4     | 4   | 1        | P1      | 2025-02-03 | 40     | rated 1, returned           |
"""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from tests.rows import INFINITY, sale, write_dataset
from tillhouse.jobs import discover_jobs

DEC = date(2024, 12, 1)
JAN = date(2025, 1, 1)
FEB = date(2025, 2, 1)

# Commit timestamps for batches 1 to 4. T2 falls exactly on January's month-end close cutoff, and
# T4 is after February's.
T1, T2, T3, T4 = (
    datetime(2025, *day, tzinfo=UTC) for day in [(1, 1), (2, 8), (2, 9), (3, 9)]
)

FIRST_SALE = sale(1, txn_date="2024-12-30")
SECOND_SALE = FIRST_SALE | {
    "txn_id": 2,
    "product_id": "P2",
    "brand": "Other",
    "total_amount": 20.0,
}
SECOND_SALE |= {"payment_method": "cash", "rating": 5, "feedback": ""}
THIRD_SALE = sale(
    3, customer_id=2, txn_date="2025-01-06", total_amount=30.0, batch_id=2
)
FOURTH_SALE = sale(4, txn_date="2025-02-03", total_amount=40.0, rating=1, batch_id=2)
RETURNED_SALE = FOURTH_SALE | {"order_status": "returned", "batch_id": 4}
REJECTS = [
    FIRST_SALE | {"txn_id": 5, "city": None},
    sale(6, total_amount=0.0, batch_id=5),
]

INPUT_TABLES = {
    "bronze_txn": [
        FIRST_SALE,
        FIRST_SALE,
        SECOND_SALE,
        THIRD_SALE,
        FOURTH_SALE,
        RETURNED_SALE,
        *REJECTS,
    ],
    "source_txn": [
        FIRST_SALE | {"inserted_at": T1},
        SECOND_SALE | {"order_status": "cancelled", "inserted_at": T1},
        sale(7, txn_date="2025-02-08", inserted_at=T2),
        sale(8, txn_date="2025-02-08", inserted_at=T3),
    ],
    "landed_txn": [sale(8, file_path="new"), FIRST_SALE | {"file_path": "one"}],
    "prior_customers": [sale(customer_id=2, city="Old"), sale(customer_id=9)],
    "prior_products": [sale()],
    "raw_objects": [
        {"file_path": path, "modified_at": T2}
        for path in ("new", "one", "two", "twice", "old/")
    ],
    "file_ledger": [
        {
            "file_path": path,
            "batch_id": batch_id,
            "loaded_at": [T1, T2, T3, T4][batch_id - 1],
        }
        for path, batch_id in [
            ("one", 1),
            ("two", 2),
            ("twice", 3),
            ("twice", 3),
            ("gone", 4),
        ]
    ],
    "load_history": [
        {"table_name": table, "batch_id": batch_id, "committed_at": time}
        for table, times in [("bronze", [T1, T2, T3, T4]), ("silver", [T3])]
        for batch_id, time in enumerate(times, start=1)
    ],
}

# Sorted expected rows per job. An optional leading string lists the columns to compare.
EXPECTED = {
    "batch_row_reconciliation": [
        (1, 4, 1, 0, 1, 2, 30, 10),
        (2, 2, 0, 0, 0, 2, 70, 0),
        (4, 1, 0, 0, 0, 1, 40, 0),
        (5, 1, 0, 1, 0, 0, 0, 0),
    ],
    "brand_satisfaction": [
        ("Pantry", "Other", 1, 5, 0, 1, 3, None),
        ("Pantry", "Testbrand", 4, 2.5, 0.5, 0, 3, "satisfied"),
    ],
    "bronze_as_of_time": ["txn_id", (1,), (1,), (2,), (5,)],
    "cohort_retention": [
        (DEC, 0, 1, 1, 1, 30),
        (DEC, 1, 1, 0, 0, 30),
        (DEC, 2, 1, 1, 1, 110),
    ],
    "commit_history": [
        ("bronze", 1, None, T1, 4, 4),
        ("bronze", 2, 1, T2, 2, 6),
        ("bronze", 3, 2, T3, 0, 6),
        ("bronze", 4, 3, T4, 1, 7),
        ("silver", 1, None, T3, 4, 4),
    ],
    "customer_dimension_drift": [(2, "city", "Old", "Testville", 1)],
    "customer_dimension_upsert": [
        "customer_id city change_kind",
        (1, "Testville", "inserted"),
        (2, "Testville", "updated"),
        (9, "Testville", "unchanged"),
    ],
    "customer_lifetime_summary": [
        (1, 4, 2, 2, 110, date(2024, 12, 30), date(2025, 2, 3), 35, "P1"),
        (2, 1, 1, 1, 30, date(2025, 1, 6), date(2025, 1, 6), None, "P1"),
        (9, 0, 0, 0, 0, None, None, None, None),
    ],
    "demographic_spend": [("regular", "female", "25_39", 2, 140, 70, 102)],
    "fact_upsert_latest": [
        "txn_id order_status batch_id first_batch_id",
        (1, "delivered", 1, 1),
        (2, "delivered", 1, 1),
        (3, "delivered", 2, 2),
        (4, "returned", 4, 2),
    ],
    "fulfilment_cube": [
        (shipping, *metrics)
        for shipping in (None, "standard")
        for metrics in [
            (None, 5, 140, 0.8, 0, 0.2, 30),
            ("card", 4, 120, 0.75, 0, 0.25, 35),
            ("cash", 1, 20, 1, 0, 0, 20),
        ]
    ],
    "geography_revenue_rollup": [
        ("city", "Testland", "Old", 1, 1, 30, 30 / 140),
        ("city", "Testland", "Testville", 4, 1, 110, 110 / 140),
        ("country", "Testland", None, 5, 2, 140, 1),
        ("total", None, None, 5, 2, 140, None),
    ],
    "late_arrival_profile": [(0, 1, 0.25), (1, 1, 0.5), (2, 2, 1)],
    "latest_two_commits": [
        ("bronze", 1, 4, T4),
        ("bronze", 2, 3, T3),
        ("silver", 1, 1, T3),
    ],
    "month_end_revenue_close": [
        (DEC, 30, 0, 0, 0, 30, 2, 2, 30, True),
        (JAN, 30, 0, 0, 0, 30, 1, 1, 30, True),
        (FEB, 80, 40, 0, 40, 0, 0, 1, 40, True),
    ],
    "order_status_transitions": [("delivered", "returned", 1, 1, 1)],
    "orphan_fact_keys": [("customer", "1", 4, 110, 1), ("product", "P2", 1, 20, 1)],
    "raw_zone_audit": [
        ("gone", "gone", 1, T4, 0),
        ("new", "pending", 0, None, 1),
        ("one", "changed_after_load", 1, T1, 1),
        ("twice", "loaded_repeatedly", 2, T3, 0),
        ("two", "loaded", 1, T2, 0),
    ],
    "repairable_sales": ["txn_id city filled_columns", (5, "Testville", "city")],
    "revenue_by_country_category": [("Testland", "Pantry", 5, 2, 140)],
    "silver_backlog": [
        ("consumed", 1, 1, 1, 4, T1),
        ("pending", 3, 2, 4, 3, T2),
        ("uncommitted", 1, 5, 5, 1, None),
    ],
    "source_bronze_reconciliation": [
        ("2024-12-30", 2, 4, 1, 1, 3),
        ("2025-01-06", 0, 1, 0, 0, 1),
        ("2025-01-10", 0, 1, 0, 0, 1),
        ("2025-02-03", 0, 2, 0, 0, 2),
        ("2025-02-08", 2, 0, 0, 2, 0),
    ],
    "top_customers_per_country": [
        ("Testland", 1, 1, "Ana Test", "regular", 4, 110, 110 / 140),
        ("Testland", 2, 2, "Ana Test", "regular", 1, 30, 30 / 140),
    ],
    "top_products_per_category": [
        "quarter_start revenue_rank product_id units revenue",
        (date(2024, 10, 1), 1, "P2", 2, 20),
        (date(2024, 10, 1), 2, "P1", 2, 10),
        (JAN, 1, "P1", 6, 110),
    ],
    "txn_lineage_trace": [
        (1, "silver", T1, ["one"], 1, T1, T3),
        (2, "silver", T1, ["one"], 1, T1, T3),
        (3, "awaiting_silver", None, ["two"], 2, T2, None),
        (4, "awaiting_silver", None, ["gone", "two"], 2, T2, None),
        (5, "rejected", None, ["one"], 1, T1, None),
        (6, "awaiting_bronze", None, [], None, None, None),
        (7, "source_only", T2, [], None, None, None),
        (8, "awaiting_bronze", T3, ["new"], None, None, None),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("shop"), INPUT_TABLES)


def collect_sorted_rows(df):
    rows = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, shop, name):
    result_df = discover_jobs()[name](spark, shop)
    expected = EXPECTED[name]
    if isinstance(expected[0], str):
        result_df = result_df.select(*expected[0].split())
        expected = expected[1:]
    assert collect_sorted_rows(result_df) == expected


def test_daily_trend_fills_gaps_resets_ytd_and_compares_weekdays(spark, tmp_path):
    mondays = {
        "2024-12-30": 70.0,
        "2025-01-06": 14.0,
        "2025-01-20": 21.0,
        "2025-02-03": 28.0,
    }
    bronze = [
        sale(txn_date=day, total_amount=amount) for day, amount in mondays.items()
    ]
    data_dir = write_dataset(tmp_path, {"bronze_txn": bronze})
    daily_rows = collect_sorted_rows(
        discover_jobs()["daily_revenue_trend"](spark, data_dir)
    )
    assert len(daily_rows) == 36
    assert daily_rows[1] == (date(2024, 12, 31), 0, 0, 35, 70, None, None)
    assert daily_rows[7] == (date(2025, 1, 6), 1, 14, 2, 14, None, None)
    assert daily_rows[35] == (date(2025, 2, 3), 1, 28, 4, 63, 14, 2)


def test_weekday_hour_sales_groups_all_checkouts_at_monday_noon(spark, shop):
    hourly_rows = collect_sorted_rows(
        discover_jobs()["weekday_hour_sales"](spark, shop)
    )
    assert hourly_rows.pop(12) == (1, 12, 5, 3, 140, 140 / 3)
    assert [row[2:] for row in hourly_rows] == [(0, 0, 0, None)] * 167


def test_detects_deletes_only_within_retention_window(spark, shop):
    result_df = discover_jobs()["source_changes_since_load"](
        spark, shop, retained_from=FEB
    )
    assert collect_sorted_rows(result_df) == [(2, "updated"), (4, "deleted")]


def test_profiles_string_and_numeric_columns(spark, shop):
    profile = collect_sorted_rows(discover_jobs()["bronze_column_profile"](spark, shop))
    assert ("city", 1, 0, 1, 7, 9, None, None) in profile
    assert ("feedback", 0, 1, 2, 7, 9, None, None) in profile
    assert ("total_amount", 0, 0, 5, 3, None, 0, 40) in profile


def test_attributes_revenue_to_segment_at_time_of_sale(spark, tmp_path):
    bronze = [FIRST_SALE, FOURTH_SALE | {"segment": "premium"}]
    data_dir = write_dataset(tmp_path, {"bronze_txn": bronze})
    actual = collect_sorted_rows(
        discover_jobs()["revenue_by_segment_at_sale"](spark, data_dir)
    )
    assert actual == [("regular", "premium", 1, 40), ("regular", "regular", 1, 10)]


@pytest.fixture(scope="module")
def boundless_shop(tmp_path_factory):
    """Write the ``shop`` dataset plus one sale with an infinite total, which passes cleansing."""
    infinite_sale = THIRD_SALE | {"txn_id": 9, "total_amount": INFINITY}
    tables = INPUT_TABLES | {"bronze_txn": [*INPUT_TABLES["bronze_txn"], infinite_sale]}
    return write_dataset(tmp_path_factory.mktemp("boundless"), tables)


@pytest.mark.parametrize(
    ("name", "column", "finite"),
    [
        ("batch_row_reconciliation", "silver_revenue", {0, 30, 40}),
        ("customer_lifetime_summary", "revenue", {0, 110}),
        ("customer_rfm_scores", "monetary", {110}),
        ("daily_mart_refresh", "revenue", {10, 20, 80}),
        ("daily_revenue_trend", "revenue", {0, 30, 80}),
        ("demographic_spend", "revenue", set()),
        ("fulfilment_cube", "revenue", {20}),
        ("geography_revenue_rollup", "revenue", {110}),
        ("gold_load_star", "total_amount", {10, 20, 30, 40}),
        ("month_end_revenue_close", "net_revenue + superseded_revenue", {30, 40}),
        ("monthly_category_growth", "revenue", {30, 80}),
        ("product_abc_classes", "revenue", {20}),
        ("revenue_by_country_category", "revenue", set()),
        ("top_customers_per_country", "revenue", {110}),
        ("top_products_per_category", "revenue", {10, 20}),
    ],
)
def test_infinite_total_affects_only_its_own_groups(
    spark, boundless_shop, name, column, finite
):
    result_df = discover_jobs()[name](spark, boundless_shop).selectExpr(column, "*")
    assert {row[0] for row in result_df.collect()} == {*finite, INFINITY}
