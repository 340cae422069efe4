"""Reports and audits checked against hand-computed results, mostly for boundary cases."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from tests.rows import INFINITY, NAN, frame, sale, df_from_tuples, values
from tillhouse.audits import commits, integrity, quality
from tillhouse.models.demand import price_elasticity
from tillhouse.models.identity import identity_clusters
from tillhouse.reports import activity, customers, products, revenue, services
from tillhouse.sources.batches import Batches

PROBE_SCHEMA = (
    "service_name string, probe_status string, latency_ms double, probed_at timestamp"
)


def day(offset):
    return str(date(2025, 1, 1) + timedelta(days=offset))


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(spark):
    totals = {"a": 0.8, "b": 0.15, "c": 0.05, "crumb": 0.001}
    sales_df = frame(
        spark, [sale(product_id=p, total_amount=total) for p, total in totals.items()]
    )
    classes_df = products.abc_classes(
        sales_df, frame(spark, [sale(product_id="absent")])
    )
    assert values(classes_df, "revenue_rank", "product_id", "abc_class") == [
        (1, "a", "A"),
        (2, "b", "B"),
        (3, "c", "C"),
        (4, "absent", "unsold"),
        (5, "crumb", "C"),
    ]


def test_tied_customers_get_the_same_rfm_score(spark):
    rows = [
        sale(customer_id=n, total_amount=total)
        for n, total in enumerate([1, 1, 1, 2, 3])
    ]
    scores_df = customers.rfm_scores(frame(spark, rows))
    assert values(scores_df, "m_score") == [1, 1, 1, 4, 5]
    assert set(values(scores_df, "r_score", "f_score")) == {(1, 1)}


def test_rolling_actives_drops_customer_at_window_boundaries(spark):
    rows = [sale(txn_date=day(offset)) for offset in (0, 0, 2, 40)]
    counts = values(activity.rolling_actives(frame(spark, rows)), "*")
    assert [weekly for _, _, weekly, _ in counts] == [1] * 9 + [0] * 31 + [1]
    assert [monthly for _, _, _, monthly in counts] == [1] * 32 + [0] * 8 + [1]


def test_growth_ratio_is_null_when_comparison_month_is_missing(spark):
    totals = {
        "2024-01-15": 10.0,
        "2024-11-15": 20.0,
        "2025-01-15": 30.0,
        "2025-02-15": 15.0,
    }
    sales_df = frame(
        spark, [sale(txn_date=d, total_amount=total) for d, total in totals.items()]
    )
    growth_df = revenue.category_growth(sales_df, frame(spark, [sale()]))
    assert values(
        growth_df, "revenue", "ratio_to_last_month", "ratio_to_last_year"
    ) == [
        (10.0, None, None),
        (15.0, 0.5, None),
        (20.0, None, None),
        (30.0, None, 3.0),
    ]


def test_price_periods_span_days_without_sales_and_break_ties_by_lower_price(spark):
    prices = [
        (0, 5.0),
        (9, 5.0),
        (9, 6.0),
        (10, 6.0),
        (10, 6.0),
        (10, 1.0),
        (11, 0.0),
        (12, 5.0),
    ]
    rows = [sale(txn_date=day(offset), price=price) for offset, price in prices]
    periods_df = products.price_periods(frame(spark, rows)).withColumn(
        "day", F.day("first_date")
    )
    assert values(periods_df, "day", "price", "selling_days", "previous_price") == [
        (1, 5.0, 2, None),
        (11, 6.0, 1, 5.0),
        (13, 5.0, 1, 6.0),
    ]


def test_elasticity_ignores_differences_between_products(spark):
    points = [
        ("cheap", 1.0, 4),
        ("cheap", 2.0, 1),
        ("dear", 100.0, 36),
        ("dear", 300.0, 4),
    ]
    sales_df = frame(
        spark, [sale(product_id=p, price=price, quantity=n) for p, price, n in points]
    )
    products_df = frame(spark, [sale(product_id="cheap"), sale(product_id="dear")])
    assert values(price_elasticity(sales_df, products_df), "elasticity") == [
        pytest.approx(-2)
    ]


def test_health_check_fails_if_any_probe_fails(spark):
    statuses = [(0, "FAIL"), (1, "OK"), (1, "ok"), (2, "OK"), (3, "OK"), (4, "FAIL")]
    df = df_from_tuples(
        spark, [("store", status, 1.0, ts) for ts, status in statuses], PROBE_SCHEMA
    )
    outages_df = services.outages(df).select(
        *map(unix_micros, ("started_at", "last_failed_at", "recovered_at")),
        "failed_checks",
    )
    assert values(outages_df, "*") == [(0, 1, 2, 2), (4, 4, None, 1)]


def test_availability_groups_by_utc_month_and_excludes_unanswered_probes_from_latency(
    spark,
):
    month_end = datetime(2025, 1, 31, 23, 59, 59, tzinfo=UTC)
    rows = [
        ("store", "OK", float(latency), month_end)
        for latency in [*range(1, 21), -1, NAN]
    ]
    (actual,) = services.monthly_availability(
        df_from_tuples(spark, rows * 2, PROBE_SCHEMA)
    ).collect()
    assert actual == ("store", date(2025, 1, 1), 22, 0, 2, 1.0, 10.5, 19.0)


@pytest.mark.parametrize(
    ("missing", "rows", "alert"), [(12, 30, False), (13, 30, True), (29, 29, False)]
)
def test_null_rate_alerts_only_above_baseline_plus_margin(spark, missing, rows, alert):
    def make_batch(batch_id, null_count, size):
        return [
            sale(batch_id=batch_id, city=None if n < null_count else "")
            for n in range(size)
        ]

    df = quality.null_rate_drift(
        frame(spark, make_batch(1, 3, 10) + make_batch(5, missing, rows))
    )
    assert values(df.where("column_name = 'city'"), "batch_id", "is_alert") == [
        (1, False),
        (5, alert),
    ]


def test_extreme_values_are_reported_as_violations_without_raising(spark):
    rows = [sale(1, quantity=0, price=INFINITY), sale(2, quantity=2**63 - 1), sale(3)]
    assert values(
        quality.rule_violations(frame(spark, rows)), "txn_id", "rule_name"
    ) == [
        (1, "amount_mismatch"),
        (1, "bad_quantity"),
        (2, "amount_mismatch"),
    ]


def test_classifies_duplicate_ids(spark):
    rows = [sale(txn_id) for txn_id in (1, 2, 3, 4, 4)]
    rows += [
        sale(1, batch_id=2),
        sale(2, order_status="returned"),
        sale(3, city="Elsewhere"),
    ]
    assert values(
        integrity.classify_duplicate_ids(frame(spark, rows)), "txn_id", "repeat_kind"
    ) == [
        (1, "replay"),
        (2, "status_change"),
        (3, "conflict"),
    ]


def test_rows_with_null_id_can_be_replayed_but_not_revised(spark):
    earlier = [sale(None, city="Same", price=NAN), sale(1, city="Old")]
    later = [earlier[0], sale(None, city="Unseen"), sale(1, city="Changed")]
    bronze = Batches.found_in(
        frame(spark, earlier + [row | {"batch_id": 2} for row in later])
    )
    assert values(commits.changes_between(bronze, 1, 2), "city", "change_kind") == [
        ("Changed", "revised"),
        ("Same", "replayed"),
        ("Unseen", "new"),
    ]


def test_identity_clusters_link_transitively_by_email_and_phone_ignoring_placeholders(
    spark,
):
    accounts = [
        (5, " Ana@shop.example", None),
        (3, "ana@shop.example", "+999 (1) 234"),
        (9, "n/a", "9991234"),
        (1, "n/a", "123456"),
        (2, None, "123456"),
        (None, "ana@shop.example", None),
    ]
    schema = "customer_id long, email string, phone string"
    clusters_df = identity_clusters(df_from_tuples(spark, accounts, schema))
    assert values(clusters_df, "*") == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 3),
        (5, 3, 3),
        (9, 3, 3),
    ]
