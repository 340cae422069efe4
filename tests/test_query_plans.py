"""Physical plan optimizations that the jobs rely on at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql.functions import expr, lit

from tests.rows import sale, write_dataset
from tillhouse.audits.commits import changes_between
from tillhouse.audits.integrity import customer_dimension_drift, stale_attributes
from tillhouse.audits.quality import sale_rule_violations
from tillhouse.models.recommendations import recommendations
from tillhouse.operators.star import extended, fact_rows, join_dimensions
from tillhouse.plans.repair import repair_from_dimensions
from tillhouse.plans.steps import pending_bronze_rows
from tillhouse.reports.products import brand_ratings, top_products_per_category
from tillhouse.reports.revenue import country_category_revenue, daily_revenue_trend
from tillhouse.schemas import CUSTOMER, PRODUCT
from tillhouse.session import materialize, session_settings
from tillhouse.sources.batches import Batches
from tillhouse.sources.dataset import SCHEMAS

# Scaled down so that a few thousand rows count as too large to broadcast, and as skewed.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16kb",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_dimension(sales_df, dimension):
    return extended(
        materialize(sales_df.where("txn_id = 1"), "prior"), sales_df, dimension
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return sales where a third of the rows share the same transaction, customer and product."""
    key = expr("IF(id % 3 = 0, 0, id)")
    overrides = {
        "txn_id": key,
        "customer_id": key,
        "product_id": key.cast("string"),
        "feedback": expr("md5(STRING(id))"),
        "total_amount": expr("sqrt(id + 1)"),
        "batch_id": expr("id % 2"),
    }
    columns = {name: lit(value) for name, value in sale().items()} | overrides
    df = spark.range(0, 30_000, numPartitions=4).withColumns(columns)
    return materialize(df.to(SCHEMAS["bronze_txn"]), "skewed")


SKEWED_JOINS = {
    "star": (
        lambda df: join_dimensions(
            fact_rows(df), make_dimension(df, CUSTOMER), make_dimension(df, PRODUCT)
        ),
        {"customer_id", "product_id"},
    ),
    "revenue": (
        lambda df: country_category_revenue(
            fact_rows(df), make_dimension(df, CUSTOMER), make_dimension(df, PRODUCT)
        ),
        {"product_id"},
    ),
    "brands": (
        lambda df: brand_ratings(df, make_dimension(df, PRODUCT)),
        {"product_id"},
    ),
    "drift": (
        lambda df: stale_attributes(df, make_dimension(df, CUSTOMER), CUSTOMER),
        {"customer_id"},
    ),
    "changes": (lambda df: changes_between(Batches.found_in(df), None, 1), {"txn_id"}),
    "repair": (
        lambda df: repair_from_dimensions(
            df.withColumn("brand", expr("nullif(brand, 'Testbrand')")),
            {PRODUCT: make_dimension(df, PRODUCT)},
        ),
        {"product_id"},
    ),
    "offers": (lambda df: recommendations(df, date(2026, 1, 1)), {"chart"}),
}


@pytest.mark.parametrize("name", SKEWED_JOINS)
def test_skewed_join_key_is_split_across_tasks(spark, skewed, name):
    query, skewed_keys = SKEWED_JOINS[name]
    with session_settings(spark, SMALL_CLUSTER_CONF):
        df = query(skewed)
        df.toArrow()
    assert skewed_keys <= set(
        re.findall(r"Join\(skew=true\) \[(\w+)#", get_physical_plan(df))
    )


def test_drift_join_receives_one_row_per_customer_version(spark, tmp_path, monkeypatch):
    sales = [sale(n, city="Newtown" if n % 3 else "Testville") for n in range(300)]
    data_dir = write_dataset(tmp_path, {"bronze_txn": sales + sales[:9]})
    input_counts = []

    def spy_stale_attributes(df, *args, **kwargs):
        input_counts.append(df.count())
        return stale_attributes(df, *args, **kwargs)

    monkeypatch.setattr(
        "tillhouse.audits.integrity.stale_attributes", spy_stale_attributes
    )
    actual = customer_dimension_drift(spark, data_dir).collect()
    assert actual == [(1, "city", "Testville", "Newtown", 200)] and input_counts == [2]


def test_report_prunes_unused_columns_before_shuffle(spark, sample_dir):
    columns = re.findall(
        r"partial_first\((\w+)#",
        get_physical_plan(daily_revenue_trend(spark, sample_dir)),
    )
    assert sorted(columns) == ["total_amount", "txn_date"]


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(top_products_per_category(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)


def test_rule_violations_filters_out_valid_sales_before_shuffle(spark, sample_dir):
    _, pre_shuffle = get_physical_plan(sale_rule_violations(spark, sample_dir)).split(
        "Exchange"
    )
    assert "RLIKE" in pre_shuffle


def test_batch_id_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "PushedFilters: [In(batch_id" in get_physical_plan(
        pending_bronze_rows(spark, sample_dir)
    )
