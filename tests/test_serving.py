"""Shuffle cost of building the layers served to SQL clients."""

from __future__ import annotations

from tests.rows import sale, write_dataset
from tests.shuffles import count_shuffled_rows
from tillhouse.plans.serving import sql_over_layers


def test_each_sale_is_shuffled_once_per_layer(spark, tmp_path):
    sales = [sale(n, batch_id=n % 2) for n in range(1000)]
    data_dir = write_dataset(tmp_path, {"bronze_txn": [*sales, sales[0]]})
    actual = []
    shuffled = count_shuffled_rows(
        spark, lambda: actual.extend(sql_over_layers(spark, data_dir).collect())
    )
    assert 3 * len(sales) <= shuffled < 3.2 * len(sales)
    assert sorted(actual) == [
        (0, 501, 500, 500, 1, 1, 5000),
        (1, 500, 500, 500, 0, 0, 5000),
    ]


def test_large_batches_load_into_bronze_without_shuffle(spark, tmp_path):
    sales = [sale(n, batch_id=n % 2) for n in range(12_000)]
    data_dir = write_dataset(tmp_path, {"bronze_txn": [*sales, sales[0]]})
    actual = []
    shuffled = count_shuffled_rows(
        spark, lambda: actual.extend(sql_over_layers(spark, data_dir).collect())
    )
    assert sorted(actual) == [
        (0, 6001, 6000, 6000, 1, 1, 60000),
        (1, 6000, 6000, 6000, 0, 0, 60000),
    ]
    assert 2 * len(sales) <= shuffled < 2.1 * len(sales)
