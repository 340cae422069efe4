"""Small synthetic dataset with many ties, duplicates, boundary values and malformed values."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from random import Random

from tests.rows import INFINITY, NAN, sale
from tillhouse.schemas import BUSINESS_COLUMNS

# Maps each column to (common values, rare values).
_VALUE_POOLS = {
    "txn_id": (range(1, 250), [-5, 0, 2**53, 2**53 + 1, 2**63 - 1]),
    "customer_id": ([7] * 12 + list(range(1, 25)), [-1, 0, 2**62]),
    "customer_name": (
        ["Zoë Ash", "Zoë Ash", " ZOE ASH", "Joe Nash"],
        ["", "n/a", "Zo", "😀"],
    ),
    "email": (
        ["", "n/a"],
        ["A@x.example", " a@x.example ", "É@x.example", "é@x.example"],
    ),
    "phone": (["123456", "n/a"], ["+999 12-34", "(999)1234", "9991235", "١٢٣٤٥٦٧"]),
    "address": (["1 Test Row", '2 "Quoted"\nLane'], ["", "  ", "1 test row", "\t"]),
    "city": (["Twin", "Other"], ["twin", "Twin ", ""]),
    "country": (["North", "South"], ["", "north", "￮", "😀"]),
    "age": ([24, 25, 39, 40, 60], [-1, 0, 1, 9, 120, 121]),
    "segment": (["regular", "premium"], ["Regular"]),
    "txn_date": (
        [
            "2024-01-31",
            "2024-02-29",
            "2024-11-20",
            "2024-12-31",
            "2025-01-01",
            "2025-01-08",
        ]
        + [
            "2025-02-28",
            "2025-03-01",
            "2025-04-30",
            "2025-08-16",
            "2025-08-17",
            "2025-09-30",
        ],
        [
            "",
            "0000-00-00",
            "2025-02-30",
            "01/14/2024",
            "2025-1-05",
            "2025-08-16 ",
            "2025-01-01\n",
        ]
        + ["2025-01-01 00:00:00", " 2025-01-01", "+025-01-01", "2025-01-1T"],
    ),
    "txn_time": (
        ["00:00:00", "00:00:00", "00:01:00", "23:59:00", "23:59:59"],
        ["", "24:00:00", "12:30", "25:61:00", "00:01:01", "12:00:00\n", "23:59:60"],
    ),
    "quantity": ([1, 2, 3], [0, -2, 10**12]),
    "price": ([5.0, 5.0, 2.5], [0.0, -0.0, -1.0, NAN, INFINITY]),
    "total_amount": (
        [5.0, 10.0, 0.1],
        [0.0, -0.0, -3.0, NAN, -INFINITY, 0.005, 10.006, 1e9],
    ),
    "category": (["Pantry", "Toys"], ["", "toys", "Toys "]),
    "brand": (["Alpha", "Beta"], [""]),
    "feedback": (["", "angry", "satisfied"], ["delighted: " + "🙂 é\n" * 5000, "n/a"]),
    "shipping_method": (["standard", "pickup"], [""]),
    "payment_method": (["card", "cash"], ["CARD"]),
    "order_status": (
        ["delivered", "cancelled", "returned", "pending"],
        ["Delivered", ""],
    ),
    "rating": ([1, 2, 3, 4, 5], [0, 6, -1]),
    "product_id": (
        ["P1"] * 6 + [f"P{number}" for number in range(2, 14)],
        ["", "p1", "P1 ", "😀"],
    ),
}

_BATCH_IDS = [-3, 0, 2, 3, 5, 8, 9, 10, 11, 12, 40, 2**40]
_FILE_NAMES = [
    "a.parquet",
    "old/a.parquet",
    "A.parquet",
    "b c%20[1].parquet",
    "d",
    "é/e",
    "f",
    "g",
    "h",
]


def _utc_timestamp(year: int, month: int, day: int, seconds: float = 0) -> datetime:
    return datetime(year, month, day, tzinfo=UTC) + timedelta(seconds=seconds)


def _generate_transactions(rng: Random, min_rows: int) -> list[dict]:
    rows = []
    while len(rows) < min_rows:
        sampled_values = {
            column: rng.choice(rare if rng.random() < 0.08 else common)
            for column, (common, rare) in _VALUE_POOLS.items()
        }
        row = sale(**sampled_values)
        if rng.random() < 0.12:
            row |= dict.fromkeys(rng.sample(BUSINESS_COLUMNS, rng.choice([1, 1, 3])))
        rows += [row] * rng.choice([1, 1, 1, 2, 3])
        if rng.random() < 0.15:
            rows.append(
                row | {"order_status": rng.choice(_VALUE_POOLS["order_status"][0])}
            )
    return rows


def _frequent_itemset_rows() -> list[dict]:
    """Build six baskets with the same four products so that larger itemsets are frequent."""
    return [
        sale(
            1000 + 10 * customer_id + number,
            customer_id=customer_id,
            product_id=f"P{number}",
            batch_id=3,
        )
        for customer_id in range(30, 36)
        for number in range(1, 5)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table in a dataset directory, keyed by table name."""
    rng = Random(seed)
    shared_rows = _generate_transactions(rng, 60)
    bronze_rows = [
        row | {"batch_id": rng.choice(_BATCH_IDS)}
        for row in shared_rows + _generate_transactions(rng, 500)
    ]
    insert_times = [
        _utc_timestamp(2025, 1, 1, 3600),
        _utc_timestamp(2025, 1, 1, 3600.5),
        _utc_timestamp(2025, 7, 1),
        _utc_timestamp(2025, 8, 17),
    ]
    source_rows = [
        row | {"inserted_at": rng.choice(insert_times)}
        for row in shared_rows + _generate_transactions(rng, 400)
    ]
    for row in source_rows:
        if (row["txn_date"] or "") > "2025-02":
            row["inserted_at"] = max(row["inserted_at"], _utc_timestamp(2025, 7, 1))
        if (row["txn_date"] or "") > "2025-08-16":
            row["inserted_at"] = rng.choice(
                [_utc_timestamp(2025, 8, 17), _utc_timestamp(2025, 11, 1)]
            )

    landed_rows = [
        row | {"file_path": rng.choice(_FILE_NAMES)}
        for row in _generate_transactions(rng, 120)
    ]
    landed_rows += [
        sale(file_path="a.parquet", rating=4.9, quantity=-2.9, age=-(2.0**63)),
        sale(file_path="f", age=NAN),
        sale(file_path="g", quantity=2.0**63),
        sale(file_path="g", rating=-INFINITY),
    ]
    object_paths = [*_FILE_NAMES[:-1], "old/", "readme.txt", "changed"]
    ledger_entries = [
        ("old/a.parquet", 3),
        ("d", 5),
        ("d", 5),
        ("expired", 40),
        ("changed", 8),
        ("old/", 2),
    ]
    commit_times = {
        -3: _utc_timestamp(2024, 6, 1),
        0: _utc_timestamp(2024, 6, 1),
        2: _utc_timestamp(2025, 2, 1),
        3: _utc_timestamp(2025, 1, 1),
        4: _utc_timestamp(2025, 1, 1, 0.000001),
        8: _utc_timestamp(2025, 3, 1),
        9: _utc_timestamp(2025, 3, 1),
        10: _utc_timestamp(2025, 5, 1),
        11: _utc_timestamp(2025, 6, 1),
        40: _utc_timestamp(2025, 6, 1),
    }
    commits = [("bronze", *commit) for commit in commit_times.items()]
    commits += [
        ("silver", -3, _utc_timestamp(2024, 6, 2)),
        ("silver", 2, _utc_timestamp(2025, 2, 2)),
    ]
    commits += [("Silver", 40, _utc_timestamp(2025, 2, 2))]
    probes = [
        {
            "service_name": rng.choice(["store", "store", "Store", "catalog"]),
            "probe_status": rng.choice(["OK", "OK", "OK", "FAIL", "ok"]),
            "latency_ms": rng.choice([-1.0, NAN, 0.0, -0.0, 2.5, rng.random()]),
            "probed_at": _utc_timestamp(
                2025, rng.randint(1, 3), 1, rng.randint(-20, 20) / 2
            ),
        }
        for _ in range(300)
    ]
    return {
        "bronze_txn": bronze_rows + bronze_rows[:40] + _frequent_itemset_rows(),
        "source_txn": source_rows,
        "landed_txn": landed_rows,
        "prior_customers": [
            sale(customer_id=n, email="", phone="") for n in (1, 2, 3, 30, 98, 99)
        ],
        "prior_products": [
            sale(product_id=product_id)
            for product_id in ("P2", "P3", "unsold", "Unsold")
        ],
        "raw_objects": [
            {
                "file_path": path,
                "modified_at": _utc_timestamp(2025, 1, 2 if path == "changed" else 1),
            }
            for path in object_paths
        ],
        "file_ledger": [
            {
                "file_path": path,
                "loaded_at": _utc_timestamp(2025, 1, 1),
                "batch_id": batch_id,
            }
            for path, batch_id in ledger_entries
        ],
        "load_history": [
            {"table_name": table, "batch_id": batch_id, "committed_at": committed_at}
            for table, batch_id, committed_at in commits
        ],
        "service_probes": probes + probes[:20],
    }
