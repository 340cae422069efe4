"""Helpers for building small test inputs. All names, addresses and contacts are fictional."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import TRANSACTION
from tillhouse.sources.dataset import SCHEMAS

NAN = float("nan")
INFINITY = float("inf")

_VALID_SALE = {
    "txn_id": 1,
    "customer_id": 1,
    "customer_name": "Ana Test",
    "email": "ana@shop.example",
    "phone": "+999 100 200 300",
    "address": "1 Test Row",
    "city": "Testville",
    "zipcode": "00001",
    "country": "Testland",
    "age": 30,
    "gender": "female",
    "segment": "regular",
    "txn_date": "2025-01-10",
    "txn_time": "12:00:00",
    "quantity": 2,
    "price": 5.0,
    "total_amount": 10.0,
    "category": "Pantry",
    "brand": "Testbrand",
    "feedback": "satisfied",
    "shipping_method": "standard",
    "payment_method": "card",
    "order_status": "delivered",
    "rating": 4,
    "product_name": "Test tea",
    "product_id": "P1",
    "batch_id": 1,
}


def sale(txn_id: int | None = 1, **changes) -> dict:
    """Return a valid sale record, with fields overridden or added by ``changes``."""
    return _VALID_SALE | {"txn_id": txn_id} | changes


def to_arrow_table(rows: Iterable[dict], schema: StructType = TRANSACTION) -> pa.Table:
    """Convert rows to an Arrow table containing only the columns in ``schema``."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession,
    rows: Iterable[dict],
    schema: StructType = SCHEMAS["bronze_txn"],
) -> DataFrame:
    """Create a DataFrame from dicts, using the bronze transaction schema by default."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def df_from_tuples(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return frame(
        spark, (dict(zip(schema.names, row, strict=True)) for row in rows), schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect column values (tuples for multiple columns), sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def write_file(path: Path, table: pa.Table, **options) -> None:
    """Write a single Parquet file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path, **options)


def write_dataset(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write a dataset directory and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_file(
            data_dir / f"{name}.parquet", to_arrow_table(tables.get(name, []), schema)
        )
    return str(data_dir)
