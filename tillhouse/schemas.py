"""The retail transaction schema and the star schema's fact and dimension definitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Columns of the operational table, in source order. The source stores dates and times as strings.
_BUSINESS_TYPES = {
    "txn_id": LONG,
    "customer_id": LONG,
    "customer_name": STRING,
    "email": STRING,
    "phone": STRING,
    "address": STRING,
    "city": STRING,
    "zipcode": STRING,
    "country": STRING,
    "age": LONG,
    "gender": STRING,
    "segment": STRING,
    "txn_date": STRING,
    "txn_time": STRING,
    "quantity": LONG,
    "price": DOUBLE,
    "total_amount": DOUBLE,
    "category": STRING,
    "brand": STRING,
    "feedback": STRING,
    "shipping_method": STRING,
    "payment_method": STRING,
    "order_status": STRING,
    "rating": LONG,
    "product_name": STRING,
    "product_id": STRING,
}

BUSINESS_COLUMNS = tuple(_BUSINESS_TYPES)

FACT_COLUMNS = (
    "txn_id",
    "customer_id",
    "product_id",
    "txn_date",
    "txn_time",
    "shipping_method",
    "payment_method",
    "order_status",
    "feedback",
    "quantity",
    "price",
    "total_amount",
    "rating",
)


def schema_of(
    business_columns: Sequence[str] = (), **overrides: DataType
) -> StructType:
    """Build a nullable schema of business columns; ``overrides`` adds columns or changes types."""
    types = {name: _BUSINESS_TYPES[name] for name in business_columns} | overrides
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


TRANSACTION = schema_of(BUSINESS_COLUMNS)


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension, defined by its natural key and descriptive attributes."""

    name: str
    key: str
    attributes: tuple[str, ...]
    label: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.attributes)


CUSTOMER = Dimension(
    name="customer",
    key="customer_id",
    attributes=(
        "customer_name",
        "email",
        "phone",
        "address",
        "city",
        "zipcode",
        "country",
        "age",
        "gender",
        "segment",
    ),
    label="customer_name",
)

PRODUCT = Dimension(
    name="product",
    key="product_id",
    attributes=("category", "brand", "product_name"),
    label="product_name",
)

DIMENSIONS = (CUSTOMER, PRODUCT)
