"""Read a dataset folder containing the retailer's tables, each exported as ``<name>.parquet``.

Every job has a ``(spark, data_dir)`` entry point that runs it against such a folder. The export
has no silver or gold tables, so the star schema is derived from bronze at read time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.cleanse import cleanse_for_reading, valid_rows
from tillhouse.operators.star import extended
from tillhouse.schemas import (
    BUSINESS_COLUMNS,
    CUSTOMER,
    DOUBLE,
    LONG,
    PRODUCT,
    STRING,
    TIMESTAMP,
    Dimension,
    schema_of,
)
from tillhouse.sources.batches import Batches

SCHEMAS = {
    "source_txn": schema_of(BUSINESS_COLUMNS, inserted_at=TIMESTAMP),
    "landed_txn": schema_of(
        BUSINESS_COLUMNS, age=DOUBLE, quantity=DOUBLE, rating=DOUBLE, file_path=STRING
    ),
    "bronze_txn": schema_of(BUSINESS_COLUMNS, batch_id=LONG),
    "prior_customers": schema_of(CUSTOMER.columns),
    "prior_products": schema_of(PRODUCT.columns),
    "raw_objects": schema_of(file_path=STRING, modified_at=TIMESTAMP),
    "file_ledger": schema_of(file_path=STRING, loaded_at=TIMESTAMP, batch_id=LONG),
    "load_history": schema_of(table_name=STRING, batch_id=LONG, committed_at=TIMESTAMP),
    "service_probes": schema_of(
        service_name=STRING, probe_status=STRING, latency_ms=DOUBLE, probed_at=TIMESTAMP
    ),
}


class Dataset:
    """Reader for the tables in a dataset folder."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a table using its declared schema in ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def source(self, before: datetime | None = None) -> DataFrame:
        """Read the operational table, optionally only the rows inserted before a given time."""
        df = self.table("source_txn")
        if before is not None:
            df = df.where(col("inserted_at") < before)
        return df.drop("inserted_at")

    def bronze(self) -> DataFrame:
        """Read all bronze rows, including uncommitted ones."""
        return self.table("bronze_txn")

    def batches(self) -> Batches:
        """Return all non-empty bronze batches, including uncommitted ones."""
        return Batches.found_in(self.bronze())

    def committed_batches(self, as_of: datetime | None = None) -> Batches:
        """Return the bronze batches in the load history, optionally as of a given time."""
        return Batches.committed(
            self.bronze(), self.table("load_history"), "bronze", as_of
        )

    def sales(self) -> DataFrame:
        """Return cleansed bronze rows, matching silver. The fact table is a projection of these."""
        return cleanse_for_reading(self.bronze())

    def sales_with_copies(self) -> DataFrame:
        """Return sales before deduplication, avoiding a shuffle when duplicates do not matter."""
        return valid_rows(self.bronze())

    def prior_members(self, dimension: Dimension) -> DataFrame:
        """Read the dimension members that existed before the first bronze batch."""
        return self.table(f"prior_{dimension.name}s")

    def customers(self) -> DataFrame:
        """Return the customer dimension with all batches applied."""
        return extended(
            self.prior_members(CUSTOMER), self.sales_with_copies(), CUSTOMER
        )

    def products(self) -> DataFrame:
        """Return the product dimension with all batches applied."""
        return extended(self.prior_members(PRODUCT), self.sales_with_copies(), PRODUCT)
