"""Table definitions for the raw, bronze, silver and gold layers."""

from __future__ import annotations

from functools import partial

from tillhouse.schemas import (
    BUSINESS_COLUMNS,
    CUSTOMER,
    FACT_COLUMNS,
    LONG,
    PRODUCT,
    STRING,
    TIMESTAMP,
    Dimension,
    schema_of,
)
from tillhouse.sources.store import Table

_BATCHED_TRANSACTION = schema_of(BUSINESS_COLUMNS, batch_id=LONG)

_refined_table = partial(Table, ordered=True, made_from="bronze")


def dimension_table(dimension: Dimension) -> Table:
    """Define a dimension table.

    ``batch_id`` is the batch that added the member, or null for pre-existing members.
    """
    schema = schema_of(dimension.columns, batch_id=LONG)
    return _refined_table(f"dim_{dimension.name}", schema, key=(dimension.key,))


RAW = Table("raw", _BATCHED_TRANSACTION)
BRONZE = Table("bronze", _BATCHED_TRANSACTION, key=("txn_id",))
SILVER = _refined_table("silver", _BATCHED_TRANSACTION, key=("txn_id",))
FACT = _refined_table(
    "fact_transaction", schema_of(FACT_COLUMNS, batch_id=LONG), key=("txn_id",)
)
DIM_CUSTOMER = dimension_table(CUSTOMER)
DIM_PRODUCT = dimension_table(PRODUCT)

STAR = (FACT, DIM_CUSTOMER, DIM_PRODUCT)

# One row per ingested file, recording its delivery and batch. Each bronze load writes one
# partition, identified by the highest batch id assigned in that load.
LEDGER = Table(
    "file_ledger",
    schema_of(
        file_path=STRING,
        delivery=STRING,
        loaded_at=TIMESTAMP,
        batch_id=LONG,
        through_batch_id=LONG,
    ),
    key=("file_path",),
)

SILVER_REJECTS = Table(
    "silver_rejects",
    schema_of(
        BUSINESS_COLUMNS, reject_reason=STRING, missing_columns=STRING, batch_id=LONG
    ),
    key=("txn_id",),
)
