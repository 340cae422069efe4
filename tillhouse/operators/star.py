"""Split sales into fact rows and the members of insert-only dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillhouse.schemas import CUSTOMER, FACT_COLUMNS, PRODUCT, Dimension

# When sales share a dimension key, the first in this order supplies the member's attributes.
SALE_ORDER = ("batch_id", "txn_date", "txn_id")


def fact_rows(sales: DataFrame) -> DataFrame:
    """Return one fact row per sale, with its source ``batch_id``."""
    return sales.select(*FACT_COLUMNS, "batch_id")


def first_members(
    sales: DataFrame, dimension: Dimension, order_by: Sequence[str] = SALE_ORDER
) -> DataFrame:
    """Return the attributes and ``batch_id`` of each key's first sale, ordered by ``order_by``.

    Ties are broken on the attributes, so the result is deterministic across retries and
    unaffected by duplicate sales.
    """
    first_sale = F.min(struct(*order_by, *dimension.attributes)).alias("first")
    return (
        sales.groupBy(dimension.key)
        .agg(first_sale)
        .select(dimension.key, "first.*")
        .select(*dimension.columns, "batch_id")
    )


def filter_unknown_keys(
    df: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the rows whose dimension key is not in ``members``."""
    return df.join(members.select(dimension.key), dimension.key, "left_anti")


def new_members(
    sales: DataFrame,
    members: DataFrame,
    dimension: Dimension,
    order_by: Sequence[str] = SALE_ORDER,
) -> DataFrame:
    """Return the new members in ``sales``, deduplicating by key before the join to avoid skew."""
    return filter_unknown_keys(
        first_members(sales, dimension, order_by), members, dimension
    )


def extended(members: DataFrame, sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Append the new members in ``sales``, leaving existing ``members`` unchanged."""
    inserts = new_members(sales, members, dimension).drop("batch_id")
    return members.select(*dimension.columns).unionByName(inserts)


def join_dimensions(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich fact rows with customer and product attributes.

    Both are plain table joins, so adaptive query execution can broadcast a small dimension and
    split skewed keys.
    """
    with_product = facts.join(products.drop("batch_id"), PRODUCT.key, "left")
    return with_product.join(customers.drop("batch_id"), CUSTOMER.key, "left")
