"""Incrementally refresh a store's marts from its silver table, and read them by name."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tillhouse.marts.buyers import (
    BUYER_SKETCHES,
    estimate_buyers,
    refresh_buyer_sketches,
)
from tillhouse.marts.current import (
    CURRENT_CUSTOMER,
    CURRENT_FACT,
    merge_customers,
    merge_facts,
)
from tillhouse.marts.daily import DAILY_PRODUCTS, refresh_daily_products
from tillhouse.marts.versions import CUSTOMER_VERSIONS, merge_versions
from tillhouse.sources.batches import Batches
from tillhouse.sources.history import Partition
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.layers import SILVER
from tillhouse.sources.store import Store

_MERGE_FUNCTIONS = {
    CURRENT_FACT: merge_facts,
    CURRENT_CUSTOMER: merge_customers,
    CUSTOMER_VERSIONS: merge_versions,
}


def refresh_marts(store: Store) -> dict[str, tuple[int, ...]]:
    """Apply pending silver batches to each mart and return the processed batch ids by mart.

    Each mart commits separately and resumes from its own checkpoint after an interruption. A keyed
    mart's checkpoint is committed after its merge, which is idempotent and so safe to retry.
    """
    silver = Batches.stored(store, SILVER)
    processed_ids = {}
    for table, merge in _MERGE_FUNCTIONS.items():
        checkpoint = replace(SILVER, name=f"{table.name}_consumed")
        pending = silver.after(store.last_id(checkpoint))
        if pending.ids:
            merge(store, pending.read())
            store.commit(
                [Partition(checkpoint.name, pending.last_id)],
                store.partitions(checkpoint),
            )
        processed_ids[table.name] = pending.ids
    processed_ids[DAILY_PRODUCTS.name] = refresh_daily_products(store, silver)
    processed_ids[BUYER_SKETCHES.name] = refresh_buyer_sketches(store, silver)
    return processed_ids


def read_marts(store: Store) -> dict[str, DataFrame]:
    """Return the current contents of every mart, keyed by name."""
    marts = {table.name: KeyedTable(store, table).read() for table in _MERGE_FUNCTIONS}
    return marts | {
        DAILY_PRODUCTS.name: store.read(DAILY_PRODUCTS),
        "buyer_estimates": estimate_buyers(store),
    }
