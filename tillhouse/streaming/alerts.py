"""Alert when a customer is charged twice for the same product within a minute.

The two charges have different transaction ids, so deduplication does not catch them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import periods_since_epoch
from tillhouse.operators.cleanse import valid_rows, with_sale_time
from tillhouse.operators.skew import tiled_join
from tillhouse.schemas import INT, LONG, schema_of
from tillhouse.session import cached
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.keyed import KeyedTable, keyed_table
from tillhouse.sources.store import Store
from tillhouse.streaming.replay import replay_source
from tillhouse.streaming.runtime import (
    AVAILABLE_NOW,
    StreamOptions,
    start_foreach_batch,
)

WINDOW_SECONDS = 60

# The join key includes a time slot. At this slot size, few match windows span two slots.
SLOT_SECONDS = 10 * WINDOW_SECONDS

CHARGE_MATCH_KEY = ("customer_id", "product_id", "total_amount")

_CHARGE_SCHEMA = schema_of(CHARGE_MATCH_KEY, txn_id=LONG, second=LONG, slot=LONG)
_ALERT_SCHEMA = schema_of(
    CHARGE_MATCH_KEY, low_txn_id=LONG, high_txn_id=LONG, seconds_apart=INT
)

# Charges are sorted by time slot, so a micro-batch reads only the time range it covers.
CHARGES = keyed_table(
    "charges", _CHARGE_SCHEMA, ["slot", *CHARGE_MATCH_KEY, "txn_id", "second"]
)
ALERTS = keyed_table(
    "double_charge_alerts",
    _ALERT_SCHEMA,
    ["low_txn_id", "high_txn_id", *CHARGE_MATCH_KEY, "seconds_apart"],
)


def _explode_candidate_slots(charges_df: DataFrame) -> DataFrame:
    """Explode each charge into one row per time slot that could contain a match."""
    first, last = (
        f"floor((second {sign} {WINDOW_SECONDS}) / {SLOT_SECONDS})" for sign in "-+"
    )
    return charges_df.withColumn("slot", expr(f"explode(sequence({first}, {last}))"))


def double_charges(incoming_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return distinct alerts for charges in ``incoming_df`` that match one in ``known_df``."""
    other_df = known_df.withColumnsRenamed(
        {"txn_id": "other_id", "second": "other_second"}
    )
    return (
        tiled_join(
            other_df, _explode_candidate_slots(incoming_df), [*CHARGE_MATCH_KEY, "slot"]
        )
        .where(f"txn_id != other_id AND abs(second - other_second) <= {WINDOW_SECONDS}")
        .selectExpr(
            *CHARGE_MATCH_KEY,
            "least(txn_id, other_id) AS low_txn_id",
            "greatest(txn_id, other_id) AS high_txn_id",
            "INT(abs(second - other_second)) AS seconds_apart",
        )
        .distinct()
    )


def start_double_charge_alerts(
    source: DataFrame, store: Store, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each alert exactly once, no matter how late either charge arrives."""
    charges = KeyedTable(store, CHARGES)
    alerts = KeyedTable(store, ALERTS)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as incoming_df:
            candidates_df = charges.lookup(
                _explode_candidate_slots(incoming_df).select("slot", *CHARGE_MATCH_KEY)
            )
            with cached(
                double_charges(incoming_df, incoming_df.unionByName(candidates_df))
            ) as alerts_df:
                new_alerts_df = alerts_df.join(
                    alerts.lookup(alerts_df), alerts_df.columns, "left_anti"
                )
                writes = [
                    partial(charges.write, incoming_df, batch_id),
                    partial(alerts.write, new_alerts_df, batch_id),
                ]
                store.commit_together(writes)
        charges.fold()
        alerts.fold()

    charges_df = with_sale_time(valid_rows(source)).select(
        *CHARGE_MATCH_KEY,
        "txn_id",
        unix_seconds("sold_at").alias("second"),
        periods_since_epoch("sold_at", SLOT_SECONDS).alias("slot"),
    )
    return start_foreach_batch(charges_df, store, ALERTS, append_batch, options)


def stream_double_charge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the operational table through the double-charge check and return the alerts."""
    store = Store.scratch(spark)
    replay_source(start_double_charge_alerts, store, Dataset(spark, data_dir))
    return KeyedTable(store, ALERTS).read()
