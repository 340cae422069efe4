"""Turn a stream of transactions into micro-batches of valid, deduplicated sales."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.values import FINGERPRINT_COLUMNS, fingerprint
from tillhouse.operators.cleanse import valid_rows
from tillhouse.schemas import BUSINESS_COLUMNS, LONG, schema_of
from tillhouse.session import cached
from tillhouse.sources.keyed import KeyedTable, keyed_table
from tillhouse.sources.store import Store, Table
from tillhouse.streaming.runtime import StreamOptions, start_foreach_batch

# Ids increase with arrival, so a micro-batch is compared only with the stored id range it spans.
_DEDUP_KEY = ["txn_id", *FINGERPRINT_COLUMNS]


def start_sales_foreach_batch(
    stream_df: DataFrame,
    columns: Sequence[str],
    store: Store,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Run ``start_foreach_batch`` on the given ``columns`` of the valid, deduplicated rows.

    Rows are deduplicated on all business columns using one stored fingerprint per sale, with no
    time limit. Duplicates are dropped within the micro-batch, where Spark combines them before the
    shuffle, so a row may repeat any number of times. ``columns`` must include ``txn_id``.
    """
    key_schema = schema_of(**dict.fromkeys(_DEDUP_KEY, LONG))
    seen_keys = KeyedTable(
        store, keyed_table(f"{table.name}_seen", key_schema, _DEDUP_KEY)
    )

    def deduplicate_and_process(batch_df: DataFrame, batch_id: int) -> None:
        # An interrupted attempt at this batch may have marked unprocessed sales as seen.
        seen_keys.withdraw(batch_id)
        seen_keys.fold()
        with cached(batch_df.dropDuplicates(_DEDUP_KEY)) as incoming_df:
            new_df = incoming_df.join(
                seen_keys.near(incoming_df), _DEDUP_KEY, "left_anti"
            )
            store.commit(seen_keys.write(new_df, batch_id))
            process_batch(new_df.select(*columns), batch_id)

    hashed_df = valid_rows(stream_df).select(
        *columns, *fingerprint(BUSINESS_COLUMNS, nullable=False)
    )
    return start_foreach_batch(
        hashed_df, store, table, deduplicate_and_process, options
    )
