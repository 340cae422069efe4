"""Start fault-tolerant streams that keep their checkpoints and output in a store.

After a restart, Spark retries any unfinished micro-batch. Output is committed under the batch id,
so a retried batch is recognised and nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.session import session_settings, shuffle_tasks
from tillhouse.sources.folders import list_child_names
from tillhouse.sources.store import Store, Table

# Default limit on the bytes a micro-batch reads per shuffle partition.
EPOCH_BYTES_PER_TASK = 32 << 20


@dataclass(frozen=True)
class StreamOptions:
    """Trigger options for a stream.

    Without an ``interval``, such as ``"5 minutes"``, it processes all available data and stops.
    """

    interval: str | None = None


AVAILABLE_NOW = StreamOptions()


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, max_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder``, reading at most ``max_bytes`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    max_bytes = max_bytes or EPOCH_BYTES_PER_TASK * shuffle_tasks(spark)
    return reader.option("maxBytesPerTrigger", max_bytes).parquet(folder)


def start_foreach_batch(
    stream_df: DataFrame,
    store: Store,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its id, skipping those already committed.

    ``process_batch`` must commit a partition of ``table`` under that id. The stream itself must be
    stateless; any state that later batches need belongs in the store.
    """
    checkpoint_dir = f"{store.root}/progress/{table.name}"
    if store.ids(table) and not list_child_names(store.spark, checkpoint_dir):
        raise ValueError(
            f"{table.name} already holds batches that this stream did not write."
        )

    # Spark disables AQE for a stream and pins the shuffle partition count at its first start.
    # Jobs within a micro-batch need AQE and should use the current session's partition count.
    batch_conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_tasks(stream_df.sparkSession)),
    }

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > max(store.ids(table), default=-1):
            with session_settings(batch_df.sparkSession, batch_conf):
                process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_if_uncommitted).trigger(
        **trigger
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()
