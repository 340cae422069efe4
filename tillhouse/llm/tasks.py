"""Run NumPy and Arrow code inside Spark tasks, with size limits on batches and broadcasts."""

from __future__ import annotations

import functools
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.session import scratch_folder

BATCH_BYTES = 4 << 20
COALESCED_BATCH_BYTES = 10 << 20
MAX_BROADCAST_ROWS = 2_000_000
VECTOR_BLOCK_SIZE = 1024

Batches = Iterator[pa.RecordBatch]


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it must yield column lists matching ``schema``.

    Sets the session's Arrow batch size limit to ``BATCH_BYTES`` unless one is already configured.
    Worker memory then scales with the longest text rather than with the partition size.
    """
    spark = df.sparkSession
    _distribute_package(spark.sparkContext)
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Like ``map_partitions``, but ``func`` maps each batch to columns independently."""
    return map_partitions(df, functools.partial(map, func), schema)


def coalesce_batches(
    batches: Batches, max_bytes: int = COALESCED_BATCH_BYTES
) -> Batches:
    """Merge adjacent batches up to ``max_bytes`` to amortize work done per distinct word."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if buffer and sum(part.nbytes for part in buffer) + batch.nbytes > max_bytes:
            merged, buffer = pa.concat_batches(buffer), []
            yield merged
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def sum_over_partitions(
    df: DataFrame, func: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``func`` computes from each partition's batches.

    Executors sum the vectors block by block, so the driver collects only one vector regardless of
    the number of partitions.
    """
    schema = "start int, numbers binary"

    def compute_blocks(batches: Batches) -> Iterator[Sequence]:
        vector = func(batches).astype(np.float64)
        blocks = {
            i: vector[i : i + VECTOR_BLOCK_SIZE]
            for i in range(0, size, VECTOR_BLOCK_SIZE)
        }
        nonzero_blocks = {
            i: block.tobytes() for i, block in blocks.items() if block.any()
        }
        yield list(nonzero_blocks), list(nonzero_blocks.values())

    def sum_blocks(batches: Batches) -> Iterator[Sequence]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, block_bytes in zip(*batch.to_pydict().values(), strict=True):
                sums[start] = sums.get(start, 0) + np.frombuffer(block_bytes)
        yield list(sums), [block.tobytes() for block in sums.values()]

    blocks_df = map_partitions(df, compute_blocks, schema).repartition("start")
    total = np.zeros(size)
    for start, block_bytes in map_partitions(blocks_df, sum_blocks, schema).collect():
        total[start : start + VECTOR_BLOCK_SIZE] = np.frombuffer(block_bytes)
    return total


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows; otherwise joins will shuffle.

    This runs a count and ignores row width, so ``df`` should be narrow and already materialized.
    """
    return broadcast(df) if df.count() <= max_rows else df


@functools.cache
def _distribute_package(context: SparkContext) -> None:
    """Ship this package to the executors so that it does not have to be installed on them."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = (
        f"{scratch_folder(SparkSession.builder.getOrCreate(), 'library')}.zip"
    )
    hadoop_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(archive_path)
    file_system = hadoop_path.getFileSystem(context._jsc.hadoopConfiguration())
    stream = file_system.create(hadoop_path)
    stream.write(buffer.getvalue())
    stream.close()
    context.addPyFile(file_system.makeQualified(hadoop_path).toString())
