"""Session helpers: settings, shared scratch space, small DataFrames and concurrent jobs."""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.folders import make_temporary_folder

Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.Lock()
_saved_conf_values: dict[tuple[SparkSession, str], list[str | None]] = defaultdict(list)

_session_folder = functools.cache(make_temporary_folder)


def build_session(app_name: str = "tillhouse") -> SparkSession:
    """Get or create the CLI session. Master, sizing and storage come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit.

    Contexts may overlap across threads; the original value is restored when the last one exits.
    """
    with _settings_lock:
        for key, value in settings.items():
            _saved_conf_values[spark, key].append(spark.conf.get(key, None))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                value = _saved_conf_values[spark, key].pop()
                if not _saved_conf_values[spark, key]:
                    del _saved_conf_values[spark, key]
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit parallel file listing to one task per core instead of one per path."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def scratch_folder(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, which every executor can reach.

    What is written there lasts as long as the application. Only a local session may leave the
    setting out, and then uses the machine's temporary folder.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.gettempdir()
    return f"{_session_folder(spark, root)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size stats.
    """
    path = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits, allowing AQE to coalesce the cached partitions."""
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_settings(rows.sparkSession, coalesce_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame of known size from metadata tuples, without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently; wait for all, then raise the first error."""
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
