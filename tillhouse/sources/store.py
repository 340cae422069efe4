"""Partitioned Parquet tables whose loads can be retried safely.

Each load writes to its own folder, ``<table>/load=<id>/<partition column>=<n>``, and is then
committed to the small ``load_history`` table. Readers open only committed folders. As a result, an
interrupted load is invisible, one commit publishes several tables atomically, and no file is ever
overwritten or deleted. A store supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import reduce
from itertools import chain, groupby, zip_longest
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from tillhouse.functions.values import quoted
from tillhouse.session import (
    batched_listing,
    run_concurrently,
    scratch_folder,
    session_settings,
    shuffle_tasks,
    create_small_df,
)
from tillhouse.sources.folders import list_child_names, literal_path, qualify_path
from tillhouse.sources.history import LoadHistory, Partition

ROWS_PER_FILE = 5_000_000
ROWS_PER_RANGE = 1_000_000

# Within these bounds, scan tasks can write their rows directly, without a shuffle.
MIN_MEAN_FILE_ROWS = 5_000
MAX_TASK_ROWS = 2_000_000

# Spark numbers part files with five digits; beyond that, their names no longer sort in order.
MAX_ORDERED_TASKS = 100_000
# Rewriting an ordered partition file by file adds one scan per file to the query plan.
MAX_ORDERED_SCANS = 200

Transform = Callable[[DataFrame], DataFrame]

_LOAD_PREFIX = "load="

# Opening a small file costs more than writing its rows, so keep even small writes parallel.
_SMALL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1kb"}

# Rows take over ten times their on-disk size in a sort, so the default split size would spill.
_SORTABLE_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}

_ONE_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


@dataclass(frozen=True)
class Table:
    """A stored table, partitioned by its last column (a BIGINT), with each file sorted by ``key``.

    If ``ordered`` is set, a partition's files also cover ascending key ranges in file name order.
    The number of ranges is derived from the matching partition of the upstream table ``made_from``,
    if the store has it. If ``buckets`` is set, files are split into that many subfolders by a hash
    of the first key column.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    ordered: bool = False
    made_from: str = ""
    buckets: int = 0

    @property
    def partition_column(self) -> str:
        return self.schema.names[-1]

    @property
    def bucket(self) -> Column:
        field = self.schema[self.key[0]]
        return pmod(xxhash64(col(field.name).cast(field.dataType)), lit(self.buckets))


class Store:
    """The tables under one root folder and their shared load history.

    Each output file holds at most ``rows_per_file`` rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        self.spark = spark
        self.rows_per_file = rows_per_file
        self.root = qualify_path(spark, root)
        self._history = LoadHistory(spark, f"{self.root}/load_history")

    @classmethod
    def scratch(cls, spark: SparkSession, rows_per_file: int = ROWS_PER_FILE) -> Store:
        """Create an empty store in shared scratch space."""
        return cls(spark, scratch_folder(spark, "store"), rows_per_file)

    def folder(self, table: Table) -> str:
        """Return the folder that holds all loads of ``table``."""
        return f"{self.root}/{table.name}"

    def location(self, table: Table, partition: Partition) -> str:
        """Return the folder that holds the files of a non-empty partition."""
        value = partition.partition_id
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        return f"{self.folder(table)}/{partition.load_folder}/{table.partition_column}={name}"

    def partitions(self, table: Table) -> list[Partition]:
        """Return the committed partitions of ``table`` in ascending id order, null first."""
        by_id = self._history.partitions(table.name)
        null_partitions = [by_id.pop(None)] if None in by_id else []
        return null_partitions + [by_id[partition_id] for partition_id in sorted(by_id)]

    def ids(self, table: Table) -> list[int]:
        """Return the non-null committed partition ids of ``table`` in ascending order."""
        return sorted(self._history.partitions(table.name).keys() - {None})

    def last_id(self, table: Table) -> int | None:
        """Return the highest committed partition id of ``table``, or None if there is none."""
        return max(self.ids(table), default=None)

    def history(self) -> DataFrame:
        """Return the load history, with ``partition_id`` renamed to ``batch_id``."""
        return self._history.frame().withColumnRenamed("partition_id", "batch_id")

    def unrecorded_folders(self, table: Table) -> list[str]:
        """List the orphaned folders of ``table``: those never committed or since superseded."""
        non_empty = [
            partition for partition in self.partitions(table) if partition.load_folder
        ]
        active_loads = {partition.load_folder for partition in non_empty}
        active_paths = {self.location(table, partition) for partition in non_empty}
        orphaned = []
        for load in list_child_names(self.spark, self.folder(table)):
            folder = f"{self.folder(table)}/{load}"
            if load in active_loads:
                names = list_child_names(self.spark, folder)
                partition_paths = (f"{folder}/{name}" for name in names if "=" in name)
                orphaned += [
                    path for path in partition_paths if path not in active_paths
                ]
            elif load.startswith(_LOAD_PREFIX):
                orphaned.append(folder)
        return orphaned

    def read(
        self,
        table: Table,
        ids: Iterable[int] | None = None,
        buckets: list[int] | None = None,
    ) -> DataFrame:
        """Read the committed rows of ``table``, optionally pruned by partition and bucket."""
        requested_ids = None if ids is None else set(ids)
        locations = [
            self.location(table, p)
            for p in self.partitions(table)
            if p.load_folder
            and (requested_ids is None or p.partition_id in requested_ids)
        ]
        if not locations:
            return create_small_df(self.spark, [], table.schema)
        return self._scan(table, locations, buckets)

    def write(
        self,
        table: Table,
        df: DataFrame,
        ids: Collection[int | None] = (),
        row_filter: Transform | None = None,
        from_files: bool = False,
    ) -> list[Partition]:
        """Write whole partitions, which stay invisible until they are passed to ``commit``.

        ``ids`` lists the partition ids, if known; those without rows are returned as empty. Writing
        a single partition needs no partition column in ``df``, and shuffles only if the table is
        ordered or bucketed. When writing several, small partitions get one file each and large ones
        are split across tasks.

        ``row_filter`` drops rows, such as duplicates, and must preserve all columns. For an ordered
        table it runs after the shuffle has co-located identical rows, so it needs no extra shuffle.

        Set ``from_files`` if ``df`` is a plain file scan whose partition column is cheap to read
        twice. An unordered table is then shuffled only to avoid small files or an oversized task.
        """
        if row_filter and not table.ordered:
            df = row_filter(df)
        if len(ids) == 1:
            return [self._write_one(table, df, *ids, row_filter)]
        df = df.select(*table.schema.names)
        with session_settings(
            df.sparkSession, _SORTABLE_SPLITS_CONF if from_files else {}
        ):
            if table.ordered:
                clustered_df = _range_partition_by_key(
                    df, (table.partition_column, *table.key), row_filter
                )
            elif (
                from_files
                and not table.buckets
                and _is_clustered(df, table.partition_column)
            ):
                clustered_df = df
            else:
                clustered_df = df.hint("rebalance", table.partition_column)
            return self.write_clustered(table, clustered_df, ids)

    def write_clustered(
        self, table: Table, df: DataFrame, ids: Collection[int | None] = ()
    ) -> list[Partition]:
        """Like ``write``, but for a DataFrame the caller has already partitioned across tasks."""
        load_folder = _new_load_folder()
        with session_settings(df.sparkSession, _SMALL_WRITE_CONF):
            writer = self._writer(table, df.to(table.schema), table.partition_column)
            writer.parquet(f"{self.folder(table)}/{load_folder}")
        written_df = self._scan(table, [f"{self.folder(table)}/{load_folder}"])
        counts = dict(written_df.groupBy(table.partition_column).count().collect())
        written = [
            Partition(table.name, key, load_folder, count)
            for key, count in counts.items()
        ]
        return written + [
            Partition(table.name, key) for key in ids if key not in counts
        ]

    def rewrite(
        self, table: Table, ids: Collection[int | None], transform: Transform
    ) -> list[Partition]:
        """Like ``write``, but apply ``transform`` to update values in committed partitions.

        ``transform`` must not modify key columns or shuffle rows. Each input file then maps to one
        output file without a shuffle. Only ordered partitions with too many files are reshuffled.
        """
        df = self.read(table, ids)
        if table.ordered:
            files = sorted(map(unquote, df.inputFiles()))
            # Scan every partition's first file, then every second one, to preserve file name order.
            file_groups = list(
                zip_longest(*(list(paths) for _, paths in groupby(files, dirname)))
            )
            if (
                not 0 < len(file_groups) <= MAX_ORDERED_SCANS
                or len(files) > MAX_ORDERED_TASKS
            ):
                return self.write(table, transform(df), ids)
            scans = (
                self._scan(table, list(filter(None, group))) for group in file_groups
            )
            df = reduce(DataFrame.union, scans)
        with session_settings(self.spark, _ONE_TASK_PER_FILE_CONF):
            return self.write_clustered(table, transform(df), ids)

    def commit(
        self, added: Iterable[Partition], withdrawn: Iterable[Partition] = ()
    ) -> None:
        """Atomically publish ``added``, replacing earlier versions, and hide ``withdrawn``."""
        self._history.commit(added, withdrawn)

    def commit_together(self, writes: Sequence[Callable[[], list[Partition]]]) -> None:
        """Run several writes concurrently and commit them atomically if all succeed."""
        if written := list(chain.from_iterable(run_concurrently(self.spark, writes))):
            self.commit(written)

    def _scan(
        self, table: Table, paths: list[str], buckets: list[int] | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(table.schema).option(
            "basePath", self.folder(table)
        )
        with batched_listing(self.spark):
            df = reader.parquet(*map(literal_path, paths))
        if buckets is not None:
            df = df.where(col("bucket").isin(buckets))
        return df.select(*map(quoted, table.schema.names))

    def _writer(
        self, table: Table, df: DataFrame, *partition_cols: str
    ) -> DataFrameWriter:
        if table.buckets:
            df = df.withColumn("bucket", table.bucket)
            partition_cols = (*partition_cols, "bucket")
        if sort_cols := (*partition_cols, *table.key):
            df = df.sortWithinPartitions(*sort_cols)
        writer = df.write.partitionBy(*partition_cols)
        return writer.options(maxRecordsPerFile=self.rows_per_file, compression="zstd")

    def _write_one(
        self,
        table: Table,
        df: DataFrame,
        partition_id: int | None,
        row_filter: Transform | None,
    ) -> Partition:
        partition = Partition(table.name, partition_id, _new_load_folder())
        metrics = Observation()
        output_df = df.to(StructType(table.schema.fields[:-1]))
        if table.ordered:
            upstream = self._history.partitions(table.made_from).get(partition_id)
            ranges = upstream.row_count // ROWS_PER_RANGE + 1 if upstream else None
            output_df = _range_partition_by_key(
                output_df, table.key, row_filter, ranges
            )
        elif table.buckets:
            output_df = output_df.withColumn("bucket", table.bucket).hint(
                "rebalance", "bucket"
            )
        observed_df = output_df.observe(metrics, F.count("*").alias("rows"))
        with session_settings(
            df.sparkSession, _SMALL_WRITE_CONF if table.buckets else {}
        ):
            self._writer(table, observed_df).parquet(self.location(table, partition))
        count = metrics.get["rows"]
        return (
            replace(partition, row_count=count)
            if count
            else Partition(table.name, partition_id)
        )


def range_partition(
    df: DataFrame, *cols: Column | str, ranges: int | None = None
) -> DataFrame:
    """Range-partition ``df`` by ``cols``, the last of which should split up skewed keys."""
    if (ranges or shuffle_tasks(df.sparkSession)) > MAX_ORDERED_TASKS:
        ranges = MAX_ORDERED_TASKS
    return (
        df.repartitionByRange(ranges, *cols) if ranges else df.repartitionByRange(*cols)
    )


def _range_partition_by_key(
    df: DataFrame,
    key: Sequence[str],
    row_filter: Transform | None,
    ranges: int | None = None,
) -> DataFrame:
    row_hash = xxhash64(*df.columns)
    if row_filter is None:
        return range_partition(df, *key, row_hash, ranges=ranges)
    # The hash must be a column for Spark to recognise that identical rows are already co-located.
    partitioned_df = range_partition(
        df.withColumn("_row_hash", row_hash), *key, "_row_hash", ranges=ranges
    )
    return row_filter(partitioned_df).drop("_row_hash")


def _is_clustered(df: DataFrame, column: str) -> bool:
    """Check that writing by ``column`` without a shuffle avoids small files and oversized sorts."""
    tagged_df = df.select(column, spark_partition_id().alias("_task"))
    file_stats = tagged_df.groupBy("_task", column).count()
    task_stats = file_stats.groupBy("_task").agg(
        F.sum("count").alias("rows"), F.count("*").alias("files")
    )
    files_large_enough = F.sum("rows") >= F.sum("files") * MIN_MEAN_FILE_ROWS
    (is_clustered,) = task_stats.agg(
        files_large_enough & (F.max("rows") <= MAX_TASK_ROWS)
    ).first()
    return bool(is_clustered)


def _new_load_folder() -> str:
    return f"{_LOAD_PREFIX}{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
