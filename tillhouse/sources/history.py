"""The load history: a small commit log that maps each committed partition to its folder."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, schema_of
from tillhouse.session import batched_listing, create_small_df
from tillhouse.sources.folders import list_child_names, exists, literal_path

COMMITS_PER_SUMMARY = 200

_VERSION_PREFIX = "version="

_SCHEMA = schema_of(
    table_name=STRING,
    partition_id=LONG,
    load_folder=STRING,
    row_count=LONG,
    watermark=STRING,
    committed_at=TIMESTAMP,
    withdrawn=BOOLEAN,
)


@dataclass(frozen=True)
class Partition:
    """A load history entry. An empty partition has no folder."""

    table_name: str
    partition_id: int | None
    load_folder: str | None = None
    row_count: int = 0
    watermark: str | None = None
    committed_at: datetime | None = None


Change = tuple[Partition, bool]


class LoadHistory:
    """A Parquet commit log with one row per partition added or withdrawn.

    Each commit appends a single file under the next ``version``, so it is atomic and its cost does
    not grow with the log. The active partitions are periodically checkpointed to a summary, from
    which new readers start replaying the log.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._summaries = f"{folder}_summaries"
        self._tables: dict[str, dict[int | None, Partition]] = defaultdict(dict)
        self._lock = threading.RLock()
        self._summarized = 0
        for name in reversed(list_child_names(spark, self._summaries)):
            if name.startswith(_VERSION_PREFIX) and self._is_whole(
                f"{self._summaries}/{name}"
            ):
                self._apply(self._read([f"{self._summaries}/{name}"]))
                self._summarized = int(name.removeprefix(_VERSION_PREFIX))
                break
        self._version = self._summarized

    def partitions(self, table_name: str) -> dict[int | None, Partition]:
        """Return a table's active partitions, keyed by id."""
        with self._lock:
            self._catch_up()
            return self._tables[table_name].copy()

    def frame(self) -> DataFrame:
        """Return the active partitions of all tables as a DataFrame."""
        with self._lock:
            self._catch_up()
            return self._frame_of(self._in_force()).drop("withdrawn")

    def commit(
        self, added: Iterable[Partition], withdrawn: Iterable[Partition] = ()
    ) -> None:
        """Append the next version, failing if a concurrent writer has already started it."""
        now = datetime.now(UTC)
        changes = [(entry, True) for entry in withdrawn]
        changes += [
            (replace(p, committed_at=p.committed_at or now), False) for p in added
        ]
        with self._lock:
            version = self._catch_up() + 1
            self._write(changes, _version_folder(self.folder, version))
            self._apply(changes)
            self._version = version
            if version - self._summarized >= COMMITS_PER_SUMMARY:
                self._write(self._in_force(), _version_folder(self._summaries, version))
                self._summarized = version

    def _catch_up(self) -> int:
        """Replay versions completed by other writers and return the last version started."""
        last_started, completed = self._version, {}
        while exists(
            self.spark, folder := _version_folder(self.folder, last_started + 1)
        ):
            last_started += 1
            if self._is_whole(folder):
                completed[last_started] = folder
        if completed:
            self._apply(self._read(completed.values()))
            self._version = max(completed)
        return last_started

    def _apply(self, changes: Iterable[Change]) -> None:
        for entry, withdrawn in changes:
            if withdrawn:
                self._tables[entry.table_name].pop(entry.partition_id, None)
            else:
                self._tables[entry.table_name][entry.partition_id] = entry

    def _in_force(self) -> list[Change]:
        return [
            (entry, False)
            for table in self._tables.values()
            for entry in table.values()
        ]

    def _is_whole(self, folder: str) -> bool:
        return any(
            name.endswith(".parquet") for name in list_child_names(self.spark, folder)
        )

    def _read(self, folders: Iterable[str]) -> list[Change]:
        """Read changes in version order, with withdrawals before additions in each version."""
        with batched_listing(self.spark):
            df = self.spark.read.schema(_SCHEMA).parquet(*map(literal_path, folders))
        arrow_table = df.select(*_SCHEMA.names, "_metadata.file_path").toArrow()
        arrow_table = arrow_table.sort_by(
            [("file_path", "ascending"), ("withdrawn", "descending")]
        )
        columns = arrow_table.select(_SCHEMA.names).to_pydict().values()
        return [
            (Partition(*row), withdrawn)
            for *row, withdrawn in zip(*columns, strict=True)
        ]

    def _write(self, changes: Iterable[Change], folder: str) -> None:
        self._frame_of(changes).coalesce(1).write.option(
            "maxRecordsPerFile", 0
        ).parquet(folder)

    def _frame_of(self, changes: Iterable[Change]) -> DataFrame:
        rows = ((*vars(entry).values(), withdrawn) for entry, withdrawn in changes)
        return create_small_df(self.spark, rows, _SCHEMA)


def _version_folder(parent: str, version: int) -> str:
    return f"{parent}/{_VERSION_PREFIX}{version:010d}"
