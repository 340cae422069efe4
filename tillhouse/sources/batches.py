"""Committed batches of an upstream table, used as the input to an incremental job."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.sources.store import Store, Table


def _filter_by_batch_ids(rows: DataFrame, ids: Sequence[int]) -> DataFrame:
    if ids and max(ids) - min(ids) + 1 == len(ids):
        return rows.where(col("batch_id").between(min(ids), max(ids)))
    return rows.where(f"batch_id IN ({', '.join(map(str, ids))})" if ids else "false")


def _collect_batch_ids(rows: DataFrame) -> tuple[int, ...]:
    return tuple(sorted({row.batch_id for row in rows.select("batch_id").collect()}))


@dataclass(frozen=True)
class Batches:
    """Batch ids in ascending order, with a reader for any subset of them.

    The ids, one per commit, are held on the driver so that reads can use them as literals for
    partition and row group pruning.
    """

    ids: tuple[int, ...]
    reader: Callable[[Sequence[int]], DataFrame]

    @classmethod
    def stored(
        cls, store: Store, table: Table, as_of: datetime | None = None
    ) -> Batches:
        """Return a stored table's batches, optionally those committed at or before ``as_of``."""
        ids = tuple(
            batch.partition_id
            for batch in store.partitions(table)
            if batch.partition_id is not None
            and (as_of is None or batch.committed_at <= as_of)
        )
        return cls(ids, partial(store.read, table))

    @classmethod
    def committed(
        cls,
        rows: DataFrame,
        history_df: DataFrame,
        table_name: str,
        as_of: datetime | None = None,
    ) -> Batches:
        """Return the batches recorded in ``history_df``, optionally at or before ``as_of``."""
        commits_df = history_df.where(col("table_name") == table_name)
        if as_of is not None:
            commits_df = commits_df.where(col("committed_at") <= as_of)
        return cls(_collect_batch_ids(commits_df), partial(_filter_by_batch_ids, rows))

    @classmethod
    def found_in(cls, rows: DataFrame) -> Batches:
        """Return every batch present in ``rows``."""
        return cls(
            _collect_batch_ids(rows.select("batch_id").distinct()),
            partial(_filter_by_batch_ids, rows),
        )

    @property
    def first_id(self) -> int | None:
        return min(self.ids, default=None)

    @property
    def last_id(self) -> int | None:
        return max(self.ids, default=None)

    def read(self) -> DataFrame:
        """Read the rows in these batches."""
        return self.reader(self.ids)

    def after(self, batch_id: int | None) -> Batches:
        """Return the batches after ``batch_id``, or all batches if it is None."""
        return self._where(lambda candidate: batch_id is None or candidate > batch_id)

    def through(self, batch_id: int | None) -> Batches:
        """Return the batches up to and including ``batch_id``, or no batches if it is None."""
        return self._where(
            lambda candidate: batch_id is not None and candidate <= batch_id
        )

    def without(self, ids: Iterable[int]) -> Batches:
        """Return these batches excluding ``ids``."""
        excluded = set(ids)
        return self._where(lambda candidate: candidate not in excluded)

    def halves(self) -> tuple[Batches, Batches]:
        """Split the batches into an older and a newer half."""
        midpoint = len(self.ids) // 2
        return replace(self, ids=self.ids[:midpoint]), replace(
            self, ids=self.ids[midpoint:]
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Batches:
        """Return the same batches with ``func`` applied on every read."""
        return replace(self, reader=lambda ids: func(self.reader(ids)))

    def _where(self, predicate: Callable[[int], bool]) -> Batches:
        return replace(self, ids=tuple(filter(predicate, self.ids)))
