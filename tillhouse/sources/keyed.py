"""Merge-on-read tables that support upserts by key.

Rewriting a large table for every small merge would be too expensive. Instead, a merge writes the
rows for the affected keys as a new partition, called a revision, and reads take each key's rows
from its latest revision. Revisions are compacted to limit their number.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructField, StructType

from tillhouse.schemas import LONG
from tillhouse.session import cached
from tillhouse.sources.history import Partition
from tillhouse.sources.store import Store, Table

MAX_REVISIONS = 8

# Purchases are not clustered by customer id, so range filters alone would not skip any data.
CUSTOMER_BUCKETS = 32


def keyed_table(
    name: str, schema: StructType, key: Sequence[str], buckets: int = 0
) -> Table:
    """Define a keyed table. Keys must be non-null, and rows sharing a key are replaced together."""
    storage_schema = StructType([*schema, StructField("revision", LONG)])
    return Table(name, storage_schema, tuple(key), buckets=buckets)


class KeyedTable:
    """Read and merge operations for a table defined with ``keyed_table``."""

    def __init__(self, store: Store, table: Table) -> None:
        self.store = store
        self.table = table
        self.columns = table.schema.names[:-1]

    def read(self) -> DataFrame:
        """Return the current rows for every key."""
        return self._current(self.store.ids(self.table))

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that could match ``keys_df``, based on the first key column.

        Only buckets for those keys are scanned, and row groups outside the key range are skipped.
        """
        revisions = self.store.ids(self.table)
        leading_key = self.table.key[0]
        if not revisions:
            return self.read()
        buckets_expr = (
            collect_set(self.table.bucket) if self.table.buckets else lit(None)
        )
        bounds_df = keys_df.agg(F.min(leading_key), F.max(leading_key), buckets_expr)
        min_key, max_key, buckets = bounds_df.toArrow().to_pylist()[0].values()
        return self._current(revisions, buckets).where(
            col(leading_key).between(min_key, max_key)
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, which must include the first key column."""
        return self.near(keys_df).join(keys_df, keys_df.columns, "left_semi")

    def write(self, df: DataFrame, revision: int | None = None) -> list[Partition]:
        """Write ``df`` as a revision that replaces the rows for its keys once committed.

        Revisions are numbered sequentially unless the caller supplies a higher number.
        """
        last_revision = self.store.last_id(self.table)
        if revision is None:
            revision = 0 if last_revision is None else last_revision + 1
        elif last_revision is not None and revision <= last_revision:
            raise ValueError(
                f"{self.table.name} is already at revision {last_revision}."
            )
        return self.store.write(self.table, df.select(*self.columns), [revision])

    def withdraw(self, revision: int) -> None:
        """Roll back ``revision`` if it is the latest one."""
        if self.store.last_id(self.table) == revision:
            self.store.commit([], withdrawn=[Partition(self.table.name, revision)])

    def upsert(self, df: DataFrame, revision: int | None = None) -> None:
        """Atomically insert rows for new keys and replace rows for existing keys."""
        self.store.commit(self.write(df, revision))
        self.fold()

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        revision: int | None = None,
    ) -> None:
        """Combine the updates with the existing rows for their keys and upsert the result.

        ``combine`` takes rows with this table's columns and reduces them to the final rows per key.
        """
        reduced_df = combine(updates_df.select(*self.columns))
        if not self.store.ids(self.table):
            self.upsert(reduced_df, revision)
            return
        with cached(reduced_df):
            existing_df = self.lookup(reduced_df.select(*self.table.key))
            self.upsert(combine(existing_df.unionByName(reduced_df)), revision)

    def fold(self, max_revisions: int = MAX_REVISIONS) -> None:
        """Compact the latest revisions into one if there are more than ``max_revisions``.

        An older revision is included only if it has at most twice as many rows as all later ones
        combined, so the base is rewritten only once the updates reach a comparable size.
        """
        retained = self.store.partitions(self.table)
        if len(retained) <= max_revisions:
            return
        to_compact = [retained.pop(), retained.pop()]
        while retained and retained[-1].row_count <= 2 * sum(
            rev.row_count for rev in to_compact
        ):
            to_compact.append(retained.pop())
        revision_ids = sorted(rev.partition_id for rev in to_compact)
        compacted = self.store.write(
            self.table, self._current(revision_ids), [revision_ids[-1]]
        )
        self.store.commit(compacted, withdrawn=to_compact)

    def _current(
        self, revisions: list[int], buckets: list[int] | None = None
    ) -> DataFrame:
        """Return the latest rows for each key across ``revisions``.

        The oldest revision holds most of the data, so it is only anti-joined against newer keys.
        """
        key_cols = list(self.table.key)
        base_df = self.store.read(self.table, revisions[:1], buckets)
        if len(revisions) <= 1:
            return base_df.select(*self.columns)
        updates_df = self.store.read(self.table, revisions[1:], buckets)
        unchanged_df = base_df.join(updates_df.select(*key_cols), key_cols, "left_anti")
        if len(revisions) > 2:
            latest_revision = F.max("revision").over(Window.partitionBy(*key_cols))
            updates_df = updates_df.withColumn("newest", latest_revision).where(
                "revision = newest"
            )
        return unchanged_df.select(*self.columns).unionByName(
            updates_df.select(*self.columns)
        )
