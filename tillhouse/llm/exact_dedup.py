"""Exact deduplication using an extendible hash index stored as Parquet files.

A text's *key* is a hash of its bytes. The leading bits of a key select a slot in the *directory*,
and the slot points to a *bucket*, which is a range of keys. While any bucket exceeds its capacity,
the directory doubles and only the overflowing buckets are split (Fagin et al., "Extendible
Hashing", 1979). Entries are then range-partitioned by bucket and written. Distinct texts with the
same key form a collision *chain*, and documents are matched to its entries by comparing bytes, so
hash collisions never cause false matches.

Only DataFrame operations are used. A text is compared and stored only if its key is duplicated.
Map-side aggregation emits one copy per task, so a large duplicate group shuffles little but ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.llm.corpus import select_texts
from tillhouse.llm.tasks import broadcast_if_small
from tillhouse.session import materialize, scratch_folder

KEY_BITS = 63
BUCKET_CAPACITY = 2048

_CHAIN_KEYS = ["bucket", "key"]
_ENTRY_COLUMNS = ("key", "keep_id", "group_size", "text")


@dataclass(frozen=True)
class HashIndex:
    """An extendible hash index, stored as two tables in one folder.

    ``directory`` maps each ``slot`` to its ``bucket`` (the smallest key in the range) and the
    bucket's local ``depth``. ``entries`` has one row per distinct text: ``bucket``, ``key``,
    ``link`` (its position in a chain of length ``links``), ``keep_id``, ``group_size`` and, if the
    key is duplicated, ``text``.
    """

    directory: DataFrame
    entries: DataFrame
    key_bits: int
    global_depth: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> HashIndex:
        """Load the index that ``find_exact_duplicates`` wrote to ``folder``."""
        directory = spark.read.parquet(f"{folder}/directory")
        metadata = directory.select("key_bits", "global_depth").first()
        entries = spark.read.parquet(f"{folder}/entries")
        return cls(directory.select("slot", "bucket", "depth"), entries, *metadata)

    def find(self, docs: DataFrame, indexed_docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``keep_id`` for the ``docs`` whose text is in ``indexed_docs``."""
        probes = select_texts(docs).withColumn("key", _hash_key(self.key_bits))
        probe_keys = self._locate(probes.select("key"))
        matched_entries = self.entries.join(
            probe_keys.distinct(), ["bucket", "key"], "left_semi"
        )
        matched_entries = broadcast_if_small(
            materialize(matched_entries.select("key", "keep_id"), "links")
        )
        indexed_texts = (
            select_texts(indexed_docs)
            .toDF("keep_id", "text")
            .join(matched_entries, "keep_id")
        )
        candidates = probes.join(matched_entries, "key", "left_semi")
        return candidates.join(indexed_texts, ["key", "text"]).select(
            "doc_id", "keep_id"
        )

    def extended(
        self,
        docs: DataFrame,
        indexed_docs: DataFrame,
        folder: str,
        bucket_capacity: int = BUCKET_CAPACITY,
    ) -> HashIndex:
        """Write an index covering both ``indexed_docs`` and ``docs`` to a new ``folder``.

        The ids in ``docs`` must be new. The directory grows from its current state, and the indexed
        corpus is not rehashed: it is read only to fetch texts whose key is now duplicated.
        """
        new_entries = _to_index_entries(docs, self.key_bits)
        keys = materialize(
            _merge_entries(
                self.entries.select(*_ENTRY_COLUMNS).union(new_entries), "key"
            ),
            "keys",
        )
        duplicate_keys = _duplicate_keys(keys)
        missing_text = (
            self.entries.where("text IS NULL")
            .drop("text")
            .join(duplicate_keys, "key", "left_semi")
        )
        missing_text = broadcast_if_small(materialize(missing_text, "met"))
        backfilled = (
            select_texts(indexed_docs)
            .toDF("keep_id", "text")
            .join(missing_text, "keep_id")
        )
        candidates = (
            new_entries.join(duplicate_keys, "key", "left_semi")
            .union(backfilled.select(*_ENTRY_COLUMNS))
            .union(self.entries.where("text IS NOT NULL").select(*_ENTRY_COLUMNS))
        )
        directory_state = self.directory, self.global_depth
        return _write_index(
            keys, candidates, folder, directory_state, self.key_bits, bucket_capacity
        )

    def _locate(self, df: DataFrame) -> DataFrame:
        return _with_bucket(df, self.directory, self.key_bits, self.global_depth)

    def _entries_of(self, candidates: DataFrame) -> DataFrame:
        """Return the index entry for each indexed document.

        ``candidates`` has the ``doc_id``, ``key`` and ``text`` of documents with duplicate keys. In
        a single-entry chain, all texts with that key are equal, so no text comparison is needed.
        """
        bucketed = self._locate(candidates)
        single_entries = self.entries.where("links = 1").drop("text")
        chains = self.entries.where("links > 1")
        colliding_keys = broadcast_if_small(chains.where("link = 0").select("key"))
        colliding_docs = bucketed.join(colliding_keys, "key", "left_semi")
        return (
            single_entries.where("group_size = 1")
            .withColumn("doc_id", col("keep_id"))
            .unionByName(
                bucketed.drop("text").join(
                    single_entries.where("group_size > 1"), _CHAIN_KEYS
                )
            )
            .unionByName(
                colliding_docs.join(chains, [*_CHAIN_KEYS, "text"]).drop("text")
            )
        )


def find_exact_duplicates(
    docs: DataFrame,
    index_folder: str | None = None,
    bucket_capacity: int = BUCKET_CAPACITY,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Return each document's ``keep_id``, ``group_size`` and ``kept`` flag.

    The document with the largest id is kept for each distinct text. The index is written to
    ``index_folder``, which must be new, or to scratch space by default. A bucket holds at most
    ``bucket_capacity`` distinct keys, regardless of the number of duplicates.

    Null and empty texts form one group. Long texts are compared in full. Rows without an id are
    dropped, duplicate ids count once, other columns are ignored, and empty input returns no rows.
    """
    if bucket_capacity < 1 or not 1 <= key_bits <= KEY_BITS:
        raise ValueError(
            f"A bucket holds at least one key, and a key has 1 to {KEY_BITS} bits."
        )
    spark = docs.sparkSession
    folder = index_folder or scratch_folder(spark, "hash-index")
    entries = _to_index_entries(docs, key_bits)
    keys = materialize(_merge_entries(entries, "key"), "keys")
    candidates = materialize(
        entries.join(_duplicate_keys(keys), "key", "left_semi"), "contested"
    )

    # Presize the directory to the fewest buckets that could hold the keys, to skip early doublings.
    depth = (max(keys.count() - 1, 0) // bucket_capacity).bit_length()
    slots = spark.range(1 << depth).selectExpr("id AS slot", f"{depth} AS depth")
    index = _write_index(
        keys, candidates, folder, (slots, depth), key_bits, bucket_capacity
    )
    doc_entries = index._entries_of(
        candidates.selectExpr("keep_id AS doc_id", "key", "text")
    )
    return doc_entries.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
    )


def _hash_key(key_bits: int) -> Column:
    return shiftrightunsigned(xxhash64("text"), 64 - key_bits)


def _to_index_entries(docs: DataFrame, key_bits: int) -> DataFrame:
    """Convert each document to an index entry with a ``group_size`` of 1."""
    group_size = lit(1).cast("long")
    return (
        select_texts(docs)
        .select(_hash_key(key_bits), "doc_id", group_size, "text")
        .toDF(*_ENTRY_COLUMNS)
    )


def _merge_entries(entries: DataFrame, *group_columns: str) -> DataFrame:
    group_size = F.sum("group_size").alias("group_size")
    return entries.groupBy(*group_columns).agg(
        F.max("keep_id").alias("keep_id"), group_size
    )


def _duplicate_keys(keys: DataFrame) -> DataFrame:
    return broadcast_if_small(keys.where("group_size > 1").select("key"))


def _with_bucket(
    df: DataFrame, directory: DataFrame, key_bits: int, depth: int
) -> DataFrame:
    slots = broadcast_if_small(directory.select("slot", "bucket"))
    with_slot = df.withColumn("slot", shiftright("key", key_bits - depth))
    return with_slot.join(slots, "slot").drop("slot")


def _grow_directory(
    keys: DataFrame, slots: DataFrame, depth: int, key_bits: int, bucket_capacity: int
) -> tuple[DataFrame, int]:
    """Double ``slots`` until no bucket overflows, and return the directory and its global depth."""
    while True:
        bucket = expr(
            f"shiftleft(shiftright(slot, {depth} - depth), {key_bits} - depth)"
        )
        directory = materialize(slots.withColumn("bucket", bucket), "directory")
        bucket_counts = (
            _with_bucket(keys, directory, key_bits, depth).groupBy("bucket").count()
        )
        overflowing = materialize(
            bucket_counts.where(col("count") > max(bucket_capacity, 1)), "overfull"
        )
        if overflowing.isEmpty():
            return directory, depth
        depth += 1
        slots = directory.join(overflowing, "bucket", "left").selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "IF(count IS NULL, depth, depth + 1) AS depth",
        )


def _write_index(
    keys: DataFrame,
    candidates: DataFrame,
    folder: str,
    directory_state: tuple[DataFrame, int],
    key_bits: int,
    bucket_capacity: int,
) -> HashIndex:
    """Grow the directory from the slots and depth in ``directory_state``, and write the index.

    Each task handles a range of buckets, chains colliding texts in byte order and writes them
    sorted by key. The directory is written last, so a partially written index cannot be opened.
    """
    directory, depth = _grow_directory(
        keys.select("key"), *directory_state, key_bits, bucket_capacity
    )
    singletons = keys.where("group_size = 1")
    entries = _merge_entries(candidates, "key", "text").unionByName(
        singletons, allowMissingColumns=True
    )
    by_chain = Window.partitionBy(*_CHAIN_KEYS)
    position = row_number().over(by_chain.orderBy("text")) - 1
    chain_length = count("*").over(by_chain)
    (
        _with_bucket(entries, directory, key_bits, depth)
        .repartitionByRange("bucket")
        .select(
            *_CHAIN_KEYS,
            position.alias("link"),
            chain_length.alias("links"),
            "keep_id",
            "group_size",
            "text",
        )
        .sortWithinPartitions(*_CHAIN_KEYS)
        .write.parquet(f"{folder}/entries")
    )
    metadata = {"key_bits": lit(key_bits), "global_depth": lit(depth)}
    directory.withColumns(metadata).write.parquet(f"{folder}/directory")
    return HashIndex.open(keys.sparkSession, folder)
