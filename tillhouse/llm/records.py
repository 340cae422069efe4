"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A folder contains ``shards/*.rec`` and the Parquet table ``index``. All numbers are little-endian::

    record  = length: u64, checksum of length: u32, payload, checksum of payload: u32
    payload = doc_id: i64, bytes per id: u8, ids: u16 or u32 each

Checksums are CRC-32, masked with a rotation and an offset so that they stay reliable for data with
embedded checksums. Each task attempt writes its own files, and readers only open files listed in
the committed index, so failed or duplicate attempts are safe. Executors access the folder through
``pyarrow.fs``.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64

from tillhouse.llm.arrays import iter_lists, lengths_to_offsets
from tillhouse.llm.corpus import select_texts
from tillhouse.llm.subwords import load_encoder
from tillhouse.llm.tasks import BATCH_BYTES, Batches, map_partitions
from tillhouse.operators.ordered import running_totals
from tillhouse.session import shuffle_tasks
from tillhouse.sources.folders import literal_path, qualify_path

SHARD_BYTES = 256 << 20

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEADER = struct.Struct("<qB")
_MASK_OFFSET = 0xA282EAD8
_INDEX_SCHEMA = "doc_id long, shard string, offset long, n_tokens long"


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum verification."""


def frame(doc_id: int, ids: np.ndarray) -> bytes:
    """Serialize a document as a record, using two bytes per token id if all ids fit."""
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    payload = _PAYLOAD_HEADER.pack(doc_id, width) + ids.astype(f"<u{width}").tobytes()
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def read_record(stream: pa.NativeFile) -> tuple[int, np.ndarray]:
    """Read the record at the current stream position and return its ``doc_id`` and token ids."""
    (length,) = _LENGTH.unpack(_read_and_verify(stream, _LENGTH.size))
    payload = _read_and_verify(stream, length)
    doc_id, width = _PAYLOAD_HEADER.unpack_from(payload)
    return doc_id, np.frombuffer(
        payload, f"<u{width}", offset=_PAYLOAD_HEADER.size
    ).astype("<u4")


def write_records(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Write one record per document (its token ids followed by ``end_id``) to a new ``folder``.

    Records are sorted by ``doc_id`` within each shard and across shards in name order. A shard is
    closed after the batch that brings its size to at least ``shard_bytes``.

    Null or empty text produces only ``end_id``. Long texts are not split across records. Rows with
    a null id are dropped, ids are deduplicated, and extra columns are ignored. Empty input produces
    an empty index and no shards.
    """
    folder = qualify_path(docs.sparkSession, folder)

    def write_shards(batches: Batches) -> Iterator[Sequence]:
        file_system, root = _shard_folder(folder)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        for shard_index, first_batch in enumerate(batches):
            shard = f"{partition_id:07d}-{shard_index:05d}-{attempt_id}.rec"
            file_system.create_dir(root)
            with file_system.open_output_stream(f"{root}/{shard}") as stream:
                for batch in chain([first_batch], batches):
                    ids, offsets = load_encoder(tokenizer).encode(batch["text"], end_id)
                    records = list(
                        map(
                            frame, batch["doc_id"].to_pylist(), iter_lists(ids, offsets)
                        )
                    )
                    byte_offsets = stream.tell() + lengths_to_offsets(
                        list(map(len, records))
                    )
                    stream.write(b"".join(records))
                    yield batch["doc_id"], [shard] * len(records), byte_offsets[
                        :-1
                    ], np.diff(offsets)
                    if stream.tell() >= shard_bytes:
                        break

    sorted_df = (
        select_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    map_partitions(sorted_df, write_shards, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``doc_id``, ``shard``, byte ``offset`` and ``n_tokens`` from the index."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(literal_path(f"{folder}/index"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each shard sequentially and return ``doc_id``, ``start`` and ``ids`` (packed uint32).

    ``start`` is the total token count of all preceding records. A corrupt file raises
    ``CorruptRecordError``.
    """
    folder = qualify_path(spark, folder)

    def scan_shards(batches: Batches) -> Iterator[tuple]:
        file_system, root = _shard_folder(folder)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            path = f"{root}/{shard['shard']}"
            start = shard["tokens_before"]
            with file_system.open_input_stream(path, buffer_size=BATCH_BYTES) as stream:
                for _ in range(shard["records"]):
                    doc_id, ids = read_record(stream)
                    yield doc_id, start, ids.tobytes()
                    start += len(ids)

    size_aggs = F.sum("n_tokens").alias("tokens"), count("*").alias("records")
    shards_df = read_index(spark, folder).groupBy("shard").agg(*size_aggs)
    shards_df = running_totals(shards_df, [], ["shard"], ["tokens"])
    # Each small row refers to a large file, so prevent Spark from coalescing these partitions.
    partitioned_df = shards_df.repartition(shuffle_tasks(spark), "shard")
    schema = "doc_id long, start long, ids binary"
    return map_partitions(
        partitioned_df, lambda batches: _batch_rows(scan_shards(batches)), schema
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Fetch records via the index and return ``doc_id``, ``draw`` and ``ids`` (packed uint32).

    ``draw`` is a pseudo-random sort key derived from ``seed`` and ``doc_id``. Range partitioning on
    it gives each partition a random subset of the corpus while shuffling only index rows. Tasks
    fetch records in file order, so sort within partitions by ``draw`` for a full permutation.
    """
    folder = qualify_path(spark, folder)

    def fetch_records(batches: Batches) -> Iterator[tuple]:
        file_system, root = _shard_folder(folder)
        index_entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for shard, entries in groupby(index_entries, itemgetter("shard")):
            with file_system.open_input_file(f"{root}/{shard}") as stream:
                for entry in entries:
                    stream.seek(entry["offset"])
                    doc_id, ids = read_record(stream)
                    yield doc_id, entry["draw"], ids.tobytes()

    partitioned_df = (
        read_index(spark, folder)
        .select("shard", "offset", xxhash64(lit(seed), "doc_id").alias("draw"))
        .repartitionByRange(shuffle_tasks(spark), "draw")
        .sortWithinPartitions("shard", "offset")
    )
    schema = "doc_id long, draw long, ids binary"
    return map_partitions(
        partitioned_df, lambda batches: _batch_rows(fetch_records(batches)), schema
    )


def _masked_checksum(content: bytes) -> bytes:
    checksum = zlib.crc32(content)
    return _CHECKSUM.pack(
        ((checksum >> 15 | checksum << 17) + _MASK_OFFSET) & 0xFFFFFFFF
    )


def _read_and_verify(stream: pa.NativeFile, size: int) -> bytes:
    content = stream.read(size)
    if stream.read(_CHECKSUM.size) != _masked_checksum(content):
        raise CorruptRecordError(
            "A record is cut short or does not match its checksum."
        )
    return content


def _shard_folder(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{folder.removeprefix('file:')}/shards")


def _batch_rows(rows: Iterable[tuple]) -> Iterator[Sequence]:
    """Group rows into columnar batches with about ``BATCH_BYTES`` of token ids (the last field)."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row[-1])
        if size >= BATCH_BYTES:
            yield list(map(list, zip(*buffer, strict=True)))
            buffer, size = [], 0
    if buffer:
        yield list(map(list, zip(*buffer, strict=True)))
