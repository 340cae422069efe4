"""Remove lines that many documents share, such as menus, footers and licence notices.

Lines travel as 128-bit hashes. They are range-partitioned and sorted by hash, document and
position, so the first occurrence of each line streams past before its repeats, and a very common
line is spread over as many tasks as it needs. The verdicts come back as one compressed bitmap per
document, which is small enough to store and can be applied to the texts later.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    positions_in_lists,
    run_starts,
    to_lists,
)
from tillhouse.llm.corpus import deduplicate_by_doc_id, select_texts
from tillhouse.llm.tasks import map_batches
from tillhouse.operators.skew import detach_key
from tillhouse.session import materialize

_HASH_COLUMNS = ("high", "low")
_HASHED_LINES_SCHEMA = "doc_id long, n_lines long, lines array<struct<high: long, low: long, position: int>>"
_FLAGGED_LINES_SCHEMA = (
    "high long, low long, position int, doc_id long, certain boolean"
)


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Every document's ``n_lines``, ``n_dropped`` and ``keep_bitmap``.

    Lines end at ``\\n`` and are compared without outer ASCII white space and with A-Z lower-cased.
    A line of at least ``min_length`` characters that ``min_documents`` documents have stays only in
    the one with the largest id, as often as it occurs there. The bitmap is run-length encoded: it
    lists the ``start`` and ``length`` of each run of kept lines.

    A null or empty text is one empty line. Long texts are read whole. Rows without an id are left
    out, a repeated id counts once, other columns are ignored, and an empty table gives no rows.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1.")
    hashing = partial(_hash_lines, min_length=min_length)
    hashed = materialize(
        map_batches(select_texts(docs), hashing, _HASHED_LINES_SCHEMA), "line-hashes"
    )
    order = (*_HASH_COLUMNS, desc("doc_id"), "position")
    ranges = hashed.select(inline("lines"), "doc_id").repartitionByRange(*order)
    judging = partial(_flag_duplicate_lines, min_documents=min_documents)
    judged = map_batches(
        ranges.sortWithinPartitions(*order), judging, _FLAGGED_LINES_SCHEMA
    )
    judged = materialize(judged, "judged-lines")
    dropped = (
        judged.where("certain")
        .unionByName(
            _resolve_batch_boundaries(judged.where("NOT certain"), min_documents)
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list("position")).alias("dropped"))
    )
    positions = coalesce("dropped", array().cast("array<int>"))
    return hashed.join(dropped, "doc_id", "left").select(
        "doc_id",
        "n_lines",
        size(positions).cast("long").alias("n_dropped"),
        _kept_line_runs(positions, col("n_lines").cast("int")).alias("keep_bitmap"),
    )


def filter_lines(text: Column, bitmap: Column) -> Column:
    """The lines of ``text`` that its bitmap keeps, joined by ``\\n``. A null text stays null."""

    def kept_lines(lines: Column) -> Column:
        return flatten(
            transform(bitmap, lambda run: F.slice(lines, run.start + 1, run.length))
        )

    # The one-element array binds the lines to a variable, so the text is not split for each run.
    return array_join(transform(array(split(text, "\n")), kept_lines)[0], "\n")


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, keep_emptied: bool = True
) -> DataFrame:
    """The documents with all their columns, and with ``text`` reduced to the kept lines.

    Without ``keep_emptied``, those go that lost lines and have only white space left.
    """
    rows = deduplicate_by_doc_id(docs).select("doc_id", struct("*").alias("row"))
    text = filter_lines(col("row.text"), col("keep_bitmap"))
    has_content = (col("n_dropped") == 0) | col("text").rlike(r"\S")
    return (
        rows.join(bitmaps.select("doc_id", "n_dropped", "keep_bitmap"), "doc_id")
        # As a plain column, the text would be copied into the filter and be built twice.
        .withColumn("text", explode(array(text)))
        .where(has_content | lit(keep_emptied))
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def _hash_lines(batch: pa.RecordBatch, min_length: int) -> Sequence:
    lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
    offsets = lines.offsets.to_numpy()
    keys = pc.ascii_trim_whitespace(lines.flatten())
    long_enough = pc.utf8_length(keys).to_numpy() >= min_length
    contents = keys.filter(long_enough).cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, contents)), "<i8")
    positions = positions_in_lists(offsets)[long_enough].astype(np.int32)
    rows = pa.StructArray.from_arrays(
        [hashes[::2], hashes[1::2], positions], [*_HASH_COLUMNS, "position"]
    )
    return (
        batch["doc_id"],
        np.diff(offsets),
        to_lists(rows, lengths_to_offsets(long_enough)[offsets]),
    )


def _flag_duplicate_lines(batch: pa.RecordBatch, min_documents: int) -> Sequence:
    """The lines of a sorted batch that are ``certain`` to go, and those it cannot judge alone.

    Its first and last hash may continue in other batches. Of these, the lines of the first
    ``min_documents`` documents are left open; later ones go whatever the other batches hold.
    """
    high, low, doc_id = (batch[name].to_numpy() for name in (*_HASH_COLUMNS, "doc_id"))
    first_of_hash = run_starts(high, low)
    first_of_document = run_starts(high, low, doc_id)
    run = np.cumsum(first_of_hash) - 1
    seen = np.cumsum(first_of_document)
    earlier_documents = seen - seen[first_of_hash][run]
    common = (np.bincount(run, first_of_document) >= min_documents)[run]
    at_border = (run == 0) | (run == run[-1])
    certain = common & (earlier_documents >= np.where(at_border, min_documents, 1))
    judged = batch.append_column("certain", pa.array(certain))
    return judged.filter(certain | at_border).columns


def _resolve_batch_boundaries(open_lines: DataFrame, min_documents: int) -> DataFrame:
    """Those of the open lines that go. They include the first documents of each of their hashes."""
    common = (
        open_lines.groupBy(*_HASH_COLUMNS)
        .agg(
            F.max("doc_id").alias("owner"), count_distinct("doc_id").alias("documents")
        )
        .where(col("documents") >= min_documents)
        .transform(detach_key, *_HASH_COLUMNS)
    )
    return (
        open_lines.join(common, list(_HASH_COLUMNS))
        .where("doc_id != owner")
        .select(open_lines.columns)
    )


def _kept_line_runs(dropped: Column, n_lines: Column) -> Column:
    def run(before: Column, after: Column) -> Column:
        return struct((before + 1).alias("start"), (after - before - 1).alias("length"))

    gaps = zip_with(array_prepend(dropped, -1), array_append(dropped, n_lines), run)
    return F.filter(gaps, lambda gap: gap.length > 0)
