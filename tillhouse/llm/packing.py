"""Pack tokenized documents into fixed-size training sequences with little padding.

A document is split only if it is longer than a sequence. Spark builds a histogram of piece lengths,
``packing_plan`` turns it into a plan, and each piece is assigned to a sequence by its rank among
pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    owners,
    positions_in_lists,
    to_binary,
)
from tillhouse.llm.corpus import select_texts
from tillhouse.llm.packing_plan import Pack, plan_packs
from tillhouse.llm.subwords import load_encoder
from tillhouse.llm.tasks import map_batches
from tillhouse.operators.ordered import running_totals
from tillhouse.session import materialize, create_small_df

ID_BYTES = 4

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_SCHEMA = (
    "size long, first_rank long, end_rank long, uses long, first_sequence long"
)


def split_into_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, window: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into full windows and a remainder.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``,
    ``doc_tokens`` and ``ids``, encoded as little-endian unsigned 32-bit integers.

    Null or empty text yields only ``end_id``. Long texts are not truncated. Rows with a null
    ``doc_id`` are dropped, the rest are deduplicated on it, and other columns are ignored. Empty
    input returns no rows.
    """

    def split_batch(batch: pa.RecordBatch) -> Sequence:
        ids, offsets = load_encoder(tokenizer).encode(batch["text"], end_id)
        doc_lengths = np.diff(offsets)
        piece_offsets = lengths_to_offsets(-(-doc_lengths // window))
        doc_indices = owners(piece_offsets)
        starts = positions_in_lists(piece_offsets) * window
        lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
        binary_ids = to_binary(
            ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
        )
        return (
            batch["doc_id"].take(doc_indices),
            starts,
            lengths,
            doc_lengths[doc_indices],
            binary_ids,
        )

    return map_batches(select_texts(docs), split_batch, _PIECE_SCHEMA)


def assign_to_sequences(
    pieces: DataFrame, window: int, depth: int = 3, sizes: int = 512
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, leaving no gaps.

    Pieces are keyed by ``doc_id`` and ``start``; other columns are passed through. For planning,
    lengths are rounded up into ``sizes`` equal-width buckets, and the solver combines up to
    ``depth`` pieces per sequence. Pieces within a bucket are assigned in key order, so the result
    does not depend on the partitioning.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    sizes = min(sizes, window)
    bucketed = pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        f"(length * {sizes} + {window - 1}) DIV {window} AS size",
    )
    histogram = np.zeros(sizes + 1, np.int64)
    for size, count in bucketed.groupBy("size").count().collect():
        if size not in range(1, sizes + 1):
            raise ValueError(f"Every piece must have 1 to {window} tokens.")
        histogram[size] = count

    slot_rows = _iter_slots(plan_packs(histogram, depth))
    slots = create_small_df(
        pieces.sparkSession, slot_rows, StructType.fromDDL(_SLOT_SCHEMA)
    )
    ranked = running_totals(
        bucketed.withColumn("n", lit(1)), ["size"], ["doc_id", "start"], ["n"]
    )
    window_spec = Window.partitionBy("sequence_id").orderBy(
        desc("length"), "doc_id", "start"
    )
    assignments = (
        ranked.join(
            broadcast(slots), "size"
        )  # A few rows per bucket, regardless of corpus size.
        .where("n_before >= first_rank AND n_before < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (n_before - first_rank) DIV uses")
        )
        .withColumn("offset", F.sum("length").over(window_spec) - col("length"))
        .select("doc_id", "start", "sequence_id", "offset")
    )
    return pieces.join(assignments, ["doc_id", "start"])


def assemble_sequences(
    assigned_pieces: DataFrame, window: int, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence: ``ids`` padded to ``window``, ``n_tokens`` and ``boundaries``.

    ``boundaries`` holds the start offset of each piece, for building an attention mask.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequence_bytes = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(sequence_bytes, window * ID_BYTES, padding).alias("ids"),
            "n_tokens",
            col("parts.offset").alias("boundaries"),
        )
    )


def _iter_slots(packs: list[Pack]) -> Iterator[tuple[int, ...]]:
    """For each pack and piece size, yield the range of ranks assigned to the pack's sequences."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pack in packs:
        for size, pieces_per_sequence in Counter(pack.lengths).items():
            first_rank = next_rank[size]
            next_rank[size] += pieces_per_sequence * pack.repeats
            yield size, first_rank, next_rank[size], pieces_per_sequence, first_sequence
        first_sequence += pack.repeats
