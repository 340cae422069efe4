"""Compute exact token counts, encoding large documents as overlapping chunks across executors.

Adjacent chunks both encode the text around their shared boundary (the ``*_seam`` columns). They
are merged at a split point (``joint``): a position where both chunks have the same token pair and
the tokenizer provably never merges the two sides. If there is none, as in a very long run of one
character, the document is retried with a larger overlap, in the worst case as a single chunk.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    asc_nulls_first,
    col,
    every,
    expr,
    lead,
    octet_length,
)
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.corpus import select_texts
from tillhouse.llm.subwords import load_encoder, word_boundaries
from tillhouse.llm.tasks import Batches, map_batches, map_partitions
from tillhouse.session import materialize

OVERLAP_GROWTH_FACTOR = 8
SPLIT_POINTS_PER_BOUNDARY = 4

_CHUNK_SCHEMA = "doc_id long, origin long, head_seam long, tail_seam long, text string"
_SPLIT_POINTS_TYPE = "array<struct<joint: struct<position: long, left: long, right: long>, before: long>>"
_ENCODED_CHUNK_SCHEMA = f"doc_id long, head_seam long, tail_seam long, tokens long, head {_SPLIT_POINTS_TYPE}, tail {_SPLIT_POINTS_TYPE}"


def count_tokens(
    docs: DataFrame, tokenizer: str, chunk_chars: int = 32_768, overlap: int = 64
) -> DataFrame:
    """Return each document's ``n_bytes``, ``n_tokens`` and the ``n_chunks`` it was encoded in.

    ``tokenizer`` is the path to a SentencePiece ``.model`` file or a Hugging Face ``.json`` file.
    No BOS or EOS token is added. Chunks extend ``overlap`` characters past their boundaries. Token
    counts do not depend on ``chunk_chars`` or ``overlap``.

    Null or empty text has zero tokens. Rows with a null id are dropped, ids are deduplicated, and
    extra columns are ignored. Empty input returns no rows.
    """
    if not 0 < 2 * overlap <= chunk_chars:
        raise ValueError("The overlap must be positive and at most half a chunk.")

    def count_unchunked(batch: pa.RecordBatch) -> Sequence:
        n_tokens = _load_tokenizer(tokenizer).count(batch["text"])
        return (
            batch["doc_id"],
            batch["n_bytes"],
            n_tokens,
            np.ones(batch.num_rows, np.int64),
        )

    texts_df = select_texts(docs).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    is_short = col("n_bytes") <= chunk_chars
    schema = "doc_id long, n_bytes long, n_tokens long, n_chunks long"
    counts_df = map_batches(texts_df.where(is_short), count_unchunked, schema)
    pending_df = materialize(texts_df.where(~is_short), "long-texts")
    while not pending_df.isEmpty():
        encoded_df = _encode_chunks(pending_df, tokenizer, chunk_chars, overlap)
        merged_df = materialize(_merge_chunk_counts(encoded_df), "spliced-counts")
        counts_df = counts_df.unionByName(
            pending_df.drop("text").join(merged_df, "doc_id")
        )
        if merged_df.count() == pending_df.count():
            break
        pending_df = materialize(
            pending_df.join(merged_df, "doc_id", "left_anti"), "long-texts"
        )
        overlap *= OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 2 * overlap)
    return counts_df


def _encode_chunks(
    texts_df: DataFrame, tokenizer: str, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and the safe split points nearest each of its boundaries."""

    def split_into_chunks(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            for doc_id, text in zip(*batch.to_pydict().values(), strict=True):
                starts = range(0, len(text), chunk_chars)
                offsets = [max(start - overlap, 0) for start in starts]
                ends = [start + chunk_chars + overlap for start in starts]
                chunks = [
                    text[offset:end] for offset, end in zip(offsets, ends, strict=True)
                ]
                boundaries = starts[1:]
                yield [doc_id] * len(starts), offsets, [None, *boundaries], [
                    *boundaries,
                    None,
                ], chunks

    def encode_chunk(chunk: dict) -> tuple:
        model = _load_tokenizer(tokenizer)
        text = chunk["text"]
        offset = chunk["origin"]
        ids, starts = model.encode(text)
        # A character encoded as multiple tokens only has a boundary before the first one.
        token_boundaries = 1 + np.flatnonzero(starts[1:] > starts[:-1])

        def find_split_points(chunk_boundary: int | None) -> list[tuple]:
            if chunk_boundary is None:
                return []
            distances = abs(offset + starts[token_boundaries] - chunk_boundary)
            nearest = token_boundaries[np.argsort(distances, kind="stable")]
            split_points = (
                ((offset + starts[i], ids[i - 1], ids[i]), i)
                for i in nearest[: np.count_nonzero(distances < overlap)].tolist()
                if model.never_joins(text, starts[i], ids[i - 1], ids[i])
            )
            return list(islice(split_points, SPLIT_POINTS_PER_BOUNDARY))

        chunk_boundaries = chunk["head_seam"], chunk["tail_seam"]
        return (
            chunk["doc_id"],
            *chunk_boundaries,
            len(ids),
            *map(find_split_points, chunk_boundaries),
        )

    def encode_batch(batch: pa.RecordBatch) -> Sequence:
        return list(map(list, zip(*map(encode_chunk, batch.to_pylist()), strict=True)))

    chunks_df = map_partitions(
        texts_df.select("doc_id", "text"), split_into_chunks, _CHUNK_SCHEMA
    )
    return map_batches(
        chunks_df.repartition("doc_id", "origin"), encode_batch, _ENCODED_CHUNK_SCHEMA
    )


def _merge_chunk_counts(encoded_df: DataFrame) -> DataFrame:
    """Sum the token counts of each document whose chunks share a split point at every boundary."""
    doc_window = Window.partitionBy("doc_id").orderBy(asc_nulls_first("head_seam"))
    # Count this chunk's tokens before the split point, minus the next chunk's tokens before it,
    # so that the overlap is not counted twice.
    net_tokens_expr = """
        IF(tail_seam IS NULL, tokens,
           map_from_entries(tail)[joint] - map_from_entries(next_head)[joint])"""
    return (
        encoded_df.withColumn("next_head", lead("head").over(doc_window))
        .withColumn(
            "joint", array_min(array_intersect("tail.joint", "next_head.joint"))
        )
        .withColumn("own", expr(net_tokens_expr))
        .groupBy("doc_id")
        .agg(
            F.sum("own").alias("n_tokens"),
            F.count("*").alias("n_chunks"),
            every(col("own").isNotNull()).alias("aligned"),
        )
        .where("aligned")
        .drop("aligned")
    )


class _SentencePieceTokenizer:
    """Wraps a SentencePiece model, which only merges characters that are adjacent in some piece."""

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        self.pieces = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        self.adjacent = {pair for piece in self.pieces for pair in pairwise(piece)}

    def count(self, texts: pa.Array) -> list[int]:
        return [len(self.model.encode(text)) for text in texts.to_pylist()]

    def encode(self, text: str) -> tuple[list[int], np.ndarray]:
        encoding = self.model.encode(text, out_type="offset_mapping")
        return encoding["ids"], np.array(
            [start for start, _ in encoding["offsets"]], np.int64
        )

    def never_joins(
        self, text: str, position: int, left_id: int, right_id: int
    ) -> bool:
        return (self.pieces[left_id][-1], self.pieces[right_id][0]) not in self.adjacent


class _HuggingFaceTokenizer:
    """Wraps a Hugging Face tokenizer, which never merges across pre-tokenizer boundaries."""

    def __init__(self, path: str) -> None:
        self.encoder = load_encoder(path)

    def count(self, texts: pa.Array) -> np.ndarray:
        return np.diff(self.encoder.encode(texts)[1])

    def encode(self, text: str) -> tuple[list[int], np.ndarray]:
        encoding = self.encoder.tokenizer.encode(text, add_special_tokens=False)
        return encoding.ids, np.array(
            [start for start, _ in encoding.offsets], np.int64
        )

    def never_joins(
        self, text: str, position: int, left_id: int, right_id: int
    ) -> bool:
        before = text[position - 1].encode()
        after = text[position : position + 2].encode()
        splits = word_boundaries(np.frombuffer(before + after, np.uint8))
        # A tokenizer that strips spaces starts its token one character after the split.
        return self.encoder.splits_words and (
            splits[len(before)] or before == b" " and splits[0]
        )


@functools.lru_cache(maxsize=1)
def _load_tokenizer(path: str) -> _SentencePieceTokenizer | _HuggingFaceTokenizer:
    return (
        _SentencePieceTokenizer(path)
        if path.endswith(".model")
        else _HuggingFaceTokenizer(path)
    )
