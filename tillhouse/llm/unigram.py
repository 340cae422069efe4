"""A word unigram model, used as the baseline for language model scores.

The vocabulary grows with the corpus, so it stays in a DataFrame. Frequent words would cause join
skew, so a bounded set of them is broadcast for map-side lookup, and only rare words are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit, log10, octet_length

from tillhouse.llm.arrays import normalize_to_bytes, to_binary, to_lists
from tillhouse.llm.corpus import select_texts
from tillhouse.llm.tasks import Batches, map_partitions, coalesce_batches
from tillhouse.session import materialize

# End-of-document token. Words are never empty, so it cannot collide with one.
END = ""
FREQUENT_VOCAB_BYTES = 8 << 20
# Tasks pre-aggregate about this many bytes of words at a time to emit fewer partial counts.
COUNTED_BYTES = 48 << 20

_PARTIAL_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_frequent long, log_counts double, rare array<string>"
)


def unigram_scores(
    docs: DataFrame,
    training_docs: DataFrame,
    smoothing: float = 0.1,
    frequent_bytes: int = FREQUENT_VOCAB_BYTES,
) -> DataFrame:
    """Return each document's ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    Tokens are the words, with A-Z lowercased, plus one end token. The score is their log10
    probability under the smoothed counts of ``training_docs``, with one extra entry shared by all
    out-of-vocabulary words. ``frequent_bytes`` limits the size of the broadcast vocabulary and does
    not affect the results.

    Null or empty text has only the end token. Long texts are not truncated. Rows with a null id are
    dropped, ids are deduplicated, and extra columns are ignored. Either input may be empty.
    """
    partial_counts_df = map_partitions(
        select_texts(training_docs), _count_words, "word string, count long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
        "word-counts",
    )
    total_tokens, vocab_size, frequent_words = _summarize_counts(
        counts_df, frequent_bytes
    )
    lookup = docs.sparkSession.sparkContext.broadcast(frequent_words)

    def score_frequent(batch: pa.RecordBatch) -> Sequence:
        tokens, codes, offsets = _tokenize(batch["text"])
        match_indices = pc.index_in(lookup.value["word"], value_set=tokens)
        counts = np.zeros(len(tokens))
        counts[match_indices.drop_null().to_numpy()] = lookup.value["count"].filter(
            match_indices.is_valid()
        )
        rare_indices = np.flatnonzero((counts == 0).take(codes))
        rare_offsets = np.searchsorted(rare_indices, offsets)
        log_counts = np.where(counts > 0, np.log10(counts + smoothing), 0)
        return (
            batch["doc_id"],
            np.diff(offsets),
            np.diff(offsets - rare_offsets),
            np.add.reduceat(log_counts.take(codes), offsets[:-1]),
            to_lists(tokens.take(codes[rare_indices]), rare_offsets),
        )

    scored_df = map_partitions(
        select_texts(docs),
        lambda batches: map(score_frequent, coalesce_batches(batches)),
        _PARTIAL_SCORE_SCHEMA,
    )
    partial_scores_df = materialize(scored_df, "word-scores")
    rare_scores_df = (
        partial_scores_df.select("doc_id", explode("rare").alias("word"))
        .join(counts_df, "word")
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") + smoothing)).alias("rare_log_counts"),
        )
    )
    n_tokens = col("n_tokens")
    n_known = col("n_frequent") + col("n_rare")
    score = (
        col("log_counts")
        + col("rare_log_counts")
        + (n_tokens - n_known) * math.log10(smoothing)
        - n_tokens * math.log10(total_tokens + smoothing * (vocab_size + 1))
    )
    return (
        partial_scores_df.join(rare_scores_df, "doc_id", "left")
        .fillna(0)
        .select(
            "doc_id",
            n_tokens,
            n_known.alias("n_known"),
            lit(total_tokens).cast("long").alias("train_tokens"),
            score.alias("base_score"),
        )
    )


def _space_terminated_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts, each with its trailing space, and the text offsets."""
    content, offsets = normalize_to_bytes(texts)
    word_offsets = np.append(0, np.flatnonzero(content == 0x20) + 1)
    return to_binary(content, word_offsets).view(pa.string()), np.searchsorted(
        word_offsets, offsets
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, the dictionary code of each occurrence, and the text offsets."""
    words, offsets = _space_terminated_words(texts)
    dict_encoded = words.dictionary_encode()
    codes = np.insert(
        dict_encoded.indices.to_numpy(), offsets[1:], len(dict_encoded.dictionary)
    )
    tokens = pa.concat_arrays(
        [pc.ascii_rtrim_whitespace(dict_encoded.dictionary), pa.array([END])]
    )
    return tokens, codes, offsets + np.arange(len(offsets))


def _count_words(batches: Batches) -> Iterator[Sequence]:
    def aggregate_counts(parts: list[pa.Array]) -> Sequence:
        words, counts = pc.value_counts(pa.chunked_array(parts)).flatten()
        return pc.ascii_rtrim_whitespace(words), counts

    buffer, n_docs = [], 0
    for batch in batches:
        buffer.append(_space_terminated_words(batch["text"])[0])
        n_docs += batch.num_rows
        if sum(words.nbytes for words in buffer) >= COUNTED_BYTES:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)
    if n_docs:
        yield [END], [n_docs]


def _summarize_counts(
    counts_df: DataFrame, frequent_bytes: int
) -> tuple[int, int, pa.Table]:
    """Return total tokens, vocabulary size, and the top word counts within ``frequent_bytes``."""
    entry_bytes = octet_length("word") + 12
    log2_buckets = (
        counts_df.groupBy(length(F.bin("count")).alias("bits"))
        .agg(
            F.sum("count").alias("tokens"),
            count("*").alias("words"),
            F.sum(entry_bytes).alias("size"),
        )
        .collect()
    )
    cutoff_bits = 0
    while (
        sum(bucket.size for bucket in log2_buckets if bucket.bits > cutoff_bits)
        > frequent_bytes
    ):
        cutoff_bits += 1
    frequent_words = (
        counts_df.where(col("count") >= 1 << cutoff_bits).toArrow().combine_chunks()
    )
    return (
        sum(b.tokens for b in log2_buckets),
        sum(b.words for b in log2_buckets),
        frequent_words,
    )
