"""Entry points that each run one operator on a corpus directory and return per-document results.

A corpus directory contains ``documents.parquet``, plus ``labels.parquet`` and ``benchmark.parquet``
for the jobs that need them. Texts and token ids are reported as digests, so two runs can be
compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from tillhouse.llm.corpus import fold, read_table, select_texts
from tillhouse.llm.decontamination import detect_contamination
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.line_dedup import build_keep_bitmaps, filter_lines
from tillhouse.llm.lm_scoring import TokenizedCorpus, train_language_model
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.packing import ID_BYTES, split_into_pieces, assign_to_sequences
from tillhouse.llm.records import read_records, write_records
from tillhouse.llm.subwords import tokenizer_file
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.toxicity import fit_toxicity
from tillhouse.llm.unigram import unigram_scores
from tillhouse.session import scratch_folder

SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.3


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the document to keep in each group of exact duplicates, and add the text's SHA-256."""
    docs = read_table(spark, data_dir, "documents")
    digests = select_texts(docs).select(
        "doc_id", _sha256(col("text")).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped per document, and add the remaining text's SHA-256."""
    docs = read_table(spark, data_dir, "documents")
    bitmaps = build_keep_bitmaps(docs, min_length=20, min_documents=3)
    digest = _sha256(filter_lines(col("text"), col("keep_bitmap"))).alias("kept_sha256")
    return (
        select_texts(docs)
        .join(bitmaps, "doc_id")
        .select("doc_id", "n_lines", "n_dropped", digest)
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    return detect_contamination(docs, read_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding a 25% ``held_out`` split from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = fold(4) == 2
    model = fit_toxicity(
        docs.where(~is_held_out), read_table(spark, data_dir, "labels")
    )
    prediction = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the attention and unigram models.

    A 10% ``held_out`` split is excluded from training.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = fold(10) == 0
    corpus = TokenizedCorpus.of(docs, tokenizer_file("byte_bpe_50k.json"))
    scores = train_language_model(corpus.where(~is_held_out)).score(corpus)
    baseline = unigram_scores(docs, docs.where(~is_held_out))
    return baseline.join(scores, "doc_id").select(
        "doc_id",
        is_held_out.alias("held_out"),
        *baseline.columns[1:],
        "score",
        "n_subwords",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents longer than one sequence."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))
    is_over_limit = (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", is_over_limit)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, and return each piece's sequence and offset."""
    docs = read_table(spark, data_dir, "documents")
    pieces = split_into_pieces(
        docs, tokenizer_file("word_bpe_49k.json"), EOS_TOKEN_ID, SEQUENCE_TOKENS
    )
    digest = crc32("ids").alias("ids_crc32")
    piece_digests = pieces.select("doc_id", "start", "length", digest, "doc_tokens")
    return assign_to_sequences(piece_digests, SEQUENCE_TOKENS)


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token records, then read them back and summarize each record."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = scratch_folder(spark, "records")
    write_records(docs, output_dir, tokenizer_file("byte_bpe_50k.json"), EOS_TOKEN_ID)
    return read_records(spark, output_dir).selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {ID_BYTES} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def _sha256(text: Column) -> Column:
    return sha2(text.cast("binary"), 256)
