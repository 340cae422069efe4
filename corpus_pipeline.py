"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``labels.parquet`` and
``benchmark.parquet``. Every stage except the last returns the filtered ``docs`` with all input
columns preserved, regardless of their names. Null and empty texts pass every filter, and long texts
are never truncated. Rows with a null ``doc_id`` are dropped, and rows that share a ``doc_id`` are
deduplicated by keeping the one with the maximum text. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tillhouse.llm.corpus import deduplicate_by_doc_id, read_table
from tillhouse.llm.decontamination import detect_contamination
from tillhouse.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.packing import split_into_pieces, assign_to_sequences
from tillhouse.llm.queries import EOS_TOKEN_ID, SEQUENCE_TOKENS, TOXICITY_THRESHOLD
from tillhouse.llm.subwords import tokenizer_file
from tillhouse.llm.tasks import broadcast_if_small
from tillhouse.llm.toxicity import fit_toxicity
from tillhouse.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the weakly supervised classifier flags as toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _exclude_documents(
        docs, model.score(docs).where(col("score") >= TOXICITY_THRESHOLD)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and boilerplate-only documents. Update ``n_chars`` if present."""
    cleaned_docs = apply_bitmaps(docs, build_keep_bitmaps(docs), keep_emptied=False)
    if "n_chars" not in docs.columns:
        return cleaned_docs
    return cleaned_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster (similarity threshold 0.8)."""
    return _exclude_documents(
        docs, find_near_duplicates(docs, threshold=0.8).where("NOT kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    contamination = detect_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_documents(docs, contamination.where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ``ids``, ``sequence_id`` and ``offset``."""
    pieces = split_into_pieces(
        docs, tokenizer_file("word_bpe_49k.json"), EOS_TOKEN_ID, SEQUENCE_TOKENS
    )
    return assign_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet``, each reading what the one before it stored."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _exclude_documents(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    rejected_ids = broadcast_if_small(
        materialize(rejected_docs.select("doc_id"), "rejected")
    )
    unique_docs = deduplicate_by_doc_id(docs)
    return unique_docs.join(
        rejected_ids, unique_docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
