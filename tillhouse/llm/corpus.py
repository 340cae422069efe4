"""Read and normalize document tables for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, max_by, struct, to_json


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def deduplicate_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Keep the full row with the lexicographically greatest text for each non-null ``doc_id``.

    Checks the IDs first to avoid shuffling the text when there are no duplicates.
    """
    valid_df = docs_df.where(col("doc_id").isNotNull())
    if valid_df.select("doc_id").groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_df
    struct_df = valid_df.select(struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", to_json("row")))
    return struct_df.groupBy("row.doc_id").agg(max_row.alias("row")).select("row.*")


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by ID, with null text as an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_doc_id(
        docs_df.select(col("doc_id").cast("long"), text.alias("text"))
    )


def fold(num_folds: int) -> Column:
    """Assign each document a zero-based fold from the CRC-32 of its ID as a decimal string."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
