"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Mapping
from functools import cache
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.rows import df_from_tuples
from tillhouse.llm.subwords import tokenizer_file

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wa zü".split()
_FOLD_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "row count key bucket score label votes ids start size tile words kept n_bytes".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Ünïcödé ΣΑΣ İ e\u0301 😀 𒀀\u00a0 \u3000  wide",
    "it's <|endoftext|> and <s> or <unk>, then\r\n\r\nmore.  ",
    "\x00nul\x0bvertical\x1cseparator",
]


def random_words(seed: int, count: int) -> list[str]:
    """Generate ``count`` synthetic words. Different seeds rarely share a word sequence."""
    rng = Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def random_sentence(seed: int, count: int) -> str:
    """Return the output of ``random_words`` joined with spaces."""
    return " ".join(random_words(seed, count))


def tokenize_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_FOLD_CASE))


@cache
def library(name: str) -> Callable[[str], list[int]]:
    """Return a reference full-text encoder for tokenizer ``name``, using its library directly."""
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_file(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def documents(spark: SparkSession, texts: Iterable | Mapping) -> DataFrame:
    """Create a documents DataFrame from an ID-to-text mapping, or from texts numbered from 0."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return df_from_tuples(spark, rows, "doc_id long, text string")


def make_dirty_documents(spark: SparkSession, texts: Iterable | Mapping) -> DataFrame:
    """Create a documents DataFrame with extra rows and columns that must not affect results.

    Each row gets an exact duplicate, a copy with a null ID and, if its text is non-empty,
    a copy with empty text.
    """
    df = documents(spark, texts)
    empty_text_df = df.where("text > ''").withColumn("text", lit(""))
    null_id_df = df.withColumn("doc_id", lit(None).cast("long"))
    extra_cols = {
        name: when(col("doc_id") % 2 == 0, name) for name in CONFLICTING_COLUMNS
    }
    return (
        df.union(df)
        .union(empty_text_df)
        .union(null_id_df)
        .coalesce(2)
        .withColumns(extra_cols)
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its value (a tuple for multiple columns), asserting IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    by_doc_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(by_doc_id) == len(rows)
    return by_doc_id
