"""Normalization of names, emails, phone numbers and free text."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

MIN_PHONE_DIGITS = 7


def normalize_email(column: str) -> Column:
    """Trim an email and lowercase its ASCII letters; return null if it has no ``@``."""
    normalized = translate(
        trim(column), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return when(col(column).contains("@"), normalized)


def normalize_phone(column: str) -> Column:
    """Strip non-digits from a phone number; return null if too short to identify a person."""
    digits = regexp_replace(column, "[^0-9]+", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def normalize_name(column: str) -> Column:
    """Strip accents from a name, then lowercase and trim it."""

    # Spark has no built-in function for Unicode decomposition.
    @arrow_udf("string")
    def to_nfd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, form="NFD")

    return trim(lower(regexp_replace(to_nfd(column), r"\p{M}+", "")))


def may_need_nfc(text: Column) -> Column:
    """Check for code points at or above U+0300. Text without them is already in NFC."""
    return text.rlike(r"[^\x00-\u02FF]")


def normalize_nfc(column: str) -> Column:
    """Normalize text to Unicode NFC."""

    @arrow_udf("string")
    def to_nfc(texts: pa.Array) -> pa.Array:
        normalized = [
            text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return to_nfc(column)


def distinct_words(column: str) -> Column:
    """Return an array of the distinct lowercased words in a text."""
    return array_distinct(regexp_extract_all(lower(column), lit(r"[\p{L}\p{M}]+"), 0))
