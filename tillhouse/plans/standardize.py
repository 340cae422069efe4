"""Build a standardized copy of silver, with typed dates and one canonical spelling per label.

This keeps reports from dropping dates in other formats or splitting groups on differences in
case, whitespace or Unicode normalization.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lower,
    min_by,
    regexp_replace,
    struct,
    trim,
)

from tillhouse.functions.dates import event_time, parse_date_strict
from tillhouse.functions.text import normalize_nfc, may_need_nfc
from tillhouse.operators.skew import detach_key
from tillhouse.schemas import BUSINESS_COLUMNS, DATE, LONG, STRING, TIMESTAMP, schema_of
from tillhouse.session import materialize
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.store import Store, Table

log = logging.getLogger(__name__)

LABEL_COLUMNS = ("city", "country", "category", "brand", "payment_method", "product_id")

STANDARDIZED_SALES = Table(
    "standard_sales",
    schema_of(BUSINESS_COLUMNS, sale_date=DATE, sold_at=TIMESTAMP, batch_id=LONG),
    ("txn_id",),
)

# Maps each replaced spelling to its canonical form and affected sale count. Single partition.
SPELLINGS = Table(
    "spellings",
    schema_of(
        column_name=STRING, spelling=STRING, standard=STRING, sales=LONG, edition=LONG
    ),
    ("column_name", "spelling"),
)


@dataclass(frozen=True)
class ParseFailureCounts:
    """Counts of sales with an unparseable date, and with a valid date but an unparseable time."""

    dates: int
    times: int


def normalize_strings(df: DataFrame) -> DataFrame:
    """Trim and NFC-normalize strings. Only the few rows that may need NFC go through Python."""
    string_cols = [field.name for field in df.schema if field.dataType == STRING]
    trimmed = df.withColumns({name: trim(name) for name in string_cols})
    needs_nfc = may_need_nfc(concat_ws("", *string_cols))
    normalized = trimmed.where(needs_nfc).withColumns(
        {c: normalize_nfc(c) for c in string_cols}
    )
    return trimmed.where(~needs_nfc).union(normalized)


def find_spelling_corrections(sales: DataFrame) -> DataFrame:
    """Map each non-canonical ``spelling`` to ``standard``, its most frequent case variant."""
    join_keys = ["column_name", "folded"]
    counts = (
        sales.unpivot([], list(LABEL_COLUMNS), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("sales"))
        .withColumn("folded", lower("spelling"))
    )
    most_frequent = min_by("spelling", struct(-col("sales"), "spelling")).alias(
        "standard"
    )
    canonical = detach_key(counts.groupBy(*join_keys).agg(most_frequent), *join_keys)
    return (
        counts.join(canonical, join_keys).where("spelling != standard").drop("folded")
    )


def with_typed_times(sales: DataFrame) -> DataFrame:
    """Add ``sale_date`` and ``sold_at``; also accept MM/dd/yyyy dates and times without seconds."""
    year_first = regexp_replace("txn_date", r"^(\d\d)/(\d\d)/(\d{4})\z", "$3-$1-$2")
    iso_cols = {
        "iso_date": regexp_replace(year_first, r" 00:00:00\z", ""),
        "iso_time": regexp_replace("txn_time", r"^\d\d:\d\d\z", "$0:00"),
    }
    parsed_cols = {
        "sale_date": parse_date_strict("iso_date"),
        "sold_at": event_time(*iso_cols),
    }
    return sales.withColumns(iso_cols).withColumns(parsed_cols).drop(*iso_cols)


def standardize(store: Store, sales: DataFrame) -> ParseFailureCounts:
    """Write the standardized sales and their spelling corrections; return parse failure counts."""
    df = materialize(normalize_strings(sales), "tidy-sales")
    corrections = materialize(find_spelling_corrections(df), "spellings")
    for name in LABEL_COLUMNS:
        lookup = corrections.where(col("column_name") == name)
        joined = df.join(
            lookup.select(col("spelling").alias(name), "standard"), name, "left"
        )
        df = joined.withColumn(name, coalesce("standard", name)).drop("standard")
    writes = [
        partial(store.write, STANDARDIZED_SALES, with_typed_times(df)),
        partial(store.write, SPELLINGS, corrections, [0]),
    ]
    store.commit_together(writes)
    failure_exprs = "count(*) - count(sale_date)", "count(sale_date) - count(sold_at)"
    return ParseFailureCounts(
        *store.read(STANDARDIZED_SALES).selectExpr(*failure_exprs).first()
    )


def silver_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all sales and return the resulting silver table."""
    store = Store.scratch(spark)
    failures = standardize(store, Dataset(spark, data_dir).sales())
    log.info(
        "%d dates and %d more times stayed unreadable.", failures.dates, failures.times
    )
    return store.read(STANDARDIZED_SALES).select(
        *BUSINESS_COLUMNS, "batch_id", "sale_date", "sold_at"
    )
