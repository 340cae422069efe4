"""Cleansing rules that turn bronze rows into sales and identify rejected rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, count, explode, expr, lit, when

from tillhouse.functions.dates import event_time, parse_date_strict
from tillhouse.functions.values import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    is_floating,
    is_missing,
    quoted,
)
from tillhouse.operators.skew import repeat_rows


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column. Empty strings are kept."""
    return rows.dropna(how="any")


def keep_positive(rows: DataFrame, column: str = "total_amount") -> DataFrame:
    """Keep rows whose ``column`` is above zero. Spark orders NaN above every number."""
    return rows.where(col(column) > 0)


def drop_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Drop exact duplicates. With a ``batch_id`` column, deduplication is per batch."""
    return rows.distinct()


def valid_rows(rows: DataFrame) -> DataFrame:
    """Return complete rows with a positive total, including duplicates."""
    return keep_positive(drop_incomplete(rows))


def cleanse(rows: DataFrame) -> DataFrame:
    """Return the sales in ``rows``: complete, deduplicated rows with a positive total."""
    return drop_duplicate_rows(valid_rows(rows))


def cleanse_for_reading(rows: DataFrame) -> DataFrame:
    """Return the same sales as ``cleanse``, optimized for queries that use only a few columns.

    Deduplicating on ``txn_id`` and the row fingerprint lets the optimizer prune unused columns
    before the shuffle.
    """
    hashed = valid_rows(rows).select("*", *fingerprint(rows.columns, nullable=False))
    return hashed.dropDuplicates([*FINGERPRINT_COLUMNS, "txn_id"]).drop(
        *FINGERPRINT_COLUMNS
    )


def _with_parsed_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    # Without the explode, predicate pushdown would inline the parsing and evaluate it twice.
    return rows.withColumn(name, explode(array(value))).where(f"{name} IS NOT NULL")


def with_sale_date(sales: DataFrame) -> DataFrame:
    """Add the parsed ``sale_date``, dropping sales without a valid date."""
    return _with_parsed_column(sales, "sale_date", parse_date_strict("txn_date"))


def with_sale_time(sales: DataFrame) -> DataFrame:
    """Add the UTC timestamp ``sold_at``, dropping sales without a valid date and time."""
    return _with_parsed_column(sales, "sold_at", event_time("txn_date", "txn_time"))


def is_incomplete(rows: DataFrame) -> Column:
    """Return a predicate matching the rows that ``drop_incomplete`` removes."""
    conditions = [f"{quoted(field.name)} IS NULL" for field in rows.schema]
    float_cols = (field.name for field in rows.schema if is_floating(field.dataType))
    conditions += [f"isnan({quoted(name)})" for name in float_cols]
    return expr(" OR ".join(conditions))


def missing_columns(rows: DataFrame) -> Column:
    """Return the comma-separated names of a row's null or NaN columns, in schema order."""
    return concat_ws(
        ",", *(when(is_missing(field), field.name) for field in rows.schema)
    )


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Return exactly the rows ``cleanse`` drops, with ``reject_reason`` and ``missing_columns``."""
    incomplete = is_incomplete(rows)
    invalid = rows.where(incomplete | (col("total_amount") <= 0)).withColumns(
        {
            "reject_reason": when(incomplete, "missing_value").otherwise(
                "non_positive_total"
            ),
            "missing_columns": missing_columns(rows),
        }
    )
    duplicates = extra_duplicates(valid_rows(rows)).withColumns(
        {"reject_reason": lit("duplicate"), "missing_columns": lit("")}
    )
    return invalid.unionByName(duplicates)


def extra_duplicates(rows: DataFrame) -> DataFrame:
    """Return ``n - 1`` of every ``n`` identical rows, shuffling them as one row and a count."""
    counts = rows.groupBy(*rows.columns).agg(count("*").alias("copies"))
    return repeat_rows(counts, col("copies") - 1, "copy_no").drop("copies", "copy_no")
