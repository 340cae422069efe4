"""Column helpers for missing values, monetary amounts and row fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, zeroifnull
from pyspark.sql.types import DataType, DoubleType, FloatType, StructField

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_floating(data_type: DataType) -> bool:
    """Return whether the type is floating point and can therefore hold NaN and infinity."""
    return isinstance(data_type, (DoubleType, FloatType))


def is_missing(field: StructField) -> Column:
    """Check for null or NaN. Empty strings do not count as missing."""
    identifier = quoted(field.name)
    nan_clause = f" OR isnan({identifier})" if is_floating(field.dataType) else ""
    return expr(f"{identifier} IS NULL{nan_clause}")


def is_infinite(column: str) -> Column:
    """Check for positive or negative infinity."""
    return F.abs(column) == float("inf")


def round_amount(amount: Column) -> Column:
    """Round an amount to six decimals to remove float noise that depends on summation order."""
    return F.round(amount, 6)


def sum_in_cents(column: str) -> Column:
    """Sum amounts as decimals and round the total half up to two places; 0 if there are none.

    Decimal sums are exact and order-independent. Amounts too large for the decimal type are
    summed as doubles.
    """
    fits_decimal = F.abs(column) < 1e13
    decimal_sum = F.sum(when(fits_decimal, col(column)).cast("decimal(28, 14)"))
    overflow_sum = F.sum(when(~fits_decimal, col(column)))
    return zeroifnull(F.round(decimal_sum, 2).cast("double")) + zeroifnull(overflow_sum)


def fingerprint(columns: Sequence[str], nullable: bool = True) -> list[Column]:
    """Return two 64-bit hashes of ``columns``, aliased as ``FINGERPRINT_COLUMNS``.

    Comparing rows by this 128-bit fingerprint avoids shuffling long strings. Null equals null
    and NaN equals NaN. Spark's hash skips nulls, so a null flag for each column is hashed too.
    Pass ``nullable=False`` to omit the flags when the columns are known to have no nulls.
    """
    hash_inputs = [quoted(name) for name in columns]
    if nullable:
        hash_inputs += [f"isnull({name})" for name in hash_inputs]
    return [
        expr(f"xxhash64({seed}, {', '.join(hash_inputs)})").alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]
