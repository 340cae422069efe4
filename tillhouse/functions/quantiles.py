"""Exact quantiles computed as aggregates over a histogram.

Each input row has a group key, a value, a weight column with the value's frequency, and the
``<weight>_before`` and ``<weight>_total`` columns added by ``operators.ordered.running_totals``.
Unlike Spark's built-in exact percentile, these do not buffer a group's values in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when


def _value_at(value_column: str, weight_column: str, position: Column) -> Column:
    start = col(f"{weight_column}_before")
    return F.max(
        when(
            (start <= position) & (position < start + col(weight_column)),
            col(value_column),
        )
    )


def interpolated_quantile(
    value_column: str, weight_column: str, percent: int
) -> Column:
    """Linearly interpolate the value at zero-based position ``percent / 100 * (n - 1)``."""
    position_x100 = f"({weight_column}_total - 1) * {percent}"
    lower = _value_at(value_column, weight_column, expr(f"{position_x100} DIV 100"))
    upper = _value_at(
        value_column, weight_column, expr(f"({position_x100} + 99) DIV 100")
    )
    fraction = expr(f"max({position_x100} % 100) / 100")
    return when(lower == upper, lower).otherwise(lower + fraction * (upper - lower))


def discrete_quantile(value_column: str, weight_column: str, percent: int) -> Column:
    """Return the smallest value with at least ``percent`` percent of values at or below it."""
    return _value_at(
        value_column,
        weight_column,
        expr(f"({weight_column}_total * {percent} + 99) DIV 100 - 1"),
    )
