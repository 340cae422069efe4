"""Transformations for time series with at most one row per day or month.

The date range bounds such a series regardless of source data volume, so it fits in a window.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    expr,
    lag,
    last,
    lead,
    struct,
)


def fill_calendar(
    series: DataFrame,
    date_col: str,
    step: Literal["day", "month"],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Fill in missing days or months, with 0 for every measure.

    Each group spans from its own first date to the latest date across all groups.
    """
    measures = [
        name for name in series.columns if name != date_col and name not in group_by
    ]
    next_date = lead(date_col).over(Window.partitionBy(*group_by).orderBy(date_col))
    last_date = F.max(date_col).over(Window.partitionBy())
    return (
        series.withColumn("gap_end", coalesce(date_sub(next_date, 1), last_date))
        .withColumn(
            "filled", expr(f"explode(sequence({date_col}, gap_end, INTERVAL 1 {step}))")
        )
        .selectExpr(
            *group_by,
            f"filled AS {date_col}",
            *(f"IF(filled = {date_col}, {name}, 0) AS {name}" for name in measures),
        )
    )


def join_as_of(
    df: DataFrame, states: DataFrame, key: str, date_col: str, start_col: str
) -> DataFrame:
    """As-of join each row of ``df`` to its key's latest state with ``start_col`` <= ``date_col``.

    Both sides are unioned and sorted once, which avoids pairing a row with every state of its key.
    """
    attributes = [name for name in states.columns if name not in (key, start_col)]
    changes = states.select(
        key, col(start_col).alias(date_col), struct(*attributes).alias("change")
    )
    by_date = Window.partitionBy(key).orderBy(date_col)
    return (
        df.unionByName(changes, allowMissingColumns=True)
        .withColumn("state", last("change", ignorenulls=True).over(by_date))
        .where("change IS NULL")
        .select(*df.columns, "state.*")
    )


def number_runs(
    df: DataFrame, key: str, date_col: str, state_cols: Sequence[str], run_col: str
) -> DataFrame:
    """Number each key's runs of consecutive equal ``state_cols`` values, from 1, in ``run_col``."""
    by_date = Window.partitionBy(key).orderBy(date_col)
    state = struct(*state_cols)
    return (
        df.withColumn("starts_run", ~state.eqNullSafe(lag(state).over(by_date)))
        .withColumn(run_col, count_if("starts_run").over(by_date).cast("int"))
        .drop("starts_run")
    )
