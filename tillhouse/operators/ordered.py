"""Order-dependent transformations that stay parallel when group sizes are heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from tillhouse.session import materialize


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the window group limit before the shuffle, so each task emits at most
    ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    """Add ``<weight>_before``, the sum over a group's preceding rows, and ``<weight>_total``.

    A plain window would sort each group in one task. Instead, rows are range-partitioned by the
    sort order and summed per partition, so the group-level window sees only one subtotal per
    partition. Ties in ``order_by`` are ordered arbitrarily. Its values must be deterministic
    across task retries, so round a floating-point sum before ordering by it.
    """
    # Range bounds are sampled, so materialize the partitions before two branches depend on them.
    partitioned = df.repartitionByRange(*group_by, *order_by)
    sliced = materialize(
        partitioned.withColumn("slice_no", spark_partition_id()), "slices"
    )
    slice_key = struct(*group_by, "slice_no").alias("slice")

    def sum_before(window: Window, weight: str) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(weight).over(preceding), lit(0))

    by_group = Window.partitionBy(*group_by)
    offsets = (
        sliced.groupBy(*group_by, "slice_no")
        .agg(*(F.sum(weight).alias(weight) for weight in weights))
        .select(
            slice_key,
            *(
                sum_before(by_group.orderBy("slice_no"), w).alias(f"{w}_before")
                for w in weights
            ),
            *(F.sum(w).over(by_group).alias(f"{w}_total") for w in weights),
        )
    )
    by_slice = Window.partitionBy("slice").orderBy(*order_by)
    return (
        sliced.select("*", slice_key)
        .join(offsets, "slice")
        .withColumns(
            {
                f"{w}_before": col(f"{w}_before") + sum_before(by_slice, w)
                for w in weights
            }
        )
        .drop("slice", "slice_no")
    )
