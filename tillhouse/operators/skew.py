"""Joins and row expansions that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.session import shuffle_tasks

ROWS_PER_TILE = 500
REPEATS_PER_CHUNK = 100_000


def detach_key(rows: DataFrame, *key: str) -> DataFrame:
    """Return the same rows with their partitioning by ``key`` hidden from the planner.

    Adaptive query execution (AQE) splits a skewed join key only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. Use this on an aggregate
    that is joined on its grouping key, or on a join that is then grouped by its join key.
    """
    return rows.withColumns({name: coalesce(name, name) for name in key})


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Perform a salted inner join for keys that can be skewed on both sides.

    Such keys have a small input and a huge output, which AQE does not detect. Each side is salted
    into buckets (strips), and every pair of left and right buckets is joined as a separate tile.
    The tiles are distributed across the session's number of shuffle partitions.
    """
    key, salts = list(key), ["left_strip", "right_strip"]
    sides = left.select(*key, lit(True).alias("is_left")).union(
        right.select(*key, lit(False))
    )
    counts = {
        "left_strip": count_if("is_left"),
        "right_strip": count_if(~col("is_left")),
    }
    skewed_keys = (
        sides.groupBy(*key)
        .agg(*(ceil(n / rows_per_tile).alias(name) for name, n in counts.items()))
        .where("left_strip > 1 OR right_strip > 1")
        .transform(detach_key, *key)
    )

    def add_salt(rows: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return (
            rows.join(skewed_keys, key, "left")
            .fillna(1, salts)
            .where(col(other_salt_col) > 0)
            .withColumn(salt_col, pmod(xxhash64(*rows.columns), col(salt_col)))
            .withColumn(
                other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
            )
            .repartition(shuffle_tasks(rows.sparkSession), *key, *salts)
        )

    return (
        add_salt(left, *salts)
        .join(add_salt(right, *salts[::-1]), key + salts)
        .drop(*salts)
    )


def repeat_rows(
    rows: DataFrame,
    num_repeats: Column,
    index_col: str,
    per_chunk: int = REPEATS_PER_CHUNK,
) -> DataFrame:
    """Repeat each row ``num_repeats`` times, numbered from 0 in ``index_col``.

    Repeats are distributed across tasks in chunks, so one row can expand to billions.
    """
    chunk_starts = explode(sequence(lit(0), num_repeats - 1, lit(per_chunk)))
    chunk_end = least(col("chunk_start") + per_chunk, num_repeats)
    repeat_index = explode(sequence("chunk_start", chunk_end - 1))
    return (
        rows.where(num_repeats > 0)
        .withColumn("chunk_start", chunk_starts)
        .repartition(shuffle_tasks(rows.sparkSession), "chunk_start", *rows.columns)
        .withColumn(index_col, repeat_index)
        .drop("chunk_start")
    )
