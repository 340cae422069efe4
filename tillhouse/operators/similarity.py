"""Find strings within a small edit distance of each other without comparing all pairs.

See Li et al., "Pass-Join" (2011): if a string is split into ``k + 1`` segments, ``k`` edits leave
at least one intact at nearly the same position. Joining on segments therefore misses no match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, length, levenshtein

from tillhouse.operators.skew import tiled_join


def similar_texts(
    df: DataFrame, block_key: Sequence[str], text_col: str, max_edits: int
) -> DataFrame:
    """Pair the distinct strings that share a blocking key and are at most ``max_edits`` apart.

    Each pair appears once, as ``text_a``, ``text_b`` and ``distance``. Self-pairs are included.
    """
    texts = df.select(*block_key, col(text_col).alias("text")).distinct()
    num_segments = max_edits + 1
    start = f"INT(size * segment DIV {num_segments})"
    segment_length = f"INT(size * (segment + 1) DIV {num_segments}) - {start}"
    segment_index = expr(f"explode(sequence(0, {max_edits}))")

    shorter = (
        texts.select("*", length("text").alias("size"), segment_index.alias("segment"))
        .withColumn("piece", expr(f"substr(text, {start} + 1, {segment_length})"))
        .withColumnRenamed("text", "text_a")
    )
    # At least one intact segment has at most ``segment`` edits before it and the rest after it.
    length_diff = "length(text) - size"
    edits_after = f"({max_edits} - segment)"
    shifts = (
        f"sequence(greatest(-segment, {length_diff} - {edits_after}), "
        f"least(segment, {length_diff} + {edits_after}))"
    )
    sizes = f"sequence(greatest(length(text) - {max_edits}, 0), length(text))"
    longer = (
        texts.withColumn("size", explode(expr(sizes)))
        .withColumn("segment", segment_index)
        .withColumn("shift", explode(expr(shifts)))
        .where(f"{start} + shift >= 0")
        .withColumn(
            "piece", expr(f"substr(text, {start} + shift + 1, {segment_length})")
        )
        .withColumnRenamed("text", "text_b")
    )
    distance = levenshtein("text_a", "text_b", max_edits)
    return (
        tiled_join(shorter, longer, [*block_key, "size", "segment", "piece"])
        .where("size < length(text_b) OR text_a <= text_b")
        .select(*block_key, "text_a", "text_b", distance.alias("distance"))
        .where("distance >= 0")
        .distinct()
    )
