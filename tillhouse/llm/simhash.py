"""SimHash fingerprinting and multi-index Hamming distance search as DataFrame operations.

See Charikar (2002), and Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing"
(2012).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    when,
)

from tillhouse.llm.tasks import broadcast_if_small
from tillhouse.session import materialize

BITS = 63
# The (start bit, width) of each fingerprint block.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 12), (51, 12))


class PackedBitCounter:
    """Sums, for each bit position, the weights of the hashed features with that bit set.

    Three counters are packed into a BIGINT so that one addition or comparison covers all three. If
    ``most_weight``, the maximum total weight, is too large for that, each gets its own BIGINT.
    """

    def __init__(self, most_weight: int) -> None:
        self.width = BITS // 3 if most_weight < 1 << BITS // 3 else BITS
        self._ones = lit(sum(1 << bit for bit in range(0, BITS, self.width))).cast(
            "long"
        )

    def votes(self, feature: Column, weight: Column) -> list[Column]:
        """Return the ``width`` packed counter increments for one feature."""
        shifted = (shiftright(feature, shift) for shift in range(self.width))
        return [weight * bits.bitwiseAND(self._ones) for bits in shifted]

    def fingerprint(self, sums: Sequence[Column], total_weight: Column) -> Column:
        """Build the fingerprint by setting each bit whose counter exceeds half ``total_weight``."""
        top_bit = self.width - 1
        # Adding this bias sets a counter's top bit if and only if it holds a majority.
        bias = ((1 << top_bit) - 1 - shiftright(total_weight, 1)) * self._ones
        majority_bits = (
            shiftright(votes + bias, top_bit).bitwiseAND(self._ones) for votes in sums
        )
        return reduce(
            Column.bitwiseOR, map(shiftleft, majority_bits, range(self.width))
        )


def join_by_hamming_distance(
    probe_df: DataFrame, indexed_df: DataFrame, radius: int
) -> DataFrame:
    """Return each pair of rows whose ``fingerprint`` differs in at most ``radius`` bits, once.

    Each block gets a Hamming radius, chosen so that exceeding it in every block takes more than
    ``radius`` differing bits. The index expands each block to all values within its radius, so an
    equi-join finds every matching pair. Pairs are deduplicated by keeping the first matching block,
    and the fingerprints are replaced with a ``distance`` column.
    """
    block_radii = [
        (radius - block_index) // len(BLOCKS) for block_index in range(len(BLOCKS))
    ]
    flip_masks = [
        [mask for mask in range(1 << width) if mask.bit_count() <= block_radius]
        for (_, width), block_radius in zip(BLOCKS, block_radii, strict=True)
    ]
    masks_by_block = from_json(lit(str(flip_masks)), "array<array<long>>")
    lookup_df = (
        indexed_df.withColumnRenamed("fingerprint", "indexed")
        .select("*", posexplode(array(*_blocks(col("indexed")))).alias("block", "bits"))
        .withColumn("flip", explode(masks_by_block[col("block")]))
        .withColumn("bits", col("bits").bitwiseXOR(col("flip")))
        .drop("flip")
    )
    differing_bits = col("fingerprint").bitwiseXOR(col("indexed"))
    matching_blocks = [
        when(bit_count(bits) <= block_radii[block_index], block_index)
        for block_index, bits in enumerate(_blocks(differing_bits))
    ]
    join_keys = posexplode(array(*_blocks(col("fingerprint")))).alias("block", "bits")
    return (
        probe_df.select("*", join_keys)
        .join(
            broadcast_if_small(materialize(lookup_df, "hamming-index")),
            ["block", "bits"],
        )
        .withColumn("distance", bit_count(differing_bits))
        .where(
            (col("distance") <= radius) & (col("block") == coalesce(*matching_blocks))
        )
        .drop("block", "bits", "fingerprint", "indexed")
    )


def _blocks(bits: Column) -> list[Column]:
    return [
        shiftright(bits, start).bitwiseAND((1 << width) - 1) for start, width in BLOCKS
    ]
