"""Shingle sets and their b-bit MinHash signatures (Li and König, "b-Bit Minwise Hashing", 2010)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, lit, shiftrightunsigned

from tillhouse.llm.arrays import hash_strings, sorted_distinct, split_words

SHINGLES_PER_STEP = 512
MISS_PROBABILITY = 1e-8


@dataclass(frozen=True)
class MinHash:
    """``bands`` times ``rows`` minima over shingles of ``words`` words, keeping ``bits`` of each.

    With the defaults a signature has 40 bytes, and two sets of similarity 0.85 share no band with
    a probability of 7 in a billion (3 in a million at 0.8).
    """

    words: int = 5
    bands: int = 32
    rows: int = 5
    bits: int = 2
    seed: int = 1

    def __post_init__(self) -> None:
        if 32 % self.bits or self.minima * self.bits % 64:
            raise ValueError(
                "The bits must divide 32, and all minima must fill 64-bit words."
            )

    @property
    def minima(self) -> int:
        """The number of hash functions."""
        return self.bands * self.rows

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each text's distinct shingles as sorted 64-bit hashes; fewer words make one shingle."""
        words, offsets = split_words(texts)
        hashes = hash_strings(words.dictionary)[words.indices.to_numpy()]
        shingles = _hash_ngrams(hashes, self.words)
        for start, end in pairwise(offsets.tolist()):
            if end - start >= self.words:
                yield sorted_distinct(shingles[start : end - self.words + 1])
            else:
                yield _hash_ngrams(hashes[start:end], max(end - start, 1))

    def minima_of(self, shingles: np.ndarray) -> np.ndarray:
        """The least 32-bit multiply-shift hash of a set under each hash function."""
        least = np.full(self.minima, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), SHINGLES_PER_STEP):
            hashed = (
                shingles[start : start + SHINGLES_PER_STEP, None] * self._multipliers
            )
            np.minimum(least, hashed.min(axis=0), out=least)
        return least >> 32

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """For each row of minima, a 64-bit key per band."""
        banded = minima.reshape(-1, self.bands, self.rows)
        keys = self._multipliers[: self.bands]
        for row in range(self.rows):
            keys = _splitmix64(keys + banded[:, :, row])
        return keys

    def pack(self, minima: np.ndarray) -> np.ndarray:
        """For each row of minima, their low bits side by side in 64-bit words."""
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = (minima % (1 << self.bits)).reshape(len(minima), -1, len(shifts))
        return np.bitwise_or.reduce(low_bits << shifts, axis=2)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The estimated similarity of one packed signature to each of the others."""
        differing = signature ^ others
        for shift in self._fold_shifts:
            differing |= differing >> shift
        return self._corrected(
            np.bitwise_count(differing & self._lowest_bits).sum(axis=-1)
        )

    def estimate_column(self, left: Column, right: Column) -> Column:
        """The same estimate for two columns of signatures."""
        mask = int(self._lowest_bits.astype(np.int64))
        mismatches = lit(0)
        for word in range(self.minima * self.bits // 64):
            differing = left[word].bitwiseXOR(right[word])
            for shift in self._fold_shifts:
                differing = differing.bitwiseOR(shiftrightunsigned(differing, shift))
            mismatches += bit_count(differing.bitwiseAND(mask))
        return self._corrected(mismatches)

    def lowest_estimate(self, similarity: float) -> float:
        """An estimate that sets this similar fall below with at most ``MISS_PROBABILITY``."""
        differ = (1 - similarity) * (1 - 2.0**-self.bits)
        n = self.minima
        mismatches, tail = n + 1, 0.0
        while tail <= MISS_PROBABILITY:
            mismatches -= 1
            tail += (
                math.comb(n, mismatches)
                * differ**mismatches
                * (1 - differ) ** (n - mismatches)
            )
        return self._corrected(mismatches + 0.5)

    def _corrected(self, mismatches):
        """Different minima agree in their low bits by chance, which hides some mismatches."""
        return 1 - mismatches / (self.minima * (1 - 2.0**-self.bits))

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            _splitmix64(
                np.arange(1, self.minima + 1, dtype=np.uint64) + (self.seed << 32)
            )
            | 1
        )

    @cached_property
    def _fold_shifts(self) -> list[int]:
        return [1 << step for step in range(self.bits.bit_length() - 1)]

    @cached_property
    def _lowest_bits(self) -> np.uint64:
        return np.uint64(sum(1 << bit for bit in range(0, 64, self.bits)))


def _hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """An order-dependent hash of every ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    chained = np.zeros(count, np.uint64)
    for step in range(width):
        chained = _splitmix64(chained + hashes[step : step + count])
    return chained


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
