"""Ragged arrays stored as flat values plus offsets, with conversions to and from Arrow."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_BYTE_NORMALIZATION_TABLE = bytes(
    0x20 if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_lists(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def iter_lists(values: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over the lists as views into ``values``."""
    return (values[start:end] for start, end in pairwise(offsets.tolist()))


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), offsets - offsets[0]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each list."""
    offsets_buf = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buf, pa.py_buffer(values)]
    )


def from_binary(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string array, reading its bytes as ``dtype``."""
    column = column.cast(pa.large_binary())
    _, offsets_buf, data_buf = column.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(memoryview(data_buf or b"")[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace, returning the words and offsets."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty).dictionary_encode(),
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def normalize_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ``split_words`` words, each followed by a space, as bytes and offsets."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, offsets = from_binary(pc.binary_join_element_wise(texts, empty, space), "u1")
    data = np.frombuffer(data.tobytes().translate(_BYTE_NORMALIZATION_TABLE), np.uint8)
    is_space = data == 0x20
    is_extra_space = is_space & np.append(True, is_space[:-1])
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(strings)
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]
