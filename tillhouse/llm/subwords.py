"""Subword ids from a ``tokenizers`` file, asking the library only once for each word.

Tokenizers of the usual kind split a text into words before they merge bytes, so the ids of a text
are the ids of its fragments, one after the other. Most fragments have been seen before.
"""

from __future__ import annotations

import codecs
import functools
import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import from_binary, from_lists, lengths_to_offsets, to_lists

CACHE_BYTES = 40 << 20
FRAGMENTS_PER_CALL = 2048

_GAP, _SOLID, _LETTER, _STOP = 1, 2, 4, 8
# Every UTF-8 encoded white-space character beyond ASCII begins with one of these bytes.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BYTE_CLASSES = bytes(
    _GAP * (byte in b" \n")
    + _SOLID * (byte > 0x20 and byte not in _WHITESPACE_LEAD_BYTES)
    + _LETTER * bytes([byte]).isalpha()
    + _STOP * (byte in b".,")
    for byte in range(256)
)
# Latin, Greek and Cyrillic letters after at most one blank: byte-level splitting leaves them whole.
_SINGLE_WORD_PATTERN = (
    r"\A ?[A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\x{24F}\x{3A3}-\x{3CE}\x{400}-\x{45F}]+\z"
)
# A byte-level vocabulary spells unprintable bytes as the characters from 256 on.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
_PROBE_TEXT = "One, two.Three  it's 4.5 é.\nA \n\nb\t c,d e... 'f' (g).\r\nH ,i"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary in ``folder`` or ``$TOKENIZER_DIR``; executors need it there too."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def word_boundaries(content: np.ndarray) -> np.ndarray:
    """For each UTF-8 byte, whether a word-splitting tokenizer always starts a token there.

    That holds at the last blank or line break before a word, and at a full stop or comma after an
    ASCII letter.
    """
    kinds = np.frombuffer(content.tobytes().translate(_BYTE_CLASSES), np.uint8)
    before, after = kinds[:-1], kinds[1:]
    boundaries = np.zeros(len(kinds), bool)
    boundaries[:-1] = (before & _GAP != 0) & (after & _SOLID != 0)
    boundaries[1:] |= (before & _LETTER != 0) & (after & _STOP != 0)
    return boundaries


class Encoder:
    """Gives exactly the library's ids, without added special tokens, truncation or padding.

    A tokenizer that does not split at ``word_boundaries`` is given whole texts instead.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # A task owns one core.
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.splits_words = self._splits_words()
        self.spells_bytes = self._spells_bytes()
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id`` if given, and their offsets."""
        if self.splits_words:
            fragments, first_fragments = _split_into_fragments(texts)
            coded = fragments.dictionary_encode()
            ids, offsets = from_lists(
                self._recall(coded.dictionary).take(coded.indices)
            )
            offsets = offsets[first_fragments]
        else:
            ids, offsets = from_lists(self._ask_library(texts))
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _recall(self, fragments: pa.Array) -> pa.ListArray:
        """The ids of distinct fragments. A full cache forgets its later, and so rarer, half."""
        found = pc.index_in(self._known, value_set=fragments)
        hits = found.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(fragments)) == 0)
        new = fragments.take(misses)
        new_ids = self._encode_fragments(new)
        ids = pa.concat_arrays([self._known_ids.filter(found.is_valid()), new_ids])

        full = self._known.nbytes + self._known_ids.nbytes > CACHE_BYTES
        kept = len(self._known) // 2 if full else len(self._known)
        self._known = pa.concat_arrays([self._known[:kept], new])
        self._known_ids = pa.concat_arrays([self._known_ids[:kept], new_ids])
        return ids.take(_invert_permutation(np.concatenate([hits, misses])))

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Single words go straight to the library's model; splitting them again costs more."""
        if not self.spells_bytes:
            return self._ask_library(fragments)
        single = pc.match_substring_regex(fragments, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words = np.flatnonzero(single)
        others = np.flatnonzero(~single)
        parts = self._ask_model(fragments.take(words)), self._ask_library(
            fragments.take(others)
        )
        return pa.concat_arrays(parts).take(
            _invert_permutation(np.concatenate([words, others]))
        )

    def _ask_model(self, words: pa.Array) -> pa.ListArray:
        content, offsets = from_binary(words, "u1")
        spelled, _ = codecs.charmap_decode(
            content.tobytes(), "strict", _BYTE_TO_UNICODE
        )
        tokenize = self.tokenizer.model.tokenize
        ids = []
        ends = [0]
        for start, end in pairwise(offsets.tolist()):
            ids += [token.id for token in tokenize(spelled[start:end])]
            ends.append(len(ids))
        return to_lists(np.array(ids, np.uint32), np.array(ends))

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        parts = [pa.array([], pa.list_(pa.uint32()))]
        for start in range(0, len(texts), FRAGMENTS_PER_CALL):
            some = texts[start : start + FRAGMENTS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            encodings = self.tokenizer.encode_batch_fast(
                some.tolist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat = np.fromiter(chain.from_iterable(ids), np.uint32)
            parts.append(to_lists(flat, lengths_to_offsets(list(map(len, ids)))))
        return pa.concat_arrays(parts)

    def _splits_words(self) -> bool:
        normalizer = self.tokenizer.normalizer
        splitter = self.tokenizer.pre_tokenizer

        def fragments(text: str) -> list[str]:
            return _split_into_fragments(pa.array([text]))[0].to_pylist()

        def words(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [word for word, _ in splitter.pre_tokenize_str(normalized)]

        added = self.tokenizer.get_added_tokens_decoder().values()
        spanning = [
            it
            for it in added
            if it.lstrip or it.rstrip or set(it.content) & set(" \n.,")
        ]
        if splitter is None or spanning:
            return False
        return words(_PROBE_TEXT) == [
            word for part in fragments(_PROBE_TEXT) for word in words(part)
        ]

    def _spells_bytes(self) -> bool:
        """Whether all that happens to a single word before the model is the spelling of bytes."""
        splitter = self.tokenizer.pre_tokenizer
        added = self.tokenizer.get_added_tokens_decoder().values()
        return (
            self.tokenizer.normalizer is None
            and isinstance(splitter, ByteLevel)
            and not splitter.add_prefix_space
            and not any(token.content.isalpha() for token in added)
        )


@functools.lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """This process's encoder, whose cache serves one task after another."""
    return Encoder(path)


def vocabulary_size(path: str) -> int:
    """One more than the largest id of a tokenizer."""
    return max(Tokenizer.from_file(path).get_vocab().values()) + 1


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def _split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The fragments of all texts, and the offsets of each text's fragments."""
    content, offsets = from_binary(texts, "u1")
    boundaries = np.append(word_boundaries(content), False)
    boundaries[offsets - 1] = (
        False  # A text's last blank does not lead the next text's word.
    )
    boundaries[offsets] = True
    cuts = np.flatnonzero(boundaries)
    buffers = [None, pa.py_buffer(cuts), pa.py_buffer(content)]
    fragments = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, buffers)
    return fragments, np.searchsorted(cuts, offsets)
