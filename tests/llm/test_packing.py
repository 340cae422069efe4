"""Tests for sequence packing: token placement, packing efficiency and the least-squares plan."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    library,
    random_sentence,
    make_dirty_documents,
)
from tests.rows import df_from_tuples, values
from tillhouse.llm.corpus import read_table
from tillhouse.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_to_sequences,
)
from tillhouse.llm.packing_plan import Pack, plan_packs, solve_repeats
from tillhouse.llm.queries import sequence_packing
from tillhouse.llm.subwords import tokenizer_file

TOKENIZER_NAME = "word_bpe_49k.json"


def test_solver_finds_optimal_plan_where_greedy_packing_fails():
    histogram = np.bincount([4] * 100 + [3] * 200 + [7], minlength=11)
    packs = plan_packs(histogram, depth=3)
    assert packs == [Pack((4, 3, 3), 100, solved=True), Pack((7,), 1, solved=False)]


@pytest.mark.parametrize("seed", range(8))
def test_repeat_counts_are_optimal_and_plan_covers_all_pieces(seed):
    rng = np.random.default_rng(seed)
    histogram = rng.integers(0, 10 ** (1 + seed), 41) * (rng.random(41) < 0.8)
    histogram[0] = 0
    strategies = np.array(
        [c for c in combinations_with_replacement(range(41), 3) if sum(c) == 40]
    )
    matrix = np.array(
        [np.bincount(row, minlength=41) for row in strategies]
    ) * np.arange(41)
    repeats = solve_repeats(strategies, histogram)
    gradient = matrix @ (repeats @ matrix - histogram * np.arange(41)) / histogram.max()
    assert (
        repeats.min() >= 0
        and gradient.min() > -1e-4
        and abs(gradient[repeats > 0]).max() < 1e-4
    )

    packs = plan_packs(histogram, depth=3)
    packed_counts = sum(
        pack.repeats * np.bincount(pack.lengths, minlength=41) for pack in packs
    )
    assert (packed_counts == histogram).all() and max(
        sum(pack.lengths) for pack in packs
    ) <= 40


def test_edge_cases_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_sentence(0, 8000),
        "a " * 49,
        *(random_sentence(n, n % 25) for n in range(80)),
    ]
    pieces_df = split_into_pieces(
        make_dirty_documents(spark, texts),
        tokenizer_file(TOKENIZER_NAME),
        end_id=2,
        window=50,
    )
    assigned_df = assign_to_sequences(pieces_df, window=50)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(assigned_df, 50, pad_id=7).collect()
    }
    restored = defaultdict(list)
    offsets = defaultdict(list)
    columns = "doc_id", "start", "length", "sequence_id", "offset"
    for doc_id, start, length, sequence_id, offset in values(assigned_df, *columns):
        assert start == len(restored[doc_id]) and length > 0
        ids = np.frombuffer(sequences[sequence_id].ids, "<u4")
        restored[doc_id] += ids[offset : offset + length].tolist()
        offsets[sequence_id].append(offset)
    assert restored == {
        n: [*library(TOKENIZER_NAME)(text or ""), 2] for n, text in enumerate(texts)
    }
    assert sum(row.n_tokens for row in sequences.values()) == sum(
        map(len, restored.values())
    )
    for seq_id, row in sequences.items():
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * (
            50 - row.n_tokens
        )
        assert row.boundaries == sorted(offsets[seq_id])


def test_equal_length_pieces_are_assigned_in_doc_id_order(spark, small_batches):
    pieces_df = df_from_tuples(
        spark, [(n, 0, 30) for n in range(200)], "doc_id long, start long, length long"
    )
    assigned_df = assign_to_sequences(pieces_df.repartition(3), window=100, sizes=16)
    assert collect_by_doc_id(assigned_df, "sequence_id", "offset") == {
        n: (n // 3, n % 3 * 30) for n in range(200)
    }


def test_sample_corpus_packs_with_little_padding(spark, sample_dir):
    texts = collect_by_doc_id(read_table(spark, sample_dir, "documents"), "text")
    tokens_by_doc = {
        doc_id: np.array([*library(TOKENIZER_NAME)(text), 2], "<u4")
        for doc_id, text in texts.items()
    }
    seq_lengths = Counter()
    for piece in sequence_packing(spark, sample_dir).orderBy("offset").collect():
        token_ids = tokens_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start :][: piece.length].tobytes()
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(token_ids),
            seq_lengths[piece.sequence_id],
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= 4096
    )
    assert (
        seq_lengths.total()
        == sum(map(len, tokens_by_doc.values()))
        > 0.985 * 4096 * len(seq_lengths)
    )


def test_handles_empty_input(spark):
    pieces_df = split_into_pieces(
        documents(spark, []), tokenizer_file(TOKENIZER_NAME), end_id=2, window=50
    )
    assert assemble_sequences(assign_to_sequences(pieces_df, 50), 50).collect() == []
