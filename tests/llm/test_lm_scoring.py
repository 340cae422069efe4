"""Test the attention model's numerics, windowing and training, and the unigram baseline."""

from __future__ import annotations

import math
import tracemalloc
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_sentence,
    make_dirty_documents,
    tokenize_words,
)
from tests.rows import df_from_tuples
from tillhouse.llm import unigram
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.attention import (
    WEIGHT_DECAY,
    Adam,
    Network,
    ModelConfig,
    WindowBatch,
)
from tillhouse.llm.corpus import read_table
from tillhouse.llm.lm_scoring import TokenizedCorpus, train_language_model
from tillhouse.llm.queries import language_model_scores
from tillhouse.llm.subwords import Encoder, tokenizer_file
from tillhouse.llm.unigram import unigram_scores

TINY_CONFIG = ModelConfig(width=4, window=6, overlap=2, classes=3, per_class=4)
BASELINE_COLUMNS = "n_tokens", "n_known", "train_tokens", "base_score"


@pytest.fixture
def network():
    return Network(
        TINY_CONFIG, 5 * TINY_CONFIG.initial_weights(seed=1).astype(np.float64)
    )


def random_documents(lengths):
    symbols = np.random.default_rng(1).integers(1, 12, sum(lengths))
    offsets = lengths_to_offsets(lengths)
    symbols[offsets[1:] - 1] = 0
    return symbols.astype(np.uint16), offsets


def next_symbol_probabilities(network, context):
    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum(axis=-1, keepdims=True)

    w = network.tensor
    x = w["embedding"][context]
    attention = softmax(x @ (x[-1] @ w["query"]) + w["distance"][: len(x)][::-1])
    hidden = x[-1] + np.maximum(attention @ x @ w["value"] + x[-1] @ w["direct"], 0)
    return (
        softmax(w["classes"] @ hidden)[:, None] * softmax(w["members"] @ hidden)
    ).ravel()


def expected_unigram_scores(texts, train_texts):
    counts = Counter(
        token for text in train_texts for token in [*tokenize_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scores = {}
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in [*tokenize_words(text), None]]
        score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        scores[doc_id] = (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
            pytest.approx(score),
        )
    return scores


def test_batched_windows_score_each_token_once_with_causal_context(network):
    lengths = [1, 2, 6, 7, 10, 11, 25]
    symbols, offsets = random_documents(lengths)
    totals = np.zeros(len(lengths))
    for batch in WindowBatch.over(symbols, offsets, window=6, overlap=2).in_batches(20):
        np.add.at(totals, batch.document, network.log_probabilities(batch).sum(axis=1))

    for total, doc_symbols in zip(
        totals, np.split(symbols, offsets[1:-1]), strict=True
    ):
        inputs, expected = [0, *doc_symbols], 0
        for i, symbol in enumerate(doc_symbols):
            context = inputs[max(i - 2, 0) // 4 * 4 : i + 1]
            expected += math.log(next_symbol_probabilities(network, context)[symbol])
        assert total == pytest.approx(expected)


def test_float32_probabilities_sum_to_one_and_approximate_reference(network):
    context = [0, 3, 7, 7, 1, 9]
    symbols = np.arange(TINY_CONFIG.symbols)
    inputs, targets = np.broadcast_arrays(context, symbols[:, None])
    batch = WindowBatch(symbols, inputs, targets, np.ones(inputs.shape, bool))
    float32_network = Network(TINY_CONFIG, network.weights.astype(np.float32))
    probs = np.exp(float32_network.log_probabilities(batch))
    assert probs.sum(axis=0) == pytest.approx(1, abs=1e-5)
    assert probs[:, -1] == pytest.approx(
        next_symbol_probabilities(network, context), rel=0.13
    )


def test_gradient_matches_finite_differences(network):
    batch = WindowBatch.over(*random_documents([9, 3, 14]), window=6, overlap=2)
    gradient = np.zeros_like(network.weights)
    base_log_prob = network.log_probabilities(batch, gradient).sum()
    for i, derivative in enumerate(gradient):
        network.weights[i] += 1e-7
        loss_delta = base_log_prob - network.log_probabilities(batch).sum()
        network.weights[i] -= 1e-7
        assert derivative == pytest.approx(loss_delta / 1e-7, abs=1e-4)


def test_block_size_does_not_affect_probabilities_or_gradient(network, monkeypatch):
    batch = WindowBatch.over(*random_documents([90, 3, 140]), window=6, overlap=2)
    full_gradient, blockwise_gradient = np.ones((2, len(network.weights)))
    expected = network.log_probabilities(batch, full_gradient)
    monkeypatch.setattr("tillhouse.llm.attention.BLOCK_LOGITS", 1)
    monkeypatch.setattr("tillhouse.llm.attention.BLOCK_TOKENS", 20)
    assert network.log_probabilities(batch, blockwise_gradient) == pytest.approx(
        expected
    )
    assert blockwise_gradient == pytest.approx(full_gradient)
    totals = np.zeros(3)
    for sub_batch in batch.in_order(100):
        np.add.at(
            totals, sub_batch.document, network.log_probabilities(sub_batch).sum(axis=1)
        )
    assert totals == pytest.approx(np.bincount(batch.document, expected.sum(axis=1)))


def test_training_step_does_not_materialize_all_logits():
    config = ModelConfig().holding(50_000)
    n_tokens = 20_000
    network = Network(config, config.initial_weights(seed=0))
    symbols = np.random.default_rng(1).integers(0, 50_000, n_tokens, np.uint16)
    batch = WindowBatch.over(
        symbols, lengths_to_offsets([n_tokens]), config.window, overlap=0
    )
    gradient = np.zeros_like(network.weights)
    tracemalloc.start()
    network.log_probabilities(batch, gradient)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 * n_tokens * config.classes


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_library_on_unicode_text(name):
    encoder = Encoder(tokenizer_file(name))
    texts = [f"{chr(n)}ab c{chr(n)}d {chr(n)} it's<|endoftext|>" for n in range(0x500)]
    ids, offsets = encoder.encode(pa.array(texts))
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize(("counted_bytes", "rows"), [(1, 5), (1000, 3)])
def test_word_counts_are_aggregated_across_batches_within_task(
    monkeypatch, counted_bytes, rows
):
    monkeypatch.setattr(unigram, "COUNTED_BYTES", counted_bytes)
    batch = pa.record_batch([[" One\ttwo  one", "", " \n"]], ["text"])
    partial_counts = pa.concat_tables(
        pa.table(list(columns), ["word", "count"])
        for columns in unigram._count_words([batch] * 2)
    )
    words, counts = (
        partial_counts.group_by("word")
        .aggregate([("count", "sum")])
        .to_pydict()
        .values()
    )
    assert dict(zip(words, counts, strict=True)) == {"one": 4, "two": 2, unigram.END: 6}
    assert len(partial_counts) == rows


def test_attention_learns_dependencies_beyond_previous_token():
    config = ModelConfig(window=8, classes=2, per_class=3)
    prefixes = np.random.default_rng(1).integers(1, 6, (12_000, 3))
    sequences = np.column_stack([prefixes, prefixes, np.zeros(len(prefixes))]).astype(
        np.uint16
    )
    windows = WindowBatch.over(
        sequences.ravel(), np.arange(len(sequences) + 1) * 7, window=8, overlap=0
    )
    *train_batches, held_out = windows.in_batches(256)
    optimizer = Adam(Network(config, config.initial_weights(seed=0)), rate=0.03)
    for batch in train_batches:
        optimizer.step(batch)
    assert np.exp(optimizer.network.log_probabilities(held_out)[:, 3:6].mean()) > 2 * (
        1 / 5
    )


def test_weight_decay_bounds_weights_under_constant_gradient(network, monkeypatch):
    monkeypatch.setattr(
        network, "log_probabilities", lambda _, gradient: gradient.fill(-1)
    )
    optimizer = Adam(network, rate=0.1)
    for _ in range(3000):
        optimizer.step(None)
    assert network.weights.max() < 1.01 / WEIGHT_DECAY


def test_tokenization_normalizes_ascii_case_and_whitespace(spark):
    docs = documents(
        spark, ["one two é", "  ONE\r\n\n\tTwo é ", "one two É", " \n", None]
    )
    ids = collect_by_doc_id(
        TokenizedCorpus.of(docs, tokenizer_file("byte_bpe_50k.json")).rows, "ids"
    )
    assert ids[0] == ids[1] != ids[2] and ids[3] == ids[4]


def test_scores_dirty_rows_and_ranks_in_distribution_text_higher(spark):
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    in_distribution_text = random_sentence(999, 200)
    train_docs = documents(spark, [random_sentence(seed, 600) for seed in range(150)])
    model = train_language_model(TokenizedCorpus.of(train_docs, tokenizer))
    assert np.bincount(model.symbol, np.exp(model.log_share)) == pytest.approx(1)

    scrambled_text = "".join(
        Random(1).sample(in_distribution_text, len(in_distribution_text))
    )
    texts = [
        *EDGE_CASE_TEXTS,
        in_distribution_text,
        scrambled_text,
        in_distribution_text,
        random_sentence(1000, 40_000),
    ]
    scores = model.score(
        TokenizedCorpus.of(make_dirty_documents(spark, texts), tokenizer)
    )
    actual = collect_by_doc_id(scores, "score", "n_subwords")
    per_token = [actual[doc_id][0] / actual[doc_id][1] for doc_id in range(len(texts))]
    assert all(-20 < score < 0 for score in per_token) and actual[0][1] == 1
    assert actual[0] == pytest.approx(actual[1]) and actual[7] == pytest.approx(
        actual[9]
    )
    assert per_token[7] > per_token[8] + 0.5 and abs(per_token[10] - per_token[7]) < 0.1


@pytest.mark.parametrize(("seen", "id_type"), [(3000, "<u2"), (70_000, "<u4")])
def test_each_training_token_id_maps_to_unique_symbol(spark, seen, id_type):
    df = df_from_tuples(
        spark,
        [(0, np.arange(seen, dtype=id_type).tobytes())],
        "doc_id long, ids binary",
    )
    corpus = TokenizedCorpus(df, seen + 1000)
    model = train_language_model(corpus)
    assert (np.bincount(model.symbol)[model.symbol[:seen]] == 1).all()
    share_totals = np.bincount(
        model.symbol, np.exp(model.log_share), model.shape.symbols
    )
    assert share_totals == pytest.approx(1)
    assert -20 < collect_by_doc_id(model.score(corpus), "score")[0] / seen < 0


@pytest.mark.parametrize("frequent_bytes", [0, 3000])
def test_unigram_scores_on_dirty_rows_are_independent_of_broadcast_size(
    spark, frequent_bytes
):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_sentence(1, 20_000),
                "ONE One é É",
                random_sentence(2, 50),
            ]
        )
    )
    docs = make_dirty_documents(spark, texts)
    scores = unigram_scores(
        docs, docs.where("doc_id < 8"), frequent_bytes=frequent_bytes
    )
    assert collect_by_doc_id(scores, *BASELINE_COLUMNS) == expected_unigram_scores(
        texts, [texts[doc_id] for doc_id in range(8)]
    )


def test_scores_sample_corpus_with_ten_percent_holdout(spark, sample_dir):
    texts = collect_by_doc_id(read_table(spark, sample_dir, "documents"), "text")
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 10 == 0}
    scores = language_model_scores(spark, sample_dir)
    actual = collect_by_doc_id(
        scores, *BASELINE_COLUMNS, "held_out", "score", "n_subwords"
    )
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    assert {
        doc_id: row[:4] for doc_id, row in actual.items()
    } == expected_unigram_scores(texts, train_texts)
    assert {doc_id for doc_id, row in actual.items() if row[4]} == held_out_ids
    total_score, n_subwords = np.sum(
        [actual[doc_id][5:] for doc_id in held_out_ids], axis=0
    )
    assert 10 ** (-total_score / n_subwords) < 150


def test_handles_empty_tables(spark):
    empty_docs = documents(spark, [])
    single_doc = documents(spark, ["one"])
    corpus = TokenizedCorpus.of(single_doc, tokenizer_file("byte_bpe_50k.json"))
    empty_corpus = TokenizedCorpus.of(empty_docs, tokenizer_file("byte_bpe_50k.json"))
    untrained_model = train_language_model(empty_corpus)
    assert -20 < collect_by_doc_id(untrained_model.score(corpus), "score")[0] < 0
    assert (
        untrained_model.score(empty_corpus).collect()
        == unigram_scores(empty_docs, single_doc).collect()
        == []
    )
    assert collect_by_doc_id(
        unigram_scores(single_doc, empty_docs), *BASELINE_COLUMNS
    ) == expected_unigram_scores({0: "one"}, [])
