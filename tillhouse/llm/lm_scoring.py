"""Train a causal self-attention language model and score documents by log probability.

Each epoch reads every token once, over a few rounds. In each round, every task trains a copy of the
weights on its partition of that round's documents, and the copies are averaged (McDonald et al.,
"Distributed Training Strategies for the Structured Perceptron", 2010). The weights therefore
depend slightly on the partitioning; for fixed weights, a score depends only on the document text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tillhouse.llm.arrays import from_binary, normalize_to_bytes, to_binary
from tillhouse.llm.attention import Adam, Network, ModelConfig, WindowBatch
from tillhouse.llm.corpus import select_texts
from tillhouse.llm.subwords import load_encoder, vocabulary_size
from tillhouse.llm.tasks import (
    Batches,
    map_batches,
    map_partitions,
    coalesce_batches,
    sum_over_partitions,
)
from tillhouse.session import materialize

BATCH_TOKENS = 7000
# Scoring batch size in tokens. It does not affect the scores.
SCORING_TOKENS = 40_000
# (percent of documents, learning rate) per round. Early rounds are short, because model copies
# that diverge too far from a random initialization cannot be averaged.
TRAINING_SCHEDULE = ((4, 0.03), (12, 0.03), (28, 0.02), (56, 0.01))


@dataclass(frozen=True)
class TokenizedCorpus:
    """Tokenized documents: ``rows`` has ``doc_id`` and binary ``ids``, all below ``vocabulary``."""

    rows: DataFrame
    vocabulary: int

    @classmethod
    def of(cls, docs: DataFrame, tokenizer: str) -> TokenizedCorpus:
        """Tokenize and materialize the documents, appending an EOS id unused by the tokenizer.

        Whitespace is normalized and A-Z is lowercased first, so neither affects the score.

        Null or blank text yields only the EOS id. Long texts are not truncated. Rows with a null
        ``doc_id`` are dropped, the rest are deduplicated on it, and other columns are ignored.
        """
        eos_id = vocabulary_size(tokenizer)

        def tokenize_partition(batches: Batches) -> Iterator[Sequence]:
            for batch in coalesce_batches(batches):
                ids, offsets = load_encoder(tokenizer).encode(
                    _normalize_texts(batch["text"]), eos_id
                )
                yield batch["doc_id"], to_binary(
                    ids.astype(_id_type(eos_id + 1)), offsets
                )

        tokenized = map_partitions(
            select_texts(docs), tokenize_partition, "doc_id long, ids binary"
        )
        return cls(materialize(tokenized, "subwords"), eos_id + 1)

    def where(self, condition) -> TokenizedCorpus:
        """Filter the corpus by a condition on ``doc_id``."""
        return replace(self, rows=self.rows.where(condition))


@dataclass(frozen=True)
class LanguageModel:
    """Trained ``weights`` and the mapping from token ids to the model's output symbols.

    ``symbol`` holds each id's symbol, and ``log_share`` its log probability given that symbol.
    Every id seen in training has a dedicated symbol. Unseen ids are spread evenly over the
    remaining symbols, so the probabilities of all ids still sum to 1.
    """

    shape: ModelConfig
    weights: np.ndarray
    symbol: np.ndarray
    log_share: np.ndarray

    def score(self, corpus: TokenizedCorpus) -> DataFrame:
        """Return each document's ``n_subwords`` and ``score``, its total log10 probability."""

        def score_batch(batch: pa.RecordBatch) -> Sequence:
            ids, offsets = from_binary(batch["ids"], _id_type(len(self.symbol)))
            return (
                batch["doc_id"],
                np.diff(offsets),
                self.log10_probabilities(ids, offsets),
            )

        return map_batches(
            corpus.rows, score_batch, "doc_id long, n_subwords long, score double"
        )

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the log10 probability of each document in a batch.

        After the first window, every token has at least ``shape.overlap`` tokens of context.
        """
        network = Network(self.shape, self.weights)
        symbols = self.symbol.take(ids)
        windows = WindowBatch.over(
            symbols, offsets, self.shape.window, self.shape.overlap
        )
        doc_log_probs = np.add.reduceat(self.log_share.take(ids), offsets[:-1])
        for batch in windows.in_order(SCORING_TOKENS):
            window_log_probs = network.log_probabilities(batch).sum(axis=1, dtype=float)
            doc_log_probs += np.bincount(
                batch.document, window_log_probs, len(doc_log_probs)
            )
        return doc_log_probs / np.log(10)


def train_language_model(
    corpus: TokenizedCorpus,
    config: ModelConfig = ModelConfig(),
    epochs: int = 1,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the whole corpus. An empty corpus yields a nearly uniform model.

    The softmax in ``config`` is expanded to fit every token id in the corpus, plus one symbol for
    unseen ids.
    """
    counts = _count_token_ids(corpus)
    config = config.holding(int(np.count_nonzero(counts)) + 1)
    model = LanguageModel(
        config, config.initial_weights(seed), *_build_symbol_mapping(counts, config)
    )
    for epoch in range(epochs):
        bucket = pmod(xxhash64("doc_id", lit(seed + epoch)), lit(100))
        first_bucket = 0
        for percent, learning_rate in TRAINING_SCHEDULE:
            model = _train_round(
                corpus.where(bucket.between(first_bucket, first_bucket + percent - 1)),
                model,
                learning_rate,
            )
            first_bucket += percent
    return model


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.ascii_rtrim_whitespace(
        to_binary(*normalize_to_bytes(texts)).view(pa.string())
    )


def _train_round(
    corpus: TokenizedCorpus, model: LanguageModel, learning_rate: float
) -> LanguageModel:
    def train_partition(batches: Batches) -> np.ndarray:
        # A plain copy would keep the unpickled dtype object, for which ``np.add.at`` is very slow.
        weights = model.weights.astype(np.float32)
        optimizer = Adam(Network(model.shape, weights), learning_rate)
        n_tokens = 0
        for batch in batches:
            ids, offsets = from_binary(batch["ids"], _id_type(len(model.symbol)))
            windows = WindowBatch.over(
                model.symbol.take(ids), offsets, model.shape.window, overlap=0
            )
            for minibatch in windows.in_batches(BATCH_TOKENS):
                optimizer.step(minibatch)
            n_tokens += len(ids)
        return n_tokens * np.append(optimizer.network.weights.astype(float), 1)

    *weighted_sums, n_tokens = sum_over_partitions(
        corpus.rows, train_partition, len(model.weights) + 1
    )
    return (
        replace(model, weights=(weighted_sums / n_tokens).astype(np.float32))
        if n_tokens
        else model
    )


def _count_token_ids(corpus: TokenizedCorpus) -> np.ndarray:
    vocab_size = corpus.vocabulary

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(vocab_size)
        for batch in batches:
            counts += np.bincount(
                from_binary(batch["ids"], _id_type(vocab_size))[0], minlength=vocab_size
            )
        return counts

    return sum_over_partitions(corpus.rows, count_partition, vocab_size)


def _build_symbol_mapping(
    counts: np.ndarray, config: ModelConfig
) -> tuple[np.ndarray, np.ndarray]:
    rank = np.argsort(np.argsort(-counts, kind="stable"))
    n_seen = np.count_nonzero(counts)
    oov_symbols = n_seen + (rank - n_seen) % (config.symbols - n_seen)
    symbols = np.where(rank < n_seen, rank, oov_symbols).astype(
        _id_type(config.symbols)
    )
    smoothed_counts = counts + 0.01
    return symbols, np.log(
        smoothed_counts / np.bincount(symbols, smoothed_counts)[symbols]
    )


def _id_type(vocab_size: int) -> str:
    return "<u2" if vocab_size <= 1 << 16 else "<u4"
