"""Score toxicity using weak supervision.

Word-list and pattern labeling functions (``voters``) vote on every training document. A generative
model (``label_model``) estimates their accuracies and correlations from their agreement, and turns
the votes into soft labels. A logistic regression is then fitted to those soft labels. Ground-truth
labels are optional: they extend the word lists (``lexicon``) and anchor the label model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, shiftrightunsigned, xxhash64

from tillhouse.llm.arrays import from_lists, hash_strings, lengths_to_offsets, to_lists
from tillhouse.llm.corpus import select_texts
from tillhouse.llm.label_model import UNLABELLED, LabelModel, sigmoid
from tillhouse.llm.lexicon import mine_lexicon
from tillhouse.llm.tasks import broadcast_if_small, map_batches
from tillhouse.llm.voters import WordListCounts, voter_names
from tillhouse.session import materialize

NUM_WORD_FEATURES = 1 << 16
PRIOR_LOG_ODDS = -3.0
L2_PENALTY = 0.1
GRADIENT_STEPS = 200

_ROWS_PER_BATCH = 1000
_NUM_SUMMARY_FEATURES = 6
_NUM_FEATURES = _NUM_SUMMARY_FEATURES + NUM_WORD_FEATURES


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the mined ``lexicon``, the label model and the classifier ``weights``."""

    lexicon: list[str]
    label_model: LabelModel
    weights: np.ndarray

    def voter_accuracies(self) -> dict[str, float]:
        """Return each labeling function's estimated accuracy when it does not abstain."""
        return dict(
            zip(voter_names(), self.label_model.accuracies.tolist(), strict=True)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's toxicity ``score`` from 0 to 1, based only on its text.

        Null or empty text is scored like any non-abusive text. Long texts are not truncated. Rows
        with a null id are dropped, ids are deduplicated, and extra columns are ignored. Empty input
        returns no rows.
        """

        def score_batch(batch: pa.RecordBatch) -> Sequence:
            features = _extract_features(WordListCounts(batch["text"], self.lexicon))
            return batch["doc_id"], _predict(self.weights, *features)

        return map_batches(select_texts(docs), score_batch, "doc_id long, score double")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    classifier_rows: int = 10_000,
) -> ToxicityModel:
    """Fit a model on ``docs`` and optional ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    The lexicon is mined from all labeled documents, and the label model is fitted on the votes for
    all documents. Only the classifier uses a sample, of at most ``classifier_rows`` documents.
    Null labels are ignored, and conflicting labels resolve to toxic. If ``docs`` is empty, the
    model gives every text the same low score.
    """
    texts_df, lexicon = select_texts(docs), []
    if labels is None:
        texts_df = texts_df.withColumn("label", lit(UNLABELLED))
    else:
        labeled_df = labels.select("doc_id", col("toxic").cast("int")).where(
            "toxic IN (0, 1)"
        )
        labeled_df = labeled_df.groupBy("doc_id").agg(F.max("toxic").alias("label"))
        labeled_df = broadcast_if_small(materialize(labeled_df, "labels"))
        lexicon = mine_lexicon(texts_df.join(labeled_df, "doc_id"))
        texts_df = texts_df.join(labeled_df, "doc_id", "left").fillna(
            {"label": UNLABELLED}
        )

    def compute_votes(batch: pa.RecordBatch) -> Sequence:
        votes = np.column_stack(
            list(WordListCounts(batch["text"], lexicon).votes().values())
        )
        return batch["doc_id"], batch["label"], list(map(bytes, votes.astype(np.uint8)))

    votes_df = materialize(
        map_batches(texts_df, compute_votes, "doc_id long, label int, votes binary"),
        "votes",
    )
    patterns = votes_df.groupBy("votes", "label").count().toArrow()
    patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
    counts = patterns["count"].to_numpy()
    known_labels = patterns["label"].to_numpy()
    label_model = LabelModel.fit(_to_vote_matrix(patterns), counts, known_labels)

    sample_df = broadcast(
        _sample_by_hash(votes_df.drop("label"), classifier_rows, int(counts.sum()))
    )
    weights = _fit_classifier(texts_df.join(sample_df, "doc_id"), lexicon, label_model)
    pa.default_memory_pool().release_unused()
    return ToxicityModel(lexicon, label_model, weights)


def _fit_classifier(
    sample_df: DataFrame, lexicon: list[str], label_model: LabelModel
) -> np.ndarray:
    """Fit classifier weights on sampled texts, using the label model's posteriors as targets."""

    def featurize(batch: pa.RecordBatch) -> Sequence:
        columns, values, offsets = _extract_features(
            WordListCounts(batch["text"], lexicon)
        )
        targets = label_model.posterior(_to_vote_matrix(batch))
        return targets, to_lists(columns, offsets), to_lists(values, offsets)

    schema = "target double, columns array<int>, values array<float>"
    sample = map_batches(sample_df, featurize, schema).toArrow()
    columns, offsets = from_lists(sample["columns"].combine_chunks())
    values, _ = from_lists(sample["values"].combine_chunks())
    return _fit_logistic(columns, values, offsets, sample["target"].to_numpy())


def _to_vote_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    votes = np.frombuffer(b"".join(rows["votes"].to_pylist()), np.uint8)
    return votes.reshape(-1, len(voter_names()))


def _sample_by_hash(df: DataFrame, sample_size: int, n_rows: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest hashes, prefiltering to shrink the sort."""
    unit_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    return (
        df.where(unit_hash * n_rows < 2 * sample_size + 100)
        .orderBy(unit_hash)
        .limit(sample_size)
    )


def _extract_features(
    counts: WordListCounts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return CSR columns, values and offsets for the summary features, then the hashed words."""
    words, n_docs = counts.words, len(counts.texts)
    is_abusive = counts.is_listed | counts.is_mined

    def compute_density(word_mask: np.ndarray) -> np.ndarray:
        """Return smoothed hits per 100 words, capped so that they cannot dominate other features."""
        return np.minimum(100 * counts.hits(word_mask) / (words.lengths + 100), 1.5)

    summary = np.column_stack(
        [
            np.ones(n_docs),
            np.minimum(np.log1p(words.lengths) / 8, 1),
            np.minimum(counts.hits(is_abusive, distinct=True), 3) / 3,
            *map(compute_density, (counts.is_listed, counts.is_mined, is_abusive)),
        ]
    )
    word_columns = _NUM_SUMMARY_FEATURES + (
        hash_strings(words.vocabulary) % NUM_WORD_FEATURES
    ).astype(np.int32)
    n_distinct = np.bincount(words.document, minlength=n_docs)
    row_starts = np.repeat(lengths_to_offsets(n_distinct)[:-1], _NUM_SUMMARY_FEATURES)
    columns = np.insert(
        word_columns[words.word],
        row_starts,
        np.tile(np.arange(_NUM_SUMMARY_FEATURES), n_docs),
    )
    values = np.insert(
        (n_distinct[words.document] + 25) ** -0.5, row_starts, summary.ravel()
    )
    return (
        columns,
        values.astype(np.float32),
        lengths_to_offsets(n_distinct + _NUM_SUMMARY_FEATURES),
    )


def _predict(
    weights: np.ndarray, columns: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return sigmoid(
        PRIOR_LOG_ODDS + np.add.reduceat(weights[columns] * values, offsets[:-1])
    )


def _fit_logistic(
    columns: np.ndarray, values: np.ndarray, offsets: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Minimize the cross-entropy against soft ``targets`` by accelerated gradient descent."""
    lipschitz_bound = float(values @ values) / 4 + L2_PENALTY
    weights = prev_weights = np.zeros(_NUM_FEATURES)
    for step in range(GRADIENT_STEPS):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        gradient = L2_PENALTY * lookahead
        for start in range(0, len(targets), _ROWS_PER_BATCH):
            batch_offsets = offsets[start : start + _ROWS_PER_BATCH + 1]
            batch = slice(batch_offsets[0], batch_offsets[-1])
            errors = _predict(
                lookahead,
                columns[batch],
                values[batch],
                batch_offsets - batch_offsets[0],
            )
            errors -= targets[start : start + _ROWS_PER_BATCH]
            gradient_terms = np.repeat(errors, np.diff(batch_offsets)) * values[batch]
            gradient += np.bincount(columns[batch], gradient_terms, _NUM_FEATURES)
        weights, prev_weights = lookahead - gradient / lipschitz_bound, weights
    return weights
