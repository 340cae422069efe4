"""Tests for weakly supervised toxicity classification. All abusive texts are synthetic."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_sentence,
    make_dirty_documents,
)
from tests.rows import df_from_tuples
from tillhouse.llm.corpus import fold, read_table
from tillhouse.llm.label_model import ABSTAIN, CLEAN, TOXIC, UNLABELLED, LabelModel
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import fit_toxicity

INSULTS = ["idiot", "Moron!", "stupid,", "SCUM", "vile", "crap"]
SLANG = ["grxbla", "grxblo", "qwopz", "xyxxy"]


def make_toxic_text(seed, toxic_terms):
    return (
        f"{random_sentence(seed, 60)} {' '.join(Random(seed).sample(toxic_terms, 3))}"
    )


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    accuracies = [0.9, 0.85, 0.8, 0.8, 0.75, 0.65]
    y_true = rng.random(40_000) < 0.4
    is_correct = rng.random((len(y_true), len(accuracies))) < accuracies
    votes = np.where(is_correct == y_true[:, None], TOXIC, CLEAN)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    votes = np.column_stack([votes, votes[:, 5], votes[:, 5]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), UNLABELLED), iterations=100
    )

    assert model.accuracies == pytest.approx([*accuracies, 0.65, 0.65], abs=0.04)
    assert {model.parents[6], model.parents[7]} <= {5, 6, 7}
    assert model.correlations[5, 6] > 20 * model.correlations[0, 1]
    majority_vote = (votes - ABSTAIN).sum(axis=1) > 0
    assert (
        np.mean((model.posterior(votes) > 0.5) == y_true)
        > np.mean(majority_vote == y_true) + 0.04
    )


def test_fits_without_labels_and_scores_edge_cases(spark):
    corpus = [
        make_toxic_text(n, INSULTS) if n % 5 == 0 else random_sentence(n, n)
        for n in range(200)
    ]
    model = fit_toxicity(make_dirty_documents(spark, [*corpus, *EDGE_CASE_TEXTS]))
    assert model.lexicon == [] and model.voter_accuracies()["insults"] > 0.9

    long_text = random_sentence(1, 30_000)
    toxic_texts = [
        make_toxic_text(999, INSULTS),
        " ".join(INSULTS * 500),
        f"{long_text} {' '.join(INSULTS * 100)}",
    ]
    scores = collect_by_doc_id(
        model.score(
            make_dirty_documents(spark, [*toxic_texts, *EDGE_CASE_TEXTS, long_text])
        ),
        "score",
    )
    assert [n for n in sorted(scores) if scores[n] >= 0.3] == [0, 1, 2]
    assert len(scores) == 11 and 0 < scores[3] == scores[4] < 0.1


def test_learns_slang_from_labels_but_not_benign_words_from_duplicates(spark):
    benign_text = random_sentence(500, 80)
    corpus = [make_toxic_text(n, SLANG) for n in range(40)] + [
        f"{benign_text} {' '.join(SLANG)}"
    ] * 10
    corpus += [random_sentence(n, 60) for n in range(100, 250)]
    labels = [(n, int(n < 50)) for n in range(200)] + [
        (0, 0),
        (60, None),
        (None, 1),
        (900, 1),
    ]
    model = fit_toxicity(
        documents(spark, corpus),
        df_from_tuples(spark, labels, "doc_id long, toxic int"),
    )
    assert {term[:4] for term in model.lexicon} == {"grxb", "qwop", "xyxx"}
    unseen_text = f"{random_sentence(998, 50)} grxblu qwopzes grxbli"
    scores = collect_by_doc_id(
        model.score(
            documents(spark, [make_toxic_text(999, SLANG), unseen_text, benign_text])
        ),
        "score",
    )
    assert min(scores[0], scores[1]) > 0.5 and scores[2] < 0.3


def fit_labelled(spark, toxic_texts, clean_texts):
    labels = enumerate([1] * len(toxic_texts) + [0] * len(clean_texts))
    docs_df = documents(spark, [*toxic_texts, *clean_texts])
    return fit_toxicity(
        docs_df, df_from_tuples(spark, labels, "doc_id long, toxic int")
    )


def test_large_toxic_duplicate_clusters_do_not_displace_slang_from_lexicon(spark):
    exact_dup, near_dup = (
        " ".join(f"{n:04x}{suffix}" for n in range(11_000)) for suffix in "yz"
    )
    toxic_texts = [make_toxic_text(n, SLANG) for n in range(20)]
    toxic_texts += [f"{exact_dup} idiot"] * 30 + [
        f"{near_dup} moron {n}" for n in range(30)
    ]
    model = fit_labelled(
        spark,
        [*toxic_texts, None, ""],
        [random_sentence(n, 60) for n in range(100, 250)],
    )
    assert {term[:4] for term in model.lexicon} == {"grxb", "qwop", "xyxx"}


def test_lexicon_keeps_all_qualifying_terms_without_size_limit(spark):
    group_size = 7000
    terms = [f"{n:04x}" for n in range(3 * group_size)]
    toxic_texts = [
        " ".join(
            terms[group * group_size + (n + group * shift) % group_size]
            for group in range(3)
        )
        for shift in range(3)
        for n in range(group_size)
    ]
    assert fit_labelled(spark, toxic_texts, []).lexicon == terms


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, large_dir, tmp_path
):
    labels_df = read_table(spark, large_dir, "labels")
    flipped_label = (labels_df.toxic + (fold(4) == 2).cast("int")) % 2
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    actual = collect_by_doc_id(
        toxicity_scores(spark, str(tmp_path)), "held_out", "predicted"
    )
    assert all(
        is_held_out == (zlib.crc32(b"%d" % n) % 4 == 2)
        for n, (is_held_out, _) in actual.items()
    )

    held_out = [
        (label, actual[n][1])
        for n, label in collect_by_doc_id(labels_df, "toxic").items()
        if actual[n][0]
    ]
    y_true, y_pred = np.array(held_out, bool).T
    assert y_pred[y_true].mean() > 0.9 and y_pred[~y_true].mean() < 0.01


def test_handles_empty_inputs(spark):
    model = fit_toxicity(
        documents(spark, []), df_from_tuples(spark, [], "doc_id long, toxic int")
    )
    assert model.score(documents(spark, [])).collect() == []
    assert (
        collect_by_doc_id(model.score(documents(spark, ["any text"])), "score")[0] < 0.1
    )
