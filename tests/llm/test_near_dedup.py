"""Tests for near-duplicate clustering against brute force, and for b-bit MinHash estimates."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
    random_sentence,
    make_dirty_documents,
    tokenize_words,
)
from tests.rows import df_from_tuples
from tillhouse.llm.corpus import read_table
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.queries import minhash_near_dedup

RESULT_COLUMNS = "n_shingles", "component_id", "kept"


def brute_force_near_duplicates(texts, threshold_pct):
    shingles = {}
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    component = {doc_id: doc_id for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        sizes = len(left), len(right)
        if left and 100 * min(sizes) >= threshold_pct * max(sizes):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (sum(sizes) - overlap):
                low, high = sorted([component[a], component[b]])
                component = {
                    n: low if root == high else root for n, root in component.items()
                }
    return {n: (len(shingles[n]), root, root == n) for n, root in component.items()}


def edited(words, rng, num_edits):
    result = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        result[i] = f"edit{rng.randrange(3)}"
    return result


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = random_words(1, 104)
    long_words = random_words(2, 40_000)
    texts = [*EDGE_CASE_TEXTS * 2, "ONE", "É a", "é a", "a  b\nc", "a b c", "a b c d"]
    texts += [" ".join(words[:count]) for count in (68, 104, 84, 55)]
    texts += [
        " ".join(long_words),
        " ".join(long_words[:36_000]),
        " ".join(long_words[:25_000] + random_words(3, 9_000)),
    ]
    actual = collect_by_doc_id(
        find_near_duplicates(make_dirty_documents(spark, texts)), *RESULT_COLUMNS
    )
    assert actual == brute_force_near_duplicates(dict(enumerate(texts)), 80)
    assert [actual[doc_id][1] for doc_id in range(20, 27)] == [
        20,
        20,
        20,
        23,
        24,
        24,
        26,
    ]


def test_splitting_large_cluster_into_blocks_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.near_dedup.LINKS_PER_TASK", 150)
    rng, original = Random(1), random_words(1, 150)
    variants = [edited(original, rng, rng.randint(2, 5)) for _ in range(120)]
    for _ in range(120):
        variants.append(edited(rng.choice(variants), rng, rng.randint(0, 2)))
    variants += [original + random_words(seed, 45) for seed in range(10, 40)]
    texts = dict(
        enumerate(" ".join(words) for words in rng.sample(variants, len(variants)))
    )
    expected = brute_force_near_duplicates(texts, 85)
    assert 50 < sum(kept for *_, kept in expected.values()) < 200
    result_df = find_near_duplicates(documents(spark, texts), 0.85, block_weight=20_000)
    assert collect_by_doc_id(result_df, *RESULT_COLUMNS) == expected


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = collect_by_doc_id(read_table(spark, sample_dir, "documents"), "text")
    assert collect_by_doc_id(
        minhash_near_dedup(spark, sample_dir), *RESULT_COLUMNS
    ) == brute_force_near_duplicates(texts, 85)


def test_handles_empty_input(spark):
    assert (
        collect_by_doc_id(find_near_duplicates(documents(spark, [])), *RESULT_COLUMNS)
        == {}
    )


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimate_corrects_for_collisions_and_matches_sql(spark, bits):
    minhash = MinHash(rows=6, bits=bits)
    texts = [random_sentence(seed, count) for seed in range(60) for count in (104, 204)]
    min_hashes = [
        minhash.minima_of(shingles)
        for shingles in minhash.shingle_sets(pa.array(texts))
    ]
    signatures = minhash.pack(np.array(min_hashes))
    assert signatures.shape == (120, 3 * bits)
    estimates = minhash.estimate(signatures[::2], signatures[1::2])
    assert estimates.mean() == pytest.approx(0.5, abs=0.03)
    assert estimates.min() > minhash.lowest_estimate(0.5)
    assert minhash.estimate(signatures[:-2], signatures[2:]).mean() == pytest.approx(
        0, abs=0.03
    )

    pairs = signatures.view(np.int64).reshape(60, 2, -1).tolist()
    estimates_df = df_from_tuples(spark, pairs, "a array<long>, b array<long>").select(
        minhash.estimate_column(col("a"), col("b"))
    )
    assert [row[0] for row in estimates_df.collect()] == pytest.approx(estimates)
