"""Test benchmark decontamination against a brute-force comparison of all windows and items."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
    random_sentence,
    make_dirty_documents,
)
from tests.rows import df_from_tuples, values
from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import (
    MatchConfig,
    detect_contamination,
    find_matching_windows,
)
from tillhouse.llm.queries import benchmark_decontamination
from tillhouse.llm.simhash import BITS, PackedBitCounter, join_by_hamming_distance

pytestmark = pytest.mark.usefixtures("no_python_workers")


def benchmark(spark, items):
    return df_from_tuples(spark, items, "item_id long, text string")


def brute_force_matches(texts, items, shingle_size, threshold):
    def count_shingles(words):
        return Counter(
            tuple(words[i : i + shingle_size])
            for i in range(len(words) - shingle_size + 1)
        )

    def total_weight(shingles):
        return sum(
            n * (len(items) // item_frequency.get(s, 1)).bit_length()
            for s, n in shingles.items()
        )

    item_frequency = Counter(
        shingle for item in items for shingle in count_shingles(item)
    )
    for doc_id, words in enumerate(texts):
        for item_id, item in enumerate(items):
            window_size = min(len(item), len(words))
            for start in range(len(words) - window_size + 1):
                window = count_shingles(words[start : start + window_size])
                similarity = total_weight(window & count_shingles(item)) / total_weight(
                    window | count_shingles(item)
                )
                if similarity >= threshold:
                    yield doc_id, item_id, start, window_size, similarity


@pytest.mark.parametrize("most_weight", [8, 2**21 - 1, 2**40])
def test_packed_counters_compute_weighted_majority_per_bit(spark, most_weight):
    rng, quarter = Random(1), most_weight // 4
    weights = [quarter, quarter, quarter, most_weight - 3 * quarter]
    features = [(rng.getrandbits(64) - 2**63, weight) for weight in weights]
    set_bit_weights = [
        sum(weight * (feature >> bit & 1) for feature, weight in features)
        for bit in range(BITS)
    ]
    counter = PackedBitCounter(most_weight)
    df = df_from_tuples(spark, features, "feature long, weight long")
    vote_sums = [F.sum(votes) for votes in counter.votes(df.feature, df.weight)]
    (actual,) = df.agg(counter.fingerprint(vote_sums, F.sum("weight"))).first()
    assert actual == sum(
        1 << bit for bit in range(BITS) if 2 * set_bit_weights[bit] > most_weight
    )


@pytest.mark.parametrize("radius", [2, 11])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius):
    rng = Random(radius)
    indexed = [rng.getrandbits(BITS) for _ in range(20)]
    probes = [
        rng.choice(indexed) ^ sum(1 << bit for bit in rng.sample(range(BITS), n_flips))
        for n_flips in [0, radius, radius, radius + 1] * 100
    ]

    def make_fingerprint_df(id_column, fingerprints):
        return df_from_tuples(
            spark, enumerate(fingerprints), f"{id_column} int, fingerprint long"
        )

    matches = join_by_hamming_distance(
        make_fingerprint_df("probe", probes),
        make_fingerprint_df("item", indexed),
        radius,
    )
    assert values(matches, "probe", "item", "distance") == [
        (probe_id, item_id, distance)
        for probe_id, probe in enumerate(probes)
        for item_id, item in enumerate(indexed)
        if (distance := (probe ^ item).bit_count()) <= radius
    ]


def test_window_pruning_and_tile_boundaries_preserve_all_matches(spark):
    template = random_words(0, 8)
    items = [template + random_words(seed, 7 * seed) for seed in range(1, 6)] + [
        ["la", "di"] * 9
    ]
    texts = [
        random_words(50 + n, 13 * n) + item + random_words(60 + n, n)
        for n, item in enumerate(items)
    ]
    texts += [
        random_words(70, 9)
        + items[4][:20]
        + ["edited"]
        + items[4][21:]
        + items[0]
        + items[0]
    ]
    texts += [
        template + random_words(71, 40),
        random_words(72, 30) + items[3][:20] + random_words(73, 30),
        items[5] * 3,
    ]
    docs = documents(spark, map(" ".join, texts))
    config = MatchConfig(shingle_words=3, radius=24, tile_words=16)
    matches = find_matching_windows(
        docs, benchmark(spark, enumerate(map(" ".join, items))), config
    )
    columns = "doc_id", "item_id", "first_word", "n_words", "similarity"
    assert values(matches, *columns) == list(brute_force_matches(texts, items, 3, 0.8))


def test_default_config_finds_matches_beyond_hamming_radius(spark):
    items = [random_words(seed, 49) for seed in range(20)]
    texts = [
        [*item[:i], "edited", *item[i + 1 :]] for item in items for i in range(4, 45)
    ]
    docs = documents(spark, map(" ".join, texts))
    config = MatchConfig()
    matches = find_matching_windows(
        docs, benchmark(spark, enumerate(map(" ".join, items)))
    )
    expected = list(
        brute_force_matches(texts, items, config.shingle_words, config.threshold)
    )
    assert (
        values(matches, "doc_id", "item_id", "first_word", "n_words", "similarity")
        == expected
    )
    assert not matches.where(matches.distance > config.radius).isEmpty()


def test_text_shorter_than_item_is_compared_as_single_window(spark):
    template = random_words(0, 20)
    items = [random_words(1, 40), random_words(2, 41)] + [
        template + random_words(seed, 20) for seed in range(3, 9)
    ]
    texts = [
        items[0][:-1],
        items[1][1:],
        items[2][16:],
        items[0][:33],
        items[0][:32],
        items[0][:3],
    ]
    texts += [random_words(9, 48) + items[0][:33]]
    docs = documents(spark, map(" ".join, texts))
    config = MatchConfig(tile_words=16)
    matches = find_matching_windows(
        docs, benchmark(spark, enumerate(map(" ".join, items))), config
    )
    rows = values(matches, "doc_id", "item_id", "first_word", "n_words", "similarity")
    assert rows == list(brute_force_matches(texts, items, 5, 0.8))
    assert rows[0] == (0, 0, 0, 39, 35 / 36) and [row[0] for row in rows] == [
        0,
        1,
        2,
        3,
    ]


def test_detects_contamination_in_dirty_input_and_at_end_of_long_text(spark):
    passage = random_sentence(1, 30)
    question = random_sentence(2, 15)
    null_id_text = random_sentence(3, 5)
    items = [
        (1, passage),
        (1, passage),
        (2, passage),
        (3, f"{question}?\n{random_sentence(4, 12)}"),
    ]
    items += [(None, null_id_text), (5, None), (6, ""), (7, "one")]
    contaminated_texts = [
        f"{random_sentence(5, 40_000)} {passage}",
        f"Quiz: “{question.upper().replace(' ', ',  ')}”",
        null_id_text,
    ]
    texts = [
        *contaminated_texts,
        *EDGE_CASE_TEXTS,
        random_sentence(1, 18) + " " + random_sentence(6, 20),
        random_sentence(4, 12),
    ]
    result = detect_contamination(
        make_dirty_documents(spark, texts), benchmark(spark, items)
    )
    all_clean = dict.fromkeys(range(len(texts)), (False, 0, 0.0))
    assert collect_by_doc_id(
        result, "contaminated", "n_items", "similarity"
    ) == all_clean | {
        0: (True, 2, 1.0),
        1: (True, 1, 1.0),
        2: (True, 1, 1.0),
    }


def test_flags_exactly_the_contaminated_documents_in_sample_corpus(spark, sample_dir):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(row.text)
        for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    texts = collect_by_doc_id(read_table(spark, sample_dir, "documents"), "text")
    expected = {
        doc_id: any(map(normalize(text).__contains__, items))
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        collect_by_doc_id(benchmark_decontamination(spark, sample_dir), "contaminated")
        == expected
    )


def test_handles_empty_tables(spark):
    text = random_sentence(1, 20)
    result = detect_contamination(documents(spark, [text]), benchmark(spark, []))
    assert collect_by_doc_id(result, "contaminated") == {0: False}
    assert (
        detect_contamination(
            documents(spark, []), benchmark(spark, [(1, text)])
        ).collect()
        == []
    )
