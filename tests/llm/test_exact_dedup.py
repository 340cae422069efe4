"""Test exact deduplication and the structure of its hash index."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_sentence,
    make_dirty_documents,
)
from tests.rows import values
from tillhouse.llm.exact_dedup import HashIndex, find_exact_duplicates

pytestmark = pytest.mark.usefixtures("no_python_workers")

RESULT_COLUMNS = "keep_id", "group_size", "kept"


def expected_duplicate_groups(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text or ""].append(doc_id)
    return {
        member_id: (ids[-1], len(ids), member_id == ids[-1])
        for ids in groups.values()
        for member_id in ids
    }


def test_handles_dirty_rows_and_long_texts_differing_only_at_end(spark):
    long_text = random_sentence(0, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[2:5],
        long_text,
        long_text + "!",
        long_text,
        "One",
        "one ",
    ]
    assert collect_by_doc_id(
        find_exact_duplicates(make_dirty_documents(spark, texts)), *RESULT_COLUMNS
    ) == expected_duplicate_groups(texts)


def test_index_chains_hash_collisions_and_splits_overflowing_buckets(spark, tmp_path):
    texts = [f"text {i % 70}" for i in range(100)] + ["hot"] * 50
    docs = documents(spark, texts)
    index_dir = str(tmp_path / "index")
    result = find_exact_duplicates(docs, index_dir, bucket_capacity=6, key_bits=6)
    assert collect_by_doc_id(result, *RESULT_COLUMNS) == expected_duplicate_groups(
        texts
    )

    index = HashIndex.open(spark, index_dir)
    directory = {
        slot: (bucket, depth) for slot, bucket, depth in index.directory.collect()
    }
    entries = values(index.entries, "bucket", "key", "link")
    assert sorted(directory) == list(range(2**index.global_depth))
    assert len({depth for _, depth in directory.values()}) > 1
    for (_, depth), n_slots in Counter(directory.values()).items():
        assert n_slots == 2 ** (index.global_depth - depth)
    assert len(set(entries)) == 71 and max(link for *_, link in entries) > 0
    assert all(
        directory[key >> 6 - index.global_depth][0] == bucket
        for bucket, key, _ in entries
    )
    assert (
        max(Counter(bucket for bucket, _, link in entries if link == 0).values()) <= 6
    )

    probes = documents(spark, ["hot", "text 69", *(f"unseen {i}" for i in range(30))])
    assert collect_by_doc_id(index.find(probes, docs), "keep_id") == {0: 149, 1: 69}


def test_incremental_index_update_matches_full_rebuild(spark, tmp_path):
    old_texts = [None, *(f"text {i % 14}" for i in range(18))]
    new_texts = ["", *(f"text {i}" for i in range(2, 28, 2)), "text 26", "text 27"]
    docs = documents(spark, old_texts)
    find_exact_duplicates(docs, str(tmp_path / "old"), bucket_capacity=16, key_bits=4)
    new_docs = documents(spark, dict(enumerate(new_texts, len(old_texts))))
    index = HashIndex.open(spark, str(tmp_path / "old"))
    extended_index = index.extended(
        new_docs, docs, str(tmp_path / "new"), bucket_capacity=8
    )

    expected = sorted(
        {
            group[:2]
            for group in expected_duplicate_groups(old_texts + new_texts).values()
        }
    )
    assert values(extended_index.entries, "keep_id", "group_size") == expected
    assert max(values(extended_index.entries, "links")) > 1
    assert (index.global_depth, extended_index.global_depth) == (0, 1)


def test_handles_empty_table(spark):
    assert (
        collect_by_doc_id(find_exact_duplicates(documents(spark, [])), *RESULT_COLUMNS)
        == {}
    )
