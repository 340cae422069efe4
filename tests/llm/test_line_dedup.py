"""Test line deduplication against a pure-Python reference implementation."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_sentence,
    make_dirty_documents,
)
from tillhouse.llm.line_dedup import apply_bitmaps, build_keep_bitmaps

FOOTER = "All rights are reserved"


def expected_deduplicated_texts(texts, min_documents=3):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    keep_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= min_documents
    }
    return {
        i: text
        and "\n".join(
            line
            for line in text.split("\n")
            if keep_id_by_line.get(normalize(line), i) == i
        )
        for i, text in enumerate(texts)
    }


def test_keep_bitmaps_match_hand_computed_example(spark):
    short_line = "é" * 19
    infrequent_line = "only two documents have this"
    texts = [
        f"a\n{FOOTER}\n{FOOTER}\n{short_line}\n{infrequent_line}",
        f" \t{FOOTER.upper()}\r",
        f"{short_line}\n{infrequent_line}\n{infrequent_line}",
        f"{FOOTER}\n{short_line}\n{FOOTER}\n",
        None,
    ]
    assert collect_by_doc_id(
        build_keep_bitmaps(documents(spark, texts)),
        "n_lines",
        "n_dropped",
        "keep_bitmap",
    ) == {
        0: (5, 2, [(0, 1), (3, 2)]),
        1: (1, 1, []),
        2: (3, 0, [(0, 3)]),
        3: (4, 0, [(0, 4)]),
        4: (1, 0, [(0, 1)]),
    }


@pytest.mark.parametrize("min_documents", [2, 3])
def test_deduplicates_lines_across_batch_and_partition_boundaries(
    spark, small_batches, min_documents
):
    rng = Random(1)
    line_pool = [random_sentence(seed, 6) for seed in range(90)] + [FOOTER] * 45
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 12))) for _ in range(50)]
    texts += ["\n".join(["a line that one document repeats"] * 30)] * 2
    docs = documents(spark, texts)
    result = apply_bitmaps(docs, build_keep_bitmaps(docs, min_documents=min_documents))
    assert collect_by_doc_id(result, "text") == expected_deduplicated_texts(
        texts, min_documents
    )


def test_handles_dirty_rows_and_text_with_many_lines(spark):
    long_text = "\n".join(FOOTER if i % 2 else str(i) for i in range(60_000))
    texts = [
        long_text,
        *EDGE_CASE_TEXTS * 3,
        FOOTER,
        FOOTER,
        "É" * 20,
        "é" * 20,
        "É" * 20,
    ]
    docs = make_dirty_documents(spark, texts)
    result = apply_bitmaps(docs, build_keep_bitmaps(docs))
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_by_doc_id(result, "text") == expected_deduplicated_texts(texts)


def test_drops_emptied_documents_when_keep_emptied_is_false(spark):
    docs = documents(
        spark, [FOOTER, f"{FOOTER}\n \n", f"more\n{FOOTER}", FOOTER, "", None]
    )
    result = apply_bitmaps(docs, build_keep_bitmaps(docs), keep_emptied=False)
    assert collect_by_doc_id(result, "text") == {2: "more", 3: FOOTER, 4: "", 5: None}


def test_handles_empty_table(spark):
    assert (
        collect_by_doc_id(build_keep_bitmaps(documents(spark, [])), "keep_bitmap") == {}
    )
