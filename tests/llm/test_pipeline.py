"""End-to-end tests for the five pipeline stages, on a synthetic corpus with one case per stage."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    library,
    random_sentence,
    make_dirty_documents,
)
from tests.rows import df_from_tuples, values
from tillhouse.session import materialize

BENCHMARK_ITEM = random_sentence(900, 25)
FOOTER = "Subscribe to our newsletter"
# Terms used to generate synthetic toxic documents.
INSULTS = ["idiot", "moron", "stupid", "scum", "vile"]

CLEAN_DOCS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            random_sentence(0, 20_000),
            *(random_sentence(n, 50) for n in range(8, 80)),
        ]
    )
)
TOXIC_DOCS = {
    n: f"{random_sentence(n, 50)} {' '.join(Random(n).sample(INSULTS, 3))}"
    for n in range(100, 120)
}
DOCS_WITH_FOOTER = {n: f"{random_sentence(n, 30)}\n{FOOTER}" for n in (200, 201, 202)}
NEAR_DUPLICATE_DOCS = {300: random_sentence(300, 100), 301: random_sentence(300, 95)}
CONTAMINATED_DOCS = {
    400: f"{random_sentence(400, 40)} {BENCHMARK_ITEM} {random_sentence(401, 40)}"
}


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(n, int(n in TOXIC_DOCS)) for n in (CLEAN_DOCS | TOXIC_DOCS) if n % 2]
    df_from_tuples(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = df_from_tuples(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_expected_content_and_preserves_schema(spark, folder):
    line_deduped = DOCS_WITH_FOOTER | {n: random_sentence(n, 30) for n in (200, 201)}
    retained_docs = CLEAN_DOCS | line_deduped | {300: NEAR_DUPLICATE_DOCS[300]}
    expected = {
        "toxicity": CLEAN_DOCS
        | DOCS_WITH_FOOTER
        | NEAR_DUPLICATE_DOCS
        | CONTAMINATED_DOCS,
        "line_dedup": CLEAN_DOCS
        | line_deduped
        | NEAR_DUPLICATE_DOCS
        | CONTAMINATED_DOCS,
        "near_dedup": retained_docs | CONTAMINATED_DOCS,
        "decontamination": retained_docs,
    }
    input_df = make_dirty_documents(spark, expected["toxicity"] | TOXIC_DOCS)
    docs_df = input_df = input_df.withColumn("n_chars", length("text").cast("long"))
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df.union(docs_df), folder), name)
        assert docs_df.dtypes == input_df.dtypes
        assert collect_by_doc_id(docs_df, "text", "n_chars", "score") == {
            n: (text, None if text is None else len(text), None if n % 2 else "score")
            for n, text in expected[name].items()
        }

    tokens = {n: [] for n in retained_docs}
    for doc_id, _, ids in values(
        packing_stage(spark, docs_df.union(docs_df), folder), "doc_id", "start", "ids"
    ):
        tokens[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert tokens == {
        n: [*library("word_bpe_49k.json")(t or ""), 2] for n, t in retained_docs.items()
    }


def test_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert values(corpus_pipeline.run(spark, folder), "doc_id", "sequence_id") == []
