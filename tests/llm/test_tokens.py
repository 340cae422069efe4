"""Tests that cached and chunked encoding match the tokenizer libraries' full-text output."""

from __future__ import annotations

from functools import cache
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    library,
    random_sentence,
    make_dirty_documents,
)
from tillhouse.llm import queries, subwords
from tillhouse.llm.arrays import iter_lists
from tillhouse.llm.corpus import read_table
from tillhouse.llm.subwords import Encoder, tokenizer_file
from tillhouse.llm.token_counts import count_tokens

HF_TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
FUZZ_ALPHABET = [*"  \n\n\t\r.,'aAsZ19é\u0301\u00a0\u0085\u2003\u3000\x1cΣİ字😀𒀀<"]
FUZZ_ALPHABET += ["'ll", "the", "<|endoftext|>"]


@cache
def encoder(name):
    return Encoder(tokenizer_file(name))


def encode_texts(text_encoder, texts):
    return [
        ids.tolist()
        for ids in iter_lists(*text_encoder.encode(pa.array(texts, pa.string())))
    ]


@pytest.mark.parametrize("name", HF_TOKENIZERS)
@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FUZZ_ALPHABET), max_size=30).map("".join), max_size=6
    )
)
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    assert encoder(name).splits_words
    assert encode_texts(encoder(name), texts) == list(map(library(name), texts))


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(subwords, "CACHE_BYTES", 2000)
    for seed in (1, 2, 1, 3, 2):
        text = random_sentence(seed, 300)
        name = HF_TOKENIZERS[0]
        assert encode_texts(encoder(name), [text]) == [library(name)(text)]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(HF_TOKENIZERS[0]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "other.json"))
    custom_encoder = Encoder(str(tmp_path / "other.json"))
    text = "one, two\nthree."
    assert not custom_encoder.splits_words
    assert encode_texts(custom_encoder, [text, ""]) == [tokenizer.encode(text).ids, []]


@pytest.mark.parametrize("name", [SENTENCEPIECE_MODEL, *HF_TOKENIZERS])
def test_chunked_counts_are_exact_and_overlap_grows_as_needed(spark, name):
    rng = Random(1)
    texts = [
        random_sentence(1, 3000),
        f"{random_sentence(2, 400)} {'a' * 100} {random_sentence(3, 400)}",
        "ab" * 200,
    ]
    texts += ["".join(rng.choices(FUZZ_ALPHABET, k=300)) for _ in range(150)]
    counts_df = count_tokens(
        documents(spark, texts), tokenizer_file(name), chunk_chars=50, overlap=25
    )
    actual = collect_by_doc_id(counts_df, "n_tokens", "n_chunks")
    assert [actual[n][0] for n in range(len(texts))] == [
        len(library(name)(t)) for t in texts
    ]
    assert [actual[n][1] for n in range(3)] == [
        -(-len(texts[0]) // 50),
        -(-len(texts[1]) // 400),
        1,
    ]


def test_token_counts_for_edge_cases_and_long_text(spark):
    texts = [*EDGE_CASE_TEXTS, random_sentence(1, 60_000)]
    counts_df = count_tokens(
        make_dirty_documents(spark, texts), tokenizer_file(SENTENCEPIECE_MODEL)
    )
    assert collect_by_doc_id(counts_df, "n_bytes", "n_tokens") == {
        n: (len((text or "").encode()), len(library(SENTENCEPIECE_MODEL)(text or "")))
        for n, text in enumerate(texts)
    }


def test_token_counts_for_sample_corpus(spark, sample_dir):
    texts = collect_by_doc_id(read_table(spark, sample_dir, "documents"), "text")
    expected_counts = {
        doc_id: len(library(SENTENCEPIECE_MODEL)(text))
        for doc_id, text in texts.items()
    }
    actual = collect_by_doc_id(
        queries.token_counts(spark, sample_dir), "n_tokens", "over_limit"
    )
    assert actual == {
        doc_id: (count, count > 4096) for doc_id, count in expected_counts.items()
    }


def test_token_counts_for_empty_input(spark):
    assert (
        collect_by_doc_id(
            count_tokens(documents(spark, []), tokenizer_file(SENTENCEPIECE_MODEL)),
            "n_tokens",
        )
        == {}
    )
