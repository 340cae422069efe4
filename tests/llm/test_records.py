"""Tests for binary token records: round trips, shuffled reads, corruption and task retries."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    library,
    random_sentence,
    make_dirty_documents,
)
from tillhouse.llm import records, subwords
from tillhouse.llm.corpus import read_table
from tillhouse.llm.queries import token_records
from tillhouse.llm.subwords import tokenizer_file

TOKENIZER_NAME = "byte_bpe_50k.json"


def expected_records(texts):
    token_arrays = [
        np.array([*library(TOKENIZER_NAME)(texts[n] or ""), 2], "<u4")
        for n in sorted(texts)
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return {
        n: (start, ids.tobytes())
        for n, start, ids in zip(sorted(texts), offsets, token_arrays)
    }


@pytest.mark.parametrize(
    ("ids", "size"), [([], 25), ([0, 65_535], 29), ([1, 65_536], 33)]
)
def test_record_round_trips_and_corruption_is_detected(ids, size):
    record = records.frame(-7, np.array(ids, np.uint32))
    doc_id, decoded_ids = records.read_record(pa.BufferReader(record))
    assert (doc_id, decoded_ids.tolist(), len(record)) == (-7, ids, size)
    # Corrupt the record at every byte offset, by truncating it or flipping one bit.
    for i in range(size):
        for corrupted in (
            record[:i],
            record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :],
        ):
            with pytest.raises(records.CorruptRecordError):
                records.read_record(pa.BufferReader(corrupted))


def test_sharded_edge_cases_support_sequential_and_shuffled_reads(
    spark, tmp_path, small_batches
):
    contents = [
        *EDGE_CASE_TEXTS,
        random_sentence(0, 40_000),
        *(random_sentence(n, n) for n in range(70)),
    ]
    texts = {n * 37 % 101 - 50: text for n, text in enumerate(contents)}
    output_dir = str(tmp_path / "token files [1]")
    records.write_records(
        make_dirty_documents(spark, texts),
        output_dir,
        tokenizer_file(TOKENIZER_NAME),
        2,
        1000,
    )
    assert records.read_index(spark, output_dir).select("shard").distinct().count() > 4
    assert collect_by_doc_id(
        records.read_records(spark, output_dir), "start", "ids"
    ) == expected_records(texts)

    partition_ids = []
    for seed in (1, 2):
        shuffled_df = records.read_shuffled(spark, output_dir, seed)
        actual = collect_by_doc_id(
            shuffled_df.withColumn("task", spark_partition_id()), "task", "ids"
        )
        assert all(
            actual[n][1] == ids for n, (_, ids) in expected_records(texts).items()
        )
        partition_ids.append([actual[n][0] for n in sorted(actual)])
    assert sorted(partition_ids[0]) != partition_ids[0] != partition_ids[1]


def test_ignores_files_from_failed_task_attempts(
    spark, tmp_path, small_batches, monkeypatch
):
    calls = []

    def fail_on_second_batch(path):
        calls.append(path)
        if len(calls) == 2 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionResetError("injected loss of an executor")
        return subwords.load_encoder(path)

    monkeypatch.setattr(records, "load_encoder", fail_on_second_batch)
    texts = {n: random_sentence(n, 9) for n in range(80)}
    output_dir = str(tmp_path)
    records.write_records(
        documents(spark, texts), output_dir, tokenizer_file(TOKENIZER_NAME), 2
    )
    num_indexed_shards = (
        records.read_index(spark, output_dir).select("shard").distinct().count()
    )
    assert len(list(tmp_path.glob("shards/*.rec"))) > num_indexed_shards
    assert collect_by_doc_id(
        records.read_records(spark, output_dir), "start", "ids"
    ) == expected_records(texts)


def test_sample_corpus_matches_expected_records(spark, sample_dir):
    texts = collect_by_doc_id(read_table(spark, sample_dir, "documents"), "text")
    assert collect_by_doc_id(
        token_records(spark, sample_dir), "start", "n_tokens", "ids_crc32"
    ) == {
        n: (start, len(ids) // 4, zlib.crc32(ids))
        for n, (start, ids) in expected_records(texts).items()
    }


def test_handles_empty_input(spark, tmp_path):
    records.write_records(
        documents(spark, []), str(tmp_path), tokenizer_file(TOKENIZER_NAME), 2
    )
    assert records.read_records(spark, str(tmp_path)).collect() == []
