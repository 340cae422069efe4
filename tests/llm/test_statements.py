"""Tests that jobs expressible in plain SQL match their reference queries."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_tables
from tests.llm.texts import EDGE_CASE_TEXTS
from tillhouse.llm import queries
from tillhouse.llm.__main__ import main
from tillhouse.specs import get_job_statement


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    texts = EDGE_CASE_TEXTS * 3
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


@pytest.mark.parametrize("corpus", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("job", [queries.exact_dedup, queries.line_dedup])
def test_job_matches_reference_sql(spark, request, job, corpus):
    data_dir = request.getfixturevalue(corpus)
    connection = duckdb.connect()
    connection.execute(f"CREATE TABLE documents AS FROM '{data_dir}/documents.parquet'")
    expected = connection.sql(get_job_statement(job)).to_arrow_table()
    assert_same_tables(job(spark, data_dir).toArrow(), expected)


def test_job_runs_from_cli(spark, odd_dir, tmp_path):
    main(["token_counts", odd_dir, str(tmp_path / "counts")])
    assert pq.read_table(tmp_path / "counts").num_rows == 3 * len(EDGE_CASE_TEXTS)
