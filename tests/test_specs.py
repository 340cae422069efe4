"""Check that every job with a SQL spec returns exactly the same result as that spec."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import tillhouse
from tests.compare import assert_same_tables, connect
from tillhouse.jobs import JOB_PACKAGES, discover_jobs
from tillhouse.specs import spec_sql

JOBS_WITH_SQL_SPEC = {
    name: job for name, job in discover_jobs().items() if spec_sql(job)
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected test case. Small jobs mostly wait, so they run concurrently."""

    def run_job(name, data_dir):
        return JOBS_WITH_SQL_SPEC[name](spark.newSession(), data_dir).toArrow()

    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["dataset"])
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(run_job, name, request.getfixturevalue(dataset))
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_sql_spec_has_a_job():
    job_dirs = (Path(tillhouse.__file__).parent / package for package in JOB_PACKAGES)
    assert {
        path.stem for job_dir in job_dirs for path in job_dir.rglob("*.sql")
    } == set(JOBS_WITH_SQL_SPEC)


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == set(
        discover_jobs()
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_job_matches_sql_spec(results, request, name, dataset):
    expected = connect(request.getfixturevalue(dataset)).sql(
        spec_sql(JOBS_WITH_SQL_SPEC[name])
    )
    assert_same_tables(results[name, dataset].result(), expected.to_arrow_table())
