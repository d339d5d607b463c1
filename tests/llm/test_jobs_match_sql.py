"""Check that jobs expressible in SQL match their reference queries."""

import pytest

from quotacast.llm import jobs
from quotacast.plain_sql import load_plain_sql
from tests.helpers import assert_same_rows, run_duckdb


@pytest.mark.parametrize(
    "job", [jobs.nearest_embeddings, jobs.benchmark_overlap, jobs.near_duplicate_groups]
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_same_rows(
        job(spark, sample_dir), run_duckdb(sample_dir, load_plain_sql(job))
    )
