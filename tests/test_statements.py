"""Test that each job with a reference SQL query returns the same rows as that query."""

import pytest

from feeledger.session import SHUFFLE_PARTITIONS, changed_settings
from tests.compare import assert_matches_sql
from tests.statements import SQL_BY_JOB

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_tables_with_slicing(spark, medium_dir, tiny_slices, job):
    with changed_settings(spark, {SHUFFLE_PARTITIONS: "2"}):
        assert_matches_sql(job(spark, medium_dir), SQL_BY_JOB[job], medium_dir)


@pytest.mark.slow
@parametrize_jobs
def test_matches_sql_on_sample_tables_without_slicing(spark, medium_dir, job):
    assert_matches_sql(job(spark, medium_dir), SQL_BY_JOB[job], medium_dir)


@pytest.mark.slow
@parametrize_jobs
def test_matches_sql_on_edge_case_tables_with_slicing(spark, odd_dir, tiny_slices, job):
    assert_matches_sql(job(spark, odd_dir), SQL_BY_JOB[job], odd_dir)


@pytest.mark.slow
@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), SQL_BY_JOB[job], empty_dir)
