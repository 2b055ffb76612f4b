"""Check that each job with an equivalent SQL query matches DuckDB's result for that query."""

import pytest

from tests.helpers import assert_matches_sql
from visitloom import plans
from visitloom.plans.equivalents import load_equivalent_sql, has_equivalent_sql

JOBS = [
    job
    for job in (getattr(plans, name) for name in plans.__all__)
    if has_equivalent_sql(job)
]

pytestmark = pytest.mark.parametrize("job", JOBS)


def test_matches_sql_on_typical_data(spark, medium_dir, job):
    assert_matches_sql(job(spark, medium_dir), medium_dir, load_equivalent_sql(job))


def test_matches_sql_on_edge_cases_with_large_data_plans(
    spark, awkward_dir, as_if_large, job
):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, load_equivalent_sql(job))
