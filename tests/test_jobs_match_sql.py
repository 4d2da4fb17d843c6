"""Tests that every job with a reference query in its package's ``sql`` module matches the DuckDB result.

Their physical plans must not contain Cartesian products, nested loop joins or row-at-a-time Python UDFs.
"""

import re
from importlib import import_module

import pytest

from tablemill.jobs import JOBS
from tests.support import assert_matches_sql


def get_reference_sql(job):
    package = job.__module__.removesuffix(".queries")
    return getattr(import_module(f"{package}.sql"), job.__name__.upper(), None)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_job_matches_sql(spark, any_dir, whole_plan, name):
    df = JOBS[name](spark, any_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", whole_plan(df)
    )
    assert_matches_sql(df, any_dir, get_reference_sql(JOBS[name]))
