"""Every job that has a SQL statement of its result agrees with it, on clean and dirty tables."""

from __future__ import annotations

import os

import pytest

from marquee.jobs import table_jobs
from marquee.plans import result_sql
from tests.compare import assert_same_rows, duckdb_result

STATEMENTS = result_sql()
JOBS = table_jobs()


def job(name):
    return JOBS[name]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_root, table_set, name):
    base = os.path.join(data_root, table_set)
    expected = duckdb_result(base, STATEMENTS[name])
    assert_same_rows(job(name)(spark, base), expected)
