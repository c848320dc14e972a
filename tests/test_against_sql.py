"""Every job with a SQL restatement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from blotter.plans import duckdb_sql, jobs
from tests.compare import compare

# The smallest scale, and a copy of the tables with nulls, repeated rows and repeated keys.
FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(duckdb_sql.STATEMENTS))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    problems = compare(getattr(jobs, name)(spark, data_dir), data_dir, duckdb_sql.STATEMENTS[name])
    assert not problems, problems
