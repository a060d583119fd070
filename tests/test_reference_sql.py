"""Every job with reference SQL returns exactly the SQL's rows (as a multiset)."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_rows
from issuetide.plans import jobs
from issuetide.plans.oracles import oracle_queries

QUERIES = sorted(oracle_queries())


def _folders(root: str) -> list[str]:
    out = [f"{root}/sf0.01"]
    if os.path.isdir(f"{root}/odd"):
        out.append(f"{root}/odd")
    return out


@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql(spark, data_root, name):
    sql = oracle_queries()[name]
    for folder in _folders(data_root):
        df = getattr(jobs, name)(spark, folder)
        cols, rows = duckdb_rows(folder, sql)
        problem = diff(df.columns, df.collect(), cols, rows)
        assert problem is None, f"{name} on {folder}: {problem}"
