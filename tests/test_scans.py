"""Scan completeness and resume points on request logs built here."""

from __future__ import annotations

import datetime as dt

from issuetide.operators import scans as S
from issuetide.schema import PAGE_LOG_SCHEMA

T = dt.datetime(2018, 1, 1)


# Request logs in these tests are made up.
def log(spark, rows):
    """rows: (batch, project, start_at, max_results, returned, total, minute, error)."""
    data = [
        (b, p, s, m, r, t, T + dt.timedelta(minutes=mi), e) for (b, p, s, m, r, t, mi, e) in rows
    ]
    return spark.createDataFrame(data, PAGE_LOG_SCHEMA)


def test_complete_scan_rules(spark):
    df = log(
        spark,
        [
            # A: two full pages, retried failure on the second -> complete
            (1, "A", 0, 2, 2, 4, 0, None),
            (1, "A", 2, 2, 0, None, 1, "HTTP 502"),
            (1, "A", 2, 2, 2, 4, 2, None),
            # B: capped pages (fewer than asked) that still reach the total -> complete
            (1, "B", 0, 5, 3, 6, 0, None),
            (1, "B", 3, 5, 3, 6, 1, None),
            # C: a gap between pages -> incomplete
            (1, "C", 0, 2, 2, 6, 0, None),
            (1, "C", 4, 2, 2, 6, 1, None),
            # D: stopped before the last page -> incomplete
            (1, "D", 0, 2, 2, 5, 0, None),
            # E: ends exactly on a page boundary, then an empty page -> complete
            (1, "E", 0, 2, 2, 2, 0, None),
            (1, "E", 2, 2, 0, 2, 1, None),
            # F: only failures -> incomplete
            (1, "F", 0, 2, 0, None, 0, "timeout"),
        ],
    )
    done = {(r["batch"], r["project"]) for r in S.complete_scans(df).collect()}
    assert done == {(1, "A"), (1, "B"), (1, "E")}
    res = {r["project"]: r for r in S.resume_points(df).collect()}
    assert res["C"]["covered_to"] == 2 and res["C"]["next_start"] == 2 and not res["C"]["complete"]
    assert res["D"]["next_start"] == 2 and res["D"]["page_size"] == 2
    assert res["F"]["covered_to"] == 0 and res["F"]["next_start"] == 0 and res["F"]["total"] is None
    assert res["F"]["failed_requests"] == 1
    assert res["A"]["complete"] and res["A"]["next_start"] is None and res["A"]["failed_requests"] == 1


def test_latest_complete_scan_per_catalog_project(spark):
    df = log(
        spark,
        [
            (1, "A", 0, 9, 3, 3, 0, None),
            (2, "A", 0, 9, 3, 3, 0, None),
            (3, "A", 0, 9, 2, 3, 0, None),  # incomplete later run
            (1, "Z", 0, 9, 1, 1, 0, None),  # not in the catalog
        ],
    )
    projects = spark.createDataFrame([("A", "Project A")], "project string, project_name string")
    got = {(r["project"], r["batch"]) for r in S.latest_complete_scans(df, projects).collect()}
    assert got == {("A", 2)}
