"""Estimates over ranges of runs, from summaries stored once per run, against exact counts."""

from __future__ import annotations

import glob
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from issuetide.operators import run_summaries as R

SCHEMA = "project string, batch long, seq long, fields struct<reporter: struct<displayName: string>, comment: struct<comments: array<int>>>"


def test_ranges_within_the_stated_error(spark, scratch):
    def rows(batch, n):
        return [("A", batch, i, ((f"p{i * (batch + 1) % 30_011}",), ([1] * (i % 97),))) for i in range(n)]

    rows = [*rows(1, 20_000), *rows(4, 30_000), *rows(9, 5_000), ("B", 4, 0, ((None,), None)), ("B", 4, 0, ((None,), None)), ("B", 9, 0, None)]
    issues = spark.createDataFrame(rows, SCHEMA)
    R.store_summaries(issues.where("batch < 9"), f"{scratch}/summaries")
    before = set(glob.glob(f"{scratch}/summaries/part-*"))
    stored = R.store_summaries(issues, f"{scratch}/summaries")
    assert before < set(glob.glob(f"{scratch}/summaries/part-*"))
    assert stored.groupBy("batch", "project").count().where(F.col("count") > 1).count() == 0
    got = R.range_estimates(stored, R.run_ranges(issues.select("batch").distinct(), 3)).collect()
    assert sorted((r["project"], r["from_batch"], r["to_batch"]) for r in got) == [("A", 1, 1), ("A", 1, 4), ("A", 1, 9), ("A", 4, 4), ("A", 4, 9), ("A", 9, 9), ("B", 1, 4), ("B", 1, 9), ("B", 4, 4), ("B", 4, 9)]
    by_batch = defaultdict(list)
    for project, batch, seq, fields in {(p, b, s, None if f is None else (f[0][0], 0 if f[1] is None else len(f[1][0]))) for p, b, s, f in rows}:
        if fields:
            by_batch[project, batch].append(fields)
    for r in got:
        held = [f for (p, b), fs in by_batch.items() if p == r["project"] and r["from_batch"] <= b <= r["to_batch"] for f in fs]
        assert r["n_rows"] == len(held)
        assert r["reporters_estimate"] == pytest.approx(len({f[0] for f in held} - {None}), rel=0.05)
        counts, rank = sorted(f[1] for f in held), math.ceil(0.9 * len(held))
        low, high = bisect_left(counts, r["comments_quantile"]) + 1, bisect_right(counts, r["comments_quantile"])
        assert low <= high
        assert low - 0.01 * len(held) - 1 <= rank <= high + 0.01 * len(held) + 1
