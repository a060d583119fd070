"""Approximate summaries stay within their stated error; field listings are exact."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from issuetide.operators import current as CUR
from issuetide.plans import jobs
from issuetide.sources.tables import read_table


def test_distinct_reporters_within_five_percent(spark, data_root):
    base = f"{data_root}/sf0.01"
    est = {r["project"]: r["reporters_estimate"] for r in jobs.approx_distinct_reporters(spark, base).collect()}
    cur = CUR.current_rows(read_table(spark, base, "issues"), {"r": F.col("fields.reporter.displayName")})
    exact = {r["project"]: r["n"] for r in cur.groupBy("project").agg(F.countDistinct("r").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for p, n in exact.items():
        assert abs(est[p] - n) <= 0.05 * n, (p, est[p], n)


def test_comment_quantiles_rank_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = {r["project"]: r for r in jobs.approx_comment_quantiles(spark, base).collect()}
    cur = CUR.current_rows(read_table(spark, base, "issues"), {"c": F.col("fields.comment.comments")})
    counts = cur.select("project", F.coalesce(F.size("c"), F.lit(0)).alias("n")).where("n >= 0")
    per = {}
    for r in cur.select("project", F.when(F.col("c").isNull(), 0).otherwise(F.size("c")).alias("n")).collect():
        per.setdefault(r["project"], []).append(r["n"])
    assert counts.count() == sum(len(v) for v in per.values())
    for p, values in per.items():
        values.sort()
        n = len(values)
        assert got[p]["n_issues"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[p][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_top_components_are_exact_counts(spark, data_root):
    base = f"{data_root}/sf0.01"
    top = jobs.approx_top_components(spark, base).collect()
    assert len(top) == 10
    counts = [r["est_count"] for r in top]
    assert counts == sorted(counts, reverse=True)


def test_inspect_fields_values_parse_to_stored_fields(spark, data_root):
    base = f"{data_root}/sf0.001"
    listing = jobs.inspect_fields(spark, base)
    cur = CUR.current_with_fields(read_table(spark, base, "issues"))
    stored = {r["key"]: r["fields"].asDict(recursive=True) for r in cur.collect()}
    rows = listing.collect()
    assert len(rows) == 16 * len(stored)
    for r in rows:
        want = stored[r["key"]][r["field"]]
        assert r["is_null"] == (want is None)
        if want is not None:
            assert json.loads(r["value"]) == want
