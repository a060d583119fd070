"""Component suggestions per fetch run: what they learn from, and how often they are right."""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from issuetide.operators import suggest_runs as SR
from issuetide.plans import jobs

SCHEMA = "key string, project string, batch long, seq long, fields struct<summary: string, description: string, components: array<struct<name: string>>>"
NAMES = ["Login", "Billing", "Export", "Search", "Mail", "Cache", "Upload", "Queue", "Theme", "Audit"]


def issue(i: int, batch: int, names: list[str | None], text: str | None):
    return (f"A-{i}", "A", batch, i, (text, None, [(n,) for n in names]))


def suggest(spark, rows) -> dict:
    examples = SR.run_examples(spark.createDataFrame(rows, SCHEMA))
    held_out = F.col("key").rlike("[05]$")
    found = SR.suggest_after_runs(examples.where(held_out & (F.size("names") > 0)), *SR.component_evidence(examples.where(~held_out)))
    return {(r["batch"], r["key"]): (r["suggestion"], r["names"]) for r in found.collect()}


def test_names_in_summaries_are_found(spark):
    rng = random.Random(1)
    rows = [issue(i, i % 2 + 1, [name], name) for i in range(1, 3000) for name in [rng.choice(NAMES)]]
    found = suggest(spark, rows)
    assert len(found) == 599
    assert sum(got in names for got, names in found.values()) > 0.99 * len(found)


def test_only_earlier_runs_and_other_keys_are_learned_from(spark):
    rows = [issue(1, 1, ["Old"], "alpha beta"), issue(2, 1, ["Old"], "gamma"), issue(5, 1, ["Test"], "alpha"), issue(5, 3, ["Test"], "delta")]
    rows += [issue(i, 2, ["New"], "alpha delta") for i in (11, 12, 13, 14)] + [issue(10, 2, ["Test", None], None), issue(15, 2, [None], "alpha")]
    assert suggest(spark, rows) == {(1, "A-5"): ("Old", ["Test"]), (2, "A-10"): ("New", ["Test"]), (3, "A-5"): ("New", ["Test"])}
    assert suggest(spark, [r for r in rows if r[0] in ("A-5", "A-10")]) == {(1, "A-5"): (None, ["Test"]), (2, "A-10"): (None, ["Test"]), (3, "A-5"): (None, ["Test"])}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_tested_issues(spark, data_root, name):
    sql = f"""SELECT batch, project, count(*) FROM (
          SELECT batch, project, key, arg_min(fields, seq) AS f FROM '{data_root}/{name}/issues.parquet'
          WHERE fields IS NOT NULL AND (key LIKE '%0' OR key LIKE '%5') GROUP BY ALL)
        WHERE len(list_filter(f.components, lambda c: c.name IS NOT NULL)) > 0 GROUP BY ALL"""
    got = jobs.suggest_component_eval(spark, f"{data_root}/{name}").collect()
    assert sorted((r["batch"], r["project"], r["n_tested"]) for r in got) == sorted(duckdb.sql(sql).fetchall())
    assert all(r["accuracy"] == r["n_correct"] / r["n_tested"] for r in got)
