"""Fetching from a made-up paged source: every issue lands once, every request is recorded."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from issuetide.operators import scans as S
from issuetide.sources import fetching as FE
from issuetide.sources.search import ExportFolderClient
from test_search_source import export


class FlakyClient(ExportFolderClient):
    """A made-up server that fails the first requests for some offsets and knows comments of even issues."""

    def search(self, project, start_at, max_results, fields=None):
        if start_at in (0, 21) and self._first(f"{project}-{start_at}"):
            raise OSError("503")
        if project == "DOWN":
            raise OSError("no answer")
        return super().search(project, start_at, max_results, fields)

    def _first(self, name: str) -> bool:
        try:
            open(f"{self.folder}/{name}.asked", "x").close()
        except FileExistsError:
            return False
        return True

    def comments(self, keys):
        for key in keys:
            open(f"{self.folder}/{key}.comments", "x").close()  # fails when a key is asked twice
        return {k: {"comments": [{"id": k, "body": "b", "unknown": 1}]} for k in keys if int(k.split("-")[1]) % 2 == 0}


def options(folder: str, **more) -> dict[str, str]:
    return {"client": f"{__name__}:FlakyClient", "client_options": json.dumps({"folder": folder, **more})}


def projects(spark, *codes):
    return spark.createDataFrame([(c, c) for c in codes], "project string, project_name string")


@pytest.mark.parametrize("cap", [7, None])
def test_every_issue_lands_once_and_the_log_agrees(spark, scratch, cap):
    export(scratch, {"A": 50, "B": 7, "C": 0})
    source = FE.client_pages(options(scratch, page_cap=cap))
    catalog = projects(spark, "A", "B", "C")
    for _ in range(2):  # the second call finds nothing left to do
        issues, log = FE.fetch_issues(source, catalog, 4, f"{scratch}/run", page_size=20)
        rows = issues.select("project", "seq", "key", "batch", "fields.summary").collect()
        assert sorted((r[0], r[1]) for r in rows) == [("A", i) for i in range(50)] + [("B", i) for i in range(7)]
        assert all((r["key"], r["summary"], r["batch"]) == (f"{r['project']}-{r['seq'] + 1}", f"issue {r['seq']}", 4) for r in rows)
    step = cap or 20
    failed = [("A", 0), ("B", 0), ("C", 0)] + [("A", 21)] * (cap is not None)
    good = [("A", i) for i in range(0, 50, step)] + [("B", 0), ("C", 0)]
    assert sorted(map(tuple, log.select("project", "start_at").collect())) == sorted(failed + good)
    assert log.where("error = 'OSError: 503' and returned = 0 and total is null").count() == len(failed)
    for r in S.reconcile_page_log(log, issues).collect():
        assert r["reported"] == r["landed_rows"] == r["landed_positions"]
        assert r["unrecovered"] == 0
    assert S.complete_scans(log).count() == 3


def test_a_stopped_fetch_goes_on_and_a_dead_source_ends_it(spark, scratch):
    export(scratch, {"A": 30, "DOWN": 5})
    source, catalog = FE.client_pages(options(scratch)), projects(spark, "A", "DOWN")
    with pytest.raises(RuntimeError, match="DOWN at offset 0 failed 2 times, at last with: OSError: no answer"):
        FE.fetch_issues(source, catalog, 1, f"{scratch}/run", page_size=10, attempts=2)
    answers = spark.read.parquet(f"{scratch}/run/answers").where("project = 'A' and error is null").count()
    issues, log = FE.fetch_issues(source, catalog.where("project = 'A'"), 1, f"{scratch}/run", page_size=10)
    assert issues.count() == 30
    assert log.where("project = 'A' and error is null").count() == 3 >= answers > 0


def test_sources_that_shrink_or_overlap(spark, scratch):
    def shrinking(requests):
        """Made up: says 30, has 12, and gives pages of 5 from an offset rounded down."""
        issue = F.struct(F.concat(F.lit("A-"), F.lit(1)).alias("key"), F.lit(None).cast(FE.ISSUE_FIELDS_SCHEMA).alias("fields"))
        n = F.greatest(F.least(F.lit(5), F.lit(12) - F.col("start_at")), F.lit(0)).cast("int")
        return requests.select("*", n.alias("returned"), F.lit(30).cast("long").alias("total"), F.current_timestamp().alias("fetched_at"), F.lit(None).cast("string").alias("error"), F.array_repeat(issue, n).alias("issues"))

    issues, _ = FE.fetch_issues(shrinking, projects(spark, "A"), 1, f"{scratch}/run")
    assert sorted(r["seq"] for r in issues.collect()) == list(range(12))


def test_missing_comments_are_asked_for_once(spark, scratch):
    schema = "key string, project string, batch long, seq long, fields struct<updated: string, comment: struct<comments: array<struct<id: string>>>>"
    rows = [(f"A-{i}", "A", 1, i, (None, ([],) if i > 6 else None)) for i in range(1, 10)]
    source = FE.client_comments(options(scratch), keys_at_once=2)
    for known in (rows[:4], rows):
        got = FE.fetch_missing_comments(source, spark.createDataFrame(known, schema), f"{scratch}/run")
        found = {r["key"]: r["comment"].comments[0].id if r["found"] else None for r in got.collect()}
    assert found == {f"A-{i}": f"A-{i}" if i % 2 == 0 else None for i in range(1, 7)}
    saved = spark.read.schema("key string, comment struct<comments: array<struct<id: string>>>").parquet(f"{scratch}/run/comments/found=true")
    assert saved.where("comment.comments[0].id = key").count() == 3
