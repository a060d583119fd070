"""Properties that must hold whatever the parameters or data split."""

from __future__ import annotations

import json
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from issuetide.plans import jobs
from issuetide.sources import search


def _export(folder: str, counts: dict[str, int]) -> None:
    """Made-up exported issues, one JSON-lines file per project."""
    with open(os.path.join(folder, "projects.json"), "w", encoding="utf-8") as fh:
        json.dump({p: p for p in counts}, fh)
    for p, n in counts.items():
        with open(os.path.join(folder, f"{p}.jsonl"), "w", encoding="utf-8") as fh:
            for i in range(n):
                fh.write(json.dumps({"key": f"{p}-{i + 1}", "fields": {"summary": str(i)}}) + "\n")


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    n=st.integers(min_value=0, max_value=60),
    page=st.integers(min_value=1, max_value=25),
    cap=st.one_of(st.none(), st.integers(min_value=1, max_value=25)),
    parts=st.integers(min_value=1, max_value=5),
)
def test_search_source_same_rows_for_any_paging(spark, n, page, cap, parts):
    folder = tempfile.mkdtemp(prefix="issuetide-export-")
    _export(folder, {"A": n, "B": 3})
    search.register(spark)
    client = {"folder": folder} if cap is None else {"folder": folder, "page_cap": cap}
    df = (
        spark.read.format("issue_search")
        .option("client", "issuetide.sources.search:ExportFolderClient")
        .option("client_options", json.dumps(client))
        .option("page_size", page)
        .option("partitions", parts)
        .load()
    )
    got = sorted((r["project"], r["seq"], r["key"]) for r in df.collect())
    want = sorted([("A", i, f"A-{i + 1}") for i in range(n)] + [("B", i, f"B-{i + 1}") for i in range(3)])
    assert got == want


def test_section_sizes_add_up_and_five_priorities(spark, data_root):
    base = f"{data_root}/sf0.01"
    sections = jobs.section_offsets(spark, base).groupBy("project").agg(F.sum("issue_count").alias("n"))
    opened = jobs.open_issues(spark, base).groupBy("project").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, sections.collect())) == sorted(map(tuple, opened.collect()))
    counts = jobs.priority_counts(spark, base).groupBy("project").agg(F.count(F.lit(1)).alias("n"))
    assert {r["n"] for r in counts.collect()} == {5}
    catalog = spark.read.parquet(f"{base}/projects.parquet").count()
    assert counts.count() == catalog


def test_flattening_keeps_one_row_per_position(spark, data_root):
    base = f"{data_root}/odd"
    if not os.path.isdir(base):
        base = f"{data_root}/sf0.01"
    flat = jobs.extract_fields(spark, base)
    positions = spark.read.parquet(f"{base}/issues.parquet").select("batch", "project", "seq").distinct()
    assert flat.count() == positions.count() == flat.select("batch", "project", "seq").distinct().count()
