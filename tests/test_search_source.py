"""The paged search source returns each issue once for any page size, cap and partitioning."""

from __future__ import annotations

import json
import os

import pytest

from issuetide.sources import search


def export(folder: str, counts: dict[str, int]) -> None:
    """Write made-up issues for each project (summary text only) in server order."""
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "projects.json"), "w", encoding="utf-8") as fh:
        json.dump({p: f"Project {p}" for p in counts}, fh)
    for project, n in counts.items():
        with open(os.path.join(folder, f"{project}.jsonl"), "w", encoding="utf-8") as fh:
            for i in range(n):
                issue = {"key": f"{project}-{i + 1}", "fields": {"summary": f"issue {i}", "status": {"name": "New Bug"}}}
                fh.write(json.dumps(issue) + "\n")


def read(spark, folder, **options):
    search.register(spark)
    opts = {"client": "issuetide.sources.search:ExportFolderClient", "client_options": json.dumps({"folder": folder})}
    if "page_cap" in options:
        opts["client_options"] = json.dumps({"folder": folder, "page_cap": options.pop("page_cap")})
    opts.update({k: str(v) for k, v in options.items()})
    return spark.read.format("issue_search").options(**opts).load()


@pytest.mark.parametrize("n", [0, 999, 1000, 1001, 2000])
def test_each_issue_once(spark, scratch, n):
    export(scratch, {"A": n})
    df = read(spark, scratch, page_size=1000, partitions=3, projects="A")
    rows = df.select("key", "seq").collect()
    assert sorted(r["seq"] for r in rows) == list(range(n))
    assert len({r["key"] for r in rows}) == n


def test_server_cap_is_detected(spark, scratch):
    export(scratch, {"A": 120, "B": 7})
    df = read(spark, scratch, page_size=1000, page_cap=50, partitions=4, batch=3)
    got = df.groupBy("project").count().collect()
    assert {r["project"]: r["count"] for r in got} == {"A": 120, "B": 7}
    assert df.where("batch = 3").count() == 127


def test_fields_option_prunes_schema_and_resume(spark, scratch):
    export(scratch, {"A": 30})
    df = read(spark, scratch, page_size=10, fields="summary", start_at=20)
    assert df.schema["fields"].dataType.fieldNames() == ["summary"]
    assert sorted(r["seq"] for r in df.collect()) == list(range(20, 30))


def test_projects_entity(spark, scratch):
    export(scratch, {"A": 1, "B": 2})
    df = read(spark, scratch, entity="projects")
    assert sorted(map(tuple, df.collect())) == [("A", "Project A"), ("B", "Project B")]


class ShortPages(search.ExportFolderClient):
    """A made-up server whose later pages hold fewer issues than asked for."""

    def search(self, project, start_at, max_results, fields=None):
        return super().search(project, start_at, max_results if start_at == 0 else min(max_results, 3), fields)


def test_short_later_pages_lose_nothing(scratch):
    export(scratch, {"A": 40})
    options = {"client": f"{__name__}:ShortPages", "client_options": json.dumps({"folder": scratch}), "projects": "A", "page_size": "10"}
    reader = search.IssueSearchDataSource(options).reader(search.issue_schema(None))
    got = [row[3] for part in reader.partitions() for row in reader.read(part)]
    assert sorted(got) == list(range(40))
