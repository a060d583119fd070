"""Following a source by update time: each version lands once, whatever appears or restarts."""

from __future__ import annotations

import json

import pytest

from issuetide.sources import updates as U

UPDATED = "2024-05-0{}T12:00:00.000+0200"


class ListClient:
    """A made-up server with its issues in one file; equal update times are ordered by key, so new ones push others on."""

    def __init__(self, path: str):
        self.path = path

    def updates(self, since, start_at, max_results):
        with open(self.path, encoding="utf-8") as fh:
            issues = json.load(fh)
        found = sorted((i for i in issues if U._instant(i) >= since), key=lambda i: (U._instant(i), i["key"]))
        return found[start_at : start_at + min(max_results, 3)], len(found)


def version(key: str, day: int) -> dict:
    return {"key": key, "project": "A", "fields": {"updated": UPDATED.format(day), "summary": f"{key} {day}"}}


def follow(spark, folder: str, issues: list[dict]) -> list[tuple]:
    with open(f"{folder}/issues.json", "w", encoding="utf-8") as fh:
        json.dump(issues, fh)
    options = {"client": f"{__name__}:ListClient", "client_options": json.dumps({"path": f"{folder}/issues.json"}), "page_size": "2", "partitions": "3"}
    query = U.land_versions(U.update_stream(spark, options), f"{folder}/landed", f"{folder}/progress")
    query.awaitTermination()
    return sorted((r["key"], r["updated_at"].day, r["fields"]["summary"]) for r in spark.read.parquet(f"{folder}/landed").collect())


def test_versions_land_once_over_restarts(spark, scratch):
    issues = [version(f"A-{i}", day) for day in (1, 2) for i in range(day, 9)]
    for new in ([], [version("A-0", 2)], [], [version(f"A-{i}", 3) for i in range(5)], [version("B-1", 3), version("A-1", 4)]):
        issues += new
        assert follow(spark, scratch, issues) == sorted((i["key"], int(i["fields"]["updated"][9]), i["fields"]["summary"]) for i in issues)


def test_a_micro_batch_that_failed_is_repeated_without_loss(spark, scratch, monkeypatch):
    issues = [version(f"A-{i}", 1) for i in range(4)]
    follow(spark, scratch, issues)
    read = U.read_if_exists
    monkeypatch.setattr(U, "read_if_exists", lambda *a: 1 / 0)
    with pytest.raises(Exception, match="division by zero"):
        follow(spark, scratch, issues + [version("A-9", 2)])
    monkeypatch.setattr(U, "read_if_exists", read)
    assert [r[0] for r in follow(spark, scratch, issues + [version("A-9", 2), version("A-8", 2)])] == ["A-0", "A-1", "A-2", "A-3", "A-8", "A-9"]


def test_source_without_issues(spark, scratch):
    assert follow(spark, scratch, []) == []
    assert len(follow(spark, scratch, [version("A-1", 1)])) == 1


def test_few_update_times_of_a_page_are_read(monkeypatch):
    issues, read, asked = [version(f"A-{i:03}", 1 + i // 250) for i in range(1000)], U._instant, []

    class PageClient:
        """A made-up server that holds 1,000 issues, 250 for each of four update times."""

        def updates(self, since, start_at, max_results):
            return issues[start_at : start_at + max_results], len(issues)

    monkeypatch.setattr(U, "make_client", lambda options: PageClient())
    monkeypatch.setattr(U, "_instant", lambda issue: asked.append(issue) or read(issue))
    reader = U.UpdateReader({"page_size": "400"}, U.UpdateDataSource({}).schema())
    for last, first, end in [(0, 0, 1000), (249, 0, 1000), (600, 0, 1000), (999, 0, 1000), (999, 130, 870), (300, 600, 1000)]:
        asked.clear()
        rows = list(reader.read(U.UpdatePartition(U.START, read(issues[last]), first, end)))
        assert [r[0] for r in rows] == [i["key"] for i in issues[first:end] if read(i) <= read(issues[last])]
        assert len(asked) <= 3 * 10
