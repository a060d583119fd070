"""Run history, open counts per run, near-miss labels and completed scans on rows built here."""

from __future__ import annotations

from issuetide.operators import history as H
from issuetide.operators import scans as S
from issuetide.operators.selection import misspelt_labels
from issuetide.plans import jobs

FIELDS = "struct<updated:string, status:struct<name:string>, priority:struct<name:string>, assignee:struct<displayName:string>, resolution:struct<name:string>>"


# Issue versions in these tests are made up.
def issues(spark, rows):
    """rows: (key, project, batch, day of the update, status)."""
    data = [
        (key, project, batch, i, {"updated": f"2018-01-{day:02}T00:00:00.000+0000", "status": {"name": status}})
        for i, (key, project, batch, day, status) in enumerate(rows)
    ]
    return spark.createDataFrame(data, f"key string, project string, batch bigint, seq bigint, fields {FIELDS}")


VERSIONS = [
    ("A-1", "A", 1, 5, "Open"),
    ("A-1", "A", 2, 3, "Closed"),  # late and older: changes nothing
    ("A-1", "A", 3, 6, "Closed"),
    ("A-1", "A", 5, 7, "Open"),
    ("A-2", "A", 2, 1, "Open"),
    ("A-2", "B", 5, 2, "Open"),  # moved to another project
]


def test_history_starts_a_row_at_each_change(spark):
    got = [tuple(r)[:5] for r in H.issue_history(issues(spark, VERSIONS)).orderBy("key", "from_batch").collect()]
    assert got == [
        ("A-1", 1, 3, "A", "Open"),
        ("A-1", 3, 5, "A", "Closed"),
        ("A-1", 5, None, "A", "Open"),
        ("A-2", 2, 5, "A", "Open"),
        ("A-2", 5, None, "B", "Open"),
    ]


def test_open_levels_fill_runs_without_moves(spark):
    rows = issues(spark, [*VERSIONS, ("C-1", "C", 4, 1, "Closed")])
    rule = spark.createDataFrame([(None, "Open")], "project string, status string")
    levels = H.open_levels(H.open_moves(rows, rule, rows["project"]), rows)
    got = {(r["group"], r["batch"]): (r["opened"], r["closed"], r["open_count"]) for r in levels.collect()}
    assert got == {
        ("A", 1): (1, 0, 1),
        ("A", 2): (1, 0, 2),
        ("A", 3): (0, 1, 1),
        ("A", 4): (0, 0, 1),
        ("A", 5): (1, 1, 1),
        ("B", 5): (1, 0, 1),
        ("C", 4): (0, 0, 0),
        ("C", 5): (0, 0, 0),
    }


def test_misspelt_labels_follow_the_projects_own_rule(spark):
    values = [("A", "open "), ("A", "Open"), ("A", "Öpen"), ("A", None), ("B", "open "), ("B", " In test\n")]
    rows = spark.createDataFrame([(p, s, "p2 high") for p, s in values], "project string, Status string, Priority string")
    rule = spark.createDataFrame([(None, "Open"), ("B", "In Test")], "project string, status string")
    got = {tuple(r) for r in misspelt_labels(rows, rule, ["P2 High"]).collect()}
    assert got == {
        ("A", "Status", "open ", "Open", 1),
        ("B", "Status", " In test\n", "In Test", 1),
        ("A", "Priority", "p2 high", "P2 High", 4),
        ("B", "Priority", "p2 high", "P2 High", 2),
    }


def test_missing_pages_skip_covered_offsets(spark):
    log = "batch bigint, project string, start_at bigint, max_results int, returned int, total bigint, fetched_at timestamp, error string"
    rows = [(1, "A", 0, 10, 10, 25), (1, "A", 10, 10, 10, 25), (1, "A", 20, 10, 5, 25), (2, "A", 0, 4, 4, 30), (2, "A", 12, 4, 4, 30), (2, "B", 0, 4, 4, 9)]
    stamped = spark.createDataFrame([(*r, None, None) for r in rows], log).selectExpr("* except (fetched_at)", "timestamp_seconds(start_at) as fetched_at")
    got = {(r["batch"], r["project"], r["start_at"], r["returned"]) for r in S.missing_pages(stamped).collect()}
    assert got == {(2, "A", 4, 4), (2, "A", 8, 4), (2, "A", 16, 4), (2, "A", 20, 4), (2, "A", 24, 1)}


def test_finished_scans_stay_finished(spark, data_root, scratch):
    first = jobs.finish_stopped_scans(spark, f"{data_root}/sf0.001", scratch)
    assert first.count() > 0
    assert jobs.finish_stopped_scans(spark, f"{data_root}/sf0.001", scratch).count() == 0


def test_undeclared_fields_are_read(spark, scratch):
    row = [("A-1", "A", 1, 0, (None, "made up", ["x"]))]
    schema = "key string, project string, batch bigint, seq bigint, fields struct<updated:string, customfield_99999:string, labels:array<string>, assignee:struct<displayName:string>>"
    spark.createDataFrame([(*r[:4], (*r[4], None)) for r in row], schema).write.parquet(f"{scratch}/issues.parquet")
    assert "customfield_99999" in {x for r in jobs.inspect_fields(spark, scratch).collect() for x in r}
    assert jobs.get_path(spark, scratch).first()["labels"] is not None
