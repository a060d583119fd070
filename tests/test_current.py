"""The winner rule of current issues, on versions built here."""

from __future__ import annotations

from issuetide.operators import current as CUR
from issuetide.operators import landing as L


# Issue versions in these tests are made up.
def issues(spark, rows):
    """rows: (key, project, batch, seq, updated or None, status); fields null when status is 'NULL'."""
    data = []
    for key, project, batch, seq, updated, status in rows:
        fields = None if status == "NULL" else {"updated": updated, "status": {"name": status}}
        data.append((key, project, batch, seq, fields))
    return spark.createDataFrame(
        data,
        "key string, project string, batch bigint, seq bigint, fields struct<updated:string, status:struct<name:string>>",
    )


def test_winner_latest_update_then_batch_then_seq(spark):
    df = issues(
        spark,
        [
            ("A-1", "A", 1, 5, "2018-01-02T00:00:00.000+0000", "Open"),
            ("A-1", "A", 2, 1, "2018-01-01T00:00:00.000+0000", "Late older"),  # later batch, older update
            ("A-2", "A", 1, 3, "2018-01-01T00:00:00.000+0100", "x"),
            ("A-2", "A", 1, 2, "2018-01-01T00:00:00.000+0100", "y"),  # same instant and batch: smaller seq
            ("A-3", "A", 1, 1, None, "null time"),
            ("A-3", "A", 2, 9, "garbage", "unreadable"),  # both null: greater batch wins
            ("A-4", "A", 1, 1, None, "NULL"),  # no fields: no row
            ("a-1", "A", 1, 7, None, "case differs"),
        ],
    )
    got = {r["key"]: (r["batch"], r["seq"]) for r in CUR.current_issues(df).collect()}
    assert got == {"A-1": (1, 5), "A-2": (1, 2), "A-3": (2, 9), "a-1": (1, 7)}


def test_upsert_resume_and_reapply(spark, scratch):
    df = issues(
        spark,
        [
            ("A-1", "A", 1, 1, "2018-01-02T00:00:00.000+0000", "a"),
            ("A-1", "A", 2, 1, "2018-01-01T00:00:00.000+0000", "b"),
            ("A-2", "A", 2, 2, "2018-01-03T00:00:00.000+0000", "c"),
            ("A-2", "A", 3, 2, "2018-01-04T00:00:00.000+0000", "d"),
        ],
    )
    expected = sorted(map(tuple, CUR.current_issues(df).collect()))
    # First run sees only batch 1 (stopped early), the second resumes with everything.
    L.upsert_batches(spark, df.where("batch = 1"), scratch)
    final = L.upsert_batches(spark, df, scratch)
    assert sorted(map(tuple, final.collect())) == expected
    again = L.upsert_batches(spark, df, scratch)
    assert sorted(map(tuple, again.collect())) == expected
    steps = spark.read.parquet(f"{scratch}/applied").count()
    assert steps == 3
