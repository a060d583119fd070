"""Landing validates each position and a rerun writes nothing new."""

from __future__ import annotations

from issuetide.operators import landing as L
from issuetide.sources.tables import read_table


def test_land_rerun_changes_nothing(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    issues = read_table(spark, base, "issues")
    projects = read_table(spark, base, "projects")
    landed, quarantine = f"{scratch}/landed", f"{scratch}/quarantine"
    L.land_positions(L.check_positions(issues, projects), landed, quarantine)
    first = sorted(map(tuple, L.read_landing(spark, landed, quarantine).collect()), key=repr)
    L.land_positions(L.check_positions(issues, projects), landed, quarantine)
    second = sorted(map(tuple, L.read_landing(spark, landed, quarantine).collect()), key=repr)
    assert first == second
    n_positions = issues.select("batch", "project", "seq").distinct().count()
    assert len(first) == n_positions


def test_reasons_in_order(spark):
    projects = spark.createDataFrame([("AB", "x")], "project string, project_name string")
    # Made-up issue rows, one per validation outcome.
    rows = [
        ("AB-1", "AB", 1, 1, {"created": "2018"}),
        ("AB-2", "ZZ", 1, 2, None),  # no fields comes first
        ("ZZ-3", "ZZ", 1, 3, {"created": "2018"}),
        ("AB-x", "AB", 1, 4, {"created": "2018"}),
        ("AB-5", "AB", 1, 5, {"created": ""}),
        ("AB-1\n", "AB", 1, 7, {"created": "2018"}),  # a final line break is not a digit
        ("AB-٣", "AB", 1, 6, {"created": "2018"}),  # non-ASCII digit is not a key digit
    ]
    df = spark.createDataFrame(
        [(k, p, b, s, None, f) for k, p, b, s, f in rows],
        "key string, project string, batch bigint, seq bigint, fetched_at timestamp, fields struct<created:string>",
    )
    got = {r["seq"]: r["reason"] for r in L.check_positions(df, projects).collect()}
    assert got == {1: None, 2: "no fields", 3: "unknown project", 4: "bad key", 5: "no created", 6: "bad key", 7: "bad key"}


def test_late_rows_of_an_applied_run_are_merged(spark, scratch):
    """Made-up issues of one fetch run that arrive in two halves."""
    schema = "key string, project string, batch bigint, seq bigint, fetched_at timestamp, fields struct<updated:string>"
    first = spark.createDataFrame([("AB-1", "AB", 1, 0, None, ("2018-01-01T00:00:00.000+0000",))], schema)
    late = spark.createDataFrame([("AB-2", "AB", 1, 1, None, ("2018-01-01T00:00:00.000+0000",))], schema)
    assert [r["key"] for r in L.upsert_batches(spark, first, scratch).collect()] == ["AB-1"]
    both = first.unionByName(late)
    assert sorted(r["key"] for r in L.upsert_batches(spark, both, scratch).collect()) == ["AB-1", "AB-2"]
    assert sorted(r["key"] for r in L.upsert_batches(spark, both, scratch).collect()) == ["AB-1", "AB-2"]
