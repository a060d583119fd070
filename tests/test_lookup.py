"""Lookups of a few keys skip almost all row groups."""

from __future__ import annotations

from issuetide.operators.lookup import find_keys, write_lookup_table


def rows_read(df) -> int:
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_lookup_reads_few_rows(spark, scratch):
    current = spark.range(200_000).selectExpr("concat('CORE-', id * 2) AS key", "sha2(string(id), 256) AS project")
    write_lookup_table(current, f"{scratch}/current", row_group_bytes=100_000)
    table = spark.read.schema("key string, project string").parquet(f"{scratch}/current")
    found = find_keys(table, ["CORE-8", "CORE-8", "core-8", "CORE-300000"])
    assert sorted(r["key"] for r in found.collect()) == ["CORE-300000", "CORE-8"]
    assert 2 <= rows_read(found) < 20_000
    # Within the range of all keys, but only the filters can tell that it is not there.
    missing = find_keys(table, ["CORE-100001"])
    assert missing.collect() == []
    assert rows_read(missing) == 0
    many = find_keys(table, [f"CORE-{i}" for i in range(50)])
    assert many.count() == 25
    assert find_keys(table, []).count() == 0
