"""Streaming jobs reach the batch result whatever the arrival split, across restarts."""

from __future__ import annotations

import os

from issuetide.operators import current as CUR
from issuetide.operators import landing as L
from issuetide.sources.tables import read_table
from issuetide.streaming import jobs as ST


def write_file(df, path):
    """Write a small DataFrame as one Parquet file (an arriving export)."""
    import pyarrow.parquet as pq

    pq.write_table(df.toArrow(), path)


def split_files(issues, folder, parts):
    """Write the rows as ``parts`` files in ``folder``, split by a hash of the position."""
    from pyspark.sql import functions as F

    os.makedirs(folder, exist_ok=True)
    tagged = issues.withColumn("_part", F.abs(F.hash("key", "seq")) % parts)
    for p in reversed(range(parts)):
        write_file(tagged.where(F.col("_part") == p).drop("_part"), f"{folder}/issues-{p}.parquet")


def test_current_stream_matches_batch_after_restart(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    issues = read_table(spark, base, "issues")
    inbox = f"{scratch}/inbox"
    split_files(issues.where("batch >= 2"), f"{inbox}", 2)
    keyed = ST.current_stream(ST.file_stream(spark, inbox, ST.ISSUE_STREAM_SCHEMA, "issues*", 1))
    ST.run(ST.change_log_stream(keyed, f"{scratch}/log", f"{scratch}/ckpt"))
    # Older batches arrive after a restart from the same checkpoint.
    write_file(issues.where("batch < 2"), f"{inbox}/issues-late.parquet")
    keyed = ST.current_stream(ST.file_stream(spark, inbox, ST.ISSUE_STREAM_SCHEMA, "issues*", 1))
    ST.run(ST.change_log_stream(keyed, f"{scratch}/log", f"{scratch}/ckpt"))
    got = ST.read_change_log(spark, f"{scratch}/log", keyed.schema, ["key"])
    want = CUR.current_issues(issues)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_land_stream_matches_batch_with_repeats(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    issues = read_table(spark, base, "issues")
    projects = read_table(spark, base, "projects")
    inbox = f"{scratch}/inbox"
    split_files(issues, inbox, 3)
    write_file(issues.limit(50), f"{inbox}/issues-again.parquet")  # a page delivered again
    out = scratch
    ST.run(ST.land_stream(ST.file_stream(spark, inbox, ST.ISSUE_STREAM_SCHEMA, "issues*", 1), projects,
                          f"{out}/landed", f"{out}/quarantine", f"{out}/ckpt"))
    got = L.read_landing(spark, f"{out}/landed", f"{out}/quarantine")
    batch_dir = f"{scratch}/batch"
    L.land_positions(L.check_positions(issues, projects), f"{batch_dir}/landed", f"{batch_dir}/quarantine")
    want = L.read_landing(spark, f"{batch_dir}/landed", f"{batch_dir}/quarantine")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_compacted_log_reads_the_same(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    issues = read_table(spark, base, "issues")
    inbox = f"{scratch}/inbox"
    split_files(issues, inbox, 3)
    keyed = ST.current_stream(ST.file_stream(spark, inbox, ST.ISSUE_STREAM_SCHEMA, "issues*", 1))
    ST.run(ST.change_log_stream(keyed, f"{scratch}/log", f"{scratch}/ckpt"))
    before = ST.read_change_log(spark, f"{scratch}/log", keyed.schema, ["key"])
    compact = ST.compact_change_log(spark, f"{scratch}/log", keyed.schema, ["key"], f"{scratch}/compact")
    after = ST.read_change_log(spark, f"{scratch}/compact", keyed.schema, ["key"])
    assert compact.count() == before.count()
    assert sorted(map(tuple, after.collect()), key=repr) == sorted(map(tuple, before.collect()), key=repr)


def test_pruned_issue_reader(spark, data_root):
    from issuetide.sources.tables import read_issues

    df = read_issues(spark, f"{data_root}/sf0.001", ["status", "priority"])
    assert df.schema["fields"].dataType.fieldNames() == ["status", "priority"]
    assert df.count() == read_table(spark, f"{data_root}/sf0.001", "issues").count()


def test_stream_reads_tables_that_are_folders_and_continues(spark, data_root, scratch):
    from issuetide.plans import jobs

    base = f"{data_root}/sf0.001"
    for name in ("issues", "projects"):
        read_table(spark, base, name).repartition(3).write.parquet(f"{scratch}/in/{name}.parquet")
    want = sorted(map(tuple, jobs.current_issues(spark, base).collect()), key=repr)
    for _ in range(2):
        got = jobs.stream_current_issues(spark, f"{scratch}/in", run_dir=f"{scratch}/run")
        assert sorted(map(tuple, got.select("key", "project", "batch", "seq", "updated_at").collect()), key=repr) == want
    landed = [jobs.land_issues(spark, base, run_dir=f"{scratch}/landing").count() for _ in range(2)]
    assert landed[0] == landed[1]
