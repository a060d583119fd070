"""Saved reports read back unchanged, from Parquet and from the CSV copy."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from issuetide.plans import jobs
from issuetide.plans import report as REP


def test_csv_copy_keeps_empty_null_and_odd_text(spark, scratch):
    # Made-up cell values that a CSV round trip tends to damage.
    values = ["", None, "  outer spaces  ", "a,b", 'say "hi"', "line one\nline two", "Zentrale – Außenstelle", "\\N"]
    rows = [("P", "all", None, i + 1, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "project string, view string, section string, row_number bigint, Summary string")
    folder = f"{scratch}/report"
    REP.save_views(df, folder, views=["all"])
    parquet = REP.read_views(spark, folder, df.schema, views=["all"])
    text = REP.read_views(spark, folder, df.schema, views=["all"], text=True)
    want = sorted(map(tuple, df.collect()), key=repr)
    assert sorted(map(tuple, parquet.collect()), key=repr) == want
    assert sorted(map(tuple, text.collect()), key=repr) == want


def test_write_report_text_copy_matches(spark, data_root):
    folder, back = jobs._save_report(spark, f"{data_root}/sf0.001", "test_report", dt.datetime(2018, 4, 2, 10, 15))
    assert folder.endswith("/Results_02_04_2018(10.15.00)")
    text = REP.read_views(spark, folder, back.schema, text=True)
    assert back.exceptAll(text).count() == 0 and text.exceptAll(back).count() == 0
    assert back.where(F.col("view") == "priority").count() == 5 * spark.read.parquet(
        f"{data_root}/sf0.001/projects.parquet"
    ).count()


def test_extend_under_new_name_leaves_original(spark, data_root, scratch):
    run_time = dt.datetime(2018, 4, 2, 10, 15)
    folder, back = jobs._save_report(spark, f"{data_root}/sf0.001", "test_extend", run_time)
    before = REP.read_index(spark, folder).collect()
    extra = jobs.open_by_assignee(spark, f"{data_root}/sf0.001")
    target = f"{scratch}/copy"
    idx = REP.extend_report(spark, folder, extra, "by_assignee", target=target)
    assert REP.read_index(spark, folder).collect() == before
    rows = idx.orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    assert rows[len(before)]["view"] == "by_assignee"
    copied = REP.read_views(spark, target, back.schema)
    assert copied.exceptAll(back).count() == 0 and back.exceptAll(copied).count() == 0
    text = REP.read_views(spark, target, back.schema, text=True)
    assert text.exceptAll(back).count() == 0 and back.exceptAll(text).count() == 0


def test_index_follows_the_projects_asked_for(spark, data_root):
    run_time = dt.datetime(2018, 4, 2, 10, 15)
    with pytest.warns(UserWarning, match="NOPE"):
        folder, back = jobs._save_report(
            spark, f"{data_root}/sf0.001", "test_chosen", run_time, False, ["PAY", "NOPE", "CORE"], ["Status", "ID"]
        )
    assert back.columns[-2:] == ["Status", "ID"] and "Priority" not in back.columns
    index = [r["project"] for r in REP.read_index(spark, folder).orderBy("position").collect()]
    assert list(dict.fromkeys(index)) == ["PAY", "CORE"]


def test_numbers_equal_plain_windows_with_one_shuffle_of_positions(spark):
    rng = random.Random(3)
    rows = [(1, p, seq, rng.random() < 0.5, rng.choice([None, "", "UI", "DB"])) for p in "AB" for seq in rng.sample(range(300), 120)]
    flagged = spark.createDataFrame(rows, "batch long, project string, seq long, is_open boolean, Components string")
    catalog = spark.createDataFrame([("A", "a"), ("B", "b"), ("C", "c")], "project string, project_name string")
    got = REP.numbered_rows(flagged, catalog, width=40)
    shuffles = got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(project")
    assert shuffles == 1
    for r in got.collect():
        before = [x for x in rows if x[1] == r["project"] and x[2] <= r["seq"]]
        opened = [x for x in rows if x[1] == r["project"] and x[3]]
        assert (r["_rn_all"], r["_n_all"], r["_n_open"], r["project_name"]) == (len(before), 120, len(opened), r["project"].lower())
        if r["is_open"]:
            section = [x for x in opened if x[4] == r["Components"]]
            assert r["_rn_open"] == sum(x[3] for x in before)
            assert (r["_rn_item"], r["_n_section"]) == (sum(x[2] <= r["seq"] for x in section), len(section))


def test_repeated_headings_are_refused(spark, data_root):
    with pytest.raises(ValueError, match="twice.*'ID', 'id'"):
        jobs.chosen_report(spark, f"{data_root}/sf0.001", headings=("ID", "Status", "id"))
