"""Condition counting with overlapping and failing conditions."""

from __future__ import annotations

from issuetide.operators import rules as R


def test_count_matches_overlapping_and_unreadable(spark):
    df = spark.createDataFrame([("2",), ("7",), ("x",), (None,)], "c string")
    conds = [R.number_greater_than(1), R.number_greater_than(5)]
    got = {r["condition_index"]: r["matches"] for r in R.count_matches(df, ["c"], conds).collect()}
    assert got == {1: 2, 2: 1}


def test_flag_cells_never_null(spark):
    df = spark.createDataFrame([(1, "P1 V. High", None), (2, None, "S1"), (3, " 3 ", "x")], "seq int, p string, s string")
    conds = [R.equals("P1 V. High"), R.equals("S1"), R.number_greater_than(2)]
    got = {r["seq"]: (r["flag_p"], r["flag_s"]) for r in R.flag_cells(df, ["p", "s"], conds, keys=["seq"]).collect()}
    assert got == {1: (True, False), 2: (False, True), 3: (True, False)}


def test_python_condition_error_is_no_match(spark):
    df = spark.createDataFrame([("4",), ("x",), (None,)], "c string")
    cond = R.python_condition(lambda v: int(v) > 3)
    got = {r["condition_index"]: r["matches"] for r in R.count_matches(df, ["c"], [cond]).collect()}
    assert got == {1: 1}
