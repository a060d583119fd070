"""Hand-written cases for the column functions, on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from issuetide.functions import dates as D
from issuetide.functions import transforms as T
from issuetide.functions.paths import get_path
from issuetide.schema import COMMENT_SCHEMA

# Dates, names, sprint records and comments below are made up for the tests.
T0 = "2016-03-11T15:32:28.000+0000"


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_date_fix_by_position(spark):
    df = one_col(spark, [T0, "2016-06-01T00:30:00.000+0100", "2016-03-11", None])
    got = [r[0] for r in df.select(D.date_fix(F.col("s"))).collect()]
    assert got == ["11/03/2016 15:32:28", "01/06/2016 00:30:00", "11/03/2016 ", None]


def test_date_fix_skips_empty_text(spark):
    df = one_col(spark, ["", None, T0])
    got = [r[0] for r in df.select(T.apply_when_truthy(F.col("s"), StringType(), D.date_fix)).collect()]
    assert got == ["", None, "11/03/2016 15:32:28"]


def test_parse_instant_applies_offset(spark):
    df = one_col(spark, ["2016-03-11T15:32:28.000+0100", "2016-13-01T00:00:00.000+0000", "2016-03-11", ""])
    got = [r[0] for r in df.select(D.parse_instant(F.col("s")).cast("string")).collect()]
    assert got == ["2016-03-11 14:32:28", None, None, None]


def test_name_concat_keeps_order_and_repeats(spark):
    df = spark.createDataFrame(
        [([("b",), ("a",), ("b",)],), ([],), (None,), ([(None,), ("x, y",), (" z ",)],)],
        "c array<struct<name:string>>",
    )
    dtype = df.schema["c"].dataType
    got = [r[0] for r in df.select(T.apply_when_truthy(F.col("c"), dtype, T.name_concat)).collect()]
    assert got == ["b,a,b", "", None, "x, y, z "]


def _comment(author, updated, body):
    return (None, (author,) if author is not None else None, body, None, updated)


def test_latest_comment_uses_last_stored(spark):
    rows = [
        ([_comment("Old", "2020-01-01T00:00:00.000+0000", "new"), _comment("Sam", T0, "ok")],),
        ([_comment(None, T0, "no author")],),
        ([_comment("Sam", T0, None)],),
        ([],),
        (None,),
        ([_comment("Sam", T0, "line one\nline two")],),
    ]
    df = spark.createDataFrame(rows, ArrayType(COMMENT_SCHEMA).simpleString().join(["c ", ""]))
    dtype = df.schema["c"].dataType
    got = [r[0] for r in df.select(T.apply_when_truthy(F.col("c"), dtype, T.latest_comment)).collect()]
    assert got == [
        "[Sam, 11/03/2016 15:32:28] ok",
        "",
        "",
        "",
        None,
        "[Sam, 11/03/2016 15:32:28] line one\nline two",
    ]


def test_sprint_name_cases(spark):
    rows = [
        (["S@1[id=4,name=Harbour - Week 1,sequence=4]"],),
        (["S@1[id=4,name=Alpha, Beta,sequence=4]"],),
        (["S@1[id=4,name=Last]"],),
        (["S@1[id=4,name=[UI] Two,sequence=4]"],),
        (["S@1[id=4,state=ACTIVE]"],),
        (["S@1[id=1,name=First,x=1]", "S@2[id=2,name=Second,x=2]"],),
        ([],),
        (None,),
        ([None],),
    ]
    df = spark.createDataFrame(rows, "c array<string>")
    dtype = df.schema["c"].dataType
    got = [r[0] for r in df.select(T.apply_when_truthy(F.col("c"), dtype, T.sprint_name)).collect()]
    assert got == ["Harbour - Week 1", "Alpha", "Last", "[UI] Two", None, "First", "", None, None]


def test_get_path_default_only_for_missing_parent(spark):
    df = spark.createDataFrame(
        [((("Ann",),),), (((None,),),), ((None,),), (None,)],
        "fields struct<assignee:struct<displayName:string>>",
    )
    got = [r[0] for r in df.select(get_path(df.schema, "fields.assignee.displayName", "x")).collect()]
    assert got == ["Ann", None, "x", "x"]
    absent = [r[0] for r in df.select(get_path(df.schema, "fields.labels")).collect()]
    assert absent == [None, None, None, None]


def test_unknown_transform_fails_before_reading(spark):
    import pytest

    reg = T.TransformRegistry()
    with pytest.raises(ValueError):
        reg.check({"date fix", "no such transform"})


def test_python_transform_failure_gives_null(spark):
    reg = T.TransformRegistry().register_python("shout", lambda v: v.upper() + "!")
    df = one_col(spark, ["a", "", None])
    got = [r[0] for r in df.select(T.apply_when_truthy(F.col("s"), StringType(), reg["shout"])).collect()]
    assert got == ["A!", "", None]
