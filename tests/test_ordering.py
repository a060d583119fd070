"""Bucketed numbering equals a plain window, whatever the bucket width."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from issuetide.operators.ordering import number_within, previous_in_order


def sample(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for g in ["a", "b", None]:
        seqs = rnd.sample(range(5000), n // 3)
        for s in seqs:
            rows.append((g, s, rnd.choice(["x", "y", None])))
    return spark.createDataFrame(rows, "g string, seq bigint, v string")


def test_number_within_matches_row_number(spark):
    df = sample(spark)
    plain = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("seq")))
    for width in (7, 100, 1 << 20):
        got = number_within(df, ["g"], "seq", "rn", width)
        assert sorted(map(tuple, got.select("g", "seq", "rn").collect()), key=str) == sorted(
            map(tuple, plain.select("g", "seq", "rn").collect()), key=str
        )


def test_previous_in_order_matches_lag(spark):
    df = sample(spark)
    w = Window.partitionBy("g").orderBy("seq")
    plain = df.select("g", "seq", F.lag("v").over(w).alias("pv"), (F.row_number().over(w) > 1).alias("has"))
    for width in (5, 1 << 20):
        got = previous_in_order(df, ["g"], ["v"], "seq", "prev", width).select(
            "g", "seq", F.col("prev.v").alias("pv"), F.col("prev").isNotNull().alias("has")
        )
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
