"""How long reporters wait for a first answer, with exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_instant

HOUR = 3_600_000


def answers(comments: Column) -> Column:
    """Author and time of each comment of a list, all that a first answer depends on."""
    return F.transform(comments, lambda c: F.struct(c["author"]["displayName"].alias("author"), parse_instant(c["created"]).alias("at")))


def first_waits(issues: DataFrame) -> DataFrame:
    """``project`` and ``wait`` of each issue: milliseconds to the first answer, null without one.

    ``issues`` has the project, reporter, ``created`` instant and ``comments``
    as :func:`answers` gives them.  An answer is a comment of a named person
    other than the reporter, written no earlier than the issue.
    """
    by_other = F.filter("comments", lambda c: c["author"].isNotNull() & ~c["author"].eqNullSafe(F.col("reporter")) & (c["at"] >= F.col("created")))
    first = F.array_min(F.transform(by_other, lambda c: c["at"]))
    return issues.where("created is not null").select("project", (F.unix_millis(first) - F.unix_millis("created")).alias("wait"))


def exact_quantiles(values: DataFrame, group: str, value: str, percents: Sequence[int], width: int) -> DataFrame:
    """``group``, ``percent`` and ``value``: the value at rank ceil(percent / 100 * rows) of each group.

    Equal values are counted first.  The counts are summed over ranges of
    ``width``, which shows the range that holds a rank; only the values of that
    range are then put in order.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("n"))
    counts = counts.withColumn("part", F.floor(F.col(value) / width))
    whole = Window.partitionBy(group)
    parts = counts.groupBy(group, "part").agg(F.sum("n").alias("held"))
    parts = parts.select(group, "part", "held", F.sum("held").over(whole.orderBy("part")).alias("upto"), F.sum("held").over(whole).alias("size"))
    parts = parts.withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
    place = F.floor((F.col("size") * F.col("percent") + 99) / 100) - (F.col("upto") - F.col("held"))
    parts = parts.withColumn("place", place).where("place between 1 and held").select(group, "part", "percent", "place")
    upto = F.sum("n").over(Window.partitionBy(group, "percent").orderBy(value))
    found = counts.join(parts, [group, "part"]).withColumn("upto", upto).where("upto >= place")
    return found.groupBy(group, "percent").agg(F.min(value).alias(value))


def response_times(waits: DataFrame) -> DataFrame:
    """Per project: issues, those without an answer, and the median and 90th percentile of the waits in hours."""
    counts = waits.groupBy("project").agg(F.count("*").alias("n_issues"), F.count_if(F.col("wait").isNull()).alias("n_unanswered"))
    found = exact_quantiles(waits, "project", "wait", (50, 90), HOUR)
    hours = [F.max(F.when(F.col("percent") == p, F.col("wait") / HOUR)).alias(name) for p, name in ((50, "median_hours"), (90, "p90_hours"))]
    return counts.join(found.groupBy("project").agg(*hours), "project", "left")
