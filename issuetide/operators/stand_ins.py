"""Replace the names of people in issues by stand-ins, in person fields and inside texts.

The same name gets the same stand-in everywhere.  Names are found in texts by a
join: a name can only stand where the text has the same runs of letters and
digits in the same order, so each text asks for the names with its own
sequences of runs.  The list of names may therefore grow with the issues.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ..functions.once import once
from ..session import materialize
from .ordering import ranked

RUN = r"[\p{L}\p{N}]+"
BETWEEN_RUNS = r"[^\p{L}\p{N}]+"
POSITION = ["batch", "project", "seq"]


def _runs(text: Column) -> Column:
    return F.array_remove(F.split(text, BETWEEN_RUNS), "")


def _people(fields: Column) -> Column:
    """Names of assignee, reporter and comment authors, without outer spaces; none is null or empty."""
    authors = F.transform(fields["comment"]["comments"], lambda c: c["author"]["displayName"])
    names = F.concat(F.array(fields["assignee"]["displayName"], fields["reporter"]["displayName"]), F.coalesce(authors, F.array().cast("array<string>")))
    return F.array_distinct(F.filter(F.transform(names, lambda n: F.btrim(n, F.lit(" "))), lambda n: n != ""))


def _texts(fields: Column) -> Column:
    bodies = F.transform(fields["comment"]["comments"], lambda c: c["body"])
    return F.concat(F.array(fields["summary"], fields["description"]), F.coalesce(bodies, F.array().cast("array<string>")))


def name_table(issues: DataFrame) -> DataFrame:
    """``name``, its ``stand_in``, numbered by code point, and what it is looked up by: ``runs`` and ``sought``.

    A name without letters and digits is looked up by its first character.
    """
    names = issues.select(F.explode(_people(F.col("fields"))).alias("name")).distinct()
    numbered = ranked(names.withColumn("group", F.lit(0)), "group", "name")
    runs = _runs(F.col("name"))
    sought = F.when(F.size(runs) > 0, F.array_join(runs, " ")).otherwise(F.substring("name", 1, 1))
    return numbered.select("name", F.concat(F.lit("Person "), F.col("rank") + 1).alias("stand_in"), F.size(runs).alias("runs"), sought.alias("sought"))


def _sequences(text: Column, lengths: list[int], initials: str) -> Column:
    """The distinct sequences of so many runs in a text that begin with one of ``initials``; for length 0 its other characters."""

    def of(runs: Column) -> Column:
        starts = F.when(F.size(runs) > 0, F.sequence(F.lit(0), F.size(runs) - 1)).otherwise(F.array().cast("array<int>"))
        starts = F.filter(starts, lambda i: F.contains(F.lit(initials), F.substring(F.get(runs, i), 1, 1)))

        def sequences(n: int) -> Column:
            whole = F.filter(starts, lambda i: i + n <= F.size(runs))
            return F.transform(whole, lambda i: F.concat_ws(" ", *(F.get(runs, i + j) for j in range(n))))

        return F.array_distinct(F.flatten(F.array(*(sequences(n) for n in lengths if n))))

    found = [once(_runs(text), of)] if any(lengths) else []
    if 0 in lengths:
        others = F.split(F.regexp_replace(text, RUN, ""), "")
        found.append(F.array_distinct(F.filter(others, lambda c: c != "")))
    return F.concat(*found)


def _replace(text: str, stand_ins: dict[str, str]) -> str:
    """``text`` with its names replaced: the leftmost first, of several there the longest."""
    places = []
    for name in stand_ins:
        at = text.find(name)
        while at >= 0:
            end = at + len(name)
            if not (text[at - 1 : at].isalnum() or text[end : end + 1].isalnum()):
                places.append((at, -end, name))
            at = text.find(name, at + 1)
    parts, done = [], 0
    for at, end, name in sorted(places):
        if at >= done:
            parts += text[done:at], stand_ins[name]
            done = -end
    return "".join([*parts, text[done:]])


@F.pandas_udf(ArrayType(StringType()))
def _replaced(texts: pd.Series, names: pd.Series, stand_ins: pd.Series) -> pd.Series:
    """Each text with the names of its row replaced."""
    out = []
    for row, known, given in zip(texts, names, stand_ins, strict=True):
        found = {} if known is None else dict(zip(known, given, strict=True))
        out.append([t if t is None else _replace(t, found) for t in row])
    return pd.Series(out)


def replace_names(issues: DataFrame) -> DataFrame:
    """One row per position with every name replaced; all other fields stay as they are.

    In a text a name counts only with no letter or digit directly before or
    after it.  A person field that holds only spaces becomes empty.
    """
    columns = issues.columns
    issues = materialize(issues.dropDuplicates(POSITION), "stand_ins", "issues")
    names = materialize(name_table(issues), "stand_ins", "names")
    # Most words of a text begin no name: names have few initials, however many they are.
    kinds = names.select("runs", F.substring("sought", 1, 1).alias("initial")).distinct().collect()
    lengths, initials = sorted({r["runs"] for r in kinds}), "".join(sorted({r["initial"] for r in kinds}))
    fields = F.col("fields")
    if lengths:
        whole = F.array_join(F.concat(_texts(fields), _people(fields)), "\n")
        asked = issues.where("fields is not null").select(*POSITION, F.explode(_sequences(whole, lengths, initials)).alias("sought"))
        held = asked.join(names, "sought").groupBy(*POSITION).agg(F.collect_list(F.struct("name", "stand_in")).alias("known"))
        issues = issues.join(held, POSITION, "left")
    else:
        issues = issues.withColumn("known", F.lit(None).cast("array<struct<name string, stand_in string>>"))

    texts = _replaced(_texts(fields), F.col("known")["name"], F.col("known")["stand_in"])
    issues = issues.withColumn("texts", F.when(fields.isNotNull(), texts)).withColumn("by_name", F.map_from_entries("known"))
    issues = materialize(issues.drop("known"), "stand_ins", "texts")

    def person(field: Column) -> Column:
        name = F.btrim(field["displayName"], F.lit(" "))
        return F.when(field.isNotNull(), field.withField("displayName", F.when(name == "", "").otherwise(F.col("by_name")[name])))

    def comment(c: Column, i: Column) -> Column:
        return F.when(c.isNotNull(), c.withField("author", person(c["author"])).withField("body", F.col("texts")[i + 2]))

    lists = fields["comment"]
    shared = fields.withField("summary", F.col("texts")[0]).withField("description", F.col("texts")[1])
    shared = shared.withField("assignee", person(fields["assignee"])).withField("reporter", person(fields["reporter"]))
    shared = shared.withField("comment", F.when(lists.isNotNull(), lists.withField("comments", F.transform(lists["comments"], comment))))
    return issues.withColumn("fields", F.when(fields.isNotNull(), shared)).select(*columns)


def shared_columns(issues: DataFrame) -> DataFrame:
    """Positions with the people and texts of issues."""
    f, comments = F.col("fields"), F.col("fields.comment.comments")
    return issues.select(
        "project",
        "batch",
        "seq",
        f["assignee"]["displayName"].alias("Assignee"),
        f["reporter"]["displayName"].alias("Reporter"),
        f["summary"].alias("Summary"),
        f["description"].alias("Description"),
        F.transform(comments, lambda c: c["author"]["displayName"]).alias("comment_authors"),
        F.transform(comments, lambda c: c["body"]).alias("comment_bodies"),
    )
