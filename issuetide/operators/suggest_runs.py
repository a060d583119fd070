"""Suggest components after every fetch run, and measure how often that is right.

A word speaks for a component when issues of that component hold it more often
than issues in general do.  The counts behind this are kept as running totals
per fetch run: each run adds its own, and what was known after any earlier run
can still be read.  So one pass over the history judges all runs, and no run
needs a model of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .similar import text_words

SMOOTHING = 1.0  # issues that a word's expected count is raised by
DEVIATIONS = 4.0  # how far above its expected count a word must be found in a component; less may be chance


def run_examples(issues: DataFrame) -> DataFrame:
    """Each issue as a run delivered it first: batch, project, key, its distinct ``words`` and component ``names``."""
    text = F.concat_ws(" ", "fields.summary", "fields.description")
    names = F.array_distinct(F.filter(F.transform("fields.components", lambda c: c["name"]), lambda n: n.isNotNull()))
    row = F.struct(F.array_distinct(text_words(text)).alias("words"), F.coalesce(names, F.array().cast("array<string>")).alias("names"))
    found = issues.where("fields is not null").groupBy("batch", "project", "key").agg(F.min_by(row, "seq").alias("row"))
    return found.select("batch", "project", "key", "row.*")


def _running(counts: DataFrame, *keys: str) -> DataFrame:
    """Totals (``n``) up to each run that changed them."""
    so_far = Window.partitionBy(*keys).orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    return counts.groupBy("batch", *keys).agg(F.sum("n").alias("n")).withColumn("n", F.sum("n").over(so_far))


def component_evidence(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What words say about components, and how common components are, after each run.

    The first table holds ``word``, ``component`` and ``weight`` for the runs from
    ``batch`` to before ``until``; the second ``component`` and ``size``, its number of issues, likewise.
    Both follow from the ``examples`` of those runs and earlier ones alone.
    """
    labelled = examples.select("batch", "words", F.explode("names").alias("component"))
    issues = labelled.groupBy("batch", "component").agg(F.count("*").alias("n"))
    issues = materialize(issues, "suggest_runs", "issues")
    pairs = labelled.select("batch", "component", F.explode("words").alias("word")).groupBy("batch", "word", "component").agg(F.count("*").alias("n"))
    pairs = materialize(pairs, "suggest_runs", "pairs")

    every = _running(issues).withColumnRenamed("n", "all_issues")
    of_component = materialize(_running(issues, "component").withColumnRenamed("n", "of_component").join(every, "batch"), "suggest_runs", "components")
    of_word = _running(pairs, "word").withColumnRenamed("n", "of_word")
    both = _running(pairs, "word", "component").join(of_word, ["batch", "word"]).join(of_component, ["batch", "component"])
    expected = F.col("of_word") * F.col("of_component") / F.col("all_issues") + SMOOTHING
    clear = F.col("n") + SMOOTHING > expected + DEVIATIONS * F.sqrt(expected)
    weight = F.when(clear, F.log((F.col("n") + SMOOTHING) / expected))

    def until(*keys: str) -> Column:
        return F.lead("batch").over(Window.partitionBy(*keys).orderBy("batch")).alias("until")

    words = both.select("word", "component", "batch", until("word", "component"), weight.alias("weight")).where("weight is not null")
    return materialize(words, "suggest_runs", "words"), of_component.select("component", "batch", until("component"), F.col("of_component").alias("size"))


def suggest_after_runs(asked: DataFrame, words: DataFrame, components: DataFrame) -> DataFrame:
    """A component for each of the ``asked`` issues (batch, project, key, words), by what was known after its run.

    An issue whose words say nothing gets the most common component, or null
    where no component was known yet.
    """

    known = (F.col("since") <= F.col("batch")) & (F.col("until").isNull() | (F.col("batch") < F.col("until")))
    issue = ["batch", "project", "key"]
    words, components = (t.withColumnRenamed("batch", "since") for t in (words, components))
    told = asked.select(*issue, F.explode("words").alias("word")).join(words, "word").where(known)
    scores = told.groupBy(*issue, "component").agg(F.sum("weight").alias("score")).join(components, "component").where(known)
    best = scores.groupBy(*issue).agg(F.max_by("component", F.struct(F.col("score") + F.log("size"), "component")).alias("best"))

    runs = asked.select("batch").distinct()
    common = runs.join(components, known).groupBy("batch").agg(F.max_by("component", F.struct("size", "component")).alias("common"))
    found = asked.join(best, issue, "left").join(common, "batch", "left")
    return found.select(*asked.columns, F.coalesce("best", "common").alias("suggestion"))


def suggestion_accuracy(suggested: DataFrame) -> DataFrame:
    """Per run and project: issues tested, and those whose suggestion is one of their components."""
    right = F.coalesce(F.array_contains("names", F.col("suggestion")), F.lit(False))
    counts = suggested.groupBy("batch", "project").agg(F.count("*").alias("n_tested"), F.count_if(right).alias("n_correct"))
    return counts.withColumn("accuracy", F.col("n_correct") / F.col("n_tested"))
