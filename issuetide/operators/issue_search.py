"""Rank issues for a few search words by how often and how exclusively they hold them.

Each issue is reduced to its length and its counts of the words asked for while
it is read, so texts are neither shuffled nor stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.once import once
from ..session import materialize
from .similar import text_words


def issue_words(fields: str = "fields") -> Column:
    """All words of an issue's summary, description and comments, repeats kept."""
    f = F.col(fields)
    bodies = F.transform(f["comment"]["comments"], lambda c: c["body"])
    return text_words(F.concat_ws(" ", f["summary"], f["description"], bodies))


def query_words(spark, queries: Sequence[str]) -> dict[str, list[str]]:
    """The distinct words of each query, split like texts."""
    rows = spark.createDataFrame([(q,) for q in queries], "query string")
    return {r["query"]: r["words"] for r in rows.select("query", F.array_sort(F.array_distinct(text_words(F.col("query")))).alias("words")).collect()}


def word_counts(words: Column, asked: Sequence[str]) -> Column:
    """``length`` of a list of words and ``counts``, how often it holds each of ``asked``."""

    def counts(held: Column) -> Column:
        return F.transform(F.array(*map(F.lit, asked)), lambda a: F.size(F.filter(held, lambda w: w == a)))

    def counted(words: Column) -> Column:
        return F.struct(F.size(words).alias("length"), once(F.filter(words, lambda w: w.isin(list(asked))), counts).alias("counts"))

    return once(words, counted)


def best_issues(issues: DataFrame, queries: dict[str, list[str]], asked: Sequence[str], most: int = 10) -> DataFrame:
    """The ``most`` best issues for each query: ``query``, ``rank``, ``key`` and ``score``.

    ``issues`` has a unique ``key``, ``length`` and ``counts``.  Only sizes and
    one number per word asked for reach the Spark driver.
    """
    issues = materialize(issues.where("length > 0"), "issue_search", "counts")
    holders = [F.count_if(F.col("counts")[i] > 0).alias(f"n{i}") for i in range(len(asked))]
    size, mean, *often = issues.agg(F.count("*"), F.avg("length"), *holders).first()
    place = {word: i for i, word in enumerate(asked)}

    def score(words: list[str]) -> Column:
        total = F.lit(0.0)
        for word in words:
            f = F.col("counts")[place[word]]
            weight = F.log((F.lit(size) + 1) / (F.lit(often[place[word]]) + 0.5))
            total = total + weight * 2.2 * f / (f + 0.3 + 0.9 * F.col("length") / F.lit(mean))
        return F.round(total, 6)

    def found(words: list[str]) -> Column:
        return F.exists(F.array(*(F.col("counts")[place[w]] > 0 for w in words)), lambda x: x)

    scores = [F.when(found(words), F.struct(F.lit(q).alias("query"), score(words).alias("score"))) for q, words in queries.items() if words]
    if not scores or not size:
        return issues.select(F.lit("").alias("query"), F.lit(0).alias("rank"), "key", F.lit(0.0).alias("score")).limit(0)
    hits = issues.select("key", F.inline(F.array_compact(F.array(*scores))))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= most).select("query", "rank", "key", "score")
