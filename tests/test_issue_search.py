"""Issue search with queries and tables that hold nothing to find."""

from __future__ import annotations

from pyspark.sql import functions as F

from issuetide.operators import issue_search as IS
from issuetide.operators.similar import text_words


def _search(spark, texts, queries):
    wanted = IS.query_words(spark, queries)
    asked = sorted({w for words in wanted.values() for w in words})
    issues = spark.createDataFrame(list(texts.items()), "key string, text string")
    counted = issues.select("key", IS.word_counts(text_words(F.col("text")), asked).alias("found")).select("key", "found.*")
    return [(r["query"], r["rank"], r["key"]) for r in IS.best_issues(counted, wanted, asked).orderBy("query", "rank").collect()]


def test_ties_and_queries_without_words(spark):
    texts = {"B": "Crash on login", "A": "login, crash again", "C": None, "D": "", "E": "other words here"}
    assert _search(spark, texts, ["LOGIN", "--", "absent"]) == [("LOGIN", 1, "A"), ("LOGIN", 2, "B")]


def test_nothing_to_find(spark):
    assert _search(spark, {"A": "login"}, ["--"]) == []
    assert _search(spark, {}, ["login"]) == []
