"""Reject texts whose statistics are far from those of their language and source.

Simple counts are taken of every text.  Texts with very few words or with
much repetition fail at once.  The others are judged together with their
language and source (small sources of a language together): the minimum
covariance determinant method finds the ``CORE`` of the texts with the
tightest spread, and a text is rejected by its Mahalanobis distance from that
core.  The core is half of the texts, so odd texts, copies of one included, can
be a third of a group and more without entering it; once they near half of the
group they can pass for regular ones.

The estimate starts from two rankings, one by medians and one by means.
Repeated concentration steps each keep the nearest texts and take the mean
and covariance of those; the start with the smaller determinant wins.  The
steps run over a narrow table of statistics, for all groups at once, with
grouped aggregates only.

Null and empty texts have zero counts and fail for want of words.  A null
language or source is a value like any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuetide.llm.rows import WORD
from issuetide.session import materialize

SPACE = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30

STATISTICS = ("word_length", "symbols", "dup_lines", "repeats")
# Spread below which differences of each statistic mean nothing.
LEAST_SPREAD = (0.1, 0.05, 0.1, 0.15)
CORE = 0.5
STEPS = 3
SMALL_GROUP = 200
# Quantiles of the chi-squared distribution with four degrees of freedom: 0.5 and 1 - 1e-6.
MEDIAN_DISTANCE, FARTHEST = 3.357, 33.377


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with these counts, all long, taken of the whole text.

    ``n_words``; ``word_chars``: characters outside white space; ``n_symbols``;
    ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words in windows of eight that the text has twice or more.
    """
    docs = docs.drop(*COUNTS)
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.length(F.translate(x, SPACE, "")) > 0)
    counted = docs.select(
        *docs.columns,
        F.length(F.translate(whole, SPACE, "")).alias("word_chars"),
        (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).alias("n_symbols"),
        lines.alias("_lines"),
        F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), "").alias("_words"),
    )
    last = F.size("_words") - WINDOW
    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW))))
    counted = counted.select(
        *docs.columns,
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.size("_words").alias("n_words"),
        F.when(last >= 0, windows).alias("_windows"),
    )
    # Equal windows stand side by side once sorted, each with its place in the text.
    ranked = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    counted = counted.withColumn("_ranked", F.when(repeats, ranked)).drop("_windows")
    following = F.slice("_ranked", F.lit(2), F.size("_ranked"))
    pairs = F.zip_with("_ranked", following, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
    counted = counted.withColumn("_starts", F.array_sort(F.array_distinct(F.flatten(F.transform(pairs, lambda x: F.coalesce(x, F.array().cast("array<int>"))))))).drop("_ranked")
    gaps = F.zip_with("_starts", F.slice("_starts", F.lit(2), F.size("_starts")), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    covered = F.coalesce(F.aggregate(gaps, F.lit(0), lambda n, x: n + x), F.lit(0))
    return counted.withColumn("n_repeat_words", covered).select(*docs.columns, *(F.col(c).cast("long").alias(c) for c in COUNTS))


def _distance(columns: list[str]) -> Column:
    """Squared Mahalanobis distance from mean ``m*`` under the Cholesky factor ``l**`` of the covariance."""
    solved: list[Column] = []
    for i, x in enumerate(columns):
        rest = reduce(lambda a, b: a - b, [F.col(f"l{i}{j}") * solved[j] for j in range(i)], F.col(x) - F.col(f"m{i}"))
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((s * s for s in solved[1:]), solved[0] * solved[0])


def _factored(moments: DataFrame, keys: list[str]) -> DataFrame:
    """Cholesky factor and determinant of covariances ``c**``, with the least spread added."""
    for i in range(len(STATISTICS)):
        for j in range(i + 1):
            rest = F.coalesce(F.col(f"c{i}{j}"), F.lit(0.0)) + (LEAST_SPREAD[i] ** 2 if i == j else 0.0)
            rest = reduce(lambda a, b: a - b, [F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)], rest)
            moments = moments.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    means = [f"m{i}" for i in range(len(STATISTICS))]
    factors = [f"l{i}{j}" for i in range(len(STATISTICS)) for j in range(i + 1)]
    spread = reduce(lambda a, b: a * b, [F.col(f"l{i}{i}") for i in range(len(STATISTICS))])
    return moments.select(*keys, *means, *factors, spread.alias("spread"))


def _moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    means = [F.avg(x).alias(f"m{i}") for i, x in enumerate(STATISTICS)]
    spreads = [F.covar_pop(STATISTICS[i], STATISTICS[j]).alias(f"c{i}{j}") for i in range(len(STATISTICS)) for j in range(i + 1)]
    return _factored(rows.groupBy(*keys).agg(*means, *spreads), keys)


def _cores(rows: DataFrame) -> DataFrame:
    """Mean, factor and scale of the tightest core of each ``stratum``."""
    middle = rows.groupBy("stratum").agg(*(F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(STATISTICS)))
    apart = rows.join(middle, "stratum").groupBy("stratum", *(f"m{i}" for i in range(len(STATISTICS)))).agg(
        *(F.pow(F.percentile_approx(F.abs(F.col(x) - F.col(f"m{i}")), 0.5, 1000) * 1.4826, 2).alias(f"c{i}{i}") for i, x in enumerate(STATISTICS))
    )
    apart = apart.withColumns({f"c{i}{j}": F.lit(0.0) for i in range(len(STATISTICS)) for j in range(i)})
    starts = _factored(apart, ["stratum"]).withColumn("start", F.lit(0)).unionByName(_moments(rows, ["stratum"]).withColumn("start", F.lit(1)))
    keys = ["stratum", "start"]
    for _ in range(STEPS):
        starts = materialize(starts, "text_outliers", "starts")
        near = rows.join(starts, "stratum").select(*keys, *STATISTICS, _distance(list(STATISTICS)).alias("distance"))
        edge = materialize(near.groupBy(*keys).agg(F.percentile_approx("distance", CORE, 1000).alias("edge")), "text_outliers", "edge")
        starts = _moments(near.join(edge, keys).where("distance <= edge"), keys)
    starts = materialize(starts, "text_outliers", "starts")
    best = starts.groupBy("stratum").agg(F.min_by(F.struct(*(c for c in starts.columns if c != "stratum")), F.struct("spread", "start")).alias("s")).select("stratum", "s.*")
    best = materialize(best, "text_outliers", "best")
    middle = rows.join(best, "stratum").groupBy("stratum").agg(F.percentile_approx(_distance(list(STATISTICS)), 0.5, 1000).alias("middle"))
    # The core is tighter than all regular texts; the median distance shows by how much.
    return materialize(best.join(middle, "stratum").withColumn("scale", F.greatest(F.col("middle") / MEDIAN_DISTANCE, F.lit(1.0))), "text_outliers", "cores")


def judge_texts(docs: DataFrame, text: str = "text", ident: str = "doc_id", lang: str = "lang", source: str = "source") -> DataFrame:
    """Each document's id, counts, ``base_failed``, ``distance`` (null if it failed) and ``kept``."""
    narrow = docs.select(F.col(ident).alias("id"), F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text).alias("text"))
    counts = text_counts(narrow).drop("text")
    failed = (F.col("n_words") < FEWEST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    words = F.greatest(F.col("n_words"), F.lit(1))
    counts = counts.withColumns({
        "base_failed": failed,
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "symbols": F.log1p(F.col("n_symbols") / words),
        "dup_lines": F.log1p(F.col("n_dup_lines") * 10 / words),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    })
    counts = materialize(counts, "text_outliers", "counts")
    judged = counts.where("not base_failed")
    large = judged.groupBy("lang", "source").count().where(F.col("count") >= SMALL_GROUP)
    large = materialize(large.select(F.struct("lang", "source").alias("group"), F.lit(True).alias("own")), "text_outliers", "large")
    rows = judged.join(large, F.struct("lang", "source") == F.col("group"), "left")
    rows = rows.withColumn("stratum", F.struct("lang", F.when(F.col("own"), F.struct("source")).alias("source"))).drop("group", "own")
    rows = materialize(rows.select("id", *COUNTS, "base_failed", "stratum", *STATISTICS), "text_outliers", "rows")
    distance = _distance(list(STATISTICS)) / F.col("scale")
    passed = rows.join(_cores(rows), "stratum").select("id", *COUNTS, "base_failed", distance.alias("distance"))
    rest = counts.where("base_failed").select("id", *COUNTS, "base_failed", F.lit(None).cast("double").alias("distance"))
    judged = passed.unionByName(rest).withColumn("kept", F.coalesce(F.col("distance") <= FARTHEST, F.lit(False)))
    return judged.withColumnRenamed("id", ident)
