"""For each text, the other text that shares most of its words: an exact join on similarity.

The similarity of two texts is the number of words they share divided by the
number of distinct words in both.

* Texts with the same words form one set; they need no comparison.
* The words of a set are ordered from rare to common.  Two different sets that
  are similar enough share several words among the first few of each; how many
  and how few follows from the similarity.  Sets are compared only where they
  meet in such a group of words.  Groups of four seldom meet by chance, even
  where all texts use the same few hundred words.
"""

from __future__ import annotations

import string
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .joins import COMMON_PART, look_up

#: Runs of ASCII characters other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Sets meet in groups of up to four words unless both have more words than this.
SHORT = 40


def text_words(text: Column) -> Column:
    """Words of a text in order, ASCII letters in lower case; an empty list for null."""
    plain = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(F.coalesce(plain, F.lit("")), BETWEEN_WORDS), lambda w: w != "")


def _word_sets(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``texts`` (key, words, asked), and a row for each set of words: its smallest key, its number of texts and whether one is asked."""
    texts = materialize(texts.where(F.size("words") > 0), "similar", "texts")
    sets = texts.groupBy("words").agg(F.min("key").alias("first"), F.count("*").alias("n"), F.max("asked").alias("asked"))
    return texts, materialize(sets, "similar", "sets")


def _same_words(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """For each asked text whose words another text has too, the smallest key of another such text."""
    repeated = look_up(texts, sets.where("n > 1").select("words", "first", "n"), "words", "n")
    repeated = materialize(repeated.select("key", "asked", "first"), "similar", "repeated")
    others = repeated.where("key != first")
    second = others.groupBy("first").agg(F.min("key").alias("similar_key"))
    firsts = repeated.where("asked and key = first").select("key").join(second.withColumnRenamed("first", "key"), "key")
    return others.where("asked").select("key", F.col("first").alias("similar_key")).unionByName(firsts).withColumn("similarity", F.lit(1.0))


def _ordered(sets: DataFrame) -> DataFrame:
    """``first``, ``seeks`` (whether a partner is wanted) and ``words`` of each set: hashes, from rare to common."""
    words = sets.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("often"))
    words = materialize(words, "similar", "counts")
    # Any order that all sets share will do, so only the common words need their counts.
    common = F.broadcast(words.where(F.col("often") * COMMON_PART > (words.agg(F.sum("often")).first()[0] or 0)))
    held = sets.repartition("first").select("first", (F.col("asked") & (F.col("n") == 1)).alias("seeks"), F.explode("words").alias("word"))
    order = F.sort_array(F.collect_list(F.struct(F.coalesce("often", F.lit(0)).alias("often"), F.xxhash64("word").alias("word"))))
    return held.join(common, "word", "left").groupBy("first").agg(F.first("seeks").alias("seeks"), order["word"].alias("words"))


def _meeting_points(sets: DataFrame, percent: int) -> DataFrame:
    """A row for each group of rare words of a set: ``point``, ``first``, ``seeks`` and ``held``, the set's number of words.

    Different sets that are similar enough share at least p / (100 - p) words.
    Sets of many words would have too many groups of four; they meet in pairs.
    """
    size, most = F.size("words"), min(4, -(-percent // max(100 - percent, 1)))
    ordered = materialize(_ordered(sets), "similar", "ordered")
    ordered = ordered.withColumn("held", size).withColumn("spare", size - F.floor((size * percent + 99) / 100).cast("int"))

    spare = SHORT * 100 // percent - SHORT
    choices = [(n, [*c]) for n in range(most, spare + most + 1) for c in combinations(range(n), most)]
    choices = F.broadcast(sets.sparkSession.createDataFrame(choices, "among int, places array<int>").select("among", *(F.col("places")[i].alias(f"p{i}") for i in range(most))))
    short = ordered.where(F.col("held") - F.col("spare") <= SHORT).withColumn("among", F.least("held", F.col("spare") + most)).join(choices, "among")
    short = short.select("first", "seeks", "held", F.xxhash64(*(F.col("words")[F.col(f"p{i}")] for i in range(most))).alias("point"))

    rare = ordered.where(F.col("held") > SHORT).withColumn("rare", F.slice("words", F.lit(1), F.col("spare") + 2))
    pairs = rare.select("first", "seeks", "held", "rare", F.posexplode("rare").alias("i", "a"))
    pairs = pairs.select("first", "seeks", "held", "a", F.explode(F.slice("rare", F.col("i") + 2, F.size("rare"))).alias("b"))
    return short.unionByName(pairs.select("first", "seeks", "held", F.xxhash64("a", "b").alias("point")))


def most_similar(texts: DataFrame, percent: int = 80) -> DataFrame:
    """For each asked text with a similar one: ``key``, ``similar_key`` and ``similarity``.

    ``texts`` has unique keys, ``words`` (distinct and sorted) and ``asked``,
    whether its partner is wanted; every text can be one.  Of equally similar
    texts the smallest key counts.  ``percent`` is the least similarity and must
    be over 50.  Texts without words have no partner.
    """
    if percent <= 50:
        raise ValueError("percent must be over 50: similar sets have to share two words")
    texts, sets = _word_sets(texts)
    same = _same_words(texts, sets)

    # A set of one word is similar to no other.
    points = materialize(_meeting_points(sets.where(F.size("words") > 1), percent), "similar", "points")
    seeking = points.where("seeks").select("point", F.col("first").alias("key"), F.col("held").alias("own_held"))
    near = F.least("own_held", "held") * 100 >= F.greatest("own_held", "held") * percent
    met = seeking.join(points.select("point", "first", "held"), "point").where((F.col("key") != F.col("first")) & near)
    pairs = met.select("key", "first").distinct().join(sets.select(F.col("first").alias("key"), F.col("words").alias("own")), "key")
    pairs = pairs.join(sets.select("first", "words"), "first")
    shared = F.size(F.array_intersect("own", "words"))
    union = F.size("own") + F.size("words") - F.col("shared")
    pairs = pairs.withColumn("shared", shared).where(F.col("shared") * 100 >= union * percent)
    pairs = pairs.select("key", F.col("first").alias("similar_key"), (F.col("shared") / union).alias("similarity"))
    best = pairs.groupBy("key").agg(F.min_by(F.struct("similar_key", "similarity"), F.struct(-F.col("similarity"), "similar_key")).alias("best"))
    return same.unionByName(best.select("key", "best.*"))
