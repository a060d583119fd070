"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from issuetide.operators.similar import _meeting_points, most_similar, text_words


def test_words_of_texts(spark):
    texts = [None, "", " -- ", "Login-page: CRASH, again crash", "größe ÄÖ naïve x"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(text_words(F.col("t"))).collect()
    assert [r[0] for r in got] == [[], [], [], ["login", "page", "crash", "again", "crash"], ["größe", "ÄÖ", "naïve x"]]


@pytest.mark.parametrize(("percent", "seed"), [(80, 1), (60, 2), (95, 3)])
def test_partners_equal_those_of_all_pairs(spark, percent, seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    common = [60 / (i + 1) for i in range(60)]
    sets = [frozenset(rng.choices(vocabulary, common, k=rng.randint(0, 14))) for _ in range(250)]
    sets += [frozenset({*rng.choice(sets), rng.choice(vocabulary)}) for _ in range(150)] + [sets[5]] * 40
    rows = [(f"K-{i}", sorted(s), rng.random() < 0.6) for i, s in enumerate(sets)]
    want = {}
    for key, words, asked in rows:
        found = [(len({*words} & {*w}) / len({*words} | {*w}), k) for k, w, _ in rows if k != key and words and w]
        found = [(-s, k) for s, k in found if s * 100 >= percent - 1e-9]
        if asked and found:
            want[key] = (min(found)[1], -min(found)[0])
    got = most_similar(spark.createDataFrame(rows, "key string, words array<string>, asked boolean"), percent)
    assert {r["key"]: (r["similar_key"], r["similarity"]) for r in got.collect()} == want
    with pytest.raises(ValueError, match="over 50"):
        most_similar(spark.createDataFrame(rows, "key string, words array<string>, asked boolean"), 50)


def test_long_texts_find_partners_of_any_length(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    sets = [frozenset(rng.sample(vocabulary, n)) for n in range(30, 60)]
    sets += [s - {*rng.sample(sorted(s), rng.randint(0, len(s) // 5))} for s in sets for _ in range(3)]
    rows = [(f"K-{i}", sorted(s), True) for i, s in enumerate(sets)]
    want = {}
    for i, s in enumerate(sets):
        found = [(-len(s & o) / len(s | o), f"K-{j}") for j, o in enumerate(sets) if i != j and len(s & o) * 5 >= len(s | o) * 4]
        if found:
            want[f"K-{i}"] = (min(found)[1], -min(found)[0])
    got = most_similar(spark.createDataFrame(rows, "key string, words array<string>, asked boolean"))
    assert {r["key"]: (r["similar_key"], r["similarity"]) for r in got.collect()} == want


def test_texts_of_the_same_few_words_seldom_meet(spark):
    rng = random.Random(5)
    sets = [(f"K-{i}", sorted(rng.sample([f"w{j}" for j in range(100)], 15)), 1, True) for i in range(2000)]
    points = _meeting_points(spark.createDataFrame(sets, "first string, words array<string>, n long, asked boolean"), 80)
    often = [r["count"] for r in points.groupBy("point").count().collect()]
    assert sum(n * (n - 1) for n in often) < len(sets) ** 2 / 100
