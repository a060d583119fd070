"""Exact quantiles of groups against sorted lists."""

from __future__ import annotations

import random

from issuetide.operators.response import exact_quantiles


def test_quantiles_equal_those_of_sorted_lists(spark):
    rng = random.Random(4)
    groups = {g: [rng.choice([0, 5, 99, 100, rng.randrange(10_000)]) for _ in range(n)] for g, n in (("a", 1), ("b", 2), ("c", 10), ("d", 301))}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("e", None), ("a", None)]
    got = exact_quantiles(spark.createDataFrame(rows, "g string, v long"), "g", "v", (50, 90), width=100).collect()
    assert {(r["g"], r["percent"]): r["v"] for r in got} == {(g, p): sorted(values)[-(-len(values) * p // 100) - 1] for g, values in groups.items() for p in (50, 90)}
