"""Ranked search against scores computed for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from issuetide.llm import word_search as W

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranking(texts: dict, query: str | None, most: int) -> list[tuple[int, int, int]]:
    held = {d: Counter(words(t)) for d, t in texts.items()}
    held = {d: c for d, c in held.items() if c}
    n, total = len(held), sum(sum(c.values()) for c in held.values())
    scores = Counter()
    for term in words(query):
        df = sum(term in c for c in held.values())
        weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
        for d, c in held.items():
            if c[term]:
                m = 25 + 75 * sum(c.values()) * n // total
                scores[d] += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * m))
    best = sorted((-s, d) for d, s in scores.items() if s > 0)[:most]
    return [(rank, d, -s) for rank, (s, d) in enumerate(best, 1)]


@pytest.mark.parametrize(("shard_bytes", "block"), [(1 << 20, 64), (3000, 2), (40_000, 5)])
def test_search_equals_scores_of_all_documents(spark, monkeypatch, shard_bytes, block):
    monkeypatch.setattr(W, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(W, "BLOCK", block)
    monkeypatch.setattr(W, "slices", lambda batches, column: (b.slice(i, 7) for b in batches for i in range(0, b.num_rows, 7)))
    rng = random.Random(shard_bytes)
    names = ["".join(rng.choices("abÄxYé9", k=rng.randint(1, 4))) for _ in range(300)]
    common = [1 / (i + 1) for i in range(300)]
    texts = {i * 3 - 50: " ".join(rng.choices(names, common, k=rng.randint(0, 90))) for i in range(600)}
    texts |= {5000 + i: texts[1] for i in range(30)} | {9000: None, 9001: "", 9002: "-- \x7f --", 9003: "long " * 20_000 + names[0]}
    queries = {i: "-".join(rng.choices(names, k=rng.randint(1, 12))) for i in range(40)} | {90: None, 91: "", 92: "nowhere", 93: texts[1], 94: names[0] + " " + names[0]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    items = spark.createDataFrame(list(queries.items()), "item_id long, text string")
    got = {}
    for r in W.search(W.build_index(docs), items).orderBy("item_id", "rank").collect():
        got.setdefault(r["item_id"], []).append((r["rank"], r["doc_id"], r["score"]))
    assert got == {i: want for i, q in queries.items() if (want := ranking(texts, q, 10))}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some words"), (None, "some words"), (1, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "words"), (7, "words"), (None, "some")], "item_id long, text string")
    index = W.build_index(docs)
    assert sorted((r["item_id"] or 0, r["rank"], r["doc_id"]) for r in W.search(index, items).collect()) == [(0, 1, None), (0, 2, None), (7, 1, None), (7, 2, None)]
    assert W.search(index, items.limit(0)).count() == 0
    assert W.search(W.build_index(docs.limit(0)), items).count() == 0
