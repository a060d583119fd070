"""Fingerprints and their links against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from issuetide.llm import fingerprints as P
from issuetide.llm.components import components


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int]) -> list[int]:
    """For each fingerprint, the first index that links lead to."""
    values, group = np.array(prints, np.uint64), np.arange(len(prints))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    while True:
        new = np.where(near, group[None, :], len(prints)).min(axis=1)
        if (new == group).all():
            return group.tolist()
        group = new


def near(rng: random.Random, value: int, most: int) -> int:
    for bit in rng.sample(range(64), rng.randint(0, most)):
        value ^= 1 << bit
    return value


def test_groups_of_texts(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abÄÉXy ", k=rng.randint(1, 6))) for _ in range(400)]
    lists = [rng.choices(words, k=rng.choice([0, 1, 3, 4, 5, 60, 3000, 3000])) for _ in range(150)]
    for i in range(0, 150, 2):
        lists[i] = [*lists[i + 1], rng.choice(words)]
    texts = [rng.choice(" \n\t\v").join(x) for x in lists]
    texts += ["", " \n", texts[3], "word " * 50_000]
    docs = spark.createDataFrame([(i + 7, t) for i, t in enumerate(texts)] + [(900, None)], "doc_id long, text string").withColumn("bits", F.lit("own"))
    prints = [plain_fingerprint(t) for t in [*texts, ""]]
    ids = [*range(7, 7 + len(texts)), 900]
    want = {ids[i]: (prints[i], ids[g]) for i, g in enumerate(plain_groups(prints))}
    assert len({g for _, g in want.values()}) < len({p for p, _ in want.values()})
    assert {r["doc_id"]: (r["bits"] % (1 << 64), r["first"]) for r in P.fingerprint_groups(docs).collect()} == want


@pytest.mark.parametrize(("chunk", "area"), [(16_384, 1000), (50, 1000), (16, 1), (1, 0)])
def test_links_join_all_near_fingerprints(spark, monkeypatch, chunk, area):
    monkeypatch.setattr(P, "CHUNK", chunk)
    monkeypatch.setattr(P, "AREA", area)
    rng = random.Random(chunk)
    centres = [rng.getrandbits(64) for _ in range(60)]
    # Chains of near fingerprints, a crowd around one of them, and lone ones.
    prints = {near(rng, c, 5) for c in centres for _ in range(6)} | {near(rng, centres[0], 4) for _ in range(400)} | {rng.getrandbits(64) for _ in range(300)}
    prints = sorted(prints | {0, (1 << 64) - 1, 1 << 63})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = components(P.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "bits long")))
    found = {r["node"]: r["component"] for r in links.collect()}
    got, first = [found.get(p, p) for p in signed], {}
    for i, g in enumerate(got):
        first.setdefault(g, i)
    assert [first[g] for g in got] == plain_groups(prints)


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, None), (3, "")], "doc_id long, text string")
    got = P.fingerprint_groups(docs).collect()
    assert sorted((r["doc_id"] or 0, r["first"] or 0) for r in got) == [(0, 0), (0, 3), (3, 3)]
    assert P.fingerprint_groups(docs.limit(0)).count() == 0
