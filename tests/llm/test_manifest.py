"""Dataset manifests against a plain hash tree."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from issuetide.llm import manifest as M


def digest(*parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The top digest, and for each leaf its siblings' digests from below to above."""
    proofs, below = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 3, len(digests))) for i in range(0, len(digests), 3)]
        for run in runs:
            for i in run:
                for place in below[i]:
                    proofs[place].append("".join(digests[j] for j in run if j != i))
        below = [[place for i in run for place in below[i]] for run in runs]
        digests = [digest(*(digests[i] for i in run)) for run in runs]
    return digests[0], proofs


def expected(rows) -> dict:
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[1])]
    trees = [tree([leaf(r) for r in g]) for g in groups]
    root, above = tree([t[0] for t in trees])
    return {
        r[0]: (leaf(r), top, root, "".join(proof + after))
        for g, (top, proofs), after in zip(groups, trees, above, strict=True)
        for r, proof in zip(g, proofs, strict=True)
    }


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(M, "LEVELS", levels)
    monkeypatch.setattr(M, "BLOCK", M.FAN**levels)
    sizes = {None: 1, "": 2, "a": 31, "ä": 9, "z": 4, "Z": 10}
    rows = [(i * 7 % 64 - 9, source, None if i % 5 == 0 else "é\n" * (i % 4)) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("digest", F.lit("own column"))
    got = M.manifest(docs, ("doc_id", "source", "text"))
    proof = F.array_join(F.transform("proof", lambda at: F.concat(at["left"], at["right"])), "")
    found = got.select("doc_id", "leaf", "subroot", "root", proof, (M.fold(F.col("leaf"), F.col("proof")) == F.col("root")).alias("verified")).collect()
    assert {r[0]: tuple(r[1:5]) for r in found} == expected(rows)
    assert all(r["verified"] for r in found)


def test_odd_rows_have_proofs(spark):
    rows = [(1, None, None), (1, None, None), (None, "s", ""), (2, "s", "long " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = M.manifest(docs, ("doc_id", "source", "text"))
    assert got.where(M.fold(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 4
    assert got.where(M.fold(F.lit("other"), F.col("proof")) == F.col("root")).count() == 0
    assert M.manifest(docs.limit(0), ("doc_id", "text")).count() == 0
