"""Score text quality without labels.

Several simple labellers, each right more often than not, vote good, bad or
nothing on every text.  Expectation-maximisation over the counts of all vote
patterns estimates how often each labeller is right about either class, and
from that how likely each pattern means a good text.  These weak labels train
a linear scorer on hashed words and a few hashed statistics, which also
judges texts on which the labellers say little.

The vote counts cover all texts.  The scorer is fitted on at most
``most_texts`` of them, chosen by hash.  Null and empty texts get the votes
of a text of no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuetide.llm.rows import slices
from issuetide.llm.shingles import text_bytes, word_hashes

BUCKETS = 1 << 14
STATISTIC_BINS = 16

# name, bytes counted, and limits of the count per word: bad below, good from, good to, bad above.
SHARES = (
    ("symbols", b"#*$%&|<>{}", -1.0, 0.0, 0.02, 0.2),
    ("stops", b".,;:!?", 0.01, 0.03, 0.4, 0.9),
    ("capitals", bytes(range(65, 91)), -1.0, 0.0, 0.3, 0.7),
    ("digits", b"0123456789", -1.0, 0.0, 0.1, 0.5),
)
LABELLERS = 3 + len(SHARES)


def _between(values: np.ndarray, low: float, good_from: float, good_to: float, high: float) -> np.ndarray:
    """0: no vote, 1: bad, 2: good."""
    return np.where((values < low) | (values > high), 1, np.where((values >= good_from) & (values <= good_to), 2, 0))


def describe(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Votes (text x labeller), hashed statistics (text x bucket), word buckets and row bounds."""
    data, offsets = text_bytes(texts)
    words, rows = word_hashes(texts)
    count = np.diff(rows)
    each = np.maximum(count, 1)

    def per_word(hits: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(hits)])
        return (total[bounds[1:]] - total[bounds[:-1]]) / each

    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[rows[:-1][rows[:-1] < len(words)]] = False
    values = [count / 1.0, per_word(again, rows), per_word(data > 32, offsets)]
    votes = [_between(values[0], 20, 60, np.inf, np.inf), _between(values[1], -1, 0, 0.03, 0.1), _between(values[2], 2.5, 3.5, 9, 13)]
    for _, members, *limits in SHARES:
        table = np.zeros(256, bool)
        table[list(members)] = True
        values.append(per_word(table[data], offsets))
        votes.append(_between(values[-1], *limits))
    bins = np.clip(np.log2(np.stack(values, axis=1) + 2.0**-7) + 7, 0, STATISTIC_BINS - 1).astype(np.int64)
    statistics = BUCKETS + bins + np.arange(len(values)) * STATISTIC_BINS
    return np.stack(votes, axis=1), statistics, (words % np.uint64(BUCKETS)).astype(np.int64), rows


def _pattern(votes: np.ndarray) -> np.ndarray:
    return votes @ (3 ** np.arange(votes.shape[1]))


def estimate_labels(counts: np.ndarray, labellers: int, rounds: int = 100) -> np.ndarray:
    """Probability that each vote pattern means a good text, from how often each occurs."""
    votes = np.arange(len(counts))[:, None] // 3 ** np.arange(labellers) % 3
    good = ((votes == 2).sum(axis=1) + 1) / ((votes > 0).sum(axis=1) + 2)
    # One bad vote outweighs several good ones at the start: most texts pass most tests.
    good = np.where((votes == 1).any(axis=1), good / 2, good)
    for _ in range(rounds):
        score = np.zeros((2, len(counts)))
        for k, weight in enumerate((counts * (1 - good), counts * good)):
            score[k] = np.log(weight.sum() + 1)
            for i in range(labellers):
                seen = np.bincount(votes[:, i], weight, 3) + 1
                score[k] += np.log(seen / seen.sum())[votes[:, i]]
        good = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
    return good


def _features(statistics: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and their weights: each word's share, and 1 for each statistic."""
    bucket, count = np.unique(words, return_counts=True)
    return np.concatenate([bucket, statistics]), np.concatenate([count / max(len(words), 1), np.ones(len(statistics))])


def fit_quality(docs: DataFrame, text: str = "text", most_texts: int = 10_000) -> tuple[np.ndarray, np.ndarray, float]:
    """Labels of all vote patterns, the scorer's weights and its intercept."""
    source = docs.select(F.col(text).cast("string").alias("text"))

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            pattern, count = np.unique(_pattern(describe(batch.column("text"))[0]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pattern), pa.array(count)], ["pattern", "n"])

    seen = source.mapInArrow(voted, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(3**LABELLERS)
    counts[seen["pattern"].to_numpy(int)] = seen["n"]
    labels = estimate_labels(counts, LABELLERS)

    def sampled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            votes, statistics, words, rows = describe(pa.array(frame["text"], pa.string()))
            found = [_features(s, words[a:b]) for s, a, b in zip(statistics, rows[:-1], rows[1:], strict=True)]
            yield pd.DataFrame({"good": labels[_pattern(votes)], "buckets": [x for x, _ in found], "weights": [w for _, w in found]})

    share = min(1.0, most_texts / max(counts.sum(), 1))
    chosen = source.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    size = BUCKETS + LABELLERS * STATISTIC_BINS
    vector = F.udf(lambda buckets, weights: Vectors.sparse(size, buckets, weights), VectorUDT())
    rows = chosen.mapInPandas(sampled, "good double, buckets array<int>, weights array<double>").select("good", vector("buckets", "weights").alias("features"))
    # A text that is good with probability p counts as a good one of weight p and a bad one of weight 1 - p.
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight"))))
    rows = rows.select("features", both.alias("x")).select("features", "x.*").where("weight > 0.001")
    if rows.select("label").distinct().count() < 2:
        return labels, np.zeros(size), 0.0
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=40).fit(rows)
    return labels, model.coefficients.toArray(), float(model.intercept)


def quality_scores(docs: DataFrame, fitted: tuple[np.ndarray, np.ndarray, float], text: str = "text", ident: str = "doc_id") -> DataFrame:
    """Each document's id, ``weak_label`` (what the votes say), ``score`` in (0, 1) and ``kept`` (from 0.5)."""
    labels, weights, intercept = fitted
    source = docs.select(F.col(ident).alias("id"), F.col(text).cast("string").alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            votes, statistics, words, rows = describe(batch.column("text"))
            total = np.concatenate([[0.0], np.cumsum(weights[words])])
            linear = intercept + (total[rows[1:]] - total[rows[:-1]]) / np.maximum(np.diff(rows), 1) + weights[statistics].sum(axis=1)
            score = 1 / (1 + np.exp(-np.clip(linear, -50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(labels[_pattern(votes)]), pa.array(score)], ["id", "weak_label", "score"])

    kind = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(scored, f"id {kind}, weak_label double, score double")
    return found.withColumn("kept", F.col("score") >= 0.5).withColumnRenamed("id", ident)
