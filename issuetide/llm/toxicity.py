"""Score texts for toxicity by the log-odds of their words and word pairs.

Toxic and ordinary text each have a model of how many texts hold an expression,
as a share of the class's total; both share their backoff counts.  A class
keeps of an expression's count only what exceeds the share that the common
distribution explains, less a margin of ``DEVIATIONS`` standard deviations; the
discounted mass goes to the shared backoff.  A rare expression is therefore
equally likely in both models and says nothing, and only expressions that one
class really prefers are stored. The score follows from the mean difference of
the two log-likelihoods per word.

Counts are numbers of distinct texts with the expression, so copies and
repeats in a text add nothing.  The model is fitted on at most
``most_labelled`` labelled rows, those with the smallest hashes of their id.

Texts without words have difference 0.  Rows with a null label or id are not
learned from.  Without both classes in the labels every text scores 0.25.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuetide.llm.rows import slices
from issuetide.llm.shingles import PUNCTUATION, mixed, word_hashes
from issuetide.session import materialize

DEVIATIONS = 3.0


def _expressions(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, hashes of each word with the one before it (0: a text's first), and row bounds."""
    words, rows = word_hashes(texts, PUNCTUATION)
    pairs = np.zeros(len(words), np.uint64)
    pairs[1:] = mixed(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
    pairs[rows[:-1][rows[:-1] < len(words)]] = 0
    return words.view(np.int64), pairs.view(np.int64), rows


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words and word pairs of each text."""
    for batch in slices(batches, "text"):
        words, pairs, rows = _expressions(batch.column("text"))
        for i, toxic in enumerate(batch.column("toxic").to_pylist()):
            w, p = words[rows[i] : rows[i + 1]], pairs[rows[i] : rows[i + 1]]
            one, at = np.unique(np.concatenate([w, p[p != 0]]), return_index=True)
            word = np.concatenate([w, w[p != 0]])[at]
            yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(word), pa.array(np.full(len(one), toxic, np.int32))], ["expression", "word", "toxic"])


def _preferred(count: Column, other: Column, share: Column) -> Column:
    """What of a class's count the class's share of all occurrences does not explain."""
    explained = (count + other) * share
    return F.greatest(count - explained - DEVIATIONS * F.sqrt(explained + 1), F.lit(0.0))


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of the expressions that tell the classes apart."""

    expressions: np.ndarray
    ratios: np.ndarray
    threshold: float = 1.0
    scale: float = 1.0

    def differences(self, texts: pa.Array) -> np.ndarray:
        """Mean difference of log-likelihoods per word of each text, toxic less ordinary."""
        words, pairs, rows = _expressions(texts)
        ratio = np.zeros(len(words))
        for keys in (words, pairs) if len(self.expressions) else ():
            at = np.minimum(np.searchsorted(self.expressions, keys), len(self.expressions) - 1)
            ratio = np.where(self.expressions[at] == keys, self.ratios[at], ratio)
        total = np.concatenate([[0.0], np.cumsum(ratio)])
        return (total[rows[1:]] - total[rows[:-1]]) / np.maximum(np.diff(rows), 1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Scores in (0, 1); from 0.5 on a text counts as toxic."""
        return 0.5 + np.arctan((self.differences(texts) - self.threshold) / self.scale) / np.pi


def _ratios(listed: DataFrame) -> DataFrame:
    """``expression`` and ``ratio`` of words, and of pairs whose ratio is not that of their word."""
    counts = listed.groupBy("expression", "word").agg(
        F.sum("toxic").cast("double").alias("n1"), F.sum(1 - F.col("toxic")).cast("double").alias("n0")
    )
    counts = materialize(counts, "toxicity", "counts")
    words, pairs = counts.where("expression = word"), counts.where("expression <> word")
    t1, t0 = (x or 0.0 for x in words.agg(F.sum("n1"), F.sum("n0")).first())
    t1, t0 = max(t1, 1.0), max(t0, 1.0)
    share = F.lit(t1 / (t1 + t0))
    extra = words.select("word", "n1", "n0", _preferred(F.col("n1"), F.col("n0"), share).alias("x1"), _preferred(F.col("n0"), F.col("n1"), 1 - share).alias("x0"))
    pool = (F.col("n1") + F.col("n0")) / (t1 + t0)
    # How much likelier a word is in each class than in both; without evidence the backoff makes them equal.
    words = extra.where("x1 > 0 or x0 > 0").select("word", (1 + F.col("x1") / t1 / pool).alias("g1"), (1 + F.col("x0") / t0 / pool).alias("g0"))
    words = materialize(words, "toxicity", "words")
    known = pairs.where("n1 + n0 > 2").join(words, "word", "left").fillna(1.0, ["g1", "g0"])
    odds = F.col("g1") / F.col("g0") * t1 / t0
    share = odds / (1 + odds)
    extra = known.select("expression", "n1", "n0", "g1", "g0", _preferred(F.col("n1"), F.col("n0"), share).alias("x1"), _preferred(F.col("n0"), F.col("n1"), 1 - share).alias("x0"))
    pairs = extra.where("x1 > 0 or x0 > 0").select("expression", F.log((F.col("g1") + F.col("x1") / t1 / pool) / (F.col("g0") + F.col("x0") / t0 / pool)).alias("ratio"))
    return words.select(F.col("word").alias("expression"), F.log(F.col("g1") / F.col("g0")).alias("ratio")).unionByName(pairs)


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", ident: str = "doc_id", most_labelled: int = 30_000) -> ToxicityModel:
    """Learn from ``labels`` (id, ``toxic``) of documents.

    The driver receives the stored expressions and one number for each
    labelled row, both bounded by ``most_labelled``.
    """
    chosen = labels.where(F.col("toxic").isNotNull() & F.col(ident).isNotNull()).select(F.col(ident).alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "toxic").limit(most_labelled)
    labelled = docs.select(F.col(ident).alias("_id"), F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), "_id").select("text", "toxic")
    labelled = materialize(labelled.dropDuplicates(["text"]), "toxicity", "labelled")
    found = _ratios(labelled.mapInArrow(_listed, "expression long, word long, toxic int")).orderBy("expression").toPandas()
    model = ToxicityModel(found["expression"].to_numpy(np.int64), found["ratio"].to_numpy(float))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(model.differences(batch.column("text"))), batch.column("toxic")], ["difference", "toxic"])

    seen = labelled.mapInArrow(measured, "difference double, toxic int").toPandas().sort_values("difference", ascending=False)
    if seen["toxic"].nunique() > 1:
        # The threshold that is right for most of the labelled rows.
        right = (2 * seen["toxic"] - 1).cumsum().to_numpy()
        values = seen["difference"].to_numpy()
        right[:-1][values[:-1] == values[1:]] = -len(values)
        best = int(right.argmax())
        model.threshold = float(values[best : best + 2].mean())
        model.scale = max(float(np.median(np.abs(values[: best + 1] - model.threshold))), 1e-6)
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with its ``score``."""
    rest = [c for c in docs.columns if c not in (text, "score")]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            columns = [batch.column(c) for c in rest]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(model.scores(batch.column("_text")))], [*rest, "score"])

    source = docs.select(*rest, F.col(text).cast("string").alias("_text"))
    schema = source.drop("_text").withColumn("score", F.lit(0.0)).schema
    return source.mapInArrow(scored, schema)


def without_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` without the texts that count as toxic."""

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield batch.filter(pa.array(model.scores(batch.column(text)) < 0.5))

    return docs.mapInArrow(passed, docs.schema)
