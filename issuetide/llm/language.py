"""Name the language of web pages from several kinds of evidence.

Four kinds are combined by Bayes' rule:

* how likely the page's words are in each language, learned from texts whose
  language is known, in a table of ``BUCKETS`` word hashes;
* the language that the markup declares, weighed by how often pages with
  that declaration turn out to be in each language;
* the suffix of the address, the registered domain and the host: the mix of
  languages found on other pages there.  Each level is smoothed with the one
  above it, so a host with few pages follows its domain, and a new domain
  its suffix.

All priors are grouped sums over all pages, less the page's own part.  A page
without text, declaration or host is judged by what it has, at last by the
mix of all pages.  Null columns count as empty.  Without a text of a known
language to learn from, all results are null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuetide.llm.rows import slices
from issuetide.llm.shingles import PUNCTUATION, word_hashes
from issuetide.session import materialize

BUCKETS = 1 << 16
SMOOTHING = 5.0  # pages that a level's parent counts for
MOST_EVIDENCE = 20.0  # log-likelihood by which text alone can prefer a language


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, rows = word_hashes(texts, PUNCTUATION)
    return (words % np.uint64(BUCKETS)).astype(np.int64), rows


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        buckets, rows = _buckets(batch.column("text"))
        names = batch.column("lang").to_pylist()
        for name in set(names):
            own = np.repeat([x == name for x in names], np.diff(rows))
            bucket, count = np.unique(buckets[own], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(bucket), pa.string()), pa.array(bucket), pa.array(count)], ["lang", "bucket", "n"])


def fit_languages(texts: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and log-likelihoods (language x bucket), from all texts of a known language.

    No text is left out, so a language with few texts is known in a corpus of any size.
    """
    known = texts.where(F.col(lang).isNotNull()).select(F.col(text).cast("string").alias("text"), F.col(lang).alias("lang"))
    counts = known.mapInArrow(_bucket_counts, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((len(names), BUCKETS), 0.5)
    table[counts["lang"].map(names.index).to_numpy(int), counts["bucket"].to_numpy(int)] += counts["n"].to_numpy()
    return names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _likelihoods(table: np.ndarray):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            buckets, rows = _buckets(batch.column("text"))
            total = np.concatenate([np.zeros((len(table), 1)), np.cumsum(table[:, buckets], axis=1, dtype=float)], axis=1)
            found = total[:, rows[1:]] - total[:, rows[:-1]]
            found = np.maximum(found - found.max(axis=0), -MOST_EVIDENCE).T
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(list(found), pa.list_(pa.float64()))], [*batch.schema.names[:-1], "text_evidence"])

    return judge


def _shares(values: list[Column]) -> list[Column]:
    total = sum(values[1:], values[0])
    return [v / total for v in values]


def page_languages(pages: DataFrame, languages: list[str], table: np.ndarray, url: str = "url", html: str = "html", ident: str = "page_id") -> DataFrame:
    """Each page's id, ``lang``, ``confidence``, ``declared`` and ``text_lang`` (from its words alone)."""
    if not languages:
        unknown = F.lit(None).cast("string")
        return pages.select(ident, unknown.alias("lang"), F.lit(None).cast("double").alias("confidence"), unknown.alias("declared"), unknown.alias("text_lang"))
    address = F.lower(F.coalesce(F.col(url).cast("string"), F.lit("")))
    markup = F.coalesce(F.col(html).cast("string"), F.lit(""))
    host = F.regexp_extract(address, r"://(?:[^/?#]*@)?([^/?#:]*)", 1)
    plain = F.regexp_replace(markup, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    rows = pages.select(
        F.col(ident).alias("id"),
        host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"),
        F.lower(F.regexp_extract(markup, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1)).alias("declared"),
        plain.alias("text"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    judged = rows.mapInArrow(_likelihoods(table), f"id {kind}, host string, domain string, suffix string, declared string, text_evidence array<double>")
    judged = materialize(judged, "language", "judged")

    n = range(len(languages))
    text = [F.exp(F.col("text_evidence")[i]) for i in n]
    found = judged.withColumns({f"p{i}": p for i, p in enumerate(_shares(text))})
    sums = [F.sum(f"p{i}").alias(f"s{i}") for i in n]
    overall = found.agg(*sums).first()
    every = sum(x or 0.0 for x in overall) or 1.0
    prior = [F.lit((x or 0.0) / every + 1e-4) for x in overall]
    for level in ("suffix", "domain", "host"):
        table_of = found.groupBy(level).agg(*(F.sum(f"p{i}").alias(f"{level}_{i}") for i in n))
        found = found.join(table_of, level)
        others = [F.greatest(F.col(f"{level}_{i}") - F.col(f"p{i}"), F.lit(0.0)) for i in n]
        prior = _shares([o + SMOOTHING * p for o, p in zip(others, prior, strict=True)])
        found = found.withColumns({f"prior_{i}": p for i, p in enumerate(prior)}).drop(*(f"{level}_{i}" for i in n))
        prior = [F.col(f"prior_{i}") for i in n]
    said = found.groupBy("declared").agg(*(F.sum(f"p{i}").alias(f"said_{i}") for i in n))
    found = found.join(said, "declared")
    # P(declared | language), up to a factor that is the same for all languages.
    says = [
        F.when(F.col("declared") == "", 1.0).otherwise((F.greatest(F.col(f"said_{i}") - F.col(f"p{i}"), F.lit(0.0)) + 0.1) / ((overall[i] or 0.0) + 1.0)) for i in n
    ]
    joint = _shares([F.col(f"p{i}") * p * s for i, p, s in zip(n, prior, says, strict=True)])
    options = F.array(*(F.struct(p.alias("confidence"), F.lit(name).alias("lang")) for p, name in zip(joint, languages, strict=True)))
    words = F.array(*(F.struct(F.col(f"p{i}").alias("share"), F.lit(name).alias("lang")) for i, name in enumerate(languages)))
    best = F.array_max(options)
    return found.select(F.col("id").alias(ident), best["lang"].alias("lang"), best["confidence"].alias("confidence"), "declared", F.array_max(words)["lang"].alias("text_lang"))
