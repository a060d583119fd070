"""Every corpus operator gives a result for empty tables and for odd rows.

The rows are made up: nulls in each column, empty and long texts, repeated
rows, and columns whose names the operators use themselves.
"""

from __future__ import annotations

import pytest

from issuetide.llm.benchmark_overlap import without_benchmark
from issuetide.llm.language import fit_languages, page_languages
from issuetide.llm.near_duplicates import near_duplicates, without_near_copies
from issuetide.llm.repeated_bytes import remove_repeats
from issuetide.llm.shards import shard_documents
from issuetide.llm.source_mix import mix_sources, repeat_rows
from issuetide.llm.text_outliers import judge_texts
from issuetide.llm.toxicity import fit_toxicity, toxicity_scores, without_toxic
from issuetide.llm.url_rules import judge_urls
from issuetide.llm.weak_quality import fit_quality, quality_scores

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, hash string, seed string, row string, parts string"
REST = ("a", "b", "c", "d", "e")
BIG = (1 << 53) + 1  # not a float
ROWS = [
    (BIG, "some words here", "en", "s", 1, *REST),
    (BIG, "some words here", "en", "s", 1, *REST),
    (2, "", "en", "s", 0, *REST),
    (3, None, None, None, None, None, None, None, None, None),
    (None, "another text with six words", "de", None, 5, *REST),
    (5, " \n\t ", "de", "t", 3, *REST),
    (6, "long " * 30_000, "en", "t", 150_000, *REST),
]

OPERATORS = {
    "repeats": lambda docs, labels, items: remove_repeats(docs),
    "shards": lambda docs, labels, items: shard_documents(docs, 1000),
    "benchmark": lambda docs, labels, items: without_benchmark(docs, items),
    "quality": lambda docs, labels, items: quality_scores(docs, fit_quality(docs)),
    "near": lambda docs, labels, items: near_duplicates(docs),
    "outliers": lambda docs, labels, items: judge_texts(docs),
    "urls": lambda docs, labels, items: judge_urls(docs, [("org/", "allow")], url="text", ident="doc_id"),
    "mix": lambda docs, labels, items: mix_sources(docs),
    "toxicity": lambda docs, labels, items: toxicity_scores(docs, fit_toxicity(docs, labels)),
    "language": lambda docs, labels, items: page_languages(docs, *fit_languages(docs), url="source", html="text", ident="doc_id"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_for_each_row(spark, name):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    labels = spark.createDataFrame([(BIG, 1), (6, 0), (None, 1), (5, None)], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, None), (None, "ab cd"), (1, "ab cd")], "item_id long, text string")
    found = OPERATORS[name](docs, labels, items)
    ids = sorted((r[0]["id"] if name == "near" else r["doc_id"]) or 0 for r in found.collect())
    assert ids == [0, 2, 3, 5, 6, BIG, BIG]
    if name in ("shards", "benchmark", "mix"):
        assert found.where("doc_id = 2").select(*docs.columns).first() == docs.where("doc_id = 2").first()
    none = OPERATORS[name](docs.limit(0), labels.limit(0), items.limit(0))
    assert none.count() == 0


def test_filters_keep_one_of_repeated_rows_and_all_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = without_near_copies(docs)
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 2, 3, 5, 6, BIG]
    assert kept.columns == docs.columns
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert without_toxic(docs, fit_toxicity(docs, labels)).count() == len(ROWS)
    mixed = mix_sources(docs)
    assert repeat_rows(mixed).count() == sum(r["copies"] for r in mixed.collect())
