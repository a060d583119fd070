"""The corpus pipeline over a small folder: what each stage removes, and that all columns keep their values."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

OWN = {"copies": "c", "size": "s", "target": "t", "source_size": "z", "shard": "h"}


def test_stages_remove_what_they_should_and_keep_all_columns(spark, scratch):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]

    def text(n=80):
        return " ".join(rng.choices(words, k=n))

    # Made-up texts; "vile" and "nasty" stand for toxic words.
    clean = {i: text() for i in range(300)}
    toxic = {i: text(40) + " vile nasty vile nasty" for i in range(300, 360)}
    item = text(20)
    copies = {400: clean[0] + " end", 401: clean[1]}
    leaks = {500: f"{text(30)} {item} {text(30)}"}
    docs = clean | toxic | copies | leaks | {600: None, 601: ""}
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in docs.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    table.withColumns({c: F.concat(F.lit(v), "doc_id") for c, v in OWN.items()}).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 0) for i in range(250)] + [(i, 1) for i in toxic]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept, left = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch)
        left[name] = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert left["toxicity"] == docs.keys() - toxic.keys()
    assert left["near copies"] == left["toxicity"] - copies.keys()
    assert left["benchmark"] == left["near copies"] - leaks.keys()

    done = corpus_pipeline.run(spark, scratch)
    renamed = {c: "input_shard" if c == "shard" else c for c in OWN}
    assert done.count() > 300
    assert {r["doc_id"] for r in done.collect()} <= left["benchmark"]
    for c, v in OWN.items():
        assert done.where(~F.col(renamed[c]).eqNullSafe(F.concat(F.lit(v), "doc_id"))).count() == 0
    assert done.where("shard not like 's%'").count() == 0
