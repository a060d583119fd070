"""Corpus operators against plain versions over small made-up texts."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from issuetide.llm.benchmark_overlap import benchmark_overlaps
from issuetide.llm.language import fit_languages
from issuetide.llm.near_duplicates import near_duplicates
from issuetide.llm.queries import document_toxicity, held_out, text_quality_rules
from issuetide.llm.repeated_bytes import remove_repeats
from issuetide.llm.rows import ROW_KEY
from issuetide.llm.shards import shard_documents
from issuetide.llm.source_mix import mix_sources
from issuetide.llm.text_outliers import judge_texts, text_counts
from issuetide.llm.url_rules import DigestFile, write_rules


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def made_up_texts(seed: int, count: int = 40) -> list[str]:
    """Random words, with passages and whole texts copied, some with words changed."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(200)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 120))) for _ in range(count)]
    for i in range(0, count, 3):
        other = texts[rng.randrange(count)].split(" ")
        for _ in range(rng.randint(0, 3)):
            other[rng.randrange(len(other))] = rng.choice(words)
        texts[i] = " ".join(other)
    texts[1] = "a" * 150 + texts[2][:80] + "a" * 150
    return texts


@pytest.mark.parametrize(("seed", "segments"), [(1, 50_000), (2, 50_000), (2, 1)])
def test_repeated_strings_are_removed(spark, seed, segments):
    texts, size = made_up_texts(seed), 60
    raw = [t.encode() for t in texts]
    starts: dict[bytes, list[tuple[int, int]]] = {}
    for d, t in enumerate(raw):
        for i in range(len(t) - size + 1):
            starts.setdefault(t[i : i + size], []).append((d, i))
    gone = [set() for _ in raw]
    for places in starts.values():
        if len(places) > 1:
            for d, i in places:
                gone[d].update(range(i, i + size))
    want = {d: bytes(b for i, b in enumerate(t) if i not in gone[d]) for d, t in enumerate(raw)}
    got = remove_repeats(table(spark, texts), min_bytes=size, segments_per_anchor=segments)
    assert {r["doc_id"]: bytes(r["kept_bytes"]) for r in got.collect()} == want


def test_near_copies_are_linked(spark):
    texts = made_up_texts(3, 90)
    sets = [set(zip(*(t.split()[i:] for i in range(3)), strict=False)) or ({tuple(t.split())} if t.split() else set()) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = near_duplicates(table(spark, texts), words=3, percent=85)
    assert {r["row"]["id"]: r["first_id"] for r in got.collect()} == dict(enumerate(group))


def test_benchmark_item_is_found_with_replaced_words(spark):
    item = [f"w{i}" for i in range(30)]
    changed = ["other" if i in (4, 13, 22) else w for i, w in enumerate(item)]
    texts = ["x y z " + " ".join(changed).upper() + ", end", " ".join(item[:8]) + " no more of it than this and that", "nothing here at all", None]
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = benchmark_overlaps(table(spark, texts), items).select(F.col(ROW_KEY)["id"], "item", "at").collect()
    assert [tuple(r) for r in got] == [(0, 7, 3)]


def test_every_accepted_replacement_is_found(spark):
    items = {n: [f"n{n}w{i}" for i in range(n)] for n in range(1, 31)}
    texts, want = [], []
    for n, item in items.items():
        spans = [set(c) for k in range(n // 5 + 1) for c in combinations(range(n), k)] if n <= 15 else [{0, n - 1}, set(range(15, n)), {1, 4, 9, 14}]
        for gone in spans:
            words = [f"x{i}" if i in gone else w for i, w in enumerate(item)]
            texts.append(" ".join(words) if len(texts) % 2 else f"a b {' '.join(words)} c")
            width = min(n, 15)
            if any(sum(i not in gone for i in range(s, s + width)) * 100 >= 80 * width for s in range(n - width + 1)):
                want.append((len(texts) - 1, n))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    got = benchmark_overlaps(table(spark, texts), benchmark).select(F.col(ROW_KEY)["id"], "item").distinct().collect()
    assert sorted(map(tuple, got)) == want
    assert len(want) > 900


def test_text_counts(spark):
    nine = "a b c d e f g h i"
    texts = [f"{nine}\n{nine}\n \n \nx#", "one two", ""]
    got = text_counts(table(spark, texts)).orderBy("doc_id").drop("doc_id", "text").collect()
    assert [tuple(r) for r in got] == [(19, 20, 1, 1, 18), (2, 6, 0, 0, 0), (0, 0, 0, 0, 0)]


def test_copied_junk_is_rejected_up_to_a_third_of_a_source(spark):
    rng = random.Random(4)
    plain = [" ".join("".join(rng.choices("abcdefg", k=rng.randint(2, 8))) for _ in range(60)) for _ in range(400)]
    # Junk made up for the test.
    junk = "$$ ## buy %% now && " * 2 + " ".join(f"<{i}> ** x{i}" for i in range(40))
    docs = table(spark, plain + [junk] * 200).selectExpr("*", "'en' AS lang", "'s' AS source")
    assert {r["doc_id"] for r in judge_texts(docs).where("kept").collect()} == set(range(400))


def test_sources_come_near_their_targets(spark):
    rows = [(i, "w " * (i % 50 + 1), f"s{i % 4}") for i in range(2000)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sums = got.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most"))
    for r in sums.collect():
        assert abs(r["taken"] - r["target"]) < 0.01 * r["target"]
        assert r["most"] <= 2


def test_shards_fit_and_keep_everything(spark):
    docs = table(spark, ["x" * (i % 90) for i in range(3000)] + ["y" * 5000])
    got = shard_documents(docs, 2000)
    sizes = got.groupBy("shard").agg(F.sum(F.length("text")).alias("bytes"), F.count("*").alias("rows")).collect()
    assert sum(r["rows"] for r in sizes) == 3001
    assert all(r["bytes"] <= 2000 or r["rows"] == 1 for r in sizes)
    names = [r["shard"] for r in sizes]
    assert not any(a != b and b.startswith(a) for a in names for b in names)


def test_shards_of_repeated_rows_fit(spark):
    rows = [(i, "x" * (300 + i), f"{i}-{j}", j) for i in range(40) for j in range(7)] + [(99, "y" * 3000, "long", 0)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string, rank int")
    got = shard_documents(docs, 1000)
    sizes = got.groupBy("shard").agg(F.sum(F.length("text")).alias("bytes"), F.count("*").alias("rows")).collect()
    assert all(r["bytes"] <= 1000 or r["rows"] == 1 for r in sizes)
    assert sorted(map(tuple, got.drop("shard").collect())) == sorted(rows)


def test_digest_file_confirms_strings(scratch):
    import numpy as np

    write_rules(f"{scratch}/rules", [("org/", "allow"), ("example.org/x", "block")])
    file = DigestFile(f"{scratch}/rules")
    digest = file.digests[0]
    # The same digest under another string is not a hit.
    assert file.find([file.string(0), b"other"], np.array([digest, digest])).tolist() == [0, -1]


def test_languages_with_few_texts_are_known(spark):
    common = spark.range(200_000).selectExpr("concat('word', id) AS text", "'en' AS lang")
    rare = spark.createDataFrame([("ein zwei drei", "de"), ("un deux trois", "fr")], "text string, lang string")
    assert fit_languages(common.unionByName(rare))[0] == ["de", "en", "fr"]


def test_quality_rules_on_held_out_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where(held_out())
    judged = text_quality_rules(spark, f"{data_root}/sf0.1").where("not base_failed").join(labels, "doc_id")
    kept = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.99
    assert kept[0] < 0.1


def test_toxicity_on_held_out_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scored = document_toxicity(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.97
