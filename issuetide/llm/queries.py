"""Corpus jobs over a data folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetide.llm.benchmark_overlap import benchmark_overlaps
from issuetide.llm.fingerprints import fingerprint_groups
from issuetide.llm.language import fit_languages, page_languages
from issuetide.llm.manifest import fold, manifest, row_digest
from issuetide.llm.near_duplicates import near_duplicates
from issuetide.llm.repeated_bytes import remove_repeats
from issuetide.llm.rows import ROW_KEY, read_table, row_key
from issuetide.llm.shards import write_shards
from issuetide.llm.source_mix import mix_sources
from issuetide.llm.text_outliers import judge_texts
from issuetide.llm.toxicity import fit_toxicity, toxicity_scores
from issuetide.llm.url_rules import judge_urls
from issuetide.llm.weak_quality import fit_quality, quality_scores
from issuetide.llm.word_search import build_index, search

URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without its repeated 200-byte strings."""
    kept = remove_repeats(read_table(spark, folder, "documents"), min_bytes=200)
    return kept.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies: 85 percent of three-word sequences shared."""
    found = near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)
    return found.select(
        F.col("row.id").alias("doc_id"),
        "n_shingles",
        F.col("first_id").alias("component_id"),
        F.col("row.id").eqNullSafe(F.col("first_id")).alias("kept"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weight takes."""
    mixed = mix_sources(read_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most_repeats=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, read back from shards of at most 64 MB of text."""
    return write_shards(read_table(spark, folder, "documents"))


def held_out(ident: str = "doc_id") -> Column:
    """Whether a document's label is kept from learning."""
    return F.coalesce(F.crc32(F.col(ident).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))
    scores = toxicity_scores(docs.select("doc_id", "text"), model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each page by text, markup and address."""
    languages, table = fit_languages(read_table(spark, folder, "documents"))
    return page_languages(read_table(spark, folder, "pages"), languages, table)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document holds passages of."""
    docs = read_table(spark, folder, "documents")
    found = benchmark_overlaps(docs, read_table(spark, folder, "benchmark"))
    items = found.groupBy(ROW_KEY).agg(F.sort_array(F.collect_set("item")).alias("items"))
    found = docs.select("doc_id", row_key()).join(items, ROW_KEY, "left")
    return found.select("doc_id", F.col("items").isNotNull().alias("leaked"), F.coalesce("items", F.array().cast(items.schema["items"].dataType)).alias("items"))


def text_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether its quality rules keep it."""
    kept = judge_texts(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned from overlapping heuristics."""
    docs = read_table(spark, folder, "documents")
    return quality_scores(docs, fit_quality(docs))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs that each document belongs to the dataset, tried on copies of which half lost their line breaks."""
    values = ("doc_id", "source", "lang", "n_chars")
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    changed = F.when(altered, row_digest(*(F.col(c) for c in values), F.replace("text", F.lit("\n"))))
    rows = manifest(read_table(spark, folder, "documents"), (*values, "text"), keep={"changed": changed})
    siblings = F.array_join(F.transform("proof", lambda at: F.concat(at["left"], at["right"])), "")
    rows = rows.withColumn("folded_root", fold(F.coalesce("changed", "leaf"), F.col("proof")))
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return search(build_index(read_table(spark, folder, "documents")), read_table(spark, folder, "benchmark"), most=10)


def fingerprint_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and its group of near copies: four bits of 64 may differ."""
    found = fingerprint_groups(read_table(spark, folder, "documents"), size=4, differing=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), F.col("first").alias("component_id"))
