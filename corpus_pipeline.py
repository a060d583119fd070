"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetide.llm.benchmark_overlap import without_benchmark
from issuetide.llm.near_duplicates import without_near_copies
from issuetide.llm.queries import held_out
from issuetide.llm.rows import read_table
from issuetide.llm.shards import shard_documents
from issuetide.llm.source_mix import mix_sources, repeat_rows
from issuetide.llm.toxicity import fit_toxicity, without_toxic
from issuetide.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; null and empty texts stay."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return without_toxic(docs, fit_toxicity(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and one of rows that repeat id and text; texts without words all stay."""
    return without_near_copies(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; null texts stay."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's weight asks for; texts without words may go.

    Columns that the mix does not use travel packed, so their names cannot clash with its own.
    """
    used = ("doc_id", "text", "source")
    rest = [c for c in docs.columns if c not in used]
    mixed = repeat_rows(mix_sources(docs.select(*used, F.struct(F.lit(0).alias("_"), *rest).alias("_rest"))))
    return mixed.select(*(c if c in used else F.col("_rest")[c].alias(c) for c in docs.columns))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the ``shard`` each belongs to; a column of that name is kept as ``input_shard``."""
    return shard_documents(docs.withColumnRenamed("shard", "input_shard"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark),
    ("mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder, each result saved before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus_pipeline", name.replace(" ", "_"))
    return docs
