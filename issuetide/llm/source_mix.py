"""Mix the sources of a corpus by weight.

Every source gets a share of the wanted number of words by its weight, but
not more than ``most_repeats`` times its own words; what it cannot take is
shared among the others.  Its repetition rate is target over size: each
document is taken floor(rate) times, and once more with a probability equal
to the fraction, drawn from a hash of the document and a seed.  Of
``SEEDS`` seeds each source uses the one whose draw comes nearest to its
target, which one grouped sum finds.

Documents without words have size 0.  Rows that repeat an id and a text are
drawn alike.  A null source is a source of its own.  Nothing depends on how
rows are partitioned, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuetide.llm.rows import WORD
from issuetide.session import materialize

SEEDS = 32


def _weighed(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Sources in code point order, null last, with the weights repeating in that order."""
    schema = f"source {sources.schema['source'].dataType.simpleString()}, source_size long, weight double"
    ordered = sources.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex()
    return ordered.map(lambda x: (x[0][0], x[0][1], float(weights[x[1] % len(weights)]))).toDF(schema)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Target words of each source: ``source``, ``source_size``, ``target``, from rows (source, size)."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(_weighed(totals, weights), "source_mix", "sources")
    limit = F.col("source_size") * most_repeats
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, F.lit(False)
    while True:
        held, open_weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        new = (wanted - (held or 0.0)) / open_weight
        if new <= level:
            break
        level, full = new, F.col("weight") * new > limit
    return sources.select("source", "source_size", F.least(F.col("weight") * level, limit).cast("double").alias("target"))


def _drawn(seed: Column | int, draw: str = "draw") -> Column:
    """A number in [0, 1) from the row's ``draw`` hash and a seed."""
    hashed = F.xxhash64(F.col(draw), F.lit(seed) if isinstance(seed, int) else seed)
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: float = 2,
    text: str = "text",
    ident: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes each document."""
    docs = docs.drop("size", "source_size", "target", "copies")
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.xxhash64(F.col(ident), F.col(text))
    sizes = materialize(docs.select(F.col(source).alias("source"), size.alias("size"), draw.alias("draw")), "source_mix", "sizes")
    targets = source_targets(sizes, weights, share, most_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = materialize(targets.select("source", "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part")), "source_mix", "rates")
    same = F.col("t.source").eqNullSafe(F.col("d.source"))
    tried = (
        sizes.alias("d").join(rates.alias("t"), same).groupBy("t.source", "t.source_size", "t.target", "t.whole", "t.part")
        .agg(*(F.coalesce(F.sum(F.when(_drawn(i) < F.col("part"), F.col("size"))), F.lit(0)).alias(f"s{i}") for i in range(SEEDS)))
    )
    missed = F.array(*(F.struct(F.abs(F.col(f"s{i}") - F.col("part") * F.col("source_size")).alias("off"), F.lit(i).alias("seed")) for i in range(SEEDS)))
    plan = materialize(tried.select(F.col("source").alias("_source"), F.struct("source_size", "target", "whole", "part", F.array_min(missed)["seed"].alias("seed")).alias("_plan")), "source_mix", "plan")
    copies = F.col("_plan.whole") + (_drawn(F.col("_plan.seed"), "_draw") < F.col("_plan.part")).cast("int")
    return (
        docs.withColumns({"size": size, "_draw": draw}).join(plan, F.col(source).eqNullSafe(F.col("_source")), "left")
        .select(*docs.columns, "size", "_plan.source_size", "_plan.target", copies.cast("int").alias("copies"))
    )


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Every row of a mix as often as its ``copies`` says."""
    return mixed.withColumn("copies", F.explode(F.array_repeat("copies", F.col("copies")))).drop("copies")
