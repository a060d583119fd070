"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuetide.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in ``links`` (a, b).

    Each pass hangs all neighbours of a node on the smallest of them, first
    the larger neighbours, then the smaller ones; the links become stars in
    a number of passes that grows with the logarithm of the longest chain.
    Only (node, node) pairs are shuffled and nothing is gathered per node.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = materialize(links, "components"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        new = materialize(small.unionByName(least.select("a", F.col("root").alias("b"))).distinct(), "components")
        # An unchanged set of links keeps its size and its sum of hashes.
        after = new.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        links, before = new, after
    roots = new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return new.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
