"""Signed-off contents of a dataset: one root digest, and for every row a proof that it belongs to it.

Rows are the leaves of a hash tree.  Within each group (a source) they are
ordered by id, and every ``FAN`` neighbours become the digest of their joined
digests until one is left; the groups' digests, in order, become the root the
same way.

A row's rank, written in base ``FAN``, names its place on each level.  Blocks
of ``FAN ** LEVELS`` neighbours are gathered in one shuffle; there the digits
are grouped away one after another, and each step nests the nodes below it.
Going down again, every nested node takes its siblings' digests with it, so
proofs come out of the nested rows themselves.  Only block tops, one row for
hundreds of leaves, are joined with what lies above them.

Null values have their own mark in a leaf, so null and empty text differ.
Rows that repeat get a leaf each.  An empty table has no rows and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuetide.operators.ordering import ranked
from issuetide.session import materialize

FAN = 3
LEVELS = 6
BLOCK = FAN**LEVELS


def row_digest(*values: Column) -> Column:
    """SHA-256 (hex) of the values: ``-`` for null, else the UTF-8 length, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda held, at: F.sha2(F.concat(at["left"], held, at["right"]), 256))


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _nested(nodes: DataFrame) -> DataFrame:
    """A tree for each block of ``nodes`` (group, rank, size, digest, load): group, size, block, digest, ``below``."""
    digits = [F.floor(F.col("rank") / FAN**i % FAN).cast("int").alias(f"digit{i}") for i in range(LEVELS)]
    block = F.floor(F.col("rank") / BLOCK).alias("block")
    trees = nodes.select("group", "size", block, *digits, "digest", F.col("load").alias("below")).repartition("group", "block")
    for level in range(LEVELS):
        rest = [f"digit{i}" for i in range(level + 1, LEVELS)]
        node = F.struct(F.col(f"digit{level}").alias("place"), "digest", "below")
        trees = trees.groupBy("group", "size", "block", *rest).agg(F.sort_array(F.collect_list(node)).alias("below"))
        # A group's last remaining node is not hashed again.
        top = F.when(F.col("size") > FAN**level, F.sha2(_joined(F.col("below")), 256)).otherwise(F.col("below")[0]["digest"])
        trees = trees.select("group", "size", "block", *rest, top.alias("digest"), "below")
    return materialize(trees, "manifest", "trees")


def _leaves(trees: DataFrame) -> DataFrame:
    """The leaves of nested trees with ``proof``, which begins with their own siblings; keeps the other columns."""
    others = [c for c in trees.columns if c not in ("digest", "below", "proof")]
    for level in reversed(range(LEVELS)):

        def beside(node: Column, level: int = level) -> Column:
            left = _joined(F.filter("below", lambda n: n["place"] < node["place"]))
            right = _joined(F.filter("below", lambda n: n["place"] > node["place"]))
            return F.struct(node.alias("node"), F.struct(left.alias("left"), right.alias("right")).alias("step"))

        trees = trees.select(*others, "proof", F.explode(F.transform("below", beside)).alias("n"))
        proof = F.when(F.col("size") > FAN**level, F.concat(F.array("n.step"), "proof")).otherwise(F.col("proof"))
        trees = trees.select(*others, proof.alias("proof"), F.col("n.node.digest").alias("digest"), F.col("n.node.below").alias("below"))
    return trees


def _tops(trees: DataFrame) -> DataFrame:
    """For each block of ``trees`` its group's ``root`` and the ``proof`` from the block's digest to there."""
    if trees.where(F.col("size") > BLOCK).isEmpty():
        none = F.array().cast("array<struct<left:string,right:string>>")
        return trees.select("group", "block", F.col("digest").alias("root"), none.alias("proof"))
    nodes = trees.select("group", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest", F.col("block").alias("load"))
    upper = _nested(nodes)
    found = _leaves(upper.join(_tops(upper), ["group", "block"]))
    return materialize(found.select("group", F.col("below").alias("block"), "root", "proof"), "manifest", "tops")


def manifest(docs: DataFrame, columns: tuple[str, ...], group: str = "source", ident: str = "doc_id", keep: dict[str, Column] | None = None) -> DataFrame:
    """Each row's ``ident``, ``leaf``, ``subroot`` (its group's), ``root`` and ``proof``.

    ``columns`` go into the leaf.  ``keep`` names further values to carry
    along.  ``proof`` lists, level by level, the joined digests to the left and
    right of the row's own; ``fold`` follows it up to the root.
    """
    # Null is a group of its own, before all others.
    name = F.coalesce(F.concat(F.lit("/"), F.col(group).cast("string")), F.lit(""))
    kept = F.struct(F.col(ident).alias("ident"), *(value.alias(key) for key, value in (keep or {}).items()))
    leaves = docs.select(name.alias("group"), F.col(ident).alias("ident"), row_digest(*(F.col(c) for c in columns)).alias("digest"), kept.alias("load"))
    # Saved first: sorting reads its input twice.
    trees = _nested(ranked(materialize(leaves, "manifest", "leaves"), "group", "ident", "digest"))
    tops = _tops(trees)

    groups = tops.where("block = 0").select(F.lit(0).alias("group"), F.col("group").alias("load"), F.col("root").alias("digest"))
    above = _nested(ranked(groups, "group", "load"))
    above = _leaves(above.join(_tops(above), ["group", "block"]))
    above = above.select(F.col("below").alias("group"), F.col("root").alias("_root"), F.col("proof").alias("_proof"))
    tops = tops.join(above, "group").select("group", "block", F.col("root").alias("subroot"), F.col("_root").alias("root"), F.concat("proof", "_proof").alias("proof"))
    rows = _leaves(trees.join(materialize(tops, "manifest", "tops"), ["group", "block"]))
    return rows.select(F.col("below.ident").alias(ident), *(F.col("below")[key].alias(key) for key in keep or {}), F.col("digest").alias("leaf"), "subroot", "root", "proof")
