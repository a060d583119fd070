"""Find near copies among documents with bottom-k sketches of one hash function.

A document's set holds the hashes of its word sequences; its sketch the
``SKETCH`` smallest of them.

1. Documents with equal sets form one class, so thousands of copies cost as
   much as one.
2. Every retained value has an inverted list of the classes that retain it.
   Two similar sets share most retained values, so they already meet in a
   list when each class keeps only its rarest few values; how few follows from
   the similarity.  Lists of common phrases are never formed.
3. Short lists give all their pairs.  In a long one, a group of near copies,
   every class is compared with the one that has the fewest values of its own.
   Classes that this leaves in different components get new lists, now of the
   rarest members of their full sets.  A copy with too many changes to be
   linked to any other has only values of its own there, and drops out.
4. The sketch of the union estimates the similarity of a pair and drops
   clearly different ones; the full sets decide on the others.
5. Links join classes into components.

Texts that are null or hold no words have an empty set and stay alone.  The
result has one row for every input row, whatever repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuetide.llm.components import components
from issuetide.llm.rows import row_key, slices
from issuetide.llm.shingles import shingle_sets
from issuetide.session import materialize

SKETCH = 48
LONG_LIST = 40
DEVIATIONS = 4.5  # how far below its mean a shared count may lie: one pair in 300,000 is further off


def _fewest_shared(similarity: float) -> int:
    """Retained values that a pair of that similarity shares, chance included."""
    return int(SKETCH * similarity - DEVIATIONS * (SKETCH * similarity * (1 - similarity)) ** 0.5)


def _describe(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), size))
            columns = [
                batch.column("row"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_shingles", "class", "sketch"])

    return describe


def _full_sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = pa.array([s.view(np.int64) for s in shingle_sets(batch.column("text"), size)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("class"), found], ["class", "members"])

    return sets


def _rarest(sets: DataFrame, fewest: Column) -> DataFrame:
    """Inverted lists (value, class, own, held, rest) with the rarest members of each of the ``sets`` (class, members).

    ``fewest`` is how many members a set shares with any similar one, out of ``held``.
    ``own`` counts the members that no other set has, ``rest`` those from this value on in the common order.
    """
    values = sets.select("class", F.size("members").alias("held"), F.explode("members").alias("value"))
    often = values.groupBy("value").agg(F.count("*").alias("often")).where("often > 1")
    # Values held once come first in the order, but need no list.
    shared = values.join(often, "value").groupBy("class", "held").agg(F.sort_array(F.collect_list(F.struct("often", "value"))).alias("shared"))
    shared = shared.withColumn("own", F.col("held") - F.size("shared"))
    first = F.col("held") - fewest + 1 - F.col("own")
    listed = shared.where(first > 0).select("class", "own", "held", F.posexplode(F.slice("shared", F.lit(1), first.cast("int"))).alias("place", "s"))
    return listed.select("s.value", "class", "own", "held", (F.col("held") - F.col("own") - F.col("place")).alias("rest"))


def _alike(a: Column, b: Column, similarity: float) -> Column:
    """Whether the sketch of the union leaves the similarity possible."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    both = F.size(F.array_intersect(F.array_intersect(a, b), union))
    small = F.size(union) < SKETCH
    return F.when(small, both >= F.size(union) * similarity - 1e-9).otherwise(both >= _fewest_shared(similarity))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """One row per document: ``row`` (its key), ``n_shingles``, ``group`` and ``first``.

    Documents are linked when their sets of ``words``-word sequences share at
    least ``percent`` percent of their union.  ``group`` names the connected
    documents (null: an empty set) and ``first`` is the smallest row key in it.
    """
    similarity = percent / 100
    source = docs.select(row_key(text, ident).alias("row"), F.col(text).cast("string").alias("text"))
    row_type = source.schema["row"].dataType.simpleString()
    rows = materialize(
        source.mapInArrow(_describe(words), f"row {row_type}, n_shingles long, class binary, sketch array<long>"), "near_duplicates", "rows"
    )
    classes = rows.where("class is not null").groupBy("class").agg(F.min("row").alias("row"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    classes = materialize(classes, "near_duplicates", "classes")
    whole = F.floor((F.col("held") * percent + 99) / 100)
    fewest = F.when(F.col("held") < SKETCH, whole).otherwise(_fewest_shared(similarity))
    lists = materialize(_rarest(classes.select("class", F.col("sketch").alias("members")), fewest), "near_duplicates", "lists")

    def headed(lists: DataFrame) -> DataFrame:
        """Lists of more than one class, with their ``length`` and their class with the fewest values of its own."""
        head = F.min_by("class", F.struct("own", "class")).alias("head")
        return lists.join(lists.groupBy("value").agg(F.count("*").alias("length"), head).where("length > 1"), "value")

    def with_head(lists: DataFrame) -> DataFrame:
        return lists.where("class <> head").select(F.least("head", "class").alias("a"), F.greatest("head", "class").alias("b"))

    def full_sets(needed: DataFrame) -> DataFrame:
        """``class`` and ``members`` for the classes of ``needed``."""
        one = needed.distinct().join(classes.select("class", "row"), "class")
        sets = source.join(one, "row").select("class", "text").mapInArrow(_full_sets(words), "class binary, members array<long>")
        return materialize(sets.dropDuplicates(["class"]), "near_duplicates", "sets")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose full sets are similar enough."""
        a = classes.select(F.col("class").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("sketch_a"))
        b = classes.select(F.col("class").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("sketch_b"))
        near = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
        likely = pairs.distinct().join(a, "a").join(b, "b").where(near).where(_alike(F.col("sketch_a"), F.col("sketch_b"), similarity))
        likely = materialize(likely.select("a", "b"), "near_duplicates", "likely")
        sets = full_sets(likely.select(F.explode(F.array("a", "b")).alias("class")))
        both = likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        shared = F.size(F.array_intersect("set_a", "set_b"))
        return both.where(shared * 100 >= (F.size("set_a") + F.size("set_b") - shared) * percent).select("a", "b")

    listed = headed(lists)
    short, long = listed.where(F.col("length") <= LONG_LIST), listed.where(F.col("length") > LONG_LIST)
    pairs = short.select("value", F.col("class").alias("a")).join(short.select("value", F.col("class").alias("b")), "value").where("a < b")
    links = materialize(linked(pairs.select("a", "b").unionByName(with_head(long))), "near_duplicates", "links")
    found = components(links)

    def apart(lists: DataFrame) -> DataFrame:
        """Lists (value, class, component) whose classes are in several components."""
        labelled = lists.join(found, F.col("class") == F.col("node"), "left").select(*lists.columns, F.coalesce("component", "class").alias("component"))
        ends = labelled.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        return materialize(labelled.join(ends.where("low <> high").select("value"), "value"), "near_duplicates", "apart")

    left = apart(long)
    if left.limit(1).count():
        lists = materialize(_rarest(full_sets(left.select("class")), whole), "near_duplicates", "lists")
        links = materialize(links.unionByName(linked(with_head(headed(lists)))), "near_duplicates", "links")
        found = components(links)
        left = apart(lists)
        # Where a value is the first that two sets share, they have no more in common than what follows it.
        most = F.least("x.rest", "y.rest")
        possible = most * 100 >= (F.col("x.held") + F.col("y.held") - most) * percent
        pair = (F.col("x.value") == F.col("y.value")) & (F.col("x.class") < F.col("y.class")) & (F.col("x.component") != F.col("y.component"))
        rest = left.alias("x").join(left.alias("y"), pair & possible).select(F.col("x.class").alias("a"), F.col("y.class").alias("b"))
        found = components(links.unionByName(linked(rest)))

    grouped = rows.drop("sketch").join(found, F.col("class") == F.col("node"), "left").select("row", "n_shingles", F.coalesce("component", "class").alias("group"))
    grouped = materialize(grouped, "near_duplicates", "grouped")
    first = grouped.where("group is not null").groupBy("group").agg(F.min("row").alias("first"), F.min("row.id").alias("first_id"))
    return grouped.join(first, "group", "left").select(
        "row", "n_shingles", "group", F.coalesce("first", "row").alias("first"), F.coalesce("first_id", "row.id").alias("first_id")
    )


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest key.

    Rows that repeat an id and a text count as copies, so one of them stays.
    Texts without words have no copies and all stay.
    """
    found = near_duplicates(docs, words, percent, text, ident)
    # The rest of a group's rows; a row that stays may itself be there twice.
    surplus = found.where("group is not null").groupBy("row").agg(F.count("*").alias("times"), F.first("first").alias("first"))
    surplus = materialize(surplus.where("row <> first or times > 1"), "near_duplicates", "surplus")
    dropped = surplus.where("row <> first").select(F.col("row").alias("_row"))
    twice = surplus.where("row = first").select(F.col("row").alias("_row"))
    key = row_key(text, ident)
    kept = docs.join(dropped, key == F.col("_row"), "left_anti")
    if not twice.limit(1).count():
        return kept
    repeated = kept.join(twice, key == F.col("_row")).dropDuplicates(["_row"]).select(*docs.columns)
    return kept.join(twice, key == F.col("_row"), "left_anti").unionByName(repeated)
