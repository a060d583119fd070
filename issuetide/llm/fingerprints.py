"""Find near copies by 64-bit fingerprints of whole texts.

A bit of a document's fingerprint tells whether more than half of its word
sequences have that bit set in their hashes, so similar texts differ in few
bits.  Documents are linked when at most ``differing`` bits differ, and links
join them into components.

1. Documents with equal fingerprints are one entry from here on.
2. Cut into ``differing`` parts and some more, two linked fingerprints agree
   in at least those extra parts.  Each choice of parts deals the fingerprints
   into areas, and every link lies within an area.  The more fingerprints
   there are, the more parts have to agree, so areas keep their size.
3. An area is sorted by Gray rank, where neighbours differ in few bits, and
   cut into chunks of ``CHUNK``.  Pairs of chunks whose common bits already
   differ too much are dropped; the others are compared in tasks of their own,
   so no area is ever held whole.
4. In a task, each ``FAN`` neighbours get an upper node with the bits that all
   of them share, and so on up to one root.  Going down in pairs, whole groups
   are left out once their shared bits differ too often, or once earlier links
   have joined them.  A task gives out one link for each fingerprint at most,
   which joins the same ones as all links together.

Words are runs of characters other than ASCII white space; A-Z count as lower
case.  A text with fewer words than a sequence needs has its words as one;
null texts and texts without words have the fingerprint zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from issuetide.llm.components import components
from issuetide.operators.ordering import ranked
from issuetide.session import materialize

FAN = 8
CHUNK = 16_384
AREA = 1000  # fingerprints that an area should hold on average
SEED = 42


def fingerprint(text: bytes, size: int = 4) -> int:
    """The fingerprint of a text by its ``size``-word sequences, repeats included."""
    words = text.lower().split()
    joined = b" ".join(words)
    edges = np.cumsum([0, *(len(w) + 1 for w in words)])
    pairs = zip(edges[: max(1, len(words) - size + 1)].tolist(), (edges[min(size, len(words)) :] - 1).tolist(), strict=False)
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in pairs] if words else [], "<u8")
    often = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 20):
        often += np.unpackbits(hashes[i : i + (1 << 20)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(often * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _describe(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", size) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints, pa.int64())], ["id", "bits"])

    return describe


def gray_rank(bits: Column) -> Column:
    """Place of the bits in the order where neighbours differ in one bit."""
    for step in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, step))
    return bits


class _Tree:
    """Fingerprints in Gray order under nodes that hold their common bits; groups have roots of their own."""

    def __init__(self, group: np.ndarray, bits: np.ndarray):
        self.ones, self.zeros, self.below = [bits], [~bits], []
        self.joined = np.arange(len(bits))
        while True:
            first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            if len(first) == len(group):
                break
            place = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
            starts = np.flatnonzero(place % FAN == 0)
            self.below.append(np.append(starts, len(group)))
            self.ones.append(np.bitwise_and.reduceat(self.ones[-1], starts))
            self.zeros.append(np.bitwise_and.reduceat(self.zeros[-1], starts))
            group = group[starts]
        self._spans()

    def _spans(self) -> None:
        """The least and greatest component below each node."""
        self.low, self.high = [self.joined], [self.joined]
        for below in self.below:
            self.low.append(np.minimum.reduceat(self.low[-1], below[:-1]))
            self.high.append(np.maximum.reduceat(self.high[-1], below[:-1]))

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.joined[a], self.joined[b]
            apart = a != b
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            parent = np.arange(len(self.joined))
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            self.joined = parent[self.joined]
        self._spans()

    def link(self, differing: int) -> np.ndarray:
        """For each fingerprint, the first one that links lead to."""
        top = len(self.below)
        roots = np.arange(len(self.ones[top]))
        todo = [(top, roots, roots)]
        while todo:
            level, a, b = todo.pop()
            if len(a) > 1 << 14:
                todo += [(level, a[1 << 14 :], b[1 << 14 :])]
                a, b = a[: 1 << 14], b[: 1 << 14]
            apart = (self.low[level][a] != self.high[level][a]) | (self.low[level][a] != self.low[level][b]) | (self.low[level][b] != self.high[level][b])
            a, b = a[apart], b[apart]
            differ = (self.ones[level][a] & self.zeros[level][b]) | (self.zeros[level][a] & self.ones[level][b])
            near = np.bitwise_count(differ.view(np.uint64)) <= differing
            a, b = a[near], b[near]
            if not len(a):
                continue
            if level == 0:
                self._join(a, b)
                continue
            below = self.below[level - 1]
            wide, high = np.diff(below)[b], np.diff(below)[a]
            pair = np.repeat(np.arange(len(a)), wide * high)
            place = np.arange(len(pair)) - np.repeat(np.cumsum(wide * high) - wide * high, wide * high)
            a, b = below[a][pair] + place // wide[pair], below[b][pair] + place % wide[pair]
            todo.append((level - 1, a[a <= b], b[a <= b]))
        return self.joined


def _linker(differing: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, bits = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def links(end: int) -> pa.RecordBatch:
            joined = _Tree(group[:end], bits[:end]).link(differing)
            moved = joined != np.arange(end)
            return pa.RecordBatch.from_arrays([pa.array(bits[:end][moved]), pa.array(bits[joined[moved]])], ["a", "b"])

        for batch in batches:
            group, bits = (np.concatenate([held, batch.column(i).to_numpy()]) for i, held in enumerate((group, bits)))
            end = int(np.searchsorted(group, group[-1])) if len(group) else 0
            if end > 4 * CHUNK:
                yield links(end)
                group, bits = group[end:], bits[end:]
        if len(group):
            yield links(len(group))

    return link


def near_fingerprints(prints: DataFrame, differing: int = 4) -> DataFrame:
    """Links (a, b) that join all distinct ``bits`` of ``prints`` differing in at most so many places."""
    count, agree = prints.count(), 1
    while agree < 4 and count >> (64 * agree // (differing + agree)) > AREA:
        agree += 1
    edges = np.linspace(0, 64, differing + agree + 1).astype(int).tolist()
    parts = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    masks = [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(parts, agree)]
    areas = F.explode(F.array(*(F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(m)).alias("same")) for i, m in enumerate(masks))))
    rows = ranked(prints.select("bits", areas.alias("area"), gray_rank(F.col("bits")).alias("gray")), "area", "gray").where("size > 1")
    rows = rows.select("bits", "gray", "area", "size", F.floor(F.col("rank") / CHUNK).alias("chunk"))

    small, large = rows.where(F.col("size") <= CHUNK), rows.where(F.col("size") > CHUNK)
    ones, either = F.bit_and("bits"), F.bit_or("bits")
    nodes = materialize(large.groupBy("area", "chunk").agg(ones.alias("ones"), F.bitwise_not(either).alias("zeros")), "fingerprints", "nodes")
    a, b = nodes.alias("a"), nodes.alias("b")
    differ = F.col("a.ones").bitwiseAND(F.col("b.zeros")).bitwiseOR(F.col("a.zeros").bitwiseAND(F.col("b.ones")))
    pairs = a.join(b, (F.col("a.area") == F.col("b.area")) & (F.col("a.chunk") <= F.col("b.chunk")) & (F.bit_count(differ) <= differing))
    pairs = pairs.select("a.area", F.col("a.chunk").alias("first"), F.col("b.chunk").alias("second"))
    pairs = pairs.withColumn("chunk", F.explode(F.array_distinct(F.array("first", "second"))))
    # Areas whose hashes are equal are searched together, which changes no link.
    together = small.select(F.xxhash64("area").alias("group"), "bits", "gray")
    together = together.unionByName(large.join(pairs, ["area", "chunk"]).select(F.xxhash64("area", "first", "second").alias("group"), "bits", "gray"))
    together = together.repartition("group").sortWithinPartitions("group", "gray").select("group", "bits")
    return materialize(together.mapInArrow(_linker(differing), "a long, b long").distinct(), "fingerprints", "links")


def fingerprint_groups(docs: DataFrame, size: int = 4, differing: int = 4, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """Each row's ``ident``, ``bits`` (its fingerprint) and ``first``, the smallest id that links lead to.

    Null ids are only named where a component has no other.
    """
    source = docs.select(F.col(ident).alias("id"), F.col(text).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    rows = materialize(source.mapInArrow(_describe(size), f"id {kind}, bits long"), "fingerprints", "rows")
    prints = materialize(rows.groupBy("bits").agg(F.min("id").alias("id"), F.count("*").alias("n")), "fingerprints", "prints")
    found = components(near_fingerprints(prints.select("bits"), differing))
    prints = prints.join(found, F.col("bits") == F.col("node"), "left").select("bits", "id", "n", F.coalesce("component", "bits").alias("component"))
    prints = materialize(prints, "fingerprints", "components")
    first = prints.groupBy("component").agg(F.min("id").alias("first"))
    named = materialize(prints.join(first, "component").select("bits", "first", "n"), "fingerprints", "named")

    # At most a thousand fingerprints can each hold over a thousandth of all rows.
    common = F.broadcast(named.where(F.col("n") * 1000 > rows.count()).drop("n"))
    rare = rows.join(common, "bits", "left_anti").join(named.drop("n"), "bits")
    return rows.join(common, "bits").unionByName(rare).select(F.col("id").alias(ident), "bits", "first")
