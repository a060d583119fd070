"""Ranked word search over all documents, with an index that can be kept and searched again.

``build_index`` deals documents into shards of bounded size.  In each shard a
term has one list of the documents that hold it, cut into blocks of ``BLOCK``
entries and compressed.  Each block states its peaks: the pairs of frequency
and document length that no other pair of the block beats.  They give the
block's highest possible score for any corpus statistics, so an index can
grow without being built again.

``search`` reads only the lists of the searched terms.  In each shard, lists
are opened from the highest possible score down, until what is left could no
longer lift an unseen document into the results.  Those last lists are not
opened: the highest scores of their blocks reject most candidates first, and
only blocks that hold a remaining candidate are unpacked.  A task carries its
best results from shard to shard; those of all tasks are merged at the end.

Terms are runs of ASCII letters and digits and of all other characters above
ASCII; A-Z count as lower case.  Null and empty texts hold no term and are
never found; a query without terms gives no rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuetide.llm.rows import slices
from issuetide.llm.shingles import PUNCTUATION, text_bytes
from issuetide.session import materialize

BLOCK = 64
SHARD_BYTES = 16 << 20  # text in a shard
QUERY_BYTES = 8 << 20  # text of the queries that are searched at once

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of a column in order, and how many each row has."""
    data, offsets = text_bytes(texts)
    inside = ~PUNCTUATION[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    used = np.flatnonzero(inside)
    first = np.append(np.flatnonzero(begins[used]), len(used))
    counts = np.diff(np.searchsorted(np.flatnonzero(begins), offsets))
    buffers = [None, pa.py_buffer(first.astype(np.int64)), pa.py_buffer(_LOWER[data[used]])]
    return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, buffers), counts


def _pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the values, seven bits each, and where each value begins; a high bit says that more bytes follow."""
    lengths = np.maximum(1, -(-np.frexp(values)[1] // 7))
    starts = np.concatenate([[0], np.cumsum(lengths)])
    out = np.zeros(starts[-1], np.uint8)
    for i in range(int(lengths.max(initial=0))):
        more = lengths > i
        out[starts[:-1][more] + i] = (values[more] >> (7 * i) & 127) | np.where(lengths[more] > i + 1, 128, 0)
    return out, starts


def _unpack(data: np.ndarray) -> np.ndarray:
    starts = np.concatenate([[0], np.flatnonzero(data < 128)[:-1] + 1])
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * place), starts)


def _lists(values: np.ndarray | pa.Array, edges: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(edges, pa.int64()), values if isinstance(values, pa.Array) else pa.array(values, pa.int64()))


def _shard(number: int, ids: pa.Array, terms: pa.ChunkedArray, lengths: np.ndarray, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A row with all ids and lengths under the empty term, then one for each term."""
    one = np.array([0, len(ids)])
    empty = _lists([], np.array([0, 0]))
    head = [pa.array([number]), pa.array([b""]), pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())])]
    head += [_lists(ids, one), _lists(lengths, one), empty, empty, empty, _lists(pa.array([], pa.binary()), np.array([0, 0]))]
    yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(head, schema, strict=True)], schema=schema)
    if not len(terms):
        return
    coded = terms.combine_chunks().dictionary_encode()
    keys = np.sort(coded.indices.to_numpy().astype(np.int64) << 32 | np.repeat(np.arange(len(lengths)), lengths))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    often = np.diff(np.append(first, len(keys)))
    term, doc = keys[first] >> 32, keys[first] & 0xFFFFFFFF

    begins = np.searchsorted(term, np.arange(len(coded.dictionary) + 1))  # each term's first entry
    place = np.arange(len(term)) - begins[term]
    blocks = np.append(np.flatnonzero(place % BLOCK == 0), len(term))
    of_term = np.searchsorted(blocks, begins)  # each term's first block
    gaps = np.where(place == 0, doc, doc - np.concatenate([[0], doc[:-1]]))
    packed, starts = _pack(np.stack([gaps, often], axis=1).ravel())
    bodies = pa.Array.from_buffers(pa.large_binary(), len(blocks) - 1, [None, pa.py_buffer(starts[blocks * 2]), pa.py_buffer(packed)])

    # Peaks: going from short to long documents of a block, each higher frequency than before.
    block = np.repeat(np.arange(len(blocks) - 1), np.diff(blocks))
    order = np.argsort(block * (int(lengths.max()) + 1) + lengths[doc])
    level = (block << 32 | often)[order]
    peaks = order[np.append(True, level[1:] > np.maximum.accumulate(level)[:-1])]
    of_block = np.searchsorted(block[peaks], np.arange(len(blocks) - 1))
    peak_edges = np.append(of_block, len(peaks))[of_term]

    n = len(coded.dictionary)
    total = np.add.reduceat(often, begins[:-1])
    # A block's peaks are told apart by the block's place in its list.
    peak = (block[peaks] - np.repeat(of_term[:-1], np.diff(peak_edges))) << 32 | often[peaks]
    none = _lists(ids.slice(0, 0), np.zeros(n + 1, int))
    columns = [pa.array(np.full(n, number)), coded.dictionary, pa.array(np.diff(begins)), pa.array(total), none, _lists([], np.zeros(n + 1, int))]
    columns += [_lists(doc[blocks[1:] - 1], of_term), _lists(peak, peak_edges), _lists(lengths[doc[peaks]], peak_edges), _lists(bodies, of_term)]
    batch = pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
    yield from (batch.slice(i, 10_000) for i in range(0, n, 10_000))


def build_index(docs: DataFrame, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """The index of ``docs``: a row for each shard and term, saved; ``search`` reads it."""
    source = docs.select(F.col(ident).alias("id"), F.col(text).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, terms, lengths, held = [], [], [], 0

        def shard() -> Iterator[pa.RecordBatch]:
            every = pa.concat_arrays(ids)
            long = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.list_(every.type), *[pa.list_(pa.int64())] * 4, pa.list_(pa.binary())]
            return _shard(number, every, pa.chunked_array(terms), np.concatenate(lengths), pa.schema(list(zip(NAMES, long, strict=True))))

        for batch in slices(batches, "text"):
            found, counts = terms_of(batch.column("text"))
            if held and held + batch.column("text").nbytes > SHARD_BYTES:
                yield from shard()
                number += 1
                ids, terms, lengths, held = [], [], [], 0
            ids.append(batch.column("id"))
            terms.append(found)
            lengths.append(counts)
            held += batch.column("text").nbytes
        if ids:
            yield from shard()

    kinds = ["long", "binary", "long", "long", f"array<{id_type}>", *["array<long>"] * 4, "array<binary>"]
    return materialize(source.mapInArrow(index, ", ".join(f"{n} {k}" for n, k in zip(NAMES, kinds, strict=True))), "word_search", "index")


# ``last`` holds each block's last document; ``peak`` its place in the list and a frequency, ``peak_length`` the length beside it.
NAMES = ["shard", "term", "docs", "words", "ids", "lengths", "last", "peak", "peak_length", "blocks"]


class Scoring:
    """How much a term adds to a document's score, in whole numbers."""

    def __init__(self, docs: int, words: int):
        self.docs, self.words = docs, words

    def weight(self, holding: int) -> int:
        """Weight of a term that ``holding`` documents hold."""
        return math.floor(1000 * math.log((2 * self.docs + 2) / (2 * holding + 1)))

    def impact(self, often: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Share of the weight for a term's frequency in documents of some length."""
        size = 25 + 75 * length * self.docs // self.words
        return 1_000_000_000 * often // (1000 * often + 8 * size)


class _List:
    """A term's documents in one shard."""

    def __init__(self, row: dict[str, pa.Scalar], lengths: np.ndarray, scoring: Scoring):
        self.count, self.last = row["docs"].as_py(), row["last"].values.to_numpy()
        self.blocks, self.lengths, self.scoring = row["blocks"].values, lengths, scoring
        peak = row["peak"].values.to_numpy()
        high = scoring.impact(peak & 0xFFFFFFFF, row["peak_length"].values.to_numpy())
        # The last entry is for documents beyond the list's end.
        self.highest = np.append(np.maximum.reduceat(high, np.searchsorted(peak >> 32, np.arange(len(self.last)))), 0)
        self.best, self.opened = int(self.highest.max()), None

    def unpack(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts of some blocks."""
        values = _unpack(np.frombuffer(b"".join(self.blocks[i].as_py() for i in wanted.tolist()), np.uint8))
        gaps, often = values[::2], values[1::2]
        sizes = np.where(wanted == len(self.last) - 1, self.count - BLOCK * (len(self.last) - 1), BLOCK)
        docs, begins = np.cumsum(gaps), np.cumsum(sizes) - sizes
        docs += np.repeat(np.where(wanted > 0, self.last[wanted - 1], 0) - docs[begins] + gaps[begins], sizes)
        return docs, self.scoring.impact(often, self.lengths[docs])

    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        if self.opened is None:
            self.opened = self.unpack(np.arange(len(self.last)))
        return self.opened


def _best_of(lists: list[tuple[int, _List]], documents: int, most: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard, with their scores, among which are all that belong to the ``most`` best and reach ``floor``."""
    lists = sorted(lists, key=lambda x: -x[0] * x[1].best)
    rest = np.append(np.cumsum([w * x.best for w, x in reversed(lists)])[::-1], 0)
    scores, i = np.zeros(documents, np.int64), 0

    def raised(found: np.ndarray) -> int:
        return max(floor, int(np.partition(found, -most)[-most])) if len(found) >= most else floor

    while i < len(lists) and rest[i] >= floor:
        docs, impacts = lists[i][1].whole()
        scores[docs] += lists[i][0] * impacts
        i += 1
        if i < len(lists):
            floor = raised(scores)
    docs = np.flatnonzero(scores)
    scores = scores[docs]
    places = [np.searchsorted(x.last, docs) for _, x in lists[i:]]
    while i < len(lists):
        possible = scores + sum(w * x.highest[at] for (w, x), at in zip(lists[i:], places, strict=True))
        keep = possible >= floor
        docs, scores, places = docs[keep], scores[keep], [at[keep] for at in places]
        (weight, held), at = lists[i], places.pop(0)
        wanted = np.unique(at[at < len(held.last)])
        if len(wanted):
            found, impacts = held.unpack(wanted)
            at = np.minimum(np.searchsorted(found, docs), len(found) - 1)
            scores = scores + np.where(found[at] == docs, weight * impacts[at], 0)
        floor, i = raised(scores), i + 1
    keep = scores >= floor
    return docs[keep], scores[keep]


def _searcher(queries: list[list[tuple[bytes, int]]], scoring: Scoring, most: int):
    """Search all ``queries`` (terms and weights) in the shards of a task, which come one after another."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, object]]] = defaultdict(list)
        ids, lists = None, {}

        def finish() -> None:
            for q, terms in enumerate(queries):
                held = [(weight, lists[term]) for term, weight in terms if term in lists]
                if held:
                    floor = best[q][-1][0] if len(best[q]) == most else 1
                    found = zip(*_best_of(held, len(ids), most, floor), strict=True)
                    rows = best[q] + [(int(score), ids[int(doc)].as_py()) for doc, score in found]
                    best[q] = sorted(rows, key=lambda r: (-r[0], r[1] is not None, r[1]))[:most]

        for batch in batches:
            for row in (dict(zip(NAMES, values, strict=True)) for values in zip(*batch.columns, strict=True)):
                if row["term"].as_py() == b"":
                    finish()
                    ids, lengths, lists = row["ids"].values, row["lengths"].values.to_numpy(), {}
                else:
                    lists[row["term"].as_py()] = _List(row, lengths, scoring)
        finish()
        rows = [(q, score, doc) for q, found in best.items() for score, doc in found]
        if rows:
            query, score, doc = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(score, pa.int64()), pa.array(doc, ids.type)], ["query", "score", "doc"])

    return search


def search(index: DataFrame, items: DataFrame, most: int = 10, text: str = "text", item: str = "item_id", ident: str = "doc_id") -> DataFrame:
    """The ``most`` best documents for each of the ``items``: ``item``, ``rank``, ``ident`` and ``score``.

    Equal scores are ordered by id, null first.  A term that an item repeats
    counts each time.  Rows of ``items`` that are equal count as one; an item
    id with several texts has a ranking for each.
    """
    id_type = index.schema["ids"].dataType.elementType.simpleString()
    totals = index.where(F.col("term") == F.lit(b"")).agg(F.sum("docs"), F.sum("words")).first()
    scoring = Scoring(totals[0] or 0, totals[1] or 1)
    asked = items.select(F.col(item).alias("item"), F.col(text).cast("string").alias("text")).where("text is not null").distinct()
    asked = materialize(asked, "word_search", "items")
    parts = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // QUERY_BYTES)
    spark, results = index.sparkSession, []
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow()
        terms, counts = terms_of(rows["text"].combine_chunks())
        terms, edges = terms.to_pylist(), np.append(0, np.cumsum(counts)).tolist()
        wanted = materialize(spark.createDataFrame([(t,) for t in {b"", *terms}], "term binary"), "word_search", "terms")
        lists = index.join(F.broadcast(wanted), "term")
        holding = {bytes(r["term"]): r["n"] for r in lists.groupBy("term").agg(F.sum("docs").alias("n")).collect()}
        weights = {t: scoring.weight(n) for t, n in holding.items()}
        queries = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            times = defaultdict(int)
            for t in terms[a:b]:
                times[t] += weights.get(t, 0)
            queries.append([(t, w) for t, w in times.items() if w])
        shards = lists.select(*NAMES).repartition("shard").sortWithinPartitions("shard", "term")
        found = shards.mapInArrow(_searcher(queries, scoring, most), f"query long, score long, doc {id_type}")
        names = spark.createDataFrame(pa.table({"query": pa.array(range(len(rows)), pa.int64()), "item": rows["item"]}), f"query long, item {asked.schema['item'].dataType.simpleString()}")
        best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
        results.append(found.withColumn("rank", best).where(F.col("rank") <= most).join(F.broadcast(names), "query"))
    return reduce(DataFrame.unionByName, results).select(F.col("item").alias(item), "rank", F.col("doc").alias(ident), "score")
