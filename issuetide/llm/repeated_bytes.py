"""Remove long byte strings that occur more than once in a corpus.

A string of ``min_bytes`` bytes is repeated when it also starts anywhere
else, in the same text or another.  Every byte covered by a repeated string
is removed.

Building one suffix array over the corpus column by column (one symbol of
every document each round) takes as many rounds as the longest document has
bytes, each over files as large as the corpus.  The texts are therefore first
cut into short segments that can only repeat within a known group:

1. Each window of ``min_bytes`` bytes is keyed by the smallest hash of the
   short strings in it, its anchor.  Equal windows have equal anchors at equal
   offsets.  Neighbouring windows share an anchor and form one segment.
2. Segments that occur whole more than once are repeated throughout; a count
   by hash finds them.  An anchor seen once settles its segment too.
3. What remains, different segments with one anchor, is lined up by anchor.
   Every round inserts the next symbol to the left of all segments of a
   bucket, and updates the order of their suffixes (the column of the
   Burrows-Wheeler transform) and the common prefix of each with the next.
   A common prefix of ``min_bytes`` marks a repeated window.

The number of rounds is fixed by ``min_bytes``, not by the documents.  An
anchor with very many different segments (a common phrase in many contexts)
skips step 3: its windows are counted by hash, which no single task gathers.

Null and empty texts, and texts shorter than ``min_bytes``, keep all bytes.
Rows that repeat an id and a text are separate occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuetide.llm.rows import ROW_KEY
from issuetide.session import materialize

PIECE = 8 << 20  # bytes of one text whose windows are hashed at a time
POSITION_BITS = 24  # holds any offset within a piece
SEGMENTS_PER_BUCKET = 20_000
SEGMENTS_PER_ANCHOR = 50_000

_SPAN = "array<struct<start:int,end:int>>"


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _segments(text: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, anchor offset, first and past-last window start of each segment of a piece."""
    width = 1 << max(0, (min_bytes // 6).bit_length() - 1)
    h, power, n = _mixed((text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)), 0x2545F4914F6CDD1D, 1
    while n < width:
        h = h[:-n] * np.uint64(power) + h[n:]
        power, n = power * power % (1 << 64), n * 2
    h = _mixed(h)
    low = np.uint64((1 << POSITION_BITS) - 1)
    least = (h & ~low) | np.arange(len(h), dtype=np.uint64)
    places, n = min_bytes - width + 1, 1
    while n * 2 <= places:
        least, n = np.minimum(least[:-n], least[n:]), n * 2
    if n < places:
        least = np.minimum(least[: n - places], least[places - n :])
    cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
    first = np.concatenate([[0], cuts])
    at = (least[first] & low).astype(np.int64)
    return h[at], at, first, np.concatenate([cuts, [len(least)]])


def _segment_rows(min_bytes: int):
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found, held = [], 0
            for ident, text_hash, raw in zip(frame["id"], frame["text_hash"], frame["raw"], strict=True):
                if raw is None or len(raw) < min_bytes:
                    continue
                for base in range(0, len(raw) - min_bytes + 1, PIECE):
                    piece = raw[base : base + PIECE + min_bytes - 1]
                    anchor, at, first, last = _segments(np.frombuffer(piece, np.uint8), min_bytes)
                    ends = last + min_bytes - 1
                    content = [
                        xxhash.xxh3_64_intdigest(piece[a:b], seed=o)
                        for a, b, o in zip(first.tolist(), ends.tolist(), (at - first).tolist(), strict=True)
                    ]
                    found.append(
                        pd.DataFrame(
                            {
                                "anchor": anchor.view(np.int64),
                                "content": np.array(content, np.uint64).view(np.int64),
                                "id": ident,
                                "text_hash": text_hash,
                                "start": (first + base).astype(np.int32),
                                "at": (at + base).astype(np.int32),
                                "windows": (last - first).astype(np.int32),
                            }
                        )
                    )
                    held += len(anchor)
                if held > 50_000:
                    yield pd.concat(found)
                    found, held = [], 0
            if found:
                yield pd.concat(found)

    return rows


def repeated_starts(segments: list[bytes], before: np.ndarray, windows: np.ndarray, min_bytes: int) -> np.ndarray:
    """Which windows of anchored segments occur in more than one of them.

    ``before`` is the number of bytes left of each segment's anchor and
    ``windows`` its number of windows.  Returns a boolean matrix: segment by
    window.  One column of all segments is inserted each round, right to left;
    ``order`` sorts the suffixes that start in the column, and ``common[i]``
    is the common prefix of suffix i - 1 and suffix i in that order.
    """
    count, left = len(segments), int(before.max())
    width = left + max(len(s) - b for s, b in zip(segments, before.tolist(), strict=True))
    none = 256  # no byte here: equal to nothing
    symbols = np.full((width, count), none, np.uint16)
    for i, (s, b) in enumerate(zip(segments, before.tolist(), strict=True)):
        symbols[left - b : left - b + len(s), i] = np.frombuffer(s, np.uint8)
    found = np.zeros((count, int(windows.max())), bool)
    order, common = np.arange(count), np.zeros(count + 1, np.int32)
    for column in range(width - 1, -1, -1):
        new = symbols[column][order]
        place = np.argsort(new, kind="stable")
        new = new[place]
        # The stretch of the old order between two suffixes that now follow each other.
        between = np.minimum.reduceat(common, place + 1)[:-1] + 1
        between[(new[1:] != new[:-1]) | (new[1:] == none)] = 0
        order = order[place]
        common = np.concatenate([[0], between, [0]]).astype(np.int32)
        hit = order[np.maximum(common[:-1], common[1:]) >= min_bytes]
        start = column - left + before[hit]
        inside = (start >= 0) & (start < windows[hit])
        found[hit[inside], start[inside]] = True
    return found


def _spans(starts: np.ndarray, min_bytes: int) -> list[dict[str, int]]:
    """Merged spans covered by the windows that begin at the sorted ``starts``."""
    cut = np.flatnonzero(np.diff(starts) > min_bytes) + 1
    return [{"start": int(p[0]), "end": int(p[-1]) + min_bytes} for p in np.split(starts, cut) if len(p)]


def _compare_bucket(min_bytes: int):
    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        windows = frame["windows"].to_numpy()
        found = repeated_starts(frame["segment"].tolist(), (frame["at"] - frame["start"]).to_numpy(), windows, min_bytes)
        keep = np.flatnonzero(found.any(axis=1))
        out = frame.iloc[keep][["id", "text_hash"]].copy()
        starts = frame["start"].to_numpy()
        out["spans"] = [_spans(np.flatnonzero(found[i]) + starts[i], min_bytes) for i in keep]
        return out

    return compare


def _cut_segments(frames: Iterator[pd.DataFrame], min_bytes: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = [
            (w["anchor"], w["crowded"], ident, text_hash, w["start"], w["at"], w["windows"], raw[w["start"] : w["start"] + w["windows"] + min_bytes - 1])
            for ident, text_hash, raw, wanted in zip(frame["id"], frame["text_hash"], frame["raw"], frame["wanted"], strict=True)
            for w in wanted
        ]
        yield pd.DataFrame(rows, columns=["anchor", "crowded", "id", "text_hash", "start", "at", "windows", "segment"])


def _each_window(frames: Iterator[pd.DataFrame], min_bytes: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = [
            (xxhash.xxh3_128_digest(segment[i : i + min_bytes]), ident, text_hash, start + i)
            for ident, text_hash, start, n, segment in zip(frame["id"], frame["text_hash"], frame["start"], frame["windows"], frame["segment"], strict=True)
            for i in range(n)
        ]
        yield pd.DataFrame(rows, columns=["window", "id", "text_hash", "start"])


def _key_id(docs: DataFrame, ident: str) -> Column:
    # Equal texts have equal spans, so a null id may share a key with id 0.
    return F.coalesce(F.col(ident), F.lit(0).cast(docs.schema[ident].dataType))


def repeated_spans(
    docs: DataFrame,
    text: str = "text",
    ident: str = "doc_id",
    min_bytes: int = 200,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Repeated spans of each text that has any: row key and ``spans`` (may overlap).

    ``segments_per_anchor`` only chooses the way: anchors with more different
    segments have their windows counted by hash.  The result is the same.
    """
    id_type = docs.schema[ident].dataType.simpleString()
    raw = docs.select(
        _key_id(docs, ident).alias("id"), F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).cast("string").cast("binary").alias("raw")
    )
    where = f"id {id_type}, text_hash bigint"
    segments = materialize(
        raw.mapInPandas(_segment_rows(min_bytes), f"anchor bigint, content bigint, {where}, start int, at int, windows int"),
        "repeated_bytes",
        "segments",
    )
    place = F.struct("id", "text_hash", "start", "at", "windows")
    contents = segments.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(place).alias("one"))
    contents = materialize(contents, "repeated_bytes", "contents")
    anchors = contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.sum("copies").alias("copies"))

    whole = (
        segments.join(contents.where("copies > 1").select("anchor", "content"), ["anchor", "content"])
        .select("id", "text_hash", F.array(F.struct("start", (F.col("start") + F.col("windows") + min_bytes - 1).alias("end"))).cast(_SPAN).alias("spans"))
    )

    shared = anchors.where("contents > 1").select("anchor", (F.col("contents") > segments_per_anchor).alias("crowded"))
    unsettled = contents.join(shared, "anchor").select("anchor", "crowded", "one.*")
    buckets = max(1, -(-unsettled.count() // SEGMENTS_PER_BUCKET))
    wanted = unsettled.groupBy("id", "text_hash").agg(F.collect_list(F.struct("anchor", "crowded", "start", "at", "windows")).alias("wanted"))
    same_row = F.col("d.id").eqNullSafe(F.col("w.id")) & (F.col("d.text_hash") == F.col("w.text_hash"))
    cut = (
        raw.alias("d").join(wanted.alias("w"), same_row)
        .select("d.id", "d.text_hash", "d.raw", "w.wanted")
        .mapInPandas(
            lambda frames: _cut_segments(frames, min_bytes),
            f"anchor bigint, crowded boolean, {where}, start int, at int, windows int, segment binary",
        )
    )
    cut = materialize(cut, "repeated_bytes", "cut")
    compared = (
        cut.where("not crowded")
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets)).alias("bucket"))
        .applyInPandas(_compare_bucket(min_bytes), f"{where}, spans {_SPAN}")
    )
    each = cut.where("crowded").mapInPandas(lambda frames: _each_window(frames, min_bytes), f"window binary, {where}, start int")
    twice = each.groupBy("window").count().where("count > 1").select("window")
    counted = each.join(twice, "window").select(
        "id", "text_hash", F.array(F.struct("start", (F.col("start") + min_bytes).alias("end"))).cast(_SPAN).alias("spans")
    )
    return (
        whole.unionByName(compared).unionByName(counted)
        .groupBy(F.struct(F.col("id"), F.col("text_hash").alias("text")).alias(ROW_KEY))
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def _merged(spans) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def _without(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        spans = [_merged(s) if s is not None else [] for s in frame["removed_spans"]]
        kept = []
        for raw, cut in zip(frame["kept_bytes"], spans, strict=True):
            edges = [0, *(x for s in cut for x in (s["start"], s["end"])), len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        frame["removed_spans"], frame["kept_bytes"] = spans, kept
        yield frame


def remove_repeats(docs: DataFrame, text: str = "text", ident: str = "doc_id", min_bytes: int = 200, **options) -> DataFrame:
    """Every document's id with ``n_bytes``, ``removed_spans`` and ``kept_bytes`` (binary).

    ``removed_spans`` are maximal runs of removed bytes as offsets into the
    UTF-8 text.  ``kept_bytes`` may cut a character in two, so it is not text.
    """
    spans = repeated_spans(docs, text, ident, min_bytes, **options)
    raw = F.coalesce(F.col(text).cast("string").cast("binary"), F.lit(b""))
    key = F.struct(_key_id(docs, ident).alias("id"), F.xxhash64(F.col(text)).alias("text"))
    keyed = docs.select(F.col(ident).cast("string").alias("id"), key.alias(ROW_KEY), raw.alias("kept_bytes"))
    joined = keyed.join(spans, keyed[ROW_KEY] == spans[ROW_KEY], "left").select(
        "id", F.length("kept_bytes").cast("long").alias("n_bytes"), "kept_bytes", F.col("spans").alias("removed_spans")
    )
    found = joined.mapInPandas(_without, joined.schema)
    return found.withColumn("id", F.col("id").cast(docs.schema[ident].dataType)).withColumnRenamed("id", ident)
