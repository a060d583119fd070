"""Find benchmark passages in documents, also where some words were replaced.

Words are lower-cased and lose their punctuation.  Spaced seeds are short
masks that look at some positions of a word window and skip the others.
Every window of every benchmark item and of every document is hashed under
each mask; equal hashes place an item at one offset in a document, and words
replaced at skipped positions do not matter.  At each such place the item is
laid beside the document word by word: it leaks if some ``WINDOW`` words in a
row (or the whole of a shorter item) agree in at least ``percent`` percent.

Everything is DataFrame functions.  The hashed windows of the benchmark go
to every task in blocks of at most ``BLOCK_ROWS``, so documents are read
once per block and never shuffled.  Items with fewer words than the shortest
mask's span, and texts that are null or shorter, match nothing.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuetide.llm.rows import ROW_KEY, row_key
from issuetide.session import materialize

# 1: the word counts, 0: any word may stand there.
MASKS = ("110100111", "11101011", "1001110011", "1100010111")
WINDOW = 15
LEAST_PERCENT = 80
BLOCK_ROWS = 500_000


def words_of(text: str) -> Column:
    """Lower-case words without punctuation; an empty list for null."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " "))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))


def masks_for(width: int) -> tuple[str, ...]:
    """Masks that hit an item of ``width`` words in which any fifth of the words was replaced."""
    if width >= WINDOW:
        return MASKS
    replaced = width * (100 - LEAST_PERCENT) // 100
    if not replaced:
        return ("1" * width,)
    # Words are dealt into two groups more than can be hit; each mask skips as many groups as that.
    groups = replaced + 2
    skipped = combinations(range(groups), replaced)
    return tuple("".join("01"[i % groups not in gone] for i in range(width)).strip("0") for gone in skipped)


def _seeds(rows: DataFrame, widths: list[int], own: bool = False) -> DataFrame:
    """A row for each window and mask: ``at`` (its first word) and ``seed``; keeps the other columns, ``words`` among them.

    With ``own``, a row only gets the masks for its own number of words.
    """
    masks = [(width, i, mask) for width in widths for i, mask in enumerate(masks_for(width))]
    last = F.size("words") - min((len(mask) for _, _, mask in masks), default=1)
    windows = rows.where(last >= 0).withColumn("at", F.explode(F.sequence(F.lit(0), last)))
    hashes = []
    for width, i, mask in masks:
        used = [F.get("words", F.col("at") + place) for place, bit in enumerate(mask) if bit == "1"]
        fits = F.col("at") + len(mask) <= F.size("words")
        if own:
            fits &= F.least(F.size("words"), F.lit(WINDOW)) == width
        hashes.append(F.when(fits, F.xxhash64(F.lit(width), F.lit(i), *used)))
    return windows.withColumn("seed", F.explode(F.array(*hashes).cast("array<long>"))).where("seed is not null")


def _agrees(percent: int) -> Column:
    """Whether ``beside`` and ``item_words`` agree in enough words of some window."""
    same = F.zip_with("beside", "item_words", lambda a, b: F.when(a == b, 1).otherwise(0))
    width = F.least(F.size("item_words"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("item_words") - width + 1)
    return F.exists(starts, lambda s: F.aggregate(F.slice(same, s, width), F.lit(0), lambda n, x: n + x) * 100 >= width * percent)


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, percent: int = 80, text: str = "text", ident: str = "doc_id", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Rows (row key, ``item``, ``at``): an item found in a document, and the word it would start at.

    ``at`` is negative where the document begins inside the item.  ``percent``
    must be at least ``LEAST_PERCENT``.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"percent must be at least {LEAST_PERCENT}: the masks may miss passages with more words replaced")
    items = materialize(benchmark.select(F.col(item).alias("item"), words_of(item_text).alias("words")).distinct(), "benchmark_overlap", "items")
    widths = sorted(r[0] for r in items.where(F.size("words") > 0).select(F.least(F.size("words"), F.lit(WINDOW))).distinct().collect())
    seeds = _seeds(items, widths, own=True).select("seed", "item", F.col("at").alias("item_at"), F.size("words").alias("item_size")).distinct()
    seeds = materialize(seeds, "benchmark_overlap", "seeds")
    blocks = max(1, -(-seeds.count() // BLOCK_ROWS))
    source = docs.select(row_key(text, ident), words_of(text).alias("words"))
    start = F.col("at") - F.col("item_at")
    # The document's words from the item's first to its last, null beyond the text.
    inside = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.greatest(F.col("item_size") + F.least(start, F.lit(0)), F.lit(0)))
    beside = F.concat(F.array_repeat(F.lit(None).cast("string"), F.greatest(-start, F.lit(0))), inside)
    hits = [
        _seeds(source, widths).join(F.broadcast(seeds.where(F.pmod("seed", F.lit(blocks)) == block)), "seed").select(ROW_KEY, "item", "item_size", start.alias("at"), beside.alias("beside"))
        for block in range(blocks)
    ]
    hits = reduce(DataFrame.unionByName, hits).dropDuplicates([ROW_KEY, "item", "item_size", "at"])
    known = items.select(F.col("item").alias("_item"), F.col("words").alias("item_words"))
    same = F.col("item").eqNullSafe(F.col("_item")) & (F.col("item_size") == F.size("item_words"))
    found = hits.join(known, same).where(_agrees(percent)).select(ROW_KEY, "item", "at").distinct()
    return materialize(found, "benchmark_overlap", "found")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", ident: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    found = benchmark_overlaps(docs, benchmark, text=text, ident=ident, **options).select(F.col(ROW_KEY).alias("_found")).distinct()
    return docs.join(found, row_key(text, ident) == F.col("_found"), "left_anti")
