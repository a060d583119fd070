"""Deal documents into shards of a bounded size by extendible hashing.

Each document has a 64-bit hash.  A shard holds all documents whose hash
starts with its bits; a shard over the byte limit is split on one more bit,
the others stay as they are.  The sums behind the splits are taken over
``STEP`` further bits at a time, for oversized shards only, so each document's
narrow (hash, bytes) row is read about once per eight bits of depth.

Documents that repeat an id and a text have one hash.  When such a group, or
a single document, exceeds the limit alone, no bit can split it: repeated
documents are then numbered, and as many as fit go into each numbered part of
their shard.  A document over the limit is a shard of its own.  Null and empty
texts have 0 bytes.  A column ``shard`` of the input is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuetide.operators.ordering import ranked
from issuetide.session import materialize, new_run_dir

STEP = 8
MOST_BYTES = 64 << 20
BROADCAST_ROWS = 1 << 16  # directory rows sent to every task at most: about 4 MB


def _prefix(bits: Column | int, name: str = "hash") -> Column:
    """The first ``bits`` bits of the row's hash, as text of 0 and 1."""
    return F.substring(F.lpad(F.bin(name), 64, "0"), F.lit(1), F.lit(bits) if isinstance(bits, int) else bits)


def shard_directory(sizes: DataFrame, most_bytes: int) -> list[tuple[int, DataFrame]]:
    """For each depth looked at, a table from hash prefix (``cell``) to ``shard`` and ``fit``.

    ``sizes`` has ``hash`` and ``bytes``.  ``fit`` is null, but for repeated
    documents over the limit how many of them a part may hold.
    """
    found, depth, rest = [], 0, sizes
    while depth < 64:
        depth += STEP
        cells = rest.groupBy(_prefix(depth).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("rows"), F.min("hash").alias("low"), F.max("hash").alias("high")
        )
        cells = materialize(cells, "shards", "cells")
        levels = cells.withColumn("bits", F.explode(F.sequence(F.lit(depth - STEP), F.lit(depth))))
        levels = levels.withColumn("shard", F.expr("substring(cell, 1, bits)")).groupBy("shard").agg(
            F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"), F.min("low").alias("low"), F.max("high").alias("high")
        )
        one = F.col("low") == F.col("high")
        fit = F.greatest(F.floor(most_bytes * F.col("rows") / F.col("bytes")), F.lit(1))
        fits = levels.where((F.col("bytes") <= most_bytes) | one).select("shard", F.when((F.col("bytes") > most_bytes) & (F.col("rows") > 1), fit).alias("fit"))
        candidates = cells.select("cell", F.explode(F.sequence(F.lit(depth - STEP), F.lit(depth))).alias("bits"))
        candidates = candidates.withColumn("shard", F.expr("substring(cell, 1, bits)")).join(fits, "shard")
        shortest = candidates.groupBy("cell").agg(F.min(F.struct("bits", "shard", "fit")).alias("s"))
        directory = materialize(shortest.select("cell", "s.shard", "s.fit"), "shards", "directory")
        found.append((depth, directory))
        large = cells.join(directory, "cell", "left_anti").select("cell")
        if not large.limit(1).count():
            break
        rest = materialize(rest.withColumn("cell", _prefix(depth)).join(large, "cell").select("hash", "bytes"), "shards", "rest")
    return found


def shard_documents(docs: DataFrame, most_bytes: int = MOST_BYTES, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard``: the hash bits that its documents share, after an ``s``."""
    docs = docs.drop("shard")
    key = F.xxhash64(F.col(ident), F.col(text))
    sizes = materialize(docs.select(key.alias("hash"), F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long").alias("bytes")), "shards", "sizes")
    columns = docs.columns
    out, shards, fits = docs.withColumn("_hash", key), [], []
    for depth, directory in shard_directory(sizes, most_bytes):
        cell, shard, fit = f"_cell_{depth}", f"_shard_{depth}", f"_fit_{depth}"
        table = directory.select(F.col("cell").alias(cell), F.concat(F.lit("s"), "shard").alias(shard), F.col("fit").alias(fit))
        if table.where(F.col(fit).isNotNull()).limit(1).count():
            fits.append(F.col(fit))
        if table.count() <= BROADCAST_ROWS:
            table = F.broadcast(table)
        out = out.join(table, _prefix(depth, "_hash") == F.col(cell), "left").drop(cell)
        shards.append(F.col(shard))
    shard = F.coalesce(*shards).alias("shard")
    if not fits:
        return out.select(*columns, shard)
    out = out.select(*columns, shard, "_hash", F.coalesce(*fits).alias("_fit"))
    # Numbered by all their values, so that a task that runs again deals them alike.
    repeated = out.where("_fit is not null").select("_hash", "_fit", F.struct(*columns, "shard").alias("_row"))
    repeated = ranked(repeated.withColumn("_order", F.xxhash64(F.to_json("_row"))), "_hash", "_order")
    part = F.concat("_row.shard", F.lit("-"), F.floor(F.col("rank") / F.col("_fit")).cast("string")).alias("shard")
    return out.where("_fit is null").select(*columns, "shard").unionByName(repeated.select(*(F.col("_row")[c].alias(c) for c in columns), part))


def write_shards(docs: DataFrame, most_bytes: int = MOST_BYTES, **columns: str) -> DataFrame:
    """Save the shards as one folder each (``shard=...``) below a fresh folder, and read them back."""
    path = new_run_dir(docs.sparkSession, "shards")
    sharded = shard_documents(docs, most_bytes, **columns)
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
