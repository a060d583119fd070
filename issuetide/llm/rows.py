"""Small helpers that every text operator shares."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

ROW_KEY = "_row_key"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def row_key(text: str = "text", ident: str = "doc_id") -> Column:
    """Key of a row: its id and a hash of its text.

    Two rows share a key only when id and text are equal, so joins on it are
    right even where ids are null or repeat.
    """
    return F.struct(F.col(ident).alias("id"), F.xxhash64(F.col(text)).alias("text")).alias(ROW_KEY)


def slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``most_bytes`` in each slice.

    Array work on a slice needs a few dozen bytes of memory for each byte of
    text; a single longer text gets a slice of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = held = 0
        for i, n in enumerate(sizes):
            if held and held + n > most_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += int(n)
        if start < batch.num_rows:
            yield batch.slice(start)
