"""A table of current issues in which a few keys are found without reading the rest.

Rows lie in key order, in small row groups with a Bloom filter on the key.
Spark skips files and row groups whose key range or filter rules a key out, so
a lookup reads about one row group for each key asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .landing import read_if_exists

ROW_GROUP_BYTES = 4 << 20
KEYS_AT_ONCE = 10  # more keys in one condition are only compared with each row group's key range


def write_lookup_table(current: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Save ``current`` rows (one per ``key``) for lookups."""
    ordered = current.repartitionByRange("key").sortWithinPartitions("key")
    options = {"parquet.block.size": row_group_bytes, "parquet.bloom.filter.enabled#key": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
    ordered.write.options(**options).parquet(path)


def find_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of a lookup table with one of ``keys``, compared exactly; repeated keys count once."""
    wanted = sorted(set(keys))
    parts = [table.where(F.col("key").isin(wanted[i : i + KEYS_AT_ONCE])) for i in range(0, len(wanted), KEYS_AT_ONCE)]
    found = parts[0] if parts else table.limit(0)
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def open_lookup_table(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table at ``path``, or None before it was written."""
    return read_if_exists(spark, path, spark.createDataFrame([], schema).schema)
