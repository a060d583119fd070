"""Row numbering and previous-row lookups that do not put a group in one task.

A plain ``row_number().over(partitionBy(project).orderBy(seq))`` sends a whole
project to one task; with a project holding a third of all rows that task
would sort a third of the data.  Here the order column is cut into fixed-width
buckets: rows are numbered inside (group, bucket) window partitions of bounded
size, and each bucket's offset is the running total of the earlier buckets'
counts, computed on a table with one row per (group, bucket).  The result is
exactly ``row_number`` for an order column that is unique within a group
(ties fall back to ``tie_cols``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ORDER_BUCKET_WIDTH
from ..session import materialize


def _with_bucket(df: DataFrame, order_col: str, width: int) -> DataFrame:
    return df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(width)).cast("long"))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` null-safely (a null group is one group)."""
    renamed = right.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], *[
        c for c in right.columns if c not in keys
    ])
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_k{i}"))
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, "left")
    return out.drop(*[f"_k{i}" for i in range(len(keys))])


def number_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str = "seq",
    name: str = "row_number",
    width: int = ORDER_BUCKET_WIDTH,
    tie_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: 1-based place of each row in ascending ``order_col`` within its group."""
    keys = [*group_cols, "_bucket"]
    bucket = F.floor(F.col(order_col) / F.lit(width)).cast("long").alias("_bucket")
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(order_col, *tie_cols)).alias("_local")
    numbered = df.select("*", bucket).select("*", local)
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        )
    )
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_k{i}"))
        cond = c if cond is None else cond & c
    joined = numbered.join(offsets, cond, "left")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("long").alias(name))


def previous_in_order(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    order_col: str = "seq",
    name: str = "prev",
    width: int = ORDER_BUCKET_WIDTH,
    tie_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: a struct of ``value_cols`` from the previous row of the group.

    The struct is null for a group's first row; inside it values may be null.
    """
    d = _with_bucket(df, order_col, width)
    values = F.struct(*[F.col(c) for c in value_cols])
    inner = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col, *tie_cols)
    d = d.withColumn("_local_prev", F.lag(values).over(inner))
    last = d.groupBy(*group_cols, "_bucket").agg(
        F.max_by(values, F.struct(F.col(order_col), *[F.col(c) for c in tie_cols])).alias("_last")
    )
    prev_bucket = last.select(
        *group_cols,
        "_bucket",
        F.lag("_last").over(Window.partitionBy(*group_cols).orderBy("_bucket")).alias("_bucket_prev"),
    )
    out = join_null_safe(d, prev_bucket, [*group_cols, "_bucket"])
    return out.withColumn(name, F.coalesce("_local_prev", "_bucket_prev")).drop(
        "_bucket", "_local_prev", "_bucket_prev"
    )


def ranked(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``rank`` (from 0, by ``order``) and ``size``, the number of rows, of each ``group``.

    Rows are sorted across tasks and numbered where they lie, so a group of
    any size never meets in one task.  ``group`` must not be null.
    """
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("_at", F.monotonically_increasing_id())
    placed = materialize(placed, "ranked", "placed")
    task = F.shiftright("_at", 33)
    parts = placed.groupBy(group, task.alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(group, "_task", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("size"))
    placed = placed.withColumn("_task", task).join(materialize(parts, "ranked", "parts"), [group, "_task"])
    return placed.withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")
