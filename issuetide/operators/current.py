"""Merging delivered versions into one current row per issue key.

The winner of a key is the version with the greatest update instant (null
lowest), then the greatest batch, then the smallest seq.  That rule is a
maximum over an ordering struct, so it runs as a hash/sort aggregate with a
map-side partial step: a key delivered millions of times is reduced inside
each task before anything is shuffled, and late or repeated versions cannot
change the answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_instant


def updated_at(fields_col: str = "fields") -> Column:
    """The issue's ``updated`` text read as a UTC instant (null when unreadable)."""
    return parse_instant(F.col(fields_col)["updated"])


def winner_order() -> Column:
    """Ordering struct of the winner rule; the greatest value wins.

    ``project`` breaks the last tie so the result is deterministic even for a
    key delivered at the same batch and seq under two project codes.
    """
    return F.struct(
        F.col("updated_at"),
        F.col("batch"),
        (-F.col("seq")).alias("neg_seq"),
        F.col("project"),
    )


def versions(issues: DataFrame) -> DataFrame:
    """Delivered versions: rows with a field bag, with their update instant."""
    return issues.where(F.col("fields").isNotNull()).withColumn("updated_at", updated_at())


def current_rows(issues: DataFrame, payload: dict[str, Column] | None = None) -> DataFrame:
    """One row per key: the winning position plus any payload columns of it.

    ``payload`` maps output names to expressions over the issue row (for
    example ``{"Status": F.col("fields.status.name")}``); only those travel
    through the aggregation, so the shuffle stays narrow.
    """
    payload = payload or {}
    v = versions(issues)
    carried = F.struct(
        F.col("project"),
        F.col("batch"),
        F.col("seq"),
        F.col("updated_at"),
        *[expr.alias(name) for name, expr in payload.items()],
    )
    won = v.groupBy("key").agg(F.max_by(carried, winner_order()).alias("_w"))
    return won.select("key", "_w.*")


def current_issues(issues: DataFrame) -> DataFrame:
    """key, project, batch, seq and updated_at of each key's winning version."""
    return current_rows(issues)


def current_with_fields(issues: DataFrame) -> DataFrame:
    """Winning rows with their whole field bag (for drill-down jobs)."""
    return current_rows(issues, {"fields": F.col("fields")})


def batch_versions(issues: DataFrame) -> DataFrame:
    """One version per (key, batch): the row at the key's smallest seq in the batch.

    A key has at most one row per fetch run here, so windows per key over
    these rows stay small however often the key was delivered.
    """
    return (
        issues.where(F.col("fields").isNotNull())
        .groupBy("key", "batch")
        .agg(
            F.min_by(
                F.struct(
                    F.col("project"),
                    F.col("fields.status.name").alias("status"),
                    F.col("fields.priority.name").alias("priority"),
                ),
                F.struct(F.col("seq"), F.col("project")),
            ).alias("v")
        )
    )


def consecutive_versions(issues: DataFrame) -> DataFrame:
    """Each version after a key's first, with the previous version beside it."""
    from pyspark.sql import Window

    w = Window.partitionBy("key").orderBy("batch")
    return batch_versions(issues).select(
        "key",
        F.lag("batch").over(w).alias("from_batch"),
        F.col("batch").alias("to_batch"),
        F.lag("v").over(w).alias("pv"),
        "v",
    ).where(F.col("from_batch").isNotNull())


def issue_changes(issues: DataFrame) -> DataFrame:
    """Status and priority changes between consecutive batches delivering a key."""
    prev = consecutive_versions(issues)
    changed = ~F.col("pv.status").eqNullSafe(F.col("v.status")) | ~F.col("pv.priority").eqNullSafe(
        F.col("v.priority")
    )
    return prev.where(changed).select(
        "key",
        "from_batch",
        "to_batch",
        F.col("pv.status").alias("old_status"),
        F.col("v.status").alias("new_status"),
        F.col("pv.priority").alias("old_priority"),
        F.col("v.priority").alias("new_priority"),
    )
