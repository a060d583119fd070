"""How issues changed from fetch run to fetch run.

An issue's state after a run is its winning version among those delivered up
to that run, so a late version with an older update time changes nothing.
Versions are first reduced to one per key and run; the windows over a key then
hold no more rows than there were runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .current import versions, winner_order
from .selection import open_flag


def state_changes(rows: DataFrame, watched: Sequence[str]) -> DataFrame:
    """Rows (key, batch, ``state``, ``before``): each issue's first state and every later change.

    ``rows`` are versions with the ``watched`` columns; ``state`` and
    ``before`` hold these after the run and after the one before (null at first).
    """
    best = F.max(F.struct(winner_order().alias("order"), F.struct(*watched).alias("state"))).alias("best")
    runs = Window.partitionBy("key").orderBy("batch")
    after = rows.groupBy("key", "batch").agg(best).select("key", "batch", F.max("best").over(runs)["state"].alias("state"))
    after = after.withColumn("before", F.lag("state").over(runs))
    return after.where(~F.col("state").eqNullSafe(F.col("before")))


def issue_history(issues: DataFrame) -> DataFrame:
    """Intervals of fetch runs over which an issue's watched values stayed the same."""
    rows = versions(issues).select(
        "key",
        "project",
        "batch",
        "seq",
        "updated_at",
        F.col("fields.status.name").alias("Status"),
        F.col("fields.priority.name").alias("Priority"),
        F.col("fields.assignee.displayName").alias("Assignee"),
        F.col("fields.resolution.name").alias("Resolution"),
    )
    changes = state_changes(rows, ["project", "Status", "Priority", "Assignee", "Resolution"])
    following = F.lead("batch").over(Window.partitionBy("key").orderBy("batch"))
    return changes.select("key", F.col("batch").alias("from_batch"), following.alias("to_batch"), "state.*")


def open_moves(issues: DataFrame, open_statuses: DataFrame, group: Column) -> DataFrame:
    """Open issues that came to or left a ``group`` with each run: (group, batch, opened, closed).

    A group also has a row, maybe of zeros, for each run that first brought or
    changed one of its issues.
    """
    rows = versions(issues).select(
        "key", "project", "batch", "seq", "updated_at", F.col("fields.status.name").alias("Status"), group.alias("group")
    )
    changes = state_changes(open_flag(rows, open_statuses), ["group", "is_open"])
    now, was = F.col("state.is_open"), F.coalesce("before.is_open", F.lit(False))
    stayed = now & was & F.col("state.group").eqNullSafe(F.col("before.group"))
    zero = F.lit(0).cast("long")
    came = F.struct(F.col("state.group").alias("group"), (now & ~stayed).cast("long").alias("opened"), zero.alias("closed"))
    left = F.struct(F.col("before.group").alias("group"), zero.alias("opened"), F.lit(1).cast("long").alias("closed"))
    moves = changes.select("batch", F.explode(F.when(was & ~stayed, F.array(came, left)).otherwise(F.array(came))).alias("m"))
    return moves.groupBy("m.group", "batch").agg(F.sum("m.opened").alias("opened"), F.sum("m.closed").alias("closed"))


def open_levels(moves: DataFrame, issues: DataFrame) -> DataFrame:
    """A row for every run from a group's first move on: ``moves`` with the ``open_count`` after the run.

    Runs are numbered, so each move fills the runs up to the group's next one
    without comparing all groups with all runs.
    """
    order = Window.orderBy("batch")
    runs = issues.select("batch").distinct().select("batch", F.row_number().over(order).alias("run"))
    last = runs.agg(F.max("run")).first()[0] or 0
    steps = Window.partitionBy("group").orderBy("run")
    levels = moves.join(runs, "batch").select(
        "group",
        "run",
        "opened",
        "closed",
        F.sum(F.col("opened") - F.col("closed")).over(steps).alias("open_count"),
        (F.coalesce(F.lead("run").over(steps), F.lit(last + 1)) - 1).alias("until"),
    )
    filled = levels.withColumn("at", F.explode(F.sequence("run", "until")))
    moved = F.col("at") == F.col("run")
    filled = filled.select(
        "group", F.col("at").alias("run"), *(F.when(moved, F.col(c)).otherwise(0).alias(c) for c in ("opened", "closed")), "open_count"
    )
    return filled.join(runs, "run").select("batch", "group", "opened", "closed", "open_count")
