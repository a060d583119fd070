"""What changed in each project's report since the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .extract import FieldSpec, default_flat_columns
from .scans import SCAN_KEYS, complete_scans


def last_two_scans(page_log: DataFrame, projects: DataFrame) -> DataFrame:
    """The two latest complete scans of each catalog project that has two; ``is_latest`` marks the later one."""
    done = complete_scans(page_log).join(projects.select("project"), "project", "left_semi")
    whole = Window.partitionBy("project")
    age = F.row_number().over(whole.orderBy(F.desc("batch")))
    scans = done.select(*SCAN_KEYS, age.alias("age"), F.count("*").over(whole).alias("n"))
    return scans.where("age <= 2 and n >= 2").select(*SCAN_KEYS, (F.col("age") == 1).alias("is_latest"))


def report_changes(issues: DataFrame, scans: DataFrame, specs: list[FieldSpec]) -> DataFrame:
    """New and gone issues, and one row for each report column whose value differs.

    An issue that a scan returned at several positions counts as at its first.
    Both versions of an issue meet in one aggregation, which first reduces
    copies in each task.
    """
    values = F.struct(*default_flat_columns(issues.schema, specs)).alias("row")
    rows = issues.join(scans, SCAN_KEYS).select("project", "key", "seq", "is_latest", values)

    def first_row(chosen):
        return F.min_by("row", F.when(chosen, F.col("seq")))

    both = rows.groupBy("project", "key").agg(first_row(~F.col("is_latest")).alias("old"), first_row(F.col("is_latest")).alias("new"))
    cells = F.array(*(F.struct(F.lit(s.title).alias("title"), F.col("old")[s.column].alias("old_value"), F.col("new")[s.column].alias("new_value")) for s in specs))
    changed = F.filter(cells, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    nothing = F.lit(None).cast("string")
    whole = F.array(F.struct(nothing.alias("title"), nothing.alias("old_value"), nothing.alias("new_value")))
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").otherwise("changed")
    listed = both.select("project", "key", change.alias("change"), F.when(F.col("old").isNull() | F.col("new").isNull(), whole).otherwise(changed).alias("cells"))
    return listed.select("project", "key", "change", F.inline("cells"))
