"""Counts, sections and orderings over flat report rows.

Every count is a grouped aggregate with a map-side partial step, so a hot
group (one project, the empty component section) is reduced inside each task
before the shuffle.  Zero-filled results start from the requested dimension
(catalog projects times a fixed domain) expanded with ``inline``, not from a
cross join; windows run only on aggregated tables whose size is bounded by
the number of groups, never on detail rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ORDER_BUCKET_WIDTH, PRIORITY_LABELS
from .extract import FieldSpec
from .ordering import join_null_safe, number_within


def priority_domain_array(labels: Sequence[str] = PRIORITY_LABELS) -> Column:
    """Array of (priority_rank, priority) structs for the fixed domain."""
    return F.array(
        *[
            F.struct(F.lit(i + 1).cast("int").alias("priority_rank"), F.lit(label).alias("priority"))
            for i, label in enumerate(labels)
        ]
    )


def priority_counts(
    open_rows: DataFrame, projects: DataFrame, labels: Sequence[str] = PRIORITY_LABELS
) -> DataFrame:
    """Open rows per catalog project at each fixed priority label, zeros kept.

    Other priorities (and null) are not counted.
    """
    scaffold = projects.select("project", F.inline(priority_domain_array(labels)))
    counts = (
        open_rows.where(F.col("Priority").isin(list(labels)))
        .groupBy("project", F.col("Priority").alias("priority"))
        .agg(F.count(F.lit(1)).alias("issue_count"))
    )
    return scaffold.join(counts, ["project", "priority"], "left").select(
        "project",
        "priority_rank",
        "priority",
        F.coalesce("issue_count", F.lit(0).cast("long")).alias("issue_count"),
    )


def priority_matrix(
    counts: DataFrame, project_columns: Sequence[str], labels: Sequence[str] = PRIORITY_LABELS
) -> DataFrame:
    """Priority counts side by side, one bigint column per listed project, zeros kept."""
    spark = counts.sparkSession
    domain = spark.range(1).select(F.inline(priority_domain_array(labels)))
    wanted = list(dict.fromkeys(project_columns))
    wide = (
        counts.where(F.col("project").isin(wanted))
        .groupBy("priority_rank")
        .pivot("project", wanted)
        .agg(F.sum("issue_count"))
    )
    out = domain.join(wide, "priority_rank", "left")
    return out.select(
        "priority_rank",
        "priority",
        *[F.coalesce(F.col(f"`{p}`"), F.lit(0)).cast("long").alias(p) for p in project_columns],
    )


def view_counts(flagged_rows: DataFrame, projects: DataFrame) -> DataFrame:
    """Rows per catalog project in the all, open and by-item views, zeros kept.

    ``flagged_rows`` are report rows carrying ``is_open``.
    """
    agg = flagged_rows.groupBy("project").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(F.col("is_open")).alias("_open")
    )
    zero = F.lit(0).cast("long")
    views = F.array(
        F.struct(F.lit("all").alias("view"), F.coalesce("_all", zero).alias("row_count")),
        F.struct(F.lit("open").alias("view"), F.coalesce("_open", zero).alias("row_count")),
        F.struct(F.lit("by_item").alias("view"), F.coalesce("_open", zero).alias("row_count")),
    )
    return projects.select("project").join(agg, "project", "left").select("project", F.inline(views))


def component_counts(open_rows: DataFrame) -> DataFrame:
    """Open rows per project and whole Components string (null one value)."""
    return open_rows.groupBy("project", "Components").agg(F.count(F.lit(1)).alias("n_issues"))


def component_sections(open_rows: DataFrame) -> DataFrame:
    """Open rows with the size of their section (same project and Components)."""
    sizes = component_counts(open_rows).withColumnRenamed("n_issues", "section_size")
    return join_null_safe(open_rows, sizes, ["project", "Components"])


def section_offsets(open_rows: DataFrame) -> DataFrame:
    """Where each section starts when stacked with a title, headings and a blank row.

    The first section of a project starts at 3; each later one at 3 plus the
    sum of (size + 3) over earlier sections, in ascending Components order
    with null first.
    """
    counts = component_counts(open_rows)
    before = (
        Window.partitionBy("project")
        .orderBy(F.asc_nulls_first("Components"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return counts.select(
        "project",
        "Components",
        F.col("n_issues").alias("issue_count"),
        (F.lit(3) + F.coalesce(F.sum(F.col("n_issues") + 3).over(before), F.lit(0)))
        .cast("long")
        .alias("start_row"),
    )


def sort_sections(open_rows: DataFrame, width: int = ORDER_BUCKET_WIDTH) -> DataFrame:
    """Add ``order_rank``: place within the project by (Components null first, seq)."""
    counts = component_counts(open_rows)
    before = (
        Window.partitionBy("project")
        .orderBy(F.asc_nulls_first("Components"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = counts.select(
        "project", "Components", F.coalesce(F.sum("n_issues").over(before), F.lit(0)).alias("_start")
    )
    numbered = number_within(open_rows, ["project", "Components"], "seq", "_in_section", width)
    out = join_null_safe(numbered, starts, ["project", "Components"])
    return out.withColumn("order_rank", (F.col("_start") + F.col("_in_section")).cast("long")).drop(
        "_start", "_in_section"
    )


def order_by_domain(
    open_rows: DataFrame,
    project_order: Sequence[str],
    labels: Sequence[str] = PRIORITY_LABELS,
) -> DataFrame:
    """Open counts per (project, Priority) ranked in declared order.

    Listed projects first in list order, then others by code; within a
    project the fixed labels by rank, then other values by code point, null
    last.  The window runs on the aggregated table (projects x distinct
    priorities), not on issue rows.
    """
    counts = open_rows.groupBy("project", F.col("Priority").alias("priority")).agg(
        F.count(F.lit(1)).alias("issue_count")
    )
    p_rank = F.coalesce(F.array_position(F.array(*[F.lit(p) for p in project_order]), F.col("project")), F.lit(0))
    l_rank = F.coalesce(F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("priority")), F.lit(0))
    order = [
        (p_rank == 0).asc(),
        p_rank.asc(),
        F.col("project").asc(),
        F.col("priority").isNull().asc(),
        (l_rank == 0).asc(),
        l_rank.asc(),
        F.col("priority").asc(),
    ]
    return counts.select(
        "project",
        "priority",
        "issue_count",
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("sort_rank"),
    )


def project_summary(
    flagged_rows: DataFrame, projects: DataFrame, labels: Sequence[str] = PRIORITY_LABELS
) -> DataFrame:
    """One row per catalog project: all, open, open per label, other, sections."""
    is_open = F.col("is_open")
    agg = flagged_rows.groupBy("project").agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(is_open).alias("open_rows"),
        *[
            F.count_if(is_open & (F.col("Priority") == F.lit(label))).alias(f"p{i + 1}")
            for i, label in enumerate(labels)
        ],
    )
    sections = (
        component_counts(flagged_rows.where(is_open))
        .groupBy("project")
        .agg(F.count(F.lit(1)).alias("sections"))
    )
    zero = F.lit(0).cast("long")
    out = projects.select("project").join(agg, "project", "left").join(sections, "project", "left")
    p_cols = [F.coalesce(f"p{i + 1}", zero).alias(f"p{i + 1}") for i in range(len(labels))]
    p_sum = None
    for i in range(len(labels)):
        c = F.coalesce(F.col(f"p{i + 1}"), zero)
        p_sum = c if p_sum is None else p_sum + c
    return out.select(
        "project",
        F.coalesce("all_rows", zero).alias("all_rows"),
        F.coalesce("open_rows", zero).alias("open_rows"),
        *p_cols,
        (F.coalesce("open_rows", zero) - p_sum).alias("other_priority"),
        F.coalesce("sections", zero).alias("sections"),
    )


def count_by(rows: DataFrame, group_cols: Sequence[str | Column], name: str = "n") -> DataFrame:
    """Rows per group (null one group)."""
    return rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(name))


def creation_month(created: Column) -> Column:
    """``yyyy-MM`` from the creation text's own date, null unless it has that form."""
    head = F.substring(created, 1, 7)
    return F.when(head.rlike("^[0-9]{4}-[0-9]{2}$"), head)


def field_fill_rates(rows: DataFrame, specs: list[FieldSpec]) -> DataFrame:
    """Per project and title: rows, rows with a value that is neither null nor ''."""
    filled = [
        F.count_if(F.col(s.column).isNotNull() & (F.col(s.column) != F.lit(""))).alias(s.title)
        for s in specs
    ]
    agg = rows.groupBy("project").agg(F.count(F.lit(1)).alias("n_rows"), *filled)
    long = agg.unpivot(["project", "n_rows"], [F.col(f"`{s.title}`") for s in specs], "title", "filled")
    return long.select(
        "project",
        "title",
        "n_rows",
        F.col("filled").cast("long").alias("filled"),
        (F.col("filled") / F.col("n_rows")).cast("double").alias("fill_rate"),
    )


def stale_open(
    flagged_current: DataFrame, run_time_utc: str, days: int = 90
) -> DataFrame:
    """Open current issues not updated for more than ``days`` before the run time.

    ``run_time_utc`` is ISO text with its zone, e.g. ``2018-04-02T10:15:00Z``.
    ``flagged_current`` carries key, project, Status, updated_at and is_open.
    """
    run = F.lit(run_time_utc).cast("timestamp")
    cutoff = run - F.make_interval(days=F.lit(days))
    idle = F.floor((F.unix_micros(run) - F.unix_micros(F.col("updated_at"))) / F.lit(86_400_000_000))
    return flagged_current.where(
        F.col("is_open") & F.col("updated_at").isNotNull() & (F.col("updated_at") < cutoff)
    ).select("key", "project", "Status", "updated_at", idle.cast("long").alias("days_idle"))
