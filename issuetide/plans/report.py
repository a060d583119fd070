"""The bug report: views per catalog project, their titles, index and saved form.

The reference workload is: for every catalog project, all issues of its latest
complete scan, the open ones, the open ones split into sections by their
joined component string, and zero-filled open counts per fixed priority.  All
projects run in one plan with ``project`` as a column; each view is saved as
one dataset partitioned by project.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..config import (
    DEFAULT_RUN_TIME,
    INDEXED_VIEWS,
    ORDER_BUCKET_WIDTH,
    PRIORITY_LABELS,
    REPORT_PREFIX,
    VIEW_LABELS,
)
from ..functions.dates import format_file_suffix, format_run_stamp
from ..session import by_project, materialize
from ..functions.transforms import TransformRegistry
from ..operators.extract import FieldSpec, distinct_positions, flatten
from ..operators.scans import latest_complete_scans
from ..operators.selection import open_flag
from ..operators.summary import component_counts, priority_counts, view_counts

REPORT_VIEWS = ("all", "open", "by_item", "priority")
REPORT_KEYS = ("project", "view", "section", "row_number", "title", "issue_count")
VIEW_COLUMNS = ("Status", "Components", "Priority")  # what the views are made from
INDEX_DDL = "position int, project string, view string, label string, row_count bigint, path string"


def report_rows(
    issues: DataFrame,
    page_log: DataFrame,
    projects: DataFrame,
    specs: list[FieldSpec],
    registry: TransformRegistry | None = None,
) -> DataFrame:
    """Flat rows at the positions of each catalog project's latest complete scan.

    The projection is applied before the filter to the chosen scans so that
    Parquet reads only the nested fields the mapping names.
    """
    flat = flatten(issues, specs, registry, dedupe=False)
    chosen = latest_complete_scans(page_log, projects)
    return distinct_positions(flat.join(chosen, ["batch", "project"], "left_semi"))


def flagged_report_rows(
    issues: DataFrame,
    page_log: DataFrame,
    projects: DataFrame,
    open_statuses: DataFrame,
    specs: list[FieldSpec],
) -> DataFrame:
    """Report rows carrying ``is_open`` (open for their own project)."""
    return open_flag(report_rows(issues, page_log, projects, specs), open_statuses)


def place_in(projects: Sequence[str]) -> Column:
    """1-based place of the row's project in a list."""
    return F.array_position(F.array(*[F.lit(p) for p in projects]).cast("array<string>"), F.col("project")).cast("int")


def view_label(view: str, project: Column) -> Column:
    """Label of a view for a project, e.g. ``All CORE Bugs``."""
    head, _, tail = VIEW_LABELS[view].partition("{p}")
    return F.concat(F.lit(head), project, F.lit(tail))


def title_line(label: Column, project: Column, project_name: Column, n: Column, stamp: str) -> Column:
    """``{label} {code} - {name} Count:{n} [{stamp}]``."""
    return F.concat(
        label,
        F.lit(" "),
        project,
        F.lit(" - "),
        project_name,
        F.lit(" Count:"),
        n.cast("string"),
        F.lit(f" [{stamp}]"),
    )


def numbered_rows(
    flagged: DataFrame, projects: DataFrame, width: int = ORDER_BUCKET_WIDTH
) -> DataFrame:
    """Report rows with everything the detail views need.

    Adds ``project_name``, the project's all and open counts, the row's
    section size, and three fetch-order numbers: within the project, within
    the project's open rows and within its component section.  Only open rows
    have the last two.

    Positions are dealt by project and ``width`` offsets, once; all three
    numbers are taken there.  What comes before each such part, and all the
    totals, follow from one small table of counts.  The wide rows are joined
    to the numbers at the end.
    """
    position = ["batch", "project", "seq"]
    part, section = ["project", "_part"], ["project", "_part", "is_open", "Components"]
    narrow = flagged.select(*position, "is_open", "Components", F.floor(F.col("seq") / width).alias("_part")).repartition(*part)

    def number(*keys: str) -> Column:
        return F.row_number().over(Window.partitionBy(*part, *keys).orderBy("seq", "batch"))

    numbers = narrow.withColumns({"_all": number(), "_open": number("is_open"), "_item": number("is_open", "Components")})

    def earlier(count: str, *keys: str) -> Column:
        return F.coalesce(F.sum(count).over(Window.partitionBy("project", *keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def whole(count: str, *keys: str) -> Column:
        return F.sum(count).over(Window.partitionBy("project", *keys))

    counts = materialize(narrow.groupBy(*section).agg(F.count("*").alias("_n")), "numbered_rows", "counts")
    parts = counts.groupBy(*part).agg(F.sum("_n").alias("_n"), F.sum(F.when(F.col("is_open"), F.col("_n")).otherwise(0)).alias("_o"))
    parts = parts.select(*part, whole("_n").alias("_n_all"), whole("_o").alias("_n_open"), earlier("_n").alias("_before_all"), earlier("_o").alias("_before_open"))
    group = ("is_open", "Components")
    items = counts.select(*section, whole("_n", *group).alias("_n_section"), earlier("_n", *group).alias("_before_item"))
    before = items.join(parts, part).join(projects.select("project", "project_name"), "project")
    before = materialize(before.withColumnsRenamed({"is_open": "_is_open", "Components": "_components"}), "numbered_rows", "before")

    same = F.col("is_open").eqNullSafe(F.col("_is_open")) & F.col("Components").eqNullSafe(F.col("_components"))
    found = numbers.alias("n").join(before.alias("b"), (F.col("n.project") == F.col("b.project")) & (F.col("n._part") == F.col("b._part")) & same)
    found = found.select(
        *(F.col(f"n.{c}") for c in position),
        "project_name",
        "_n_all",
        "_n_open",
        "_n_section",
        (F.col("_before_all") + F.col("_all")).alias("_rn_all"),
        F.when(F.col("is_open"), F.col("_before_open") + F.col("_open")).alias("_rn_open"),
        F.when(F.col("is_open"), F.col("_before_item") + F.col("_item")).alias("_rn_item"),
    )
    return flagged.join(found, position)


def bug_report(
    flagged: DataFrame,
    projects: DataFrame,
    specs: list[FieldSpec],
    run_time: _dt.datetime = DEFAULT_RUN_TIME,
    labels: Sequence[str] = PRIORITY_LABELS,
    width: int = ORDER_BUCKET_WIDTH,
    numbered: DataFrame | None = None,
) -> DataFrame:
    """The four views stacked with a ``view`` column.

    * ``all``: every report row, numbered by seq within the project;
    * ``open``: the open rows, numbered the same way;
    * ``by_item``: the open rows again, ``section`` their Components value,
      numbered within the section;
    * ``priority``: five zero-filled rows per catalog project, numbered by rank.

    ``numbered`` may be a kept copy of :func:`numbered_rows`' output, so that
    saving the views one by one does not recompute it.
    """
    stamp = format_run_stamp(run_time)
    flat_cols = [s.column for s in specs]
    rows = numbered if numbered is not None else numbered_rows(flagged, projects, width)
    project, name = F.col("project"), F.col("project_name")
    opened = rows.where(F.col("is_open"))

    def view(df, v, section, number, count):
        return df.select(
            "project",
            F.lit(v).alias("view"),
            section.alias("section"),
            F.col(number).alias("row_number"),
            title_line(view_label(v, project), project, name, F.col(count), stamp).alias("title"),
            *flat_cols,
        )

    all_v = view(rows, "all", F.lit(None).cast("string"), "_rn_all", "_n_all")
    open_v = view(opened, "open", F.lit(None).cast("string"), "_rn_open", "_n_open")
    item_v = view(opened, "by_item", F.col("Components"), "_rn_item", "_n_section")
    prio = priority_counts(flagged.where(F.col("is_open")).select("project", "Priority"), projects, labels).select(
        "project",
        F.lit("priority").alias("view"),
        F.lit(None).cast("string").alias("section"),
        F.col("priority_rank").cast("long").alias("row_number"),
        F.lit(None).cast("string").alias("title"),
        F.col("issue_count"),
        F.col("priority").alias("Priority"),
    )
    stacked = all_v.unionByName(open_v).unionByName(item_v).unionByName(prio, allowMissingColumns=True)
    return stacked.select(
        "project",
        "view",
        "section",
        F.col("row_number").cast("long").alias("row_number"),
        "title",
        F.col("issue_count").cast("long").alias("issue_count"),
        *[F.col(c).cast("string").alias(c) for c in flat_cols],
    )


def report_index(counts: DataFrame, projects: Sequence[str] | None = None) -> DataFrame:
    """The saved tables in creation order: per project all, open, then by_item
    when the project has open rows.  The priority table is not listed.
    Projects come in the order of ``projects``, or else ascending.

    ``counts`` is :func:`view_counts`' output.  The window runs on that small
    table (catalog projects x 3).
    """
    order = F.array_position(F.array(*[F.lit(v) for v in INDEXED_VIEWS]), F.col("view"))
    place = F.col("project") if projects is None else place_in(projects)
    kept = counts.where(F.col("view").isin(list(INDEXED_VIEWS))).where(
        (F.col("view") != F.lit("by_item")) | (F.col("row_count") > 0)
    )
    label = F.when(F.col("view") == "all", view_label("all", F.col("project"))).when(
        F.col("view") == "open", view_label("open", F.col("project"))
    ).otherwise(view_label("by_item", F.col("project")))
    return kept.select(
        F.row_number().over(Window.orderBy(place, order)).cast("int").alias("position"),
        "project",
        "view",
        label.alias("label"),
        F.col("row_count").cast("long").alias("row_count"),
        F.concat(F.col("view"), F.lit("/project="), F.col("project")).alias("path"),
    )


def report_titles(
    index: DataFrame, open_rows: DataFrame, projects: DataFrame, run_time: _dt.datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Title line of every listed table and of every by-item section."""
    stamp = format_run_stamp(run_time)
    names = projects.select("project", "project_name")
    tables = index.join(names, "project").select(
        "project",
        "view",
        F.lit(None).cast("string").alias("section"),
        F.lit(False).alias("is_section"),
        title_line(F.col("label"), F.col("project"), F.col("project_name"), F.col("row_count"), stamp).alias("title"),
    )
    sections = component_counts(open_rows).join(names, "project").select(
        "project",
        F.lit("by_item").alias("view"),
        F.col("Components").alias("section"),
        F.lit(True).alias("is_section"),
        title_line(
            view_label("by_item", F.col("project")), F.col("project"), F.col("project_name"), F.col("n_issues"), stamp
        ).alias("title"),
    )
    return tables.unionByName(sections)


# CSV settings that keep '' and null apart and keep outer spaces, commas,
# quotes and line breaks.  Null is written as an empty unquoted field and ''
# as a quoted empty field; on reading, the null marker is a lone NUL so that
# only the unquoted empty field comes back as null.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "nullValue": "\u0000", "emptyValue": ""}


def report_folder(out_dir: str, run_time: _dt.datetime = DEFAULT_RUN_TIME) -> str:
    """``<out_dir>/Results_dd_MM_yyyy(HH.mm.ss)``."""
    return f"{out_dir.rstrip('/')}/{REPORT_PREFIX}{format_file_suffix(run_time)}"


def save_views(
    report: DataFrame, folder: str, views: Sequence[str] = REPORT_VIEWS, text: bool = True
) -> None:
    """Write each view to ``folder/<view>/`` (Parquet) and ``folder/text/<view>/`` (CSV).

    Both are partitioned by project.  Filtering the stacked report by view
    prunes the other branches of its union, so each view is computed once;
    the CSV copy is written from the saved Parquet, so the two are the same
    rows.  The views are independent Spark jobs, submitted together so the
    scheduler can overlap them.
    """
    spark = report.sparkSession

    def save(v: str) -> None:
        by_project(report.where(F.col("view") == F.lit(v))).write.partitionBy("project").parquet(f"{folder}/{v}")
        if text:
            saved = spark.read.schema(report.schema).parquet(f"{folder}/{v}").select(*report.columns)
            by_project(saved).write.partitionBy("project").options(**CSV_WRITE_OPTIONS).csv(f"{folder}/text/{v}")

    with ThreadPoolExecutor(max_workers=len(views)) as pool:
        for done in [pool.submit(save, v) for v in views]:
            done.result()


def read_views(
    spark: SparkSession, folder: str, schema, views: Sequence[str] = REPORT_VIEWS, text: bool = False
) -> DataFrame:
    """Read saved views back with the report schema (Parquet, or the CSV copy)."""
    out = None
    for v in views:
        if text:
            df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(f"{folder}/text/{v}")
        else:
            df = spark.read.schema(schema).parquet(f"{folder}/{v}")
        out = df if out is None else out.unionByName(df)
    return out.select(*schema.fieldNames())


def write_index(spark: SparkSession, index: DataFrame, folder: str, version: int) -> None:
    """Store a version of the report index; readers take the greatest version."""
    index.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").partitionBy("version").parquet(
        f"{folder}/_index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of a saved report's index."""
    schema = spark.createDataFrame([], INDEX_DDL + ", version int").schema
    idx = spark.read.schema(schema).parquet(f"{folder}/_index")
    latest = idx.agg(F.max("version").alias("version"))
    return idx.join(latest, "version").select(*[f.name for f in schema.fields if f.name != "version"])


def read_saved_view(spark: SparkSession, path: str) -> DataFrame | None:
    """A saved view with ``project`` read as text (never type-inferred), or None."""
    try:
        inferred = spark.read.parquet(path).schema
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise
    fields = [f if f.name != "project" else StructField("project", StringType()) for f in inferred.fields]
    return spark.read.schema(StructType(fields)).parquet(path)


def _has_text(spark: SparkSession, path: str) -> bool:
    try:
        return bool(spark.read.text(path).inputFiles())
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return False
        raise


def extend_report(
    spark: SparkSession,
    folder: str,
    new_view: DataFrame,
    view: str,
    target: str | None = None,
) -> DataFrame:
    """Add ``new_view`` (partitioned by project) to a saved report and refresh its index.

    In place when ``target`` is None; otherwise the old views, text copies
    included, are copied unchanged to ``target`` and the original report is left untouched.  The
    new index rows follow the old ones: one per project having rows in the new
    view, ascending code.  Returns the refreshed index.
    """
    schema = spark.createDataFrame([], INDEX_DDL + ", version int").schema
    idx_all = spark.read.schema(schema).parquet(f"{folder}/_index")
    version = idx_all.agg(F.max("version")).first()[0] or 0
    old = idx_all.where(F.col("version") == F.lit(version)).drop("version")
    dest = folder
    if target is not None:
        dest = target
        view_names = [r["view"] for r in old.select("view").distinct().collect()]
        for v in sorted(set(view_names) | set(REPORT_VIEWS)):
            src = read_saved_view(spark, f"{folder}/{v}")
            if src is not None:
                by_project(src).write.partitionBy("project").parquet(f"{dest}/{v}")
                if _has_text(spark, f"{folder}/text/{v}"):
                    by_project(src).write.partitionBy("project").options(**CSV_WRITE_OPTIONS).csv(f"{dest}/text/{v}")
        version = 0
    by_project(new_view).write.partitionBy("project").parquet(f"{dest}/{view}")
    written = read_saved_view(spark, f"{dest}/{view}")
    start = old.agg(F.coalesce(F.max("position"), F.lit(0))).first()[0]
    counts = written.groupBy("project").agg(F.count(F.lit(1)).alias("row_count"))
    head, _, tail = VIEW_LABELS.get(view, view + " {p}").partition("{p}")
    added = counts.select(
        (F.lit(start) + F.row_number().over(Window.orderBy("project"))).cast("int").alias("position"),
        "project",
        F.lit(view).alias("view"),
        F.concat(F.lit(head), F.col("project"), F.lit(tail)).alias("label"),
        F.col("row_count").cast("long").alias("row_count"),
        F.concat(F.lit(view + "/project="), F.col("project")).alias("path"),
    )
    refreshed = old.unionByName(added)
    write_index(spark, refreshed, dest, version + 1)
    return read_index(spark, dest)
