"""Row selection: projects, statuses, open rules and equality filters.

The dimension tables used here (catalog, open statuses) are small; they are
joined by key and Spark broadcasts them when its size estimate or AQE's
runtime statistics say they fit, otherwise it falls back to a shuffle join.
"""

from __future__ import annotations

import string
import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_project(rows: DataFrame, project: str) -> DataFrame:
    """Rows of one project, by exact code (pruned at the scan when laid out by project)."""
    return rows.where(F.col("project") == F.lit(project))


def listed_projects(catalog: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Catalog rows of the projects asked for; warns of codes the catalog does not hold."""
    found = catalog.where(F.col("project").isin(list(wanted)))
    known = {row["project"] for row in found.select("project").distinct().collect()}
    unknown = [code for code in wanted if code not in known]
    if unknown:
        warnings.warn(f"projects not in the catalog are left out: {unknown}", stacklevel=2)
    return found


def filter_status(rows: DataFrame, statuses: list[str], column: str = "Status") -> DataFrame:
    """Rows whose status equals a listed value exactly; null never matches."""
    return rows.where(F.col(column).isin(list(statuses)))


def filter_equals(rows: DataFrame, column: str, value: str | None) -> DataFrame:
    """Rows whose column equals ``value`` null-safely (null equals only null)."""
    return rows.where(F.col(column).eqNullSafe(F.lit(value)))


def open_flag(
    rows: DataFrame,
    open_statuses: DataFrame,
    status: Column | str = "Status",
    name: str = "is_open",
) -> DataFrame:
    """Add ``is_open``: the status is open for the row's own project.

    A project with rows of its own in ``open_statuses`` uses only those; any
    other project uses the rows whose project is null.  Comparison is exact
    and a null status is never open.
    """
    status_col = F.col(status) if isinstance(status, str) else status
    own = (
        open_statuses.where(F.col("project").isNotNull())
        .select(F.col("project").alias("_op"), F.col("status").alias("_os"))
        .distinct()
    )
    own_projects = own.select(F.col("_op").alias("_rp")).distinct()
    default = (
        open_statuses.where(F.col("project").isNull()).select(F.col("status").alias("_ds")).distinct()
    )
    tagged = rows.withColumn("_status", status_col)
    tagged = (
        tagged.join(own_projects, F.col("project") == F.col("_rp"), "left")
        .join(own, (F.col("project") == F.col("_op")) & (F.col("_status") == F.col("_os")), "left")
        .join(default, F.col("_status") == F.col("_ds"), "left")
    )
    is_open = F.when(F.col("_rp").isNotNull(), F.col("_os").isNotNull()).otherwise(F.col("_ds").isNotNull())
    return tagged.withColumn(name, is_open).drop("_rp", "_op", "_os", "_ds", "_status")


def open_rows(rows: DataFrame, open_statuses: DataFrame, status: str = "Status") -> DataFrame:
    """Rows whose status is open for their own project."""
    return open_flag(rows, open_statuses, status).where(F.col("is_open")).drop("is_open")


def attach_project(rows: DataFrame, projects: DataFrame, warn: bool = True) -> DataFrame:
    """Keep rows of catalog projects and add ``project_name``.

    With ``warn`` all codes that were dropped are reported; Spark computes the
    distinct list, one short text per project.
    """
    if warn:
        dropped = (
            rows.select("project").distinct().join(projects.select("project"), "project", "left_anti")
        )
        codes = [r["project"] for r in dropped.orderBy("project").collect()]
        if codes:
            warnings.warn(f"rows of projects not in the catalog were dropped: {codes}", stacklevel=2)
    return rows.join(projects.select("project", "project_name"), "project", "inner")


def append_requested(spark, rows: DataFrame, requested: list[str]) -> DataFrame:
    """Rows of each requested project tagged with its 1-based place in the request.

    One join against the (bounded, driver-side) request list instead of one
    scan per entry; a project requested twice gives every row twice.
    """
    req = spark.createDataFrame(
        [(i + 1, p) for i, p in enumerate(requested)], "request_no int, project string"
    )
    return rows.join(F.broadcast(req), "project", "inner")


OUTER_SPACE = " \t\r\n\u00a0"


def _loose(label: str) -> Column:
    """A label without outer white space, ASCII letters in lower case."""
    return F.translate(F.btrim(F.col(label), F.lit(OUTER_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def misspelt_labels(rows: DataFrame, open_statuses: DataFrame, priorities: Sequence[str]) -> DataFrame:
    """Status and priority values that miss a label only by case or outer white space.

    Status labels are those open for the row's project, by the rule of
    ``open_flag``.  Rows are counted first; all joins run on the counts.
    """
    cells = F.array(*(F.struct(F.lit(c).alias("title"), F.col(c).alias("value")) for c in ("Status", "Priority")))
    counts = rows.select("project", F.inline(cells)).where("value is not null").groupBy("project", "title", "value").agg(F.count("*").alias("n_rows"))
    own = open_statuses.where("project is not null").select(F.col("project").alias("own")).distinct()
    counts = counts.join(own, F.col("project") == F.col("own"), "left")
    # Null: the labels that hold for every project without its own.
    counts = counts.withColumn("scope", F.when(F.col("title") == "Status", F.col("own"))).withColumn("loose", _loose("value"))
    labels = open_statuses.select(F.lit("Status").alias("_title"), F.col("project").alias("_scope"), F.col("status").alias("label"))
    fixed = rows.sparkSession.createDataFrame([("Priority", None, p) for p in priorities], "_title string, _scope string, label string")
    labels = labels.unionByName(fixed).distinct().withColumn("_loose", _loose("label"))
    same = (F.col("title") == F.col("_title")) & F.col("scope").eqNullSafe(F.col("_scope"))
    wrong = counts.join(labels, same & (F.col("value") == F.col("label")), "left_anti")
    return wrong.join(labels, same & (F.col("loose") == F.col("_loose"))).select("project", "title", "value", "label", "n_rows")
