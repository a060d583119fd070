"""Job entry points: each takes a session and the folder holding the tables.

A job reads the tables it needs (``<folder>/<table>.parquet``), runs one plan
and returns a DataFrame.  Jobs that save tables write under a fresh folder
below ``spark.checkpoint.dir`` and return what they read back.  Parameters
that a user would pass (project lists, headings, run time) are keyword
arguments with the values the standard report uses.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ..config import DEFAULT_RUN_TIME, PRIORITY_LABELS
from ..functions import dates as D
from ..functions import transforms as T
from ..functions.paths import get_path as path_column
from ..operators import approx as A
from ..operators import archive as AR
from ..operators import comments as C
from ..operators import current as CUR
from ..operators import extract as X
from ..operators import history as H
from ..operators import issue_search as IS
from ..operators import landing as L
from ..operators import lookup as LO
from ..operators import report_changes as RC
from ..operators import response as RT
from ..operators import rules as R
from ..operators import run_summaries as RS
from ..operators import scans as S
from ..operators import selection as SEL
from ..operators import similar as SIM
from ..operators import suggest as SUG
from ..operators import suggest_runs as SR
from ..operators import summary as SUM
from ..operators.ordering import number_within, previous_in_order
from ..session import by_project, materialize, new_run_dir
from ..sources.tables import IssueTables
from ..streaming import jobs as ST
from . import report as REP

POSITION_OUT = ["project", "batch", "seq"]


def _tables(spark: SparkSession, base: str) -> IssueTables:
    return IssueTables(spark, base)


def _report_rows(t: IssueTables, *columns: str) -> tuple[list[X.FieldSpec], DataFrame]:
    """Report rows; with ``columns`` only those flat columns are built.

    Naming the columns matters at scale: nested-field pruning at the Parquet
    scan sees the projection before duplicate positions are removed, so
    building only the needed columns keeps wide fields (descriptions,
    comments) from being read at all.
    """
    specs = X.field_specs(t.field_map)
    used = [s for s in specs if not columns or s.column in columns]
    return specs, REP.report_rows(t.issues, t.page_log, t.projects, used)


def _flagged(t: IssueTables, *columns: str) -> tuple[list[X.FieldSpec], DataFrame]:
    specs, rows = _report_rows(t, *(columns and (*columns, "Status")))
    return specs, SEL.open_flag(rows, t.open_statuses)


def _open_rows(t: IssueTables, *columns: str) -> tuple[list[X.FieldSpec], DataFrame]:
    specs, rows = _report_rows(t, *(columns and (*columns, "Status")))
    return specs, SEL.open_rows(rows, t.open_statuses)


def _positions(issues: DataFrame, **cols) -> DataFrame:
    """Distinct positions with the given column expressions."""
    return X.distinct_positions(issues.select(*POSITION_OUT, *[c.alias(n) for n, c in cols.items()]))


def _utc_iso(run_time: _dt.datetime) -> str:
    return run_time.strftime("%Y-%m-%dT%H:%M:%SZ")


# --------------------------------------------------------------- scans


def land_issues(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Validate every delivered position; land valid rows by project, quarantine the rest."""
    t = _tables(spark, base)
    run = run_dir or new_run_dir(spark, "land_issues")
    L.land_positions(L.check_positions(t.issues, t.projects), f"{run}/landed", f"{run}/quarantine")
    return L.read_landing(spark, f"{run}/landed", f"{run}/quarantine")


def scan_issues(spark: SparkSession, base: str) -> DataFrame:
    """Positions of each catalog project's latest complete scan, in fetch order."""
    t = _tables(spark, base)
    rows = S.scan_rows(t.issues, t.page_log, t.projects)
    return X.distinct_positions(rows.select("project", "batch", "seq", "key"))


def resume_stopped_scan(spark: SparkSession, base: str) -> DataFrame:
    """Per scan: finished or not, and the offset and page size to restart from."""
    return S.resume_points(_tables(spark, base).page_log)


def finish_stopped_scans(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Complete every stopped scan from its project's latest complete one; return the positions landed.

    Saves the issue rows (``issues``) and then the requests (``page_log``)
    below ``run_dir``.  Called again with that folder it goes on from there: a
    finished scan lands nothing more, and one whose requests were not saved
    lands the same positions again, as copies.
    """
    t = _tables(spark, base)
    run = run_dir or new_run_dir(spark, "finish_stopped_scans")

    def with_earlier(table: DataFrame, name: str) -> DataFrame:
        earlier = L.read_if_exists(spark, f"{run}/{name}", table.schema)
        return table if earlier is None else table.unionByName(earlier.select(*table.columns))

    pages = materialize(S.missing_pages(with_earlier(t.page_log, "page_log")), "finish_stopped_scans", "pages")
    landed = f"{run}/issues/pass={uuid.uuid4().hex}"
    S.fetch_pages(pages, with_earlier(t.issues, "issues")).write.parquet(landed)
    pages.select(*t.page_log.columns).write.mode("append").parquet(f"{run}/page_log")
    return spark.read.schema(t.issues.schema).parquet(landed).select("batch", "project", "seq", "key")


def check_page_log(spark: SparkSession, base: str) -> DataFrame:
    """Reconcile each scan's request log with the issue rows it landed."""
    t = _tables(spark, base)
    return S.reconcile_page_log(t.page_log, t.issues)


def duplicate_positions(spark: SparkSession, base: str) -> DataFrame:
    """Keys one scan returned at more than one position."""
    return S.duplicate_positions(_tables(spark, base).issues)


def deleted_issues(spark: SparkSession, base: str) -> DataFrame:
    """Keys an earlier complete scan returned but the project's latest complete scan did not."""
    t = _tables(spark, base)
    return S.deleted_issues(t.issues, t.page_log)


def run_labels(spark: SparkSession, base: str) -> DataFrame:
    """Per fetch run: display stamp and file-name suffix of its start time."""
    log = _tables(spark, base).page_log
    start = log.groupBy("batch").agg(F.min("fetched_at").alias("_t"))
    return start.select(
        "batch",
        D.run_stamp(F.col("_t")).alias("run_stamp"),
        D.file_suffix(F.col("_t")).alias("file_suffix"),
        F.concat(F.lit("Results"), D.file_suffix(F.col("_t"))).alias("file_name"),
    )


def scan_projects(spark: SparkSession, base: str) -> DataFrame:
    """Catalog projects and whether any issue row carries their code."""
    t = _tables(spark, base)
    present = t.issues.select(F.col("project").alias("_p")).distinct()
    return t.projects.join(present, F.col("project") == F.col("_p"), "left").select(
        "project", "project_name", F.col("_p").isNotNull().alias("has_issues")
    )


def attach_project(spark: SparkSession, base: str) -> DataFrame:
    """Positions of catalog projects with the project name; other codes dropped with a warning."""
    t = _tables(spark, base)
    positions = X.distinct_positions(t.issues.select("project", "batch", "seq", "key"))
    return SEL.attach_project(positions, t.projects).select("project", "batch", "seq", "key", "project_name")


# --------------------------------------------------------------- current issues


def current_issues(spark: SparkSession, base: str) -> DataFrame:
    """One current row per key; the table is saved hash-partitioned and sorted by key."""
    t = _tables(spark, base)
    path = f"{new_run_dir(spark, 'current_issues')}/current"
    CUR.current_issues(t.issues).repartition("key").sortWithinPartitions("key").write.parquet(path)
    return spark.read.schema(L.CURRENT_SCHEMA).parquet(path)


def upsert_issue_batch(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Apply fetch runs one at a time as upserts into a stored current-issue table."""
    t = _tables(spark, base)
    return L.upsert_batches(spark, t.issues, run_dir or new_run_dir(spark, "upsert_issue_batch"))


def lookup_issues(
    spark: SparkSession,
    base: str,
    keys: Sequence[str] = ("CORE-1", "PAY-3", "core-1", "NOPE-1", "CORE-1"),
    run_dir: str | None = None,
) -> DataFrame:
    """Current issues with a requested key (exact match); misses give no row.

    The current issues are merged into a lookup table below ``run_dir`` first.
    Later calls with that folder only read the few row groups that hold the keys.
    """
    path, schema = f"{run_dir or new_run_dir(spark, 'lookup_issues')}/current", "key string, project string, batch long, Status string"
    table = LO.open_lookup_table(spark, path, schema)
    if table is None:
        current = CUR.current_rows(_tables(spark, base).issues, {"Status": F.col("fields.status.name")})
        LO.write_lookup_table(current.select("key", "project", "batch", "Status"), path)
        table = LO.open_lookup_table(spark, path, schema)
    return LO.find_keys(table, keys)


def issue_changes(spark: SparkSession, base: str) -> DataFrame:
    """Status and priority changes between consecutive batches delivering a key."""
    return CUR.issue_changes(_tables(spark, base).issues)


def reopened_issues(spark: SparkSession, base: str) -> DataFrame:
    """Issues whose status went from not open to open between consecutive fetch runs.

    Open is judged by each version's own project rule; a null status is not
    open.
    """
    t = _tables(spark, base)
    pairs = CUR.consecutive_versions(t.issues).select(
        "key",
        F.col("v.project").alias("project"),
        "from_batch",
        "to_batch",
        F.col("pv.project").alias("old_project"),
        F.col("pv.status").alias("old_status"),
        F.col("v.status").alias("new_status"),
    )
    flagged = SEL.open_flag(pairs, t.open_statuses, "new_status", "new_open")
    old_rule = SEL.open_flag(
        flagged.withColumnRenamed("project", "_new_project").withColumnRenamed("old_project", "project"),
        t.open_statuses,
        "old_status",
        "old_open",
    )
    return old_rule.where(F.col("new_open") & ~F.col("old_open")).select(
        "key",
        F.col("_new_project").alias("project"),
        "from_batch",
        "to_batch",
        "old_status",
        "new_status",
    )


def issue_history(spark: SparkSession, base: str) -> DataFrame:
    """Save every issue's history as intervals of fetch runs; the state after any run can be looked up."""
    return materialize(H.issue_history(_tables(spark, base).issues), "issue_history")


def open_issue_flow(spark: SparkSession, base: str) -> DataFrame:
    """Issues opened, closed and open after each fetch run, per project (a burndown chart's rows)."""
    t = _tables(spark, base)
    moves = H.open_moves(t.issues, t.open_statuses, F.col("project"))
    return H.open_levels(moves, t.issues).withColumnRenamed("group", "project")


def assignee_load_trend(spark: SparkSession, base: str) -> DataFrame:
    """Open issues of each assignee after each fetch run, from the first that left them one."""
    t = _tables(spark, base)
    moves = H.open_moves(t.issues, t.open_statuses, F.col("fields.assignee.displayName")).where("opened + closed > 0")
    return H.open_levels(moves, t.issues).select("batch", F.col("group").alias("Assignee"), "open_count")


def stale_open_issues(
    spark: SparkSession, base: str, run_time: _dt.datetime = DEFAULT_RUN_TIME, days: int = 90
) -> DataFrame:
    """Open current issues idle for more than ``days`` before the run time."""
    t = _tables(spark, base)
    cur = CUR.current_rows(t.issues, {"Status": F.col("fields.status.name")})
    return SUM.stale_open(SEL.open_flag(cur, t.open_statuses), _utc_iso(run_time), days)


def created_per_month(spark: SparkSession, base: str) -> DataFrame:
    """Current issues per project and creation month (as the text states it)."""
    t = _tables(spark, base)
    cur = CUR.current_rows(t.issues, {"month": SUM.creation_month(F.col("fields.created"))})
    return SUM.count_by(cur, ["project", "month"], "n_issues")


def resolution_counts(spark: SparkSession, base: str) -> DataFrame:
    """Current issues per project, open or not, and resolution."""
    t = _tables(spark, base)
    cur = CUR.current_rows(
        t.issues, {"Status": F.col("fields.status.name"), "Resolution": F.col("fields.resolution.name")}
    )
    return SUM.count_by(SEL.open_flag(cur, t.open_statuses), ["project", "is_open", "Resolution"], "n_issues")


def inspect_fields(spark: SparkSession, base: str) -> DataFrame:
    """Every top-level field (name, null or not, JSON value) of each current issue."""
    return X.inspect_fields(CUR.current_with_fields(_tables(spark, base).issues_as_stored))


# --------------------------------------------------------------- comments


def _current_comments(t: IssueTables, **extra) -> DataFrame:
    return CUR.current_rows(t.issues, {"comments": F.col("fields.comment.comments"), **extra})


def explode_comments(spark: SparkSession, base: str) -> DataFrame:
    """One row per comment of every current issue, in stored order."""
    return C.explode_comments(_current_comments(_tables(spark, base)))


def comments_per_author(spark: SparkSession, base: str) -> DataFrame:
    """Comments and commented issues per author over current issues."""
    return C.comments_per_author(C.explode_comments(_current_comments(_tables(spark, base))))


def newest_comment(spark: SparkSession, base: str) -> DataFrame:
    """Each current issue's newest comment by update time."""
    return C.newest_comment(_current_comments(_tables(spark, base)))


def _refreshed(t: IssueTables) -> DataFrame:
    cur = CUR.current_rows(t.issues, {"embedded": F.col("fields.comment.comments")})
    return C.choose_comments(cur, t.comment_refresh)


def refresh_comments(spark: SparkSession, base: str) -> DataFrame:
    """Current issues with their latest refetched comment list and its latest-comment value."""
    chosen = _refreshed(_tables(spark, base))
    return chosen.select(
        "key",
        "source",
        C.list_length(F.col("comments")).alias("n_comments"),
        T.latest_comment(F.col("comments")).alias("latest_comment"),
    )


def export_comments(spark: SparkSession, base: str) -> DataFrame:
    """Write current comments (refreshed where fetched again) partitioned by project; read back."""
    chosen = _refreshed(_tables(spark, base))
    rows = C.explode_comments(chosen, keep=("project", "source"))
    path = f"{new_run_dir(spark, 'export_comments')}/comments"
    by_project(rows).write.partitionBy("project").parquet(path)
    schema = "key string, source string, pos int, comment_id string, Author string, Body string, Updated string, project string"
    back = spark.read.schema(schema).parquet(path)
    return back.select("key", "project", "source", "pos", "comment_id", "Author", "Body", "Updated")


def comment_archive(spark: SparkSession, base: str) -> DataFrame:
    """Save every comment any fetch ever showed, with its last known text and whether it was deleted since."""
    t = _tables(spark, base)
    return materialize(AR.comment_archive(t.issues, t.comment_refresh), "comment_archive")


def first_response_times(spark: SparkSession, base: str) -> DataFrame:
    """Per project, how long reporters wait for the first answer and how many issues never got one."""
    t = _tables(spark, base)
    cur = CUR.current_rows(
        t.issues,
        {
            "reporter": F.col("fields.reporter.displayName"),
            "created": D.parse_instant(F.col("fields.created")),
            "embedded": RT.answers(F.col("fields.comment.comments")),
        },
    )
    again = t.comment_refresh.withColumn("comment", F.struct(RT.answers(F.col("comment.comments")).alias("comments")))
    waits = RT.first_waits(C.choose_comments(cur, again))
    return RT.response_times(materialize(waits, "first_response_times", "waits"))


def orphan_refresh_keys(spark: SparkSession, base: str) -> DataFrame:
    """Comment fetches for keys no issue row carries."""
    t = _tables(spark, base)
    return C.orphan_refresh_keys(t.comment_refresh, t.issues)


# --------------------------------------------------------------- flattening


def extract_fields(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered position flattened to the mapped columns."""
    t = _tables(spark, base)
    return X.flatten(t.issues, X.field_specs(t.field_map))


def date_fix(spark: SparkSession, base: str) -> DataFrame:
    """Creation text reformatted to ``dd/MM/yyyy HH:mm:ss`` by position."""
    issues = _tables(spark, base).issues
    created = F.col("fields.created")
    return _positions(
        issues,
        created=created,
        date_fixed=T.apply_when_truthy(created, StringType(), D.date_fix),
    )


def name_concat(spark: SparkSession, base: str) -> DataFrame:
    """Component names joined with ``,`` per position, and the list length."""
    issues = _tables(spark, base).issues
    comps = F.col("fields.components")
    return _positions(
        issues,
        Components=T.apply_when_truthy(comps, ArrayType(StringType()), T.name_concat),
        n_components=C.list_length(comps),
    )


def latest_comment(spark: SparkSession, base: str) -> DataFrame:
    """The last stored comment of each position rendered as ``[author, date] body``."""
    issues = _tables(spark, base).issues
    comments = F.col("fields.comment.comments")
    return _positions(
        issues, latest_comment=T.apply_when_truthy(comments, ArrayType(StringType()), T.latest_comment)
    )


def sprint_name(spark: SparkSession, base: str) -> DataFrame:
    """Sprint name from the first sprint record of each position."""
    issues = _tables(spark, base).issues
    sprints = F.col("fields.customfield_10003")
    return _positions(issues, Sprint=T.apply_when_truthy(sprints, ArrayType(StringType()), T.sprint_name))


def apply_transforms(
    spark: SparkSession,
    base: str,
    bindings: dict[str, str] | None = None,
) -> DataFrame:
    """Caller bindings of named transforms, including a registered ``trim``.

    ``trim`` removes leading and trailing spaces (U+0020 only).  Names are
    checked before any data is read; bindings for unknown titles are ignored.
    """
    if bindings is None:
        bindings = {"Date Created": "date fix", "Summary": "trim", "Nope": "trim"}
    registry = T.TransformRegistry().register("trim", lambda c: F.btrim(c, F.lit(" ")))
    registry.check(set(bindings.values()))
    t = _tables(spark, base)
    specs = [s for s in X.field_specs(t.field_map) if s.column in ("Summary", "Date_Created")]
    flat = X.flatten(t.issues, specs, registry, bindings)
    return flat.select(*POSITION_OUT, "Summary", "Date_Created")


def get_path(spark: SparkSession, base: str) -> DataFrame:
    """Dotted-path reads with a default for a missing parent and an absent field."""
    issues = _tables(spark, base).issues_as_stored
    schema = issues.schema
    return _positions(
        issues,
        assignee_name=path_column(schema, "fields.assignee.displayName", "nobody"),
        labels=path_column(schema, "fields.labels"),
    )


def select_source_fields(spark: SparkSession, base: str) -> DataFrame:
    """The comma-separated source field list the mapping requests."""
    return X.source_field_list(_tables(spark, base).field_map)


def select_headings(
    spark: SparkSession, base: str, headings: Sequence[str] = ("ID", "Priority", "Nope", "Status")
) -> DataFrame:
    """Report columns picked by heading; unknown headings give blank columns."""
    t = _tables(spark, base)
    specs = [s for s in X.field_specs(t.field_map) if s.title in headings]
    return X.select_headings(X.flatten(t.issues, specs), list(headings), specs)


def render_cells(spark: SparkSession, base: str) -> DataFrame:
    """Untransformed flat values made printable."""
    t = _tables(spark, base)
    return X.render_cells(t.issues, X.field_specs(t.field_map))


# --------------------------------------------------------------- report rows


def filter_project(spark: SparkSession, base: str, project: str = "PAY") -> DataFrame:
    """Report rows of one project by exact code."""
    _, rows = _report_rows(_tables(spark, base), "ID")
    return SEL.filter_project(rows, project).select(*POSITION_OUT, "ID")


def filter_status(
    spark: SparkSession, base: str, statuses: Sequence[str] = ("In Test", "Failed")
) -> DataFrame:
    """Report rows whose status is listed (exact)."""
    _, rows = _report_rows(_tables(spark, base), "ID", "Status")
    return SEL.filter_status(rows, list(statuses)).select(*POSITION_OUT, "ID", "Status")


def filter_equals(spark: SparkSession, base: str) -> DataFrame:
    """Null-safe equality filters: null priority, and Components equal to ''."""
    _, rows = _report_rows(_tables(spark, base), "ID", "Priority", "Components")
    a = SEL.filter_equals(rows, "Priority", None).select(F.lit("priority_null").alias("which"), *POSITION_OUT, "ID")
    b = SEL.filter_equals(rows, "Components", "").select(
        F.lit("components_empty").alias("which"), *POSITION_OUT, "ID"
    )
    return a.unionByName(b)


def open_issues(spark: SparkSession, base: str) -> DataFrame:
    """Report rows open for their own project."""
    _, rows = _open_rows(_tables(spark, base), "ID")
    return rows.select(*POSITION_OUT, "ID", "Status")


def misspelt_labels(spark: SparkSession, base: str) -> DataFrame:
    """Status and priority values that drop issues from the report by case or outer white space alone."""
    t = _tables(spark, base)
    _, rows = _report_rows(t, "Status", "Priority")
    return SEL.misspelt_labels(rows, t.open_statuses, PRIORITY_LABELS)


def append_issues(
    spark: SparkSession, base: str, requested: Sequence[str] = ("PAY", "HELP", "PAY")
) -> DataFrame:
    """Report rows of the requested projects, in request order, duplicates kept."""
    _, rows = _report_rows(_tables(spark, base), "ID")
    return SEL.append_requested(spark, rows, list(requested)).select(
        "request_no", "project", "batch", "seq", "ID"
    )


def number_rows(spark: SparkSession, base: str) -> DataFrame:
    """Place of each report row in fetch order within its project."""
    _, rows = _report_rows(_tables(spark, base), "ID")
    return number_within(rows.select(*POSITION_OUT), ["project"], "seq", "row_number")


def view_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows of each report view per catalog project, zeros kept."""
    t = _tables(spark, base)
    _, flagged = _flagged(t, "Status")
    return SUM.view_counts(flagged, t.projects)


def field_fill_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per project and title, the share of report rows with a non-empty value."""
    specs, rows = _report_rows(_tables(spark, base))
    return SUM.field_fill_rates(rows, specs)


def open_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Report rows per status and whether that status is open in the project."""
    _, flagged = _flagged(_tables(spark, base), "Status")
    return flagged.groupBy("project", "Status").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("is_open").alias("is_open")
    )


def project_summary(spark: SparkSession, base: str) -> DataFrame:
    """One summary row per catalog project."""
    t = _tables(spark, base)
    _, flagged = _flagged(t, "Priority", "Components")
    return SUM.project_summary(flagged, t.projects)


# --------------------------------------------------------------- open rows


def open_by_assignee(spark: SparkSession, base: str) -> DataFrame:
    """Open rows per project and assignee (unassigned one group)."""
    _, rows = _open_rows(_tables(spark, base), "Assignee")
    return SUM.count_by(rows, ["project", "Assignee"], "open_count")


def component_priority_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Open rows per project, component section and fixed priority rank."""
    _, rows = _open_rows(_tables(spark, base), "Components", "Priority")
    rank = F.array_position(F.array(*[F.lit(x) for x in PRIORITY_LABELS]), F.col("Priority")).cast("int")
    return (
        rows.where(F.col("Priority").isin(list(PRIORITY_LABELS)))
        .groupBy("project", "Components", rank.alias("priority_rank"))
        .agg(F.count(F.lit(1)).alias("open_count"))
    )


def sprint_open_counts(spark: SparkSession, base: str) -> DataFrame:
    """Open rows per project and sprint name."""
    _, rows = _open_rows(_tables(spark, base), "Sprint")
    return SUM.count_by(rows, ["project", "Sprint"], "open_count")


def distinct_components(spark: SparkSession, base: str) -> DataFrame:
    """Distinct whole Components strings among each project's open rows."""
    _, rows = _open_rows(_tables(spark, base), "Components")
    return SUM.component_counts(rows)


def component_sections(spark: SparkSession, base: str) -> DataFrame:
    """Open rows with the size of their component section."""
    _, rows = _open_rows(_tables(spark, base), "ID", "Components")
    return SUM.component_sections(rows.select(*POSITION_OUT, "ID", "Components"))


def section_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Start row of each stacked component section."""
    _, rows = _open_rows(_tables(spark, base), "Components")
    return SUM.section_offsets(rows)


def sort_sections(spark: SparkSession, base: str) -> DataFrame:
    """Open rows ordered by section (Components, null first), then fetch order."""
    _, rows = _open_rows(_tables(spark, base), "Components")
    return SUM.sort_sections(rows.select(*POSITION_OUT, "Components"))


def priority_counts(spark: SparkSession, base: str) -> DataFrame:
    """Open rows per catalog project at the five fixed priorities, zeros kept."""
    t = _tables(spark, base)
    _, rows = _open_rows(t, "Priority")
    return SUM.priority_counts(rows, t.projects)


def priority_matrix(
    spark: SparkSession, base: str, projects: Sequence[str] = ("CORE", "PAY", "HELP", "SPARE")
) -> DataFrame:
    """Priority counts side by side, one column per listed project."""
    t = _tables(spark, base)
    _, rows = _open_rows(t, "Priority")
    return SUM.priority_matrix(SUM.priority_counts(rows, t.projects), list(projects))


def order_by_domain(
    spark: SparkSession, base: str, project_order: Sequence[str] = ("PAY", "CORE", "HELP")
) -> DataFrame:
    """Open counts per project and priority in declared order."""
    _, rows = _open_rows(_tables(spark, base), "Priority")
    return SUM.order_by_domain(rows, list(project_order))


# Conditions of the standard flag rule: urgent priority, top severity, a number above 2.
FLAG_COLUMNS = ("Priority", "Severity")


def flag_conditions() -> list[R.Condition]:
    return [R.equals("P1 V. High"), R.equals("S1"), R.number_greater_than(2)]


def flag_cells(spark: SparkSession, base: str) -> DataFrame:
    """Per open row, whether any condition holds for its Priority and Severity cells."""
    _, rows = _open_rows(_tables(spark, base), *FLAG_COLUMNS)
    return R.flag_cells(rows, FLAG_COLUMNS, flag_conditions())


def count_matches(spark: SparkSession, base: str) -> DataFrame:
    """Cells of the flag rule matching each condition, in condition order."""
    _, rows = _open_rows(_tables(spark, base), *FLAG_COLUMNS)
    return R.count_matches(rows, FLAG_COLUMNS, flag_conditions())


def custom_conditions(spark: SparkSession, base: str) -> DataFrame:
    """Row-level conditions reading other cells and the previous open row."""
    _, rows = _open_rows(_tables(spark, base), "Priority", "Assignee")
    with_prev = previous_in_order(rows, ["project"], ["Status"], "seq", "prev")
    urgent = F.coalesce((F.col("Priority") == F.lit("P1 V. High")) & F.col("Assignee").isNull(), F.lit(False))
    changed = F.col("prev").isNotNull() & ~F.col("prev.Status").eqNullSafe(F.col("Status"))
    return with_prev.select(
        *POSITION_OUT, urgent.alias("unassigned_urgent"), F.coalesce(changed, F.lit(False)).alias("status_changed")
    )


# --------------------------------------------------------------- the report


def _report_views(t: IssueTables, run_time: _dt.datetime) -> DataFrame:
    specs, flagged = _flagged(t)
    return REP.bug_report(flagged, t.projects, specs, run_time)


def _save_report(
    spark: SparkSession,
    base: str,
    job: str,
    run_time: _dt.datetime,
    text: bool = True,
    projects: Sequence[str] | None = None,
    headings: Sequence[str] = (),
) -> tuple[str, DataFrame]:
    t = _tables(spark, base)
    specs = X.field_specs(t.field_map)
    cells = X.heading_columns(list(headings), specs)
    used = [s for s in specs if not headings or s.title in headings or s.column in REP.VIEW_COLUMNS]
    issues, catalog = t.issues, t.projects
    if projects is not None:
        issues = issues.where(F.col("project").isin(list(projects)))
        catalog = SEL.listed_projects(catalog, projects)
    # The flat rows feed the numbering, four views and the index: they are
    # saved in the shared folder instead of being built again for each.
    flagged = materialize(REP.flagged_report_rows(issues, t.page_log, catalog, t.open_statuses, used), job, "rows")
    numbered = materialize(REP.numbered_rows(flagged, catalog), job, "numbered")
    report = REP.bug_report(flagged, catalog, used, run_time, numbered=numbered).select(*REP.REPORT_KEYS, *cells)
    folder = REP.report_folder(new_run_dir(spark, job), run_time)
    REP.save_views(report, folder, text=text)
    index = REP.report_index(SUM.view_counts(flagged, catalog), projects)
    REP.write_index(spark, index, folder, 1)
    return folder, REP.read_views(spark, folder, report.schema)


def bug_report(
    spark: SparkSession,
    base: str,
    run_time: _dt.datetime = DEFAULT_RUN_TIME,
    projects: Sequence[str] | None = None,
    headings: Sequence[str] = (),
) -> DataFrame:
    """All, open, by-item and priority views, saved with an index.

    ``projects`` and ``headings`` choose projects and columns and their order;
    by default the report has every catalog project and every mapped title.
    """
    return _save_report(spark, base, "bug_report", run_time, False, projects, headings)[1]


def chosen_report(
    spark: SparkSession,
    base: str,
    projects: Sequence[str] = ("HELP", "CORE", "NOPE", "SPARE"),
    headings: Sequence[str] = ("ID", "Priority", "Owner", "Status"),
    run_time: _dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """The bug report of listed projects and columns, with each project's place in the list."""
    report = _save_report(spark, base, "chosen_report", run_time, False, projects, headings)[1]
    return report.select(REP.place_in(projects).alias("request_no"), "*")


def write_report(
    spark: SparkSession,
    base: str,
    run_time: _dt.datetime = DEFAULT_RUN_TIME,
    projects: Sequence[str] | None = None,
    headings: Sequence[str] = (),
) -> DataFrame:
    """Save the report views (Parquet and a CSV copy) and return the Parquet copy read back."""
    return _save_report(spark, base, "write_report", run_time, True, projects, headings)[1]


def extend_report(spark: SparkSession, base: str, run_time: _dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Add the open-by-assignee view to a saved report in place; return the refreshed index."""
    folder, _ = _save_report(spark, base, "extend_report", run_time, text=False)
    extra = open_by_assignee(spark, base)
    index = REP.extend_report(spark, folder, extra, "by_assignee")
    return index.drop("path")


def report_index(spark: SparkSession, base: str) -> DataFrame:
    """The report's tables in creation order with labels, counts and paths."""
    t = _tables(spark, base)
    _, flagged = _flagged(t, "Status")
    return REP.report_index(SUM.view_counts(flagged, t.projects))


def report_title(spark: SparkSession, base: str, run_time: _dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Title line of every listed table and every by-item section."""
    t = _tables(spark, base)
    _, flagged = _flagged(t, "Components")
    index = REP.report_index(SUM.view_counts(flagged, t.projects))
    return REP.report_titles(index, flagged.where(F.col("is_open")), t.projects, run_time)


# --------------------------------------------------------------- approximate


def approx_distinct_reporters(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct reporters of current issues per project."""
    cur = CUR.current_rows(_tables(spark, base).issues, {"reporter": F.col("fields.reporter.displayName")})
    return A.distinct_reporters(cur)


def approx_comment_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of comments per current issue."""
    return A.comment_quantiles(_current_comments(_tables(spark, base)))


def approx_top_components(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The component names on most open current issues."""
    t = _tables(spark, base)
    cur = CUR.current_rows(
        t.issues, {"Status": F.col("fields.status.name"), "components": F.col("fields.components")}
    )
    return A.top_components(SEL.open_rows(cur, t.open_statuses), k)


def run_range_estimates(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Reporters and comments per issue over every one to three consecutive fetch runs, from a summary stored for each run."""
    issues = _tables(spark, base).issues
    summaries = RS.store_summaries(issues, f"{run_dir or new_run_dir(spark, 'run_range_estimates')}/summaries")
    estimates = RS.range_estimates(summaries, RS.run_ranges(issues.select("batch").distinct(), longest=3), quantile=0.9)
    return estimates.withColumnRenamed("comments_quantile", "comments_p90")


def compare_reports(spark: SparkSession, base: str) -> DataFrame:
    """What changed since each project's previous report: issues new or gone, and every changed column."""
    t = _tables(spark, base)
    return RC.report_changes(t.issues, RC.last_two_scans(t.page_log, t.projects), X.field_specs(t.field_map))


def search_text(
    spark: SparkSession,
    base: str,
    queries: Sequence[str] = ("login timeout", "Invoice export crash", "größe", "login login zzzz"),
) -> DataFrame:
    """The ten current issues that best match each query, by summary, description and comments."""
    wanted = IS.query_words(spark, queries)
    asked = sorted({w for words in wanted.values() for w in words})
    cur = CUR.current_rows(_tables(spark, base).issues, {"found": IS.word_counts(IS.issue_words(), asked)})
    return IS.best_issues(cur.select("key", "found.*"), wanted, asked)


# --------------------------------------------------------------- streaming


def stream_land_issues(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Land issue files as they arrive in ``base``; a restart resumes from the checkpoint."""
    t = _tables(spark, base)
    run = run_dir or new_run_dir(spark, "stream_land_issues")
    src = ST.file_stream(spark, base, ST.ISSUE_STREAM_SCHEMA, ST.ISSUE_FILES)
    ST.run(ST.land_stream(src, t.projects, f"{run}/landed", f"{run}/quarantine", f"{run}/_checkpoint"))
    return L.read_landing(spark, f"{run}/landed", f"{run}/quarantine")


def stream_current_issues(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Keep the current-issue table from the issue stream; older versions never win."""
    run = run_dir or new_run_dir(spark, "stream_current_issues")
    keyed = ST.current_stream(ST.file_stream(spark, base, ST.ISSUE_STREAM_SCHEMA, ST.ISSUE_FILES))
    ST.run(ST.change_log_stream(keyed, f"{run}/current", f"{run}/_checkpoint"))
    return ST.read_change_log(spark, f"{run}/current", keyed.schema, ["key"])


def stream_open_priority_counts(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Open counts per catalog project and fixed priority from the issue stream."""
    t = _tables(spark, base)
    run = run_dir or new_run_dir(spark, "stream_open_priority_counts")
    src = ST.file_stream(spark, base, ST.ISSUE_STREAM_SCHEMA, ST.ISSUE_FILES)
    keyed = ST.current_stream(
        src, {"Status": F.col("fields.status.name"), "Priority": F.col("fields.priority.name")}
    )
    ST.run(ST.change_log_stream(keyed, f"{run}/current", f"{run}/_checkpoint"))
    winners = ST.read_change_log(spark, f"{run}/current", keyed.schema, ["key"])
    return SUM.priority_counts(SEL.open_rows(winners, t.open_statuses), t.projects)


def stream_page_monitor(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Offsets whose requests failed and that no successful request has fetched yet."""
    run = run_dir or new_run_dir(spark, "stream_page_monitor")
    keyed = ST.page_failures_stream(ST.file_stream(spark, base, ST.PAGE_LOG_STREAM_SCHEMA, ST.PAGE_LOG_FILES))
    ST.run(ST.change_log_stream(keyed, f"{run}/offsets", f"{run}/_checkpoint"))
    state = ST.read_change_log(spark, f"{run}/offsets", keyed.schema, ["batch", "project", "start_at"])
    return state.where((F.col("failures") > 0) & (F.col("successes") == 0)).select(
        "batch", "project", "start_at", "failures", "last_error"
    )


def stream_comment_refresh(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """The latest fetched comment list of every key, from the stream of comment fetches."""
    run = run_dir or new_run_dir(spark, "stream_comment_refresh")
    keyed = ST.comment_fetch_stream(ST.file_stream(spark, base, ST.COMMENT_STREAM_SCHEMA, ST.COMMENT_FILES))
    ST.run(ST.change_log_stream(keyed, f"{run}/latest", f"{run}/_checkpoint"))
    return ST.read_change_log(spark, f"{run}/latest", keyed.schema, ["key"])


# --------------------------------------------------------------- suggestions


def likely_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For each open issue the issue of any project whose summary is most like its own, to catch bugs reported twice."""
    t = _tables(spark, base)
    words = F.array_sort(F.array_distinct(SIM.text_words(F.col("fields.summary"))))
    cur = CUR.current_rows(t.issues, {"Status": F.col("fields.status.name"), "words": words})
    return SIM.most_similar(SEL.open_flag(cur, t.open_statuses, name="asked").select("key", "words", "asked"))


def suggest_component(spark: SparkSession, base: str) -> DataFrame:
    """Suggest a component for open current issues without one.

    Trained on current issues whose components are set (every distinct name
    of an issue is one training example); the text is the summary and
    description with a project token.
    """
    t = _tables(spark, base)
    cur = CUR.current_rows(
        t.issues,
        {
            "Status": F.col("fields.status.name"),
            "summary": F.col("fields.summary"),
            "description": F.col("fields.description"),
            "components": F.col("fields.components"),
        },
    )
    cur = materialize(cur, "suggest_component", "current")
    model = SUG.fit_suggester(SUG.training_rows(cur))
    wanted = SEL.open_rows(cur, t.open_statuses).where(
        F.col("components").isNull() | (F.size("components") == 0)
    )
    text = SUG.issue_text(F.col("project"), F.col("summary"), F.col("description"))
    return SUG.suggest(model, wanted.select("key", "project", text.alias("text")))


def suggest_component_eval(spark: SparkSession, base: str) -> DataFrame:
    """How often component suggestions are right after each fetch run, tried on a fifth of the issues.

    Issues whose keys end in 0 or 5 are only tested, never learned from.
    """
    examples = materialize(SR.run_examples(_tables(spark, base).issues), "suggest_component_eval", "examples")
    held_out = F.col("key").rlike("[05]$")
    suggested = SR.suggest_after_runs(examples.where(held_out & (F.size("names") > 0)), *SR.component_evidence(examples.where(~held_out)))
    return SR.suggestion_accuracy(materialize(suggested.drop("words"), "suggest_component_eval", "suggestions"))
